"""Map-ready tables: grid clusters per zoom level, radius clusters of markers and their tree."""

from __future__ import annotations

import sys
from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geo import mercator_pixel_x, mercator_pixel_y
from ..runtime import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ZOOM_LEVELS = tuple(range(0, 13))
CELL_PIXELS = 40


def cluster_points(mapped: DataFrame, zooms=ZOOM_LEVELS, cell_px: int = CELL_PIXELS) -> DataFrame:
    """Count each provider's points per Web Mercator grid cell of ``cell_px`` pixels and zoom.

    Positions are the means of the original (unclamped) coordinates.
    """
    z = mapped.select("provider", "latitude", "longitude").withColumn(
        "zoom", F.explode(F.array(*[F.lit(int(v)) for v in zooms]))
    )
    z = z.withColumns(
        {
            "cell_x": F.floor(mercator_pixel_x("longitude", "zoom") / cell_px).cast("bigint"),
            "cell_y": F.floor(mercator_pixel_y("latitude", "zoom") / cell_px).cast("bigint"),
        }
    )
    return z.groupBy("provider", "zoom", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("points"),
        exact_mean("latitude").alias("latitude"),
        exact_mean("longitude").alias("longitude"),
    )


def exact_mean(col: str) -> F.Column:
    """Mean of a coordinate summed exactly as a decimal, so it does not depend on row order.

    Values far outside any map do not fit; groups that hold one are averaged as doubles.
    """
    fits = F.max(F.abs(F.col(col))) < 1e9
    return F.when(fits, F.avg(F.col(col).try_cast(T.DecimalType(38, 18))).cast("double")).otherwise(F.avg(col))


RADIUS_SCHEMA = T.StructType(
    [
        T.StructField("provider", T.StringType()),
        T.StructField("zoom", T.IntegerType()),
        T.StructField("cluster_x", T.DoubleType()),
        T.StructField("cluster_y", T.DoubleType()),
        T.StructField("points", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

_CELL = ["provider", "zoom", "cx", "cy"]


def marker_spots(mapped: DataFrame, zooms=ZOOM_LEVELS, radius_px: float = CELL_PIXELS) -> DataFrame:
    """Markers per provider, zoom and exact position, with their pixel position and grid cell.

    Any two positions of a cell lie within ``radius_px`` of each other, and
    positions that near lie at most two cells apart.
    """
    z = mapped.select("provider", "latitude", "longitude").withColumn(
        "zoom", F.explode(F.array(*[F.lit(int(v)) for v in zooms]))
    )
    z = z.withColumns({"px": mercator_pixel_x("longitude", "zoom"), "py": mercator_pixel_y("latitude", "zoom")})
    spots = z.groupBy("provider", "zoom", "px", "py").agg(
        F.count(F.lit(1)).alias("points"), F.sum("latitude").alias("sum_lat"), F.sum("longitude").alias("sum_lon")
    )
    return _with_turns(spots, radius_px)


def _with_turns(spots: DataFrame, radius_px: float) -> DataFrame:
    """Add the grid cell and the turn of each position: most markers first, ties by position."""
    side = radius_px / 1.4143
    return spots.withColumns(
        {
            "cx": F.floor(F.col("px") / side),
            "cy": F.floor(F.col("py") / side),
            "turn": F.struct(F.negative("points").alias("w"), F.col("px").alias("x"), F.col("py").alias("y")),
        }
    )


def _in_reach(cells: DataFrame, *columns: str) -> DataFrame:
    """Repeat each row for every cell that may hold a position within the radius."""
    steps = F.explode(F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in range(-2, 3) for y in range(-2, 3)]))
    return cells.select(*_CELL, *columns, steps.alias("step")).select(
        "provider", "zoom", (F.col("cx") + F.col("step.x")).alias("cx"), (F.col("cy") + F.col("step.y")).alias("cy"), *columns
    )


def _squared_distance() -> F.Column:
    dx, dy = F.col("seed.x") - F.col("px"), F.col("seed.y") - F.col("py")
    return dx * dx + dy * dy


def cluster_seeds(spots: DataFrame, radius_px: float) -> DataFrame:
    """Positions that start a cluster when positions take turns and join an earlier seed within reach.

    In each round, the first open position of a cell becomes a seed if its turn
    comes before the first ones of all cells within reach; then every open
    position within the radius of a new seed is settled. A crowded cell so
    takes part with one position, and the rounds follow the longest chain of
    positions that wait for each other, not their number.
    """
    seeds, waiting = None, spots.select(*_CELL, "px", "py", "turn")
    while seeds is None or not waiting.isEmpty():
        firsts = waiting.groupBy(*_CELL).agg(F.min("turn").alias("seed"))
        earliest = _in_reach(firsts, "seed").groupBy(*_CELL).agg(F.min("seed").alias("earliest"))
        new = materialize(firsts.join(earliest, _CELL).where("seed = earliest").select(*_CELL, "seed"), "radius-seeds")
        seeds = new if seeds is None else seeds.unionByName(new)
        near = _in_reach(new, "seed").withColumnsRenamed({c: f"n_{c}" for c in _CELL})
        same_cell = [F.col(c) == F.col(f"n_{c}") for c in _CELL]
        settled = _squared_distance() <= float(radius_px) ** 2
        waiting = materialize(waiting.join(near, [*same_cell, settled], "left_anti"), "radius-waiting")
    return seeds


_SUMS = ["points", "sum_lat", "sum_lon"]

#: Up to this many positions, one task takes those of a provider and zoom in turn; more are settled in rounds of joins.
TASK_POSITIONS = 20_000


def seeds_in_turn(positions: list[tuple], radius_px: float) -> list[tuple]:
    """For each ``(x, y, points)`` the seed ``(-points, x, y)`` of its cluster, found in one sequential pass."""
    side = radius_px * 1.01  # seeds within the radius lie in neighbouring cells, whatever the rounding
    cells, joined = defaultdict(list), {}
    for turn in sorted((-points, x, y) for x, y, points in positions):
        _, x, y = turn
        cx, cy = x // side, y // side
        seeds = (s for dx in (-1, 0, 1) for dy in (-1, 0, 1) for s in cells.get((cx + dx, cy + dy), ()))
        distances = (((s[1] - x) * (s[1] - x) + (s[2] - y) * (s[2] - y), s) for s in seeds)
        near = min((d for d in distances if d[0] <= radius_px * radius_px), default=None)
        if near is None:
            cells[cx, cy].append(turn)
        joined[x, y] = turn if near is None else near[1]
    return [joined[x, y] for x, y, _ in positions]


def _clustered_in_tasks(spots: DataFrame, radius_px: float) -> DataFrame:
    rows = spots.select("provider", "zoom", "px", "py", *_SUMS)

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        seeds = seeds_in_turn(list(zip(group["px"], group["py"], group["points"])), radius_px)
        return group.assign(**dict(zip(("w", "x", "y"), zip(*seeds))))

    schema = T.StructType([*rows.schema.fields]).add("w", "long").add("x", "double").add("y", "double")
    found = rows.groupBy("provider", "zoom").applyInPandas(cluster, schema)
    return found.select(*rows.columns, F.struct("w", "x", "y").alias("seed"))


def _with_cluster(spots: DataFrame, radius_px: float) -> DataFrame:
    """Each position with the ``seed`` of its cluster: the nearest earlier one within the radius (ties to the earlier)."""
    if spots.count() <= TASK_POSITIONS:
        return _clustered_in_tasks(spots, float(radius_px))
    pairs = spots.join(_in_reach(cluster_seeds(spots, radius_px), "seed"), _CELL).withColumn("d2", _squared_distance())
    pairs = pairs.where((F.col("d2") <= float(radius_px) ** 2) & (F.col("seed") <= F.col("turn")))
    return pairs.groupBy("provider", "zoom", "px", "py", *_SUMS).agg(F.min_by("seed", F.struct("d2", "seed")).alias("seed"))


def radius_clusters(mapped: DataFrame, zooms=ZOOM_LEVELS, radius_px: float = CELL_PIXELS) -> DataFrame:
    """Radius clustering of markers per provider and zoom, like a browser marker-cluster layer.

    Positions take turns, the one with most markers first (ties by position).
    Each joins the nearest earlier seed within ``radius_px`` pixels (ties to
    the earlier seed), else it starts a cluster. The result equals one
    sequential pass over all positions, while no task holds more than
    ``TASK_POSITIONS`` positions or the seeds near a cell. Cluster positions are the means of their markers.
    """
    spots = materialize(marker_spots(mapped, zooms, radius_px), "radius-spots")
    return _with_cluster(spots, radius_px).groupBy("provider", "zoom", "seed").agg(
        F.sum(F.col("px") * F.col("points")).alias("sx"),
        F.sum(F.col("py") * F.col("points")).alias("sy"),
        *[F.sum(c).alias(c) for c in _SUMS],
    ).select(
        "provider",
        F.col("zoom").cast("int").alias("zoom"),
        (F.col("sx") / F.col("points")).alias("cluster_x"),
        (F.col("sy") / F.col("points")).alias("cluster_y"),
        F.col("points").cast("bigint").alias("points"),
        (F.col("sum_lat") / F.col("points")).alias("latitude"),
        (F.col("sum_lon") / F.col("points")).alias("longitude"),
    )


def cluster_tree(mapped: DataFrame, zooms=ZOOM_LEVELS, radius_px: float = CELL_PIXELS) -> DataFrame:
    """Radius clusters that belong together across zoom levels, each with its ``parent`` one level up.

    The deepest zoom clusters the markers, and every other zoom clusters the
    clusters of the next deeper one, which take turns as in
    ``radius_clusters``. So zooming in splits a cluster into its children,
    whose ``points`` add up to its own. A cluster stands at the position it
    grew from for the next level; ``latitude`` and ``longitude`` are the means
    of its markers. ``parent`` is null at the lowest zoom.
    """
    levels = sorted(set(zooms), reverse=True)
    spots, tree = marker_spots(mapped, levels[:1], radius_px), []
    # Zoom and position stay columns, so that all levels share their compiled code.
    for steps in [0, *[deeper - zoom for deeper, zoom in zip(levels, levels[1:])]]:
        if steps:
            higher = {c: F.col(c) / 2.0**steps for c in ("px", "py")}
            spots = _with_turns(clusters.withColumns({"zoom": F.col("zoom") - steps, **higher}), radius_px)
        members = materialize(_with_cluster(materialize(spots, "tree-spots"), radius_px), "tree-members")
        if steps:
            deeper = members.withColumns({"parent": _tree_name("zoom", "seed.x", "seed.y"), "zoom": F.col("zoom") + steps})
            tree.append(_tree_rows(deeper.withColumns({c: F.col(c) * 2.0**steps for c in ("px", "py")})))
        clusters = members.groupBy("provider", "zoom", F.col("seed.x").alias("px"), F.col("seed.y").alias("py")).agg(
            *[F.sum(c).alias(c) for c in _SUMS]
        )
    return reduce(DataFrame.unionByName, tree, _tree_rows(clusters.withColumn("parent", F.lit(None).cast("string"))))


def _tree_name(*columns: str) -> F.Column:
    return F.concat_ws("/", *[F.col(c).cast("string") for c in columns])


def _tree_rows(clusters: DataFrame) -> DataFrame:
    return clusters.select(
        "provider",
        "zoom",
        _tree_name("zoom", "px", "py").alias("cluster"),
        "parent",
        "points",
        (F.col("sum_lat") / F.col("points")).alias("latitude"),
        (F.col("sum_lon") / F.col("points")).alias("longitude"),
    )

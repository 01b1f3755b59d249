"""Nearest neighbours on the globe, for each kind of neighbour.

Places are points on the unit sphere, so the 180th meridian and the poles are
nothing special, and a chord between two points orders them as their distance
does. Space is cut into cubes, each cube into smaller ones. For every place the
search starts with one cube that holds everything and refines it step by step:
a cube stays only while its nearest possible point is no further than the
furthest possible point of another. A few cubes per place and kind remain at
each step, however many neighbours there are, and only their points are
measured in the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, on_globe, sphere_angle, unit_vector
from ..runtime import broadcast_if_small, materialize

#: Each step halves the side of the cubes this many times.
STEP_BITS = 2
#: At this depth a cube's side is about 6 metres.
DEEPEST_BITS = 20
#: Cubes with up to so many points are not cut further.
FEW_POINTS = 32

_AXES = ("x", "y", "z")


def _cube(bits: int) -> Column:
    """Number of the cube of ``2 ** bits`` per axis that holds a unit vector."""
    last = (1 << bits) - 1
    place = [F.least(F.floor((F.col(a) + 1) * (1 << bits) / 2), F.lit(last)).cast("long") for a in _AXES]
    return reduce(lambda number, axis: number * (1 << bits) + axis, place)


def _chords_to_cube(cube: str, bits: int) -> tuple[Column, Column]:
    """Least and largest possible distance from ``x, y, z`` to a point in a cube."""
    side, numbers = 2.0 / (1 << bits), F.col(cube)
    middle = [F.shiftright(numbers, bits * k).bitwiseAND((1 << bits) - 1) * side + (side / 2 - 1) for k in (2, 1, 0)]
    gap = [F.abs(F.col(a) - m) for a, m in zip(_AXES, middle)]
    near = sum((F.greatest(g - side / 2, F.lit(0.0)) ** 2 for g in gap), F.lit(0.0))
    far = sum(((g + side / 2) ** 2 for g in gap), F.lit(0.0))
    return F.sqrt(near), F.sqrt(far)


def nearest_by_kind(places: DataFrame, neighbours: DataFrame, kind: str, key: str) -> DataFrame:
    """For each place and each ``kind`` of neighbour the nearest one: ``latitude, longitude, kind, key, distance_km``.

    ``places`` holds distinct ``latitude, longitude``; rows of either side that
    are not on the globe are left out. Of neighbours at one point the smallest
    ``key`` wins.
    """
    points = neighbours.where(on_globe()).select(kind, key, *unit_vector())
    points = materialize(points.groupBy(kind, *_AXES).agg(F.min(key).alias(key)), "neighbour-points")
    places = places.where(on_globe()).select("latitude", "longitude", *unit_vector())
    whole = points.groupBy(kind).agg(F.count(F.lit(1)).alias("points")).withColumn("cube", F.lit(0).cast("long"))
    # Every place is answered for every kind, so this pairing is as large as the result.
    left = materialize(places.join(broadcast_if_small(whole), F.col("cube") == 0), "search-cubes")
    bits = 0
    while bits < DEEPEST_BITS and not left.where(F.col("points") > FEW_POINTS).isEmpty():
        parts = points.groupBy(kind, _cube(bits).alias("cube"), _cube(bits + STEP_BITS).alias("part")).agg(F.count(F.lit(1)).alias("points"))
        bits += STEP_BITS
        near, far = _chords_to_cube("part", bits)
        finer = left.drop("points").join(parts, [kind, "cube"]).withColumns({"near": near, "far": far})
        reach = F.min("far").over(Window.partitionBy("latitude", "longitude", kind))
        finer = finer.withColumn("reach", reach).where(F.col("near") <= F.col("reach") + 1e-12)
        left = materialize(finer.drop("cube", "near", "far", "reach").withColumnRenamed("part", "cube"), "search-cubes")
    theirs = [F.col(a).alias(f"to_{a}") for a in _AXES]
    pairs = left.join(points.select(kind, key, *theirs, _cube(bits).alias("cube")), [kind, "cube"])
    distance = sphere_angle(_AXES, [f"to_{a}" for a in _AXES]) * EARTH_RADIUS_KM
    best = F.min(F.struct(distance.alias("distance_km"), key)).alias("best")
    return pairs.groupBy("latitude", "longitude", kind).agg(best).select(
        "latitude", "longitude", kind, f"best.{key}", "best.distance_km"
    )

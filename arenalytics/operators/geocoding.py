"""Place enrichment: forward geocoding from a gazetteer, reverse geocoding
from boundary polygons, and ISO subdivision codes.

Lookups happen once per distinct key, never per session row: addresses are
deduplicated, resolved against the lookup tables, and the result is a small
dimension that session rows meet in a single join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import match_key, ustrip
from ..runtime import bounded_dimension, broadcast_if_small, materialize, row_limit

PLACE_COLUMNS = [
    "formatted_address", "latitude", "longitude", "postal_code", "city",
    "department", "region", "country",
]
ADMIN_COLUMNS = ["country_iso2", "iso_3166_2", "admin1_name"]

# Country whose candidates win over better-ranked ones elsewhere.
PREFERRED_COUNTRY = "France"

# Side of the square grid cells (degrees) used to pair points with polygons.
CELL_DEGREES = 1.0


def venue_keys(df: DataFrame, source: str = "location") -> DataFrame:
    """Distinct raw venue texts with their lookup text (stripped of surrounding white space).

    Deduplicating the raw values first lets every task combine its rows
    before the shuffle, and the strip runs once per distinct text instead of
    once per session row.
    """
    return (
        df.select(F.col(source).alias("location"))
        .where(F.col("location").isNotNull())
        .distinct()
        .withColumn("address", ustrip("location"))
    )


def distinct_addresses(df: DataFrame) -> DataFrame:
    """Distinct lookup texts: ``address`` if the frame has one, else ``location``.

    Texts are stripped of surrounding Unicode white space; null and empty
    results are dropped. Inner spacing and case are kept.
    """
    source = "address" if "address" in df.columns else "location"
    return venue_keys(df, source).where(F.col("address") != "").select("address").distinct()


def best_gazetteer_places(gazetteer: DataFrame, prefer_country: str = PREFERRED_COUNTRY) -> DataFrame:
    """One best candidate per normalised lookup key.

    Order: the preferred country first, then the smallest rank, then the
    smallest formatted_address, latitude and longitude.
    """
    not_preferred = F.coalesce(F.col("country") != prefer_country, F.lit(True))
    best = F.min(
        F.struct(
            not_preferred.alias("not_preferred"),
            F.col("rank"),
            *[F.col(c) for c in PLACE_COLUMNS],
        )
    ).alias("best")
    return (
        gazetteer.groupBy(match_key("source_address").alias("match_key"))
        .agg(best)
        .select("match_key", *[F.col(f"best.{c}").alias(c) for c in PLACE_COLUMNS])
    )


def geocode_addresses(addresses: DataFrame, gazetteer: DataFrame, prefer_country: str = PREFERRED_COUNTRY) -> DataFrame:
    """Give each address its best gazetteer place; a miss keeps the address with null fields."""
    places = best_gazetteer_places(gazetteer, prefer_country)
    return (
        addresses.withColumn("match_key", match_key("address"))
        .join(places, "match_key", "left")
        .select("address", *PLACE_COLUMNS)
    )


def attach_by_location(sessions: DataFrame, dim: DataFrame, columns) -> DataFrame:
    """Left-join a per-venue dimension on the exact ``location``; row count unchanged.

    The dimension holds one row per distinct venue text, so it is
    materialised, measured and broadcast when small; session rows are then
    not shuffled. Null locations match nothing and get null columns.
    """
    dim = bounded_dimension(dim.select(F.col("location").alias("__loc"), *columns))
    joined = sessions.join(dim, sessions["location"] == dim["__loc"], "left")
    return joined.select(*[sessions[c] for c in sessions.columns], *columns)


def distinct_coordinates(df: DataFrame) -> DataFrame:
    """Distinct non-null (latitude, longitude) pairs, values copied exactly."""
    return df.select("latitude", "longitude").na.drop("any").distinct()


def boundary_cover(boundaries: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Polygons split over grid cells: ``boundary_id, country_iso2, admin1_name, cell_x, cell_y, odd, edges``.

    A point is inside if a ray from it towards larger x crosses an odd number
    of edges. Edges that every ray from a cell crosses are only counted, and
    ``odd`` says whether their number is; those that some rays may cross are
    kept in ``edges``. A cell wholly inside keeps none, one wholly outside has
    no row. So the cover grows with the length of the borders, and no row holds
    more than the edges near its cell.
    """
    corner = lambda i, c: F.get(F.col("ring"), i)[c]
    steps = F.when(F.size("ring") > 1, F.sequence(F.lit(1), F.size("ring") - 1))
    west = F.array_min(F.transform(F.flatten("rings"), lambda p: p["lon"]))
    kept = ["boundary_id", "country_iso2", "admin1_name", "first_x"]
    edges = (
        boundaries.withColumn("first_x", F.floor(west / cell))
        .select(*kept, F.explode("rings").alias("ring"))
        .select(*kept, "ring", F.explode(steps).alias("i"))
        .select(*kept, *[corner(F.col("i") - 1 + n, c).alias(f"{c}{n + 1}") for n in (0, 1) for c in ("lon", "lat")])
    )
    low, high = F.least("lat1", "lat2"), F.greatest("lat1", "lat2")
    bands = F.explode(F.sequence(F.floor(low / cell), F.floor(high / cell)))
    bottom, top = F.col("cell_y") * cell, (F.col("cell_y") + 1) * cell
    x_at = lambda y: (F.col("lon2") - F.col("lon1")) * (y - F.col("lat1")) / (F.col("lat2") - F.col("lat1")) + F.col("lon1")
    ends = x_at(F.greatest(low, bottom)), x_at(F.least(high, top))
    # Edges within a hair of a cell are kept there, whatever the rounding.
    hair = 1e-9
    within = (
        edges.where("lat1 != lat2")
        .withColumn("cell_y", bands)
        .withColumns({"left": F.least(*ends) - hair, "right": F.greatest(*ends) + hair, "across": (low <= bottom) & (high >= top)})
        .withColumn("cell_x", F.explode(F.sequence("first_x", F.greatest("first_x", F.floor(F.col("right") / cell)))))
    )
    always = F.col("across") & (F.col("left") > (F.col("cell_x") + 1) * cell)
    cells = within.groupBy(*kept[:-1], "cell_x", "cell_y").agg(
        (F.count_if(always) % 2 == 1).alias("odd"), F.collect_list(F.when(~always, F.struct("lon1", "lat1", "lon2", "lat2"))).alias("edges")
    )
    return cells.where(F.col("odd") | (F.size("edges") > 0))


def _crossed(edge: Column) -> Column:
    """Whether the ray from the point towards larger x crosses the edge; none crosses at both ends of it."""
    y = F.col("latitude")
    at = (edge["lon2"] - edge["lon1"]) * (y - edge["lat1"]) / (edge["lat2"] - edge["lat1"]) + edge["lon1"]
    return ((edge["lat1"] > y) != (edge["lat2"] > y)) & (F.col("longitude") < at)


def containing_boundary(df: DataFrame, boundaries: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Add ``country_iso2`` and ``admin1_name`` of the polygon containing each row's point.

    ``df`` has ``latitude``, ``longitude`` and unique rows (a dimension or
    distinct points). Rows meet the cover of the polygons by grid cell: in an
    inner cell that decides, in others the even-odd rule over the edges near
    the cell. The smallest containing boundary_id wins. A point in no polygon,
    or without coordinates, gets nulls.
    """
    cover = materialize(boundary_cover(boundaries, cell), "boundary-cover")
    # Each edge counts like a row of its own.
    size = cover.agg(F.coalesce(F.sum(F.size("edges") + 1), F.lit(0))).first()[0]
    cover = F.broadcast(cover) if size <= row_limit(cover) else cover
    keyed = df.withColumns({"cell_x": F.floor(F.col("longitude") / cell), "cell_y": F.floor(F.col("latitude") / cell)})
    joined = keyed.join(cover, ["cell_x", "cell_y"], "left")
    crossed = F.size(F.filter("edges", _crossed)) % 2 == 1
    inside = F.when(F.size("edges") == 0, F.col("odd")).otherwise(F.col("odd") != crossed)
    owner = F.min(F.when(inside, F.struct("boundary_id", "country_iso2", "admin1_name"))).alias("__b")
    return joined.groupBy(*[F.col(c) for c in df.columns]).agg(owner).select(
        *df.columns, F.col("__b.country_iso2").alias("country_iso2"), F.col("__b.admin1_name").alias("admin1_name")
    )


def reverse_geocode(points: DataFrame, boundaries: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Country and first-level subdivision containing each distinct point; a miss gives nulls."""
    return containing_boundary(points.select("latitude", "longitude"), boundaries, cell)


def subdivision_codes_adm1(codes: DataFrame) -> DataFrame:
    """One ISO 3166-2 code per (country_iso2, admin1_name) among ADM1 features.

    The smallest rank wins, then the smallest non-null code.
    """
    return (
        codes.where(F.col("feature_code") == "ADM1")
        .groupBy("country_iso2", "admin1_name")
        .agg(F.min(F.struct("rank", F.col("iso_3166_2").isNull().alias("no_code"), "iso_3166_2")).alias("c"))
        .select("country_iso2", "admin1_name", F.col("c.iso_3166_2").alias("iso_3166_2"))
    )


def lookup_subdivision_codes(regions: DataFrame, codes: DataFrame) -> DataFrame:
    """ISO code of each distinct non-null (country_iso2, admin1_name); unknown gives null."""
    keys = regions.select("country_iso2", "admin1_name").na.drop("any").distinct()
    return keys.join(subdivision_codes_adm1(codes), ["country_iso2", "admin1_name"], "left")


def with_admin_columns(df: DataFrame, boundaries: DataFrame, codes: DataFrame) -> DataFrame:
    """Add country_iso2, iso_3166_2 and admin1_name to rows with unique points or keys."""
    found = containing_boundary(df, boundaries)
    adm1 = broadcast_if_small(subdivision_codes_adm1(codes), bound=codes)
    return found.join(adm1, ["country_iso2", "admin1_name"], "left").select(*df.columns, *ADMIN_COLUMNS)


def venue_dimension(cleaned: DataFrame, gazetteer: DataFrame, boundaries=None, codes=None) -> DataFrame:
    """One row per distinct raw venue text with the place (and admin) columns of its stripped text.

    Blank texts are kept as keys with null places, so the dimension covers
    every non-null location of the log.
    """
    keys = venue_keys(cleaned)
    places = broadcast_if_small(best_gazetteer_places(gazetteer), bound=gazetteer)
    geo = (
        keys.withColumn("match_key", F.when(F.col("address") != "", match_key("address")))
        .join(places, "match_key", "left")
        .select("location", "address", *PLACE_COLUMNS)
    )
    if boundaries is not None:
        geo = with_admin_columns(geo, boundaries, codes)
    return geo


def coordinate_collisions(placed: DataFrame, distinct: bool = True) -> DataFrame:
    """Points shared by more than one venue name.

    ``placed`` has location, latitude and longitude. With ``distinct`` (the
    default) a point is reported when it holds several different names; with
    ``distinct=False`` it is reported when it holds several rows, so one
    venue with two sessions collides with itself.
    """
    rows = placed.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("location").isNotNull()
    )
    grouped = rows.groupBy("latitude", "longitude").agg(
        F.array_sort(F.collect_set("location")).alias("venues"), F.count(F.lit(1)).alias("rows")
    )
    size = F.size("venues") if distinct else F.col("rows")
    return grouped.where(size > 1).select("latitude", "longitude", "venues", F.size("venues").alias("venue_count"))

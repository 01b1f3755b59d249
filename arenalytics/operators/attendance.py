"""Yearly attendance of venues that were already open in an earlier year.

"Players" are session rows. A venue counts in a year once it has been seen
in any earlier year of the analysed range, so its first year is never
reported and a gap does not reset it.

Plan shape: a two-column scan with the year range pushed to Parquet, a
partial aggregate per (year, venue) before the shuffle, then a window over
the aggregated rows only (at most one row per venue and year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from .cleaning import filter_years

FIRST_YEAR = 2018
LAST_YEAR = 2025


def attendance_rows(valid: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Valid rows within the year range with a non-null venue, tagged with ``year``."""
    return (
        filter_years(valid, first_year, last_year)
        .where(F.col("location").isNotNull())
        .withColumn("year", F.year("end"))
    )


def venue_attendance(valid: DataFrame) -> DataFrame:
    """Rows per (year, venue) over valid rows with a known end and venue, every year kept."""
    return (
        valid.where(F.col("end").isNotNull() & F.col("location").isNotNull())
        .groupBy(F.year("end").alias("year"), F.col("location").alias("venue"))
        .agg(F.count(F.lit(1)).alias("players"))
    )


def with_first_year(counts: DataFrame) -> DataFrame:
    """Add each venue's first year over an aggregated (year, venue, ...) frame."""
    return counts.withColumn("first_year", F.min("year").over(Window.partitionBy("venue")))


def established_attendance(
    valid: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """``(year, venue, players)`` for years after each venue's first year in the range."""
    counts = (
        attendance_rows(valid, first_year, last_year)
        .groupBy("year", F.col("location").alias("venue"))
        .agg(F.count(F.lit(1)).alias("players"))
    )
    return (
        with_first_year(counts)
        .where(F.col("year") > F.col("first_year"))
        .select(F.col("year").cast("int"), "venue", "players")
    )


def established_rows(valid: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Valid rows of venues already seen in an earlier year of the range; columns unchanged.

    A temporal semi-join: first years are computed over a per-venue
    aggregate and joined back, so the session rows are shuffled once by venue
    only if the first-year table is too large to broadcast.
    """
    rows = attendance_rows(valid, first_year, last_year)
    first_seen = rows.groupBy("location").agg(F.min("year").alias("first_year"))
    return (
        rows.join(first_seen, "location")
        .where(F.col("year") > F.col("first_year"))
        .select(*valid.columns)
    )


def rank_venues(attendance: DataFrame) -> DataFrame:
    """Position of each venue within its year: most players first, ties by venue name."""
    w = Window.partitionBy("year").orderBy(F.desc("players"), F.asc("venue"))
    return attendance.select("year", F.row_number().over(w).alias("position"), "venue", "players")


def yearly_rollforward(
    spark: SparkSession,
    valid: DataFrame,
    result_path: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    work_path: str | None = None,
) -> DataFrame:
    """Established attendance computed one year at a time, appending each year to ``result_path``.

    The session rows are aggregated once per (year, venue); the loop then
    walks the small aggregate, carrying the set of venues seen so far as a
    written table so each year's plan stays short.
    """
    counts = (
        attendance_rows(valid, first_year, last_year)
        .groupBy("year", F.col("location").alias("venue"))
        .agg(F.count(F.lit(1)).alias("players"))
    )
    work = work_path or (result_path.rstrip("/") + "_work")
    counts.write.mode("overwrite").parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    seen_path = None
    wrote = False
    for year in range(first_year, last_year + 1):
        this_year = counts.where(F.col("year") == year)
        if seen_path is not None:
            seen = spark.read.parquet(seen_path)
            kept = this_year.join(seen, "venue", "left_semi").where(F.col("players") > 0)
            kept.select(F.col("year").cast("int"), "venue", "players").write.mode(
                "append" if wrote else "overwrite"
            ).parquet(result_path)
            wrote = True
        new_seen = this_year.select("venue")
        if seen_path is not None:
            new_seen = new_seen.unionByName(spark.read.parquet(seen_path))
        next_path = f"{work}/seen_{year}"
        new_seen.distinct().write.mode("overwrite").parquet(next_path)
        seen_path = next_path
    if not wrote:
        counts.limit(0).select(F.col("year").cast("int"), "venue", "players").write.mode("overwrite").parquet(result_path)
    return spark.read.parquet(result_path)


def yearly_counts(valid: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Rows per (year, venue) in the range, with each venue's first year."""
    counts = (
        attendance_rows(valid, first_year, last_year)
        .groupBy("year", F.col("location").alias("venue"))
        .agg(F.count(F.lit(1)).alias("players"))
    )
    return with_first_year(counts)


def new_venues_per_year(valid: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Venues seen for the first time in each year, and their sessions in that year.

    The first year of the range counts every venue active in it, since
    history starts there.
    """
    firsts = yearly_counts(valid, first_year, last_year).where(F.col("year") == F.col("first_year"))
    return firsts.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("new_venues"),
        F.sum("players").cast("bigint").alias("first_year_players"),
    )


def attendance_growth(valid: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Established attendance with the venue's players of the previous calendar year.

    ``previous_players`` is null when the venue had no sessions the year
    before (a gap); ``growth`` is players / previous_players - 1.
    """
    counts = yearly_counts(valid, first_year, last_year)
    prev = F.lag("players").over(Window.partitionBy("venue").orderBy("year"))
    prev_year = F.lag("year").over(Window.partitionBy("venue").orderBy("year"))
    with_prev = counts.withColumns({"prev": prev, "prev_year": prev_year})
    previous = F.when(F.col("prev_year") == F.col("year") - 1, F.col("prev"))
    return (
        with_prev.where(F.col("year") > F.col("first_year"))
        .withColumn("previous_players", previous)
        .select(
            F.col("year").cast("int").alias("year"),
            "venue",
            "players",
            "previous_players",
            (F.col("players") / F.col("previous_players") - 1).alias("growth"),
        )
    )

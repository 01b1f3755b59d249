"""Players across years and months, told apart by their e-mail address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import ustrip

#: Size of a sketch as a power of two; 14 keeps its standard error below 1 %.
SKETCH_BITS = 14
MONTHS_TOGETHER = 12


def players_of(sessions: DataFrame) -> DataFrame:
    """``player, end`` of the sessions that name one: the address without outer white space, in lower case."""
    return sessions.select(F.lower(ustrip("player_email")).alias("player"), "end").where("player != ''")


def retention(sessions: DataFrame) -> DataFrame:
    """Players by their first year and each year in which they played, and their share of that first year's players."""
    years = players_of(sessions).select("player", F.year("end").alias("year")).distinct()
    first = years.groupBy("player").agg(F.min("year").alias("first_year"), F.collect_set("year").alias("years"))
    counts = first.select("first_year", F.explode("years").alias("year")).groupBy("first_year", "year").agg(F.count(F.lit(1)).alias("players"))
    # One row per pair of years.
    starters = counts.where("year = first_year").select("first_year", F.col("players").alias("starters"))
    return counts.join(starters, "first_year").select("first_year", "year", "players", (F.col("players") / F.col("starters")).alias("share"))


def add_to_sketches(path: str, sessions: DataFrame) -> None:
    """Add the players of newly arrived sessions to the stored sketches of their months.

    Each call appends one small row per month it has sessions of. Sketches of
    one month are merged when read, and players already in them change nothing,
    so late and repeated sessions need no rewriting.
    """
    month = F.to_date(F.trunc("end", "month")).alias("month")
    sketches = players_of(sessions).groupBy(month).agg(F.hll_sketch_agg("player", SKETCH_BITS).alias("players"))
    sketches.write.mode("append").parquet(path)


def active_players(spark: SparkSession, path: str, months_together: int = MONTHS_TOGETHER) -> DataFrame:
    """Players of each month, and of the ``months_together`` months up to it, from stored sketches alone."""
    stored = spark.read.schema("month date, players binary").parquet(path)
    monthly = stored.groupBy("month").agg(F.hll_union_agg("players").alias("players"))
    range_ = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = range_.where("first is not null").select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    reached = F.explode(F.expr(f"sequence(month, add_months(month, {months_together - 1}), interval 1 month)"))
    together = monthly.select(reached.alias("month"), "players").groupBy("month").agg(F.hll_union_agg("players").alias("together"))
    estimate = lambda c: F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("double")
    return months.join(monthly, "month", "left").join(together, "month", "left").select(
        "month", estimate("players").alias("players"), estimate("together").alias("players_12_months")
    )

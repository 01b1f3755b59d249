"""Weekly forecast of each venue's sessions, checked against the weeks just past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize

#: Weeks forecast ahead, and as many past ones forecast again to check.
WEEKS_AHEAD = 8
#: Weeks that a forecast looks back on, and how much each counts of the one after it.
WEEKS_BACK, FADING = 52, 0.97


def _expected(cut: int) -> Column:
    """Weighted mean of the weeks up to ``cut``, from the venue's first week on."""
    age = F.lit(cut) - F.col("week")
    known = (age >= 0) & (age < WEEKS_BACK)
    total = F.sum(F.when(known, F.col("sessions") * F.pow(F.lit(FADING), age)))
    weeks = F.least(F.lit(cut) - F.min("week") + 1, F.lit(WEEKS_BACK))
    return F.coalesce(total * (1 - FADING) / (1 - F.pow(F.lit(FADING), weeks)), F.lit(0.0))


def weekly_forecast(sessions: DataFrame) -> DataFrame:
    """``id_location, week, week_start, sessions, forecast`` for the weeks around the last one in ``sessions``.

    Week 0 ends with the latest date of ``end``. The weeks up to it are
    forecast from what was known before them, those after it from everything.
    Venues take part that had a session in the year before the checked weeks.
    """
    days = sessions.groupBy("id_location", F.to_date("end").alias("day")).agg(F.count(F.lit(1)).alias("sessions"))
    days = materialize(days, "sessions-a-day")
    last = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    week = -F.floor(F.datediff(last, "day") / 7)
    weeks = days.groupBy("id_location", week.cast("int").alias("week")).agg(F.sum("sessions").alias("sessions"))
    cut = -WEEKS_AHEAD
    venues = weeks.groupBy("id_location").agg(
        F.max(F.col("week").between(cut - WEEKS_BACK + 1, cut)).alias("active"),
        _expected(cut).alias("checked"),
        _expected(0).alias("ahead"),
        F.map_from_entries(F.collect_list(F.when(F.col("week") > cut, F.struct("week", "sessions")))).alias("counts"),
    )
    rows = venues.where("active").withColumn("week", F.explode(F.sequence(F.lit(cut + 1), F.lit(WEEKS_AHEAD))))
    past = F.col("week") <= 0
    return rows.select(
        "id_location",
        "week",
        F.date_add(last, F.col("week") * 7 - 6).alias("week_start"),
        F.when(past, F.coalesce(F.try_element_at("counts", F.col("week")), F.lit(0))).alias("sessions"),
        F.when(past, F.col("checked")).otherwise(F.col("ahead")).alias("forecast"),
    )

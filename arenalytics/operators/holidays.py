"""Public-holiday flags from a calendar table.

The calendar is reduced to one row per (country, date) before it meets the
sessions, so a date that is both national and regional, or a repeated
calendar row, can never multiply session rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import after_first_hyphen
from ..runtime import broadcast_if_small


def holiday_days(calendar: DataFrame) -> DataFrame:
    """One row per (country_iso2, date): national flag and regional code suffixes."""
    return calendar.groupBy("country_iso2", "date").agg(
        F.bool_or(F.col("subdivision").isNull()).alias("national"),
        F.array_sort(F.collect_set(after_first_hyphen("subdivision"))).alias("regions"),
    )


def holiday_flag(national: str = "national", regions: str = "regions", code: str = "iso_3166_2") -> F.Column:
    """True on a national holiday or a regional one matching the subdivision code."""
    hit = F.col(national) | F.array_contains(F.col(regions), after_first_hyphen(code))
    return F.coalesce(hit, F.lit(False))


def flag_holidays(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``is_holiday``; false when the date or country is missing or unknown."""
    days = broadcast_if_small(holiday_days(calendar), bound=calendar)
    joined = df.join(days, ["country_iso2", "date"], "left")
    return joined.select(*df.columns, holiday_flag().alias("is_holiday"))

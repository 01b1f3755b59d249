"""Calendar columns taken from a session's end time (no time zone applied)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_of(col) -> Column:
    return F.year(F.col(col) if isinstance(col, str) else col)


def weekday_name(col) -> Column:
    """Full English day name ('Monday')."""
    return F.date_format(F.to_date(F.col(col) if isinstance(col, str) else col), "EEEE")


def hour_label(col) -> Column:
    """Two-digit 24-hour hour followed by ':00' ('07:00')."""
    # Formatting would first move the time to the session's zone, where it may not exist.
    hour = F.hour(F.col(col) if isinstance(col, str) else col)
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))


def calendar_features(df: DataFrame, ts: str = "end") -> DataFrame:
    """Add ``year``, ``weekday``, ``hour`` and ``date`` from the ``ts`` column."""
    c = F.col(ts)
    return df.withColumns(
        {
            "year": F.year(c),
            "weekday": weekday_name(c),
            "hour": hour_label(c),
            "date": F.to_date(c),
        }
    )

"""Builders of small session frames for hand-worked cases."""

import datetime as dt

from arenalytics.sources.sessions import SESSION_COLUMNS
from arenalytics.tables import RAW_SESSION_SCHEMA

RAW_NAMES = [f.name for f in RAW_SESSION_SCHEMA.fields]


def raw_rows(spark, rows):
    """Raw play-log frame from dicts keyed by raw column name; missing values are null."""
    data = [tuple(r.get(n) for n in RAW_NAMES) for r in rows]
    return spark.createDataFrame(data, RAW_SESSION_SCHEMA)


def session(i, location, end, duration=600, state=10, start=None):
    end_ts = end if isinstance(end, dt.datetime) or end is None else dt.datetime(end, 6, 1, 12, 0)
    return {
        "Id": i,
        "Location": location,
        "End": end_ts,
        "Start": start if start is not None else (end_ts - dt.timedelta(seconds=600) if end_ts else None),
        "Duration": duration,
        "State": state,
    }


def conformed_columns():
    return SESSION_COLUMNS + ["Comment"]

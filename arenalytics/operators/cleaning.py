"""Row filters and value fixes of session preparation.

pandas-style ``!=`` keeps rows with a null value, while SQL ``NOT IN``
drops them; every exclusion here keeps nulls explicitly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Internal test sites whose sessions are not customer play.
TEST_SITES = (
    "Lab Interne",
    "Site Démonstration",
    "Salon Pro Essai",
    "Caserne Essai",
    "Atelier QA",
    "Cinéma Prototype",
    "Parc Vitrine",
)

# Venue aliases and the canonical name they stand for.
VENUE_ALIASES = {"Lumen Str": "Lumen - Arena Centrale"}

# State codes of sessions that ended in an error.
ERROR_STATES = (15, 25)

# Placeholder written by the exporter when a time is unknown.
SENTINEL_TIME = _dt.datetime(1900, 1, 1, 0, 0, 0)

# Sessions shorter than this (seconds, exclusive) are kept by the strict rule.
MAX_DURATION = 3600


def not_in_keep_null(col: str, values) -> Column:
    c = F.col(col)
    return c.isNull() | ~c.isin(list(values))


def exclude_values(df: DataFrame, column: str, values) -> DataFrame:
    """Remove rows whose ``column`` equals one of ``values`` exactly; nulls are kept."""
    return df.where(not_in_keep_null(column, values))


def recode_values(df: DataFrame, column: str, mapping: dict) -> DataFrame:
    """Replace whole values of ``column`` by their mapped value."""
    c = F.col(column)
    expr = c
    for old, new in mapping.items():
        expr = F.when(c == old, F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr)


def exclude_test_venues(df: DataFrame, sites=TEST_SITES, aliases=VENUE_ALIASES) -> DataFrame:
    """Drop internal test sites and map venue aliases to canonical names."""
    return recode_values(exclude_values(df, "location", sites), "location", aliases)


def positive_duration(col: str = "duration", floating: bool = False) -> Column:
    """Duration strictly above zero; null fails, and so does NaN for float columns.

    Spark orders NaN above every number, so ``NaN > 0`` is true; the guard
    is only needed (and only added) when the column is floating point.
    """
    c = F.col(col)
    ok = c.isNotNull() & (c > 0)
    return ok & ~F.isnan(c) if floating else ok


def _is_floating(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def strict_validity(
    states=ERROR_STATES, sentinel=SENTINEL_TIME, low: int = 0, high: int = MAX_DURATION, floating: bool = False
) -> Column:
    """All validity rules together: no error state, no placeholder time, ``low < duration < high``."""
    state_ok = not_in_keep_null("state", states)
    sentinel_lit = F.lit(sentinel).cast("timestamp_ntz")
    times_ok = ~F.col("start").eqNullSafe(sentinel_lit) & ~F.col("end").eqNullSafe(sentinel_lit)
    d = F.col("duration")
    duration_ok = d.isNotNull() & (d > low) & (d < high)
    if floating:
        duration_ok = duration_ok & ~F.isnan(d)
    return state_ok & times_ok & duration_ok


def valid_sessions(df: DataFrame, strict: bool = False) -> DataFrame:
    """The valid-row output of preparation.

    By default only a positive duration is required; ``strict=True`` also
    removes error states, placeholder times and durations of an hour or more.
    """
    floating = _is_floating(df, "duration")
    return df.where(strict_validity(floating=floating) if strict else positive_duration(floating=floating))


def year_range(col: str, first_year: int, last_year: int) -> Column:
    """Half-open timestamp range covering whole calendar years.

    Written as a range on the raw column so Parquet can skip row groups.
    """
    c = F.col(col)
    lo = F.lit(_dt.datetime(first_year, 1, 1)).cast("timestamp_ntz")
    hi = F.lit(_dt.datetime(last_year + 1, 1, 1)).cast("timestamp_ntz")
    return (c >= lo) & (c < hi)


def filter_years(df: DataFrame, first_year: int, last_year: int, col: str = "end") -> DataFrame:
    """Keep rows whose ``col`` falls in the given calendar years."""
    return df.where(year_range(col, first_year, last_year))


def exclude_error_states(df: DataFrame, states=ERROR_STATES) -> DataFrame:
    """Remove rows whose state is one of ``states``; null states are kept."""
    return df.where(not_in_keep_null("state", states))


def exclude_sentinel_times(df: DataFrame, columns=("start", "end"), sentinel=SENTINEL_TIME) -> DataFrame:
    """Remove rows where any of ``columns`` equals the placeholder time exactly; nulls are kept."""
    lit = F.lit(sentinel).cast("timestamp_ntz")
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~F.col(c).eqNullSafe(lit)
    return df.where(cond)


def filter_duration(df: DataFrame, low: int = 0, high: int = MAX_DURATION, col: str = "duration") -> DataFrame:
    """Keep rows with ``low < duration < high``; null (and NaN) durations are dropped."""
    c = F.col(col)
    cond = c.isNotNull() & (c > low) & (c < high)
    if _is_floating(df, col):
        cond = cond & ~F.isnan(c)
    return df.where(cond)


def drop_unopened(df: DataFrame, column: str, marker: str = "Coming soon") -> DataFrame:
    """Remove rows whose ``column`` contains ``marker`` (case-sensitive); nulls are kept."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.contains(marker))


def standardize_missing(df: DataFrame, columns, markers) -> DataFrame:
    """Turn placeholder texts that stand for a missing value into nulls in ``columns``."""
    markers = list(markers)
    return df.withColumns({c: F.when(~F.col(c).isin(markers), F.col(c)) for c in columns})


def preview_rows(df: DataFrame, columns, order, where=None, n: int = 5) -> DataFrame:
    """First ``n`` rows of a projection in ``order`` (a top-k; Spark keeps only k rows per task)."""
    from pyspark.sql import Window

    rows = df.where(where) if where is not None else df
    top = rows.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *columns)

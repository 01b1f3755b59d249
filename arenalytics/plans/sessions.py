"""Session cleaning, validity and attendance jobs over the raw play log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import calendar_features as add_calendar
from ..functions.calendar import hour_label, weekday_name
from ..functions.text import is_blank
from ..operators import attendance as att
from ..operators import cleaning, players
from ..operators.forecast import weekly_forecast
from ..runtime import bounded_dimension, run_folder
from ..sources import sinks
from ..sources.results import replace_result
from ..sources.sessions import conform_session_columns, read_sessions
from ..tables import table_path


def conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log with export-only columns dropped and standard names; nothing filtered."""
    return conform_session_columns(read_sessions(spark, table_path(tables_dir, "play_sessions")))


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed rows without internal test sites, venue aliases resolved."""
    return cleaning.exclude_test_venues(conformed(spark, tables_dir))


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with a positive duration (the default valid-row rule)."""
    return cleaning.valid_sessions(cleaned(spark, tables_dir))


def conform_session_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw play log with export-only columns dropped and the first 25 columns given standard names; nothing filtered."""
    return conformed(spark, tables_dir)


def exclude_test_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed rows without internal test sites, with the venue alias replaced by its canonical name."""
    return cleaned(spark, tables_dir)


def valid_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the default valid rows as their own output and return them as read back."""
    out = run_folder(spark, "valid_sessions")
    sinks.write_table(valid(spark, tables_dir), out)
    return spark.read.parquet(out)


def valid_sessions_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows without error states, placeholder times or durations outside (0, 3600) seconds."""
    return cleaning.valid_sessions(cleaned(spark, tables_dir), strict=True)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with year, weekday name, hour label and date taken from the end time."""
    return add_calendar(cleaned(spark, tables_dir))


# Rules of the raw-log quality report, in report order.
QUALITY_RULES = (
    "total",
    "error_state",
    "placeholder_time",
    "null_duration",
    "non_positive_duration",
    "long_duration",
    "null_location",
    "blank_location",
    "test_site",
)


def session_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw log breaking each validity or venue rule, in one scan."""
    raw = conformed(spark, tables_dir)
    sentinel = F.lit(cleaning.SENTINEL_TIME).cast("timestamp_ntz")
    rules = {
        "total": F.lit(True),
        "error_state": F.col("state").isin(list(cleaning.ERROR_STATES)),
        "placeholder_time": F.col("start").eqNullSafe(sentinel) | F.col("end").eqNullSafe(sentinel),
        "null_duration": F.col("duration").isNull(),
        "non_positive_duration": F.col("duration") <= 0,
        "long_duration": F.col("duration") >= cleaning.MAX_DURATION,
        "null_location": F.col("location").isNull(),
        "blank_location": is_blank("location"),
        "test_site": F.col("location").isin(list(cleaning.TEST_SITES)),
    }
    counts = raw.agg(*[F.count_if(F.coalesce(rules[r], F.lit(False))).alias(r) for r in QUALITY_RULES])
    stack = ", ".join(f"'{r}', `{r}`" for r in QUALITY_RULES)
    return counts.selectExpr(f"stack({len(QUALITY_RULES)}, {stack}) as (rule, rows)", "total").select(
        "rule",
        F.col("rows").cast("bigint").alias("rows"),
        F.try_divide(F.col("rows"), F.col("total")).alias("share"),
    )


# First year of the second merge of ``session_table_upsert``.
UPSERT_YEAR = 2023


def venue_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sessions per venue and year, every year kept (a venue's first year included)."""
    return att.venue_attendance(valid(spark, tables_dir))


def established_attendance_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.established_attendance(valid(spark, tables_dir))


def established_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: replace the attendance result table and return it as read back."""
    return replace_result(established_attendance_frame(spark, tables_dir), "stats_venues")


def established_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid 2018-2025 session rows of venues already seen in an earlier year; columns unchanged."""
    v = valid(spark, tables_dir)
    rows = att.attendance_rows(v)
    first_seen = bounded_dimension(rows.groupBy("location").agg(F.min("year").alias("first_year")))
    return (
        rows.join(first_seen, "location")
        .where(F.col("year") > F.col("first_year"))
        .select(*v.columns)
    )


def rank_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Established attendance ranked within each year by sessions, ties by venue name."""
    return att.rank_venues(established_attendance_frame(spark, tables_dir))


def yearly_attendance_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Established attendance computed one year at a time, carrying the venues seen so far."""
    out = run_folder(spark, "rollforward")
    return att.yearly_rollforward(spark, valid(spark, tables_dir), f"{out}/result", work_path=f"{out}/work")


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sessions by weekday and hour of end, 2018-2025."""
    rows = cleaning.filter_years(valid(spark, tables_dir), att.FIRST_YEAR, att.LAST_YEAR)
    return rows.groupBy(weekday_name("end").alias("weekday"), hour_label("end").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def session_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a sessions table keyed by id from older sessions, merge the later ones into it, and return it.

    A session exported again with a later end replaces its earlier version.
    """
    from ..streaming.merge import merge_sessions

    table, rows = run_folder(spark, "sessions_table"), valid(spark, tables_dir)
    later = F.coalesce(F.year("end") >= UPSERT_YEAR, F.lit(False))
    merge_sessions(table, rows.where(~later))
    return merge_sessions(table, rows.where(later))


def new_venues_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venues opening per year (first valid session in 2018-2025) and their first-year sessions."""
    return att.new_venues_per_year(valid(spark, tables_dir))


def attendance_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of each established venue's sessions."""
    return att.attendance_growth(valid(spark, tables_dir))


def _analysed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_years(valid(spark, tables_dir), att.FIRST_YEAR, att.LAST_YEAR)


def player_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many players of each starting year played in each later year."""
    return players.retention(_analysed(spark, tables_dir))


def active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players of each month and of the twelve months up to it, from one stored sketch a month."""
    sketches = run_folder(spark, "player_sketches")
    players.add_to_sketches(sketches, _analysed(spark, tables_dir))
    return players.active_players(spark, sketches)


def attendance_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions expected at each venue in the next eight weeks, and what was expected for the last eight."""
    placeholder = F.lit(cleaning.SENTINEL_TIME).cast("timestamp_ntz")
    rows = valid(spark, tables_dir).where(F.col("id_location").isNotNull() & (F.col("end") != placeholder))
    return weekly_forecast(rows)

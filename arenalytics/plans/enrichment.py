"""Session enrichment jobs: places, subdivisions, calendar and holidays, and their audits.

Row-level outputs pass every cleaned session through one broadcast join
with a per-venue dimension. Audits and dashboards first aggregate sessions
by venue (and date or year), then join the small aggregate to the
dimensions, so no session row is shuffled for enrichment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import calendar_features
from ..functions.text import ustrip
from ..operators import attendance as att
from ..operators import cleaning
from ..operators import geocoding as geo
from ..operators.holidays import flag_holidays, holiday_days, holiday_flag
from ..runtime import broadcast_if_small, materialize, run_folder
from ..sources import sinks
from ..tables import read_table
from . import sessions


def _gazetteer(spark, d):
    return read_table(spark, d, "gazetteer")


def venue_places(spark: SparkSession, tables_dir: str, with_admin: bool = False) -> DataFrame:
    cleaned = sessions.cleaned(spark, tables_dir)
    if with_admin:
        return geo.venue_dimension(
            cleaned, _gazetteer(spark, tables_dir),
            read_table(spark, tables_dir, "boundaries"), read_table(spark, tables_dir, "subdivision_codes"),
        )
    return geo.venue_dimension(cleaned, _gazetteer(spark, tables_dir))


def distinct_venue_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stripped, non-blank venue texts of the cleaned log: the lookups to make."""
    return geo.distinct_addresses(sessions.cleaned(spark, tables_dir))


def geocode_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best gazetteer place of each distinct stripped venue text; misses keep null fields."""
    addresses = distinct_venue_addresses(spark, tables_dir)
    return geo.geocode_addresses(addresses, _gazetteer(spark, tables_dir))


def attach_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned session with the eight place columns of its venue text; row count unchanged."""
    return geo.attach_by_location(
        sessions.cleaned(spark, tables_dir), venue_places(spark, tables_dir), geo.PLACE_COLUMNS
    )


def distinct_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct points of geocoded sessions, taken from the venues that occur in the log."""
    return geo.distinct_coordinates(venue_places(spark, tables_dir))



def reverse_geocode_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country and first-level subdivision containing each distinct geocoded point."""
    pts = geo.distinct_coordinates(venue_places(spark, tables_dir))
    return geo.reverse_geocode(pts, read_table(spark, tables_dir, "boundaries"))


def subdivision_code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO 3166-2 code of each subdivision found, among first-level features."""
    regions = reverse_geocode_points(spark, tables_dir)
    return geo.lookup_subdivision_codes(regions, read_table(spark, tables_dir, "subdivision_codes"))


def attach_subdivisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned session with place columns plus country code, ISO code and subdivision name."""
    return _with_subdivisions(spark, tables_dir, sessions.cleaned(spark, tables_dir))


def _with_subdivisions(spark: SparkSession, tables_dir: str, cleaned: DataFrame) -> DataFrame:
    return geo.attach_by_location(
        cleaned, venue_places(spark, tables_dir, with_admin=True), geo.PLACE_COLUMNS + geo.ADMIN_COLUMNS
    )


def _with_holidays(spark: SparkSession, tables_dir: str, cleaned: DataFrame) -> DataFrame:
    enriched = calendar_features(_with_subdivisions(spark, tables_dir, cleaned))
    return flag_holidays(enriched, read_table(spark, tables_dir, "holiday_calendar"))


def holiday_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched sessions with calendar columns and a national or regional public-holiday flag."""
    return _with_holidays(spark, tables_dir, sessions.cleaned(spark, tables_dir))


def enriched_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``holiday_flags`` with those of a year together, to be written by year.

    They are shuffled once, in pieces of even size, before the enrichment
    widens them; broadcast joins leave them where they are.
    """
    dated = sessions.cleaned(spark, tables_dir).withColumn("_year", F.year("end"))
    return _with_holidays(spark, tables_dir, dated.hint("rebalance", "_year").drop("_year"))


def prepared_valid_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all enriched rows and the valid enriched rows; return the valid output."""
    out = run_folder(spark, "prepared_sessions")
    return sinks.write_prepared(
        enriched_by_year(spark, tables_dir), f"{out}/clean", f"{out}/valid", cleaning.positive_duration()
    )


def prepare_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole preparation run; returns a summary of the two written outputs."""
    out = run_folder(spark, "prepare_sessions")
    valid_rows = sinks.write_prepared(
        enriched_by_year(spark, tables_dir), f"{out}/clean", f"{out}/valid", cleaning.positive_duration()
    )
    all_rows = spark.read.parquet(f"{out}/clean")
    a = all_rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_holiday").alias("holiday_rows")).withColumns(
        {"output": F.lit("clean"), "path": F.lit(f"{out}/clean")}
    )
    v = valid_rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_holiday").alias("holiday_rows")).withColumns(
        {"output": F.lit("valid"), "path": F.lit(f"{out}/valid")}
    )
    return a.unionByName(v).select("output", "rows", "holiday_rows", "path")


# --- audits over per-venue aggregates -------------------------------------------------


def _per_venue(cleaned: DataFrame, *keys) -> DataFrame:
    """Session counts per location (and extra keys), the only pass over session rows."""
    return cleaned.groupBy("location", *keys).agg(F.count(F.lit(1)).alias("rows"))


def _with_places(spark, tables_dir, per_venue: DataFrame, columns) -> DataFrame:
    """Add place columns to rows counted per venue; the venues come from these rows, so the log is read once."""
    per_venue = materialize(per_venue, "per-venue")
    tables = [read_table(spark, tables_dir, t) for t in ("boundaries", "subdivision_codes")] if set(columns) & set(geo.ADMIN_COLUMNS) else []
    return geo.attach_by_location(per_venue, geo.venue_dimension(per_venue, _gazetteer(spark, tables_dir), *tables), columns)


def geocode_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: distinct venues, texts looked up, rows with coordinates and distinct points."""
    cleaned = sessions.cleaned(spark, tables_dir)
    per = _with_places(spark, tables_dir, _per_venue(cleaned), ["latitude", "longitude"])
    key = ustrip("location")
    has_point = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return per.agg(
        F.count("location").alias("distinct_venues"),
        F.count_distinct(F.when(key != "", key)).alias("addresses_looked_up"),
        F.coalesce(F.sum(F.when(has_point, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_with_coordinates"),
        F.count_distinct(F.when(has_point, F.struct("latitude", "longitude"))).alias("distinct_pairs"),
    )


def approx_geocode_coverage(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """The four coverage counts in one pass over the rows, with mergeable sketches.

    Session rows meet the per-venue dimension in a broadcast join (no
    shuffle of rows), which also supplies each row's stripped lookup text,
    so no per-row regular expression runs. Each task folds its rows into
    fixed-size HyperLogLog++ sketches (relative standard deviation ``rsd``)
    that are merged once, so no distinct key is shuffled. The row count is
    exact.
    """
    cleaned = sessions.cleaned(spark, tables_dir)
    rows = geo.attach_by_location(
        cleaned.select("location"), venue_places(spark, tables_dir), ["address", "latitude", "longitude"]
    )
    has_point = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return rows.agg(
        F.approx_count_distinct("location", rsd).cast("double").alias("distinct_venues"),
        F.approx_count_distinct(F.when(F.col("address") != "", F.col("address")), rsd)
        .cast("double")
        .alias("addresses_looked_up"),
        F.count_if(has_point).cast("double").alias("rows_with_coordinates"),
        F.approx_count_distinct(F.when(has_point, F.xxhash64("latitude", "longitude")), rsd)
        .cast("double")
        .alias("distinct_pairs"),
    )


def coordinate_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points shared by several distinct venue names (exact location values)."""
    cleaned = sessions.cleaned(spark, tables_dir)
    names = cleaned.where(F.col("location").isNotNull()).select("location").distinct()
    placed = _with_places(spark, tables_dir, names, ["latitude", "longitude"])
    return geo.coordinate_collisions(placed)


def subdivision_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: rows with an ISO code, countries found, rows ready or not for holiday checks."""
    cleaned = sessions.cleaned(spark, tables_dir)
    per = _with_places(spark, tables_dir, _per_venue(cleaned, F.col("end").isNotNull().alias("has_date")), ["country_iso2", "iso_3166_2"])
    complete = F.col("country_iso2").isNotNull() & F.col("iso_3166_2").isNotNull() & F.col("has_date")
    return per.agg(
        F.coalesce(F.sum(F.when(F.col("iso_3166_2").isNotNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_with_iso_code"),
        F.count_distinct("country_iso2").alias("distinct_countries"),
        F.coalesce(F.sum(F.when(complete, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_complete"),
        F.coalesce(F.sum(F.when(~complete, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_incomplete"),
    )


def regional_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid 2018-2025 sessions per year, country and subdivision."""
    rows = cleaning.filter_years(sessions.valid(spark, tables_dir), att.FIRST_YEAR, att.LAST_YEAR)
    per = _with_places(spark, tables_dir, _per_venue(rows, F.year("end").alias("year")), ["country_iso2", "admin1_name"])
    return per.groupBy("year", "country_iso2", "admin1_name").agg(F.sum("rows").cast("bigint").alias("players"))


def _holiday_days_of_venues(spark, tables_dir, base: DataFrame, *keys) -> DataFrame:
    """Aggregate ``base`` by (location, date, keys), add admin columns and the holiday flag."""
    per = _with_places(spark, tables_dir, _per_venue(base, F.to_date("end").alias("date"), *keys), ["country", "country_iso2", "iso_3166_2"])
    calendar = read_table(spark, tables_dir, "holiday_calendar")
    days = broadcast_if_small(holiday_days(calendar), bound=calendar)
    return per.join(days, ["country_iso2", "date"], "left").withColumn("is_holiday", holiday_flag())


def holidays_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday session rows per country (rows, not days)."""
    per = _holiday_days_of_venues(spark, tables_dir, sessions.cleaned(spark, tables_dir))
    return (
        per.where(F.col("is_holiday") & F.col("country_iso2").isNotNull() & F.col("country").isNotNull())
        .groupBy("country_iso2", "country")
        .agg(F.sum("rows").cast("bigint").alias("holiday_rows"))
    )


def holiday_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: total, holiday, ordinary and unevaluated session rows."""
    per = _holiday_days_of_venues(spark, tables_dir, sessions.cleaned(spark, tables_dir))
    unevaluated = F.col("country_iso2").isNull() | F.col("date").isNull()

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0)).cast("bigint")

    return per.agg(
        total(F.lit(True)).alias("total_rows"),
        total(F.col("is_holiday")).alias("holiday_rows"),
        total(~F.col("is_holiday")).alias("ordinary_rows"),
        total(unevaluated).alias("unevaluated_rows"),
    )


def holiday_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid 2018-2025 sessions per venue and year, split into holiday and ordinary days."""
    rows = cleaning.filter_years(sessions.valid(spark, tables_dir), att.FIRST_YEAR, att.LAST_YEAR).where(
        F.col("location").isNotNull()
    )
    per = _holiday_days_of_venues(spark, tables_dir, rows, F.year("end").alias("year"))
    return per.groupBy("year", F.col("location").alias("venue"), "is_holiday").agg(
        F.sum("rows").cast("bigint").alias("players")
    )


def holiday_examples(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` holiday sessions by date, id and location, for the preparation report."""
    flagged = holiday_flags(spark, tables_dir).where(F.col("is_holiday"))
    top = flagged.orderBy(F.asc("date"), F.asc("id"), F.asc_nulls_last("location")).limit(n)
    w = Window.orderBy(F.asc("date"), F.asc("id"), F.asc_nulls_last("location"))
    return top.select(
        F.row_number().over(w).alias("position"), "location", "date", "country", "country_iso2", "iso_3166_2"
    )

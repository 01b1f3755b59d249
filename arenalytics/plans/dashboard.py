"""Jobs behind the venue dashboard: the whole refresh, the venue table, peaks and listing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import ustrip
from ..operators import attendance as att
from ..operators import catalog as cat
from ..operators import cleaning
from ..operators import geocoding as geo
from ..sources.results import replace_result
from ..tables import read_table
from . import catalog, enrichment, sessions

PLACEHOLDER_TIME = "timestamp_ntz'1900-01-01 00:00:00'"
VERSIONED_FIELDS = ["phone", "email", "site", "address", "latitude", "longitude"]


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every result table of the dashboard and return attendance as read back.

    Sessions are prepared once; attendance reads the written valid rows, from
    the folders of the analysed years only.
    """
    prepared = replace_result(enrichment.enriched_by_year(spark, tables_dir), "prepared_sessions", ["year"])
    valid = replace_result(prepared.where(cleaning.positive_duration()), "prepared_valid_sessions", ["year"])
    catalog.map_publication(spark, tables_dir)
    analysed = valid.where(F.col("year").between(att.FIRST_YEAR, att.LAST_YEAR))
    return replace_result(att.established_attendance(analysed), "stats_venues")


def venue_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per venue id: its most frequent name, place, sessions and period of activity."""
    rows = sessions.valid(spark, tables_dir).where(F.col("id_location").isNotNull())
    name = ustrip("location")
    day = F.when(F.col("end") != F.expr(PLACEHOLDER_TIME), F.to_date("end"))
    named = rows.groupBy("id_location", F.when(name != "", name).alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.min(day).alias("first"), F.max(day).alias("last")
    )
    usual = F.min(F.when(F.col("name").isNotNull(), F.struct(F.negative("n").alias("rank"), "name")))
    venues = named.groupBy("id_location").agg(
        usual["name"].alias("venue"),
        F.count("name").alias("name_variants"),
        F.sum("n").alias("sessions"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    names = venues.where(F.col("venue").isNotNull()).select(F.col("venue").alias("address")).distinct()
    places = geo.geocode_addresses(names, read_table(spark, tables_dir, "gazetteer"))
    return venues.join(places, venues["venue"] == places["address"], "left").select(*venues.columns, *geo.PLACE_COLUMNS)


def peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most sessions in progress at once per venue and year, and when that was first reached.

    Starts count up and ends count down. Changes are summed per instant and per
    day first; a day then starts from the sum of the days before it, so even
    the busiest venue is counted one day at a time.
    """
    rows = sessions.valid_sessions_strict(spark, tables_dir).where("location is not null and start < end")
    rows = rows.select("location", "id", "start", "end").distinct()
    change = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("by")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("by"))))
    changes = (
        rows.select(F.year("end").alias("year"), F.col("location").alias("venue"), change.alias("c"))
        .groupBy("year", "venue", F.to_date("c.at").alias("day"), F.col("c.at").alias("at"))
        .agg(F.sum("c.by").alias("by"))
    )
    earlier = Window.partitionBy("year", "venue").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("year", "venue", "day").agg(F.sum("by").alias("net"))
    days = days.select("year", "venue", "day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("open"))
    within = Window.partitionBy("year", "venue", "day").orderBy("at")
    level = changes.withColumn("level", F.sum("by").over(within)).join(days, ["year", "venue", "day"])
    top = F.min(F.struct(F.negative(F.col("open") + F.col("level")).alias("level"), "at"))
    return level.groupBy("year", "venue").agg(top.alias("top")).select(
        "year", "venue", F.negative("top.level").alias("peak_sessions"), F.col("top.at").alias("peak_start")
    )


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each competitor venue's listing, with the scrapes between which it held."""
    rows = cat.normalize_listings(read_table(spark, tables_dir, "provider_listings"), read_table(spark, tables_dir, "providers"))
    scrapes = Window.partitionBy("provider", "key").orderBy("scraped_at", "file_id", "entry")
    now = F.struct(*VERSIONED_FIELDS)
    changed = ~now.eqNullSafe(F.lag(now).over(scrapes))
    numbered = rows.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(scrapes).cast("int"))
    versions = numbered.groupBy("provider", "key", "version", *VERSIONED_FIELDS).agg(
        F.min("scraped_at").alias("valid_from"), F.max("scraped_at").alias("last_seen")
    )
    following = F.lead("valid_from").over(Window.partitionBy("provider", "key").orderBy("version"))
    return versions.withColumn("valid_to", following)

"""Jobs over stored lookup-service replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import has_text
from ..operators import geocoding as geo
from ..operators import replies as rep
from ..operators.enrich import ask_in_rounds, unresolved
from ..runtime import materialize
from ..sources.results import replace_result
from ..tables import read_table
from . import sessions


def parse_geocode_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place fields of each stored successful geocoder reply."""
    return rep.parse_geocode_replies(read_table(spark, tables_dir, "lookup_replies"))


def parse_admin_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, subdivision and code of each stored administrative reply, with its outcome class."""
    return rep.parse_admin_replies(read_table(spark, tables_dir, "lookup_replies"))


def resolve_lookup_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final reply per lookup request after retries: attempts, reply id and outcome."""
    return rep.resolve_lookup_replies(read_table(spark, tables_dir, "lookup_replies"))


def attach_places_from_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place columns for every cleaned session from the resolved geocoder reply of its venue text."""
    cleaned = sessions.cleaned(spark, tables_dir)
    places = rep.resolved_places(read_table(spark, tables_dir, "lookup_replies"))
    places = places.where(has_text("address"))  # a blank venue has no place, whatever was replied to a blank request
    dim = geo.venue_keys(cleaned).join(places, "address", "left")
    return geo.attach_by_location(cleaned, dim, geo.PLACE_COLUMNS)


def enrich_sessions_by_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned session with place and subdivision, from services asked once per venue text and point.

    Texts and points without a result go to the result table
    ``unresolved_lookups``, with the number of attempts and the reason.
    """
    cleaned, replies = sessions.cleaned(spark, tables_dir), read_table(spark, tables_dir, "lookup_replies")
    venues = materialize(geo.venue_keys(cleaned), "venue-texts")
    places = ask_in_rounds(venues.where(F.col("address") != "").select("address"), rep.recorded_geocoder(replies))
    regions = ask_in_rounds(geo.distinct_coordinates(places), rep.recorded_subdivisions(replies))
    report = ["request_key", "attempts", "outcome", "reason"]
    missed = unresolved(places).withColumn("request_key", F.col("address")).select(F.lit("geocode").alias("service"), *report)
    point = F.concat_ws(",", "latitude", "longitude")
    unplaced = unresolved(regions).withColumn("request_key", point).select(F.lit("admin").alias("service"), *report)
    replace_result(missed.unionByName(unplaced), "unresolved_lookups")
    placed = venues.join(places.select("address", *geo.PLACE_COLUMNS), "address", "left").join(
        regions.select("latitude", "longitude", *geo.ADMIN_COLUMNS), ["latitude", "longitude"], "left"
    )
    return geo.attach_by_location(cleaned, placed, geo.PLACE_COLUMNS + geo.ADMIN_COLUMNS)

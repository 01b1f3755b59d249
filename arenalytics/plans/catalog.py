"""Competitor catalogue jobs over scraped listing files, and the map tables built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import has_text, match_key
from ..operators import catalog as cat
from ..operators import geocoding as geo
from ..operators import mapping
from ..operators.addresses import place_addresses
from ..operators.nearest import nearest_by_kind
from ..runtime import materialize, run_folder
from ..sources import sinks
from ..sources.results import replace_result, result_path
from ..sources.listings import read_listing_files as parse_listing_files
from ..tables import read_table
from . import enrichment

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("provider", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("geocode_status", T.StringType()),
    ]
)


def _inputs(spark, d):
    return read_table(spark, d, "provider_listings"), read_table(spark, d, "providers")


def catalog_frame(spark: SparkSession, tables_dir: str, keep_counts: bool = False) -> DataFrame:
    listings, providers = _inputs(spark, tables_dir)
    return cat.catalog(listings, providers, keep_counts)


def read_listing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry of every listing file: key and positional slots as text."""
    return parse_listing_files(read_table(spark, tables_dir, "provider_listings"))


def normalize_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing entry with its slots mapped to phone, email, site, address and coordinates."""
    listings, providers = _inputs(spark, tables_dir)
    return cat.normalize_listings(listings, providers).select(
        "file_id", "provider", "key", "phone", "email", "site", "address", "latitude", "longitude"
    )


def latest_listing_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One listing per provider and key, from the most recent scrape."""
    listings, providers = _inputs(spark, tables_dir)
    return cat.latest_per_key(cat.normalize_listings(listings, providers)).select(
        "file_id", "scraped_at", "provider", "key", "phone", "email", "site", "address", "latitude", "longitude"
    )


def listing_geocode_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoding outcome of each catalogue listing (ok, no_address, empty_address, not_found)."""
    return catalog_frame(spark, tables_dir).select("provider", "key", "geocode_status")


def catalog_from_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole catalogue job: write the catalogue table and its CSV export; return the table."""
    out = run_folder(spark, "catalog")
    sinks.write_table(catalog_frame(spark, tables_dir), f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    sinks.export_csv(table, f"{out}/csv")
    return table


def mappable_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue venues with both coordinates."""
    return cat.mappable(catalog_frame(spark, tables_dir))


def provider_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped venues per provider, zero included, for the map legend."""
    return cat.provider_counts(catalog_frame(spark, tables_dir), read_table(spark, tables_dir, "providers"))


def rank_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers ranked by mapped venues, with their site links."""
    return cat.rank_providers(catalog_frame(spark, tables_dir), read_table(spark, tables_dir, "providers"))


def contact_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: catalogue listings, and those with both an address and a phone."""
    return cat.contact_completeness(catalog_frame(spark, tables_dir))


def extraction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider and geocoding outcome: entries seen over all files and keys kept."""
    return cat.extraction_audit(catalog_frame(spark, tables_dir, keep_counts=True))


def _with_country(spark, tables_dir, mapped: DataFrame) -> DataFrame:
    mapped = materialize(mapped, "catalog")  # the listing files are parsed once
    pts = geo.distinct_coordinates(mapped)
    found = geo.reverse_geocode(pts, read_table(spark, tables_dir, "boundaries")).select(
        "latitude", "longitude", "country_iso2"
    )
    return mapped.join(found, ["latitude", "longitude"], "left")


def network_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue size and the countries its geocoded venues lie in, in one aggregation."""
    placed = _with_country(spark, tables_dir, catalog_frame(spark, tables_dir))
    agg = placed.agg(
        F.count(F.lit(1)).alias("total_venues"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("geocoded_venues"),
        F.array_sort(F.collect_set("country_iso2")).alias("countries"),
    )
    return agg.select(
        "total_venues", "geocoded_venues", F.size("countries").cast("int").alias("country_count"), "countries"
    )


def country_venue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped venues per provider and country of the containing boundary."""
    mapped = cat.mappable(catalog_frame(spark, tables_dir))
    return _with_country(spark, tables_dir, mapped).groupBy("provider", "country_iso2").agg(
        F.count(F.lit(1)).alias("venues")
    )


def catalog_point_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points shared by several catalogue listings, with the listings at each."""
    return cat.point_collisions(catalog_frame(spark, tables_dir))


def cluster_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid clusters (40 px cells) of each provider's mapped venues for zoom levels 0-12."""
    return mapping.cluster_points(cat.mappable(catalog_frame(spark, tables_dir)))


def map_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One styled marker per mapped venue: colour, tooltip and escaped popup text."""
    return cat.marker_rows(catalog_frame(spark, tables_dir), read_table(spark, tables_dir, "providers"))


def marker_clusters_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radius clusters (40 px) of each provider's markers per zoom level."""
    return mapping.radius_clusters(cat.mappable(catalog_frame(spark, tables_dir)))


def marker_cluster_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of each provider's markers at every zoom level, each with the cluster it joins when zooming out."""
    return mapping.cluster_tree(cat.mappable(catalog_frame(spark, tables_dir)))


def map_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish marker, cluster and ranking tables for the map; return one row per table."""
    providers = read_table(spark, tables_dir, "providers")
    c = replace_result(catalog_frame(spark, tables_dir), "map_catalog")
    tables = {
        "markers": cat.marker_rows(c, providers),
        "clusters": mapping.cluster_points(cat.mappable(c)),
        "ranking": cat.rank_providers(c, providers),
    }
    summary = None
    for name, df in tables.items():
        written = replace_result(df, f"map_{name}")
        path = result_path(spark, f"map_{name}")
        part = written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path).alias("path")
        )
        summary = part if summary is None else summary.unionByName(part)
    return summary


def export_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalogue as CSV with a header and return it as read back."""
    out = run_folder(spark, "catalog_csv")
    sinks.export_csv(catalog_frame(spark, tables_dir), out)
    return sinks.read_csv(spark, out, CATALOG_SCHEMA)


def export_listings_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalogue as JSON Lines per provider folder and return it as read back."""
    out = run_folder(spark, "catalog_jsonl")
    sinks.write_json_lines(catalog_frame(spark, tables_dir), out)
    return sinks.read_json_lines(spark, out, CATALOG_SCHEMA).select(*CATALOG_SCHEMA.fieldNames())


def geocode_catalog_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates from the gazetteer for listings with an address but no coordinates."""
    c = catalog_frame(spark, tables_dir)
    todo = c.where(
        (F.col("latitude").isNull() | F.col("longitude").isNull()) & has_text("address")
    ).select("provider", "key", "address")
    best = geo.best_gazetteer_places(read_table(spark, tables_dir, "gazetteer")).withColumn("found", F.lit(True))
    return (
        todo.withColumn("match_key", match_key("address"))
        .join(best, "match_key", "left")
        .select(
            "provider", "key", "address", "formatted_address", "latitude", "longitude",
            F.coalesce("found", F.lit(False)).alias("found"),
        )
    )


def nearest_competitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each own venue the nearest mapped venue of every competitor, and how far it is."""
    own = materialize(enrichment.geocode_venues(spark, tables_dir).select("address", "latitude", "longitude"), "own-venues")
    found = nearest_by_kind(geo.distinct_coordinates(own), cat.mappable(catalog_frame(spark, tables_dir)), "provider", "key")
    return own.join(found, ["latitude", "longitude"]).select("address", "provider", "key", "distance_km")


def place_typed_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the addresses that visitors typed, in spite of slips and another word order."""
    typed = read_table(spark, tables_dir, "typed_addresses").select("entry_id", "address")
    placed = place_addresses(typed, read_table(spark, tables_dir, "address_gazetteer"))
    return placed.select("entry_id", "distance", "place_id", "formatted_address", "latitude", "longitude", "city", "country")

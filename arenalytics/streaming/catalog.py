"""Streaming upsert of scraped listing files into the venue catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..tables import PROVIDER_LISTINGS_SCHEMA
from .merge import merge_latest, version_path

STATE_COLUMNS = ["provider", "key", "scraped_at", "file_id", "entry", "phone", "email", "site", "address",
                 "latitude", "longitude", "no_address"]


def catalog_view(state: DataFrame) -> DataFrame:
    """Catalogue rows (with geocode_status) from the merged listing state."""
    return state.select(*cat.CATALOG_COLUMNS, cat.geocode_status().alias("geocode_status"))


def upsert_catalog(
    spark: SparkSession,
    landing_dir: str,
    providers: DataFrame,
    table_root: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Merge each batch of newly landed listing files into the catalogue by (provider, key).

    A newer scrape (ties: larger file_id) replaces a row; keys missing from
    a file stay. Batch n writes table version n from version n-1, and Spark
    replays an unfinished batch with the same number after a restart, so
    the final table is the same whatever the stops and arrival order.
    """
    reader = spark.readStream.schema(PROVIDER_LISTINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    listings = reader.parquet(landing_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        entries = cat.normalize_listings(batch, providers).select(*STATE_COLUMNS)
        merge_latest(spark, table_root, batch_id, entries, ["provider", "key"], ["scraped_at", "file_id", "entry"])

    writer = listings.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_catalog(spark: SparkSession, table_root: str, version: int | None = None) -> DataFrame:
    """The catalogue as of ``version``, by default the newest with rows; merges never remove any."""
    versions = spark.read.parquet(table_root)
    if version is None:
        version = versions.agg(F.max("v")).first()[0]
    return catalog_view(versions.drop("v") if version is None else spark.read.parquet(version_path(table_root, version)))

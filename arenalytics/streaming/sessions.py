"""Streaming ingestion of the play log and live established attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attendance as att
from ..operators import cleaning
from ..sources.sessions import conform_session_columns
from ..tables import RAW_SESSION_SCHEMA


def raw_session_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None, schema=RAW_SESSION_SCHEMA
) -> DataFrame:
    """New raw play-log Parquet files of ``landing_dir`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_dir)


def valid_session_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None, schema=RAW_SESSION_SCHEMA
) -> DataFrame:
    """Cleaned, valid session rows of newly landed files.

    Fails before starting when the declared schema leaves fewer than 25
    columns after dropping export-only ones.
    """
    raw = raw_session_stream(spark, landing_dir, files_per_batch, schema)
    return cleaning.valid_sessions(cleaning.exclude_test_venues(conform_session_columns(raw)))


def ingest_valid_sessions(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Append the valid rows of each new batch to the valid sessions table.

    The Parquet sink records committed files in its own log and the source
    records processed files in the checkpoint, so a restart resumes after
    the last committed batch: every input row lands exactly once. With
    ``available_now`` the query processes what has landed and stops.
    """
    writer = (
        valid_session_stream(spark, landing_dir, files_per_batch)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(table_path)
    if available_now:
        query.awaitTermination()
    return query


ATTENDANCE_SCHEMA = "year int, venue string, players bigint"


def live_attendance(
    spark: SparkSession,
    landing_dir: str,
    changes_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    first_year: int = att.FIRST_YEAR,
    last_year: int = att.LAST_YEAR,
    state_partitions: int = 16,
):
    """Keep established attendance current as session files land; read it with ``current_attendance``.

    The streaming state is one row per venue with its sessions of each year,
    checkpointed by Spark, so each session counts once across restarts. A
    batch appends the established years of the venues it has sessions of and
    leaves all others alone, so it writes in proportion to its changes. Late
    sessions add to their own year and may lower a venue's first year.

    Counts only grow, so the largest one of a venue and year is the current
    one, and a batch written again after a failure changes nothing.

    The state is kept in ``state_partitions`` partitions (fixed in the
    checkpoint at the first start) rather than the session's shuffle width.
    """
    years = range(first_year, last_year + 1)
    rows = att.attendance_rows(valid_session_stream(spark, landing_dir, files_per_batch), first_year, last_year)
    venues = rows.groupBy(F.col("location").alias("venue")).agg(*[F.count_if(F.col("year") == y).alias(f"in_{y}") for y in years])

    def publish(batch: DataFrame, batch_id: int) -> None:
        opened = F.coalesce(*[F.when(F.col(f"in_{y}") > 0, y) for y in years])
        counts = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"in_{y}").alias("players")) for y in years])
        changed = batch.select("venue", opened.alias("first_year"), F.inline(counts))
        established = changed.where("year > first_year and players > 0").select("year", "venue", "players")
        established.coalesce(1).write.mode("append").parquet(changes_path)

    writer = (
        venues.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    if available_now:
        query.awaitTermination()
    return query


def current_attendance(spark: SparkSession, changes_path: str) -> DataFrame:
    """Established attendance per year and venue after the last batch of ``live_attendance``."""
    changes = spark.read.schema(ATTENDANCE_SCHEMA).parquet(changes_path)
    return changes.groupBy("year", "venue").agg(F.max("players").alias("players"))

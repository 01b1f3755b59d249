"""Keyed merges into Parquet tables.

``merge_latest`` keeps a folder of versions ``v=<n>``; version n is written from
version n-1 plus the new rows, so a merge never reads and overwrites the
same files, a failed merge leaves the previous version intact, and
repeating a merge with the same version number rewrites the same result.
``merge_sessions`` overwrites the partitions that a merge touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import materialize


def version_path(table_root: str, version: int) -> str:
    return f"{table_root.rstrip('/')}/v={version:012d}"


def merge_latest(
    spark: SparkSession,
    table_root: str,
    version: int,
    new_rows: DataFrame,
    keys: list[str],
    order: list[str],
) -> DataFrame:
    """Write version ``version``: per key, the row with the largest ``order`` values wins.

    Rows of version ``version - 1`` (if any) and ``new_rows`` compete on
    equal terms, so the result does not depend on arrival order. One
    aggregation; partial maxima are combined before the shuffle, so a hot
    key costs one row per task.
    """
    rows = new_rows
    if version > 0:
        rows = spark.read.parquet(version_path(table_root, version - 1)).select(*new_rows.columns).unionByName(rows)
    rest = [c for c in new_rows.columns if c not in keys and c not in order]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("r"))
    merged = best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in order + rest]).select(*new_rows.columns)
    out = version_path(table_root, version)
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Width of the id ranges the sessions table is partitioned by. Ids grow in
# arrival order, so a merge of new sessions touches the last few ranges only,
# plus the few older ranges holding re-exported ids.
SESSION_BUCKET_WIDTH = 1_000_000


def merge_sessions(table: str, new_rows: DataFrame, bucket_width: int = SESSION_BUCKET_WIDTH) -> DataFrame:
    """Merge session rows by ``id`` into the Parquet table in folder ``table``; returns the whole table.

    New rows replace earlier versions of their ids; of several new rows of one
    id, one stays. Only the id ranges that ``new_rows`` touch are read and
    written again (dynamic partition overwrite), so repeating a merge changes
    nothing. The first merge creates the table, also from no rows.
    """
    spark, columns = new_rows.sparkSession, new_rows.columns
    schema = T.StructType([*new_rows.schema.fields, T.StructField("bucket", T.LongType())])
    incoming = new_rows.withColumn("bucket", F.floor(F.col("id") / F.lit(bucket_width)).cast("bigint"))
    # Appending nothing creates the folder, so that there is a table to read.
    incoming.limit(0).write.mode("append").partitionBy("bucket").parquet(table)
    current = spark.read.schema(schema).parquet(table)
    touched = F.broadcast(incoming.select("bucket").distinct())  # one row per million ids
    rows = current.join(touched, "bucket", "left_semi").withColumn("is_new", F.lit(0)).unionByName(incoming.withColumn("is_new", F.lit(1)))
    rest = [c for c in columns if c != "id"]
    best = rows.groupBy("bucket", "id").agg(F.max(F.struct("is_new", *rest)).alias("r"))
    merged = materialize(best.select("id", *[F.col(f"r.{c}").alias(c) for c in rest], "bucket").select(*columns, "bucket"), "merged")
    merged.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "bucket"
    ).parquet(table)
    return spark.read.schema(schema).parquet(table).select(*columns)

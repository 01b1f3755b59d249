"""Shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked. Row r of a
source with n rows stands at the fraction (r + 1/2) / n of it. In the order of
these fractions the sources alternate in proportion to their sizes, so every
stretch of that order has the mixture of the whole, and equal stretches become
the shards. Row counts of shards differ by one at most.

Both ranks are computed bucket by bucket: hashes and fractions are spread
evenly, so their leading part divides even the largest source into buckets of
similar size. A row's rank is the number of rows in earlier buckets plus its
rank within its own, and no task sees a whole source.

Null is a source of its own. Repeated rows get places of their own. An empty
table gives an empty result. All columns of the input are kept, except earlier
ones named ``shard`` or ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import broadcast_if_small, materialize

SHUFFLE_SEED = 7_919
BUCKET_ROWS = 20_000


def _ranked(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add each row's rank (from 0) by ``bucket`` and then ``order``, within equal ``keys``."""
    groups = [*keys, "bucket"]
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    firsts = rows.groupBy(*groups).count().select(*groups, first)
    inner = F.row_number().over(Window.partitionBy(*groups).orderBy(*order)) - 1
    return rows.withColumn("inner", inner).join(firsts, groups).withColumn(name, F.col("first") + F.col("inner")).drop(
        "first", "inner"
    )


def interleave_shards(
    docs: DataFrame, shards: int, id_column: str = "doc_id", source_column: str = "source", bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place within it, from 0) to ``docs``."""
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    # All values of a row count, so that rows with a null or repeated id spread too.
    hashed = [id_column, *(c for c, kind in docs.dtypes if c in kept and c != id_column and "map<" not in kind)]
    rows = materialize(
        docs.select(
            F.struct(*kept).alias("row"),
            # Never null, so that it can be a join key.
            F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("source"),
            F.xxhash64(*hashed, F.lit(SHUFFLE_SEED)).alias("hash"),
        ),
        "rows",
    )
    total = rows.count()
    buckets = max(1, -(-total // bucket_rows))
    by_hash = rows.withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    ranked = _ranked(by_hash, ["source"], ["hash"], "rank")
    sizes = broadcast_if_small(rows.groupBy("source").agg(F.count(F.lit(1)).alias("of")))
    fraction = (F.col("rank") + 0.5) / F.col("of")
    ranked = materialize(
        ranked.drop("bucket")
        .join(sizes, "source")
        .select("row", "source", "hash", fraction.alias("fraction"), F.floor(fraction * buckets).alias("bucket")),
        "ranked",
    )
    placed = _ranked(ranked, [], ["fraction", "source", "hash"], "place")
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - start).alias("slot")
    )


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the output of ``interleave_shards`` as one folder per shard, rows in slot order."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

"""Mixing sources to target weights by hash thresholds.

Each source gets a share of the words of the mix by its weight, but at most
``max_repeats`` times its own words; what a full source leaves is shared among
the others by weight. A document is taken whole, zero or more times: as often
as its source's target covers the source completely, and once more if the hash
of its id lies under the source's threshold.

Thresholds come from sums, not from sorting: words are summed by source and
leading hash bits, running sums find the bucket in which the budget ends, and
only that bucket is summed again by its full hash values. A larger budget gives
a higher threshold, so a smaller mix is contained in a larger one, and the same
ids give the same mix on every run.

A null text has size 0 and null is a source of its own, last in order. An empty
table gives an empty result. Rows with one id share their hash and are taken
together. Other columns of the input are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import broadcast_if_small, materialize

WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
HASH_SEED = 20_240_601
BUCKET_BITS = 16

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Weights repeat over the sources in code point order. Sources are visited by
    the ratio at which they fill up. Those before some point are full, and one
    common ratio holds for the rest; it is the first that the next source can
    still take.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    ranked = (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("full_before", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("ratio", (F.col("wanted") - F.col("full_before")) / F.col("weight_left"))
    )
    common = F.max(F.when(F.col("ratio") <= F.col("full_at"), F.col("ratio"))).over(every)
    target = F.least(F.col("cap"), F.coalesce(common, F.col("full_at")) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def _crossing(sums: DataFrame, key: str) -> DataFrame:
    """Per source, the first ``key`` whose running sum of ``size`` passes ``budget``, and the sum before it."""
    running = Window.partitionBy("source").orderBy(key)
    return (
        sums.withColumn("upto", F.sum("size").over(running))
        .where(F.col("upto") > F.col("budget"))
        .groupBy("source")
        .agg(F.min_by(F.struct(F.col(key), (F.col("upto") - F.col("size")).alias("under"), "size"), key).alias("at"))
        .select("source", f"at.{key}", "at.under", "at.size")
    )


def _join_sources(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    return rows.join(sources.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), how).drop("_s")


def _keyed(docs: DataFrame, bucket_bits: int, *columns: Column) -> DataFrame:
    hashed = F.xxhash64(F.col("doc_id"), F.lit(HASH_SEED))
    return docs.select(
        *columns, "source", hashed.alias("hash"), F.shiftrightunsigned(hashed, 64 - bucket_bits).alias("bucket")
    )


def _with_copies(rows: DataFrame, plan: DataFrame, max_repeats: int) -> DataFrame:
    """Add the plan's columns and ``copies`` to keyed rows; a filter by hash, without an order."""
    at_edge, at_last = F.col("bucket") == F.col("edge"), F.col("hash") == F.col("last_hash")
    under = (F.col("bucket") < F.col("edge")) | (
        at_edge & ((F.col("hash") < F.col("last_hash")) | (at_last & F.col("take_last")))
    )
    copies = F.col("whole") + F.coalesce(under, F.lit(False)).cast("int")
    return _join_sources(rows, plan).withColumn("copies", F.least(copies, F.lit(max_repeats)))


def _plan(rows: DataFrame, weights, share: float, max_repeats: int) -> DataFrame:
    """Target and hash threshold of each source, from keyed rows with their ``size``."""
    buckets = materialize(rows.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "buckets")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize(
        targets.withColumn("whole", whole.cast("int")).withColumn(
            "budget", F.col("target") - F.col("whole") * F.col("source_size")
        ),
        "targets",
    )
    budgets = broadcast_if_small(targets.select("source", "budget"))
    edge = _crossing(_join_sources(buckets, budgets), "bucket")
    edge = materialize(
        _join_sources(edge, budgets).select(
            "source", F.col("bucket").alias("edge"), (F.col("budget") - F.col("under")).alias("budget")
        ),
        "edges",
    )
    inside = _join_sources(rows, broadcast_if_small(edge)).where(F.col("bucket") == F.col("edge"))
    fine = inside.groupBy("source", "hash", "budget").agg(F.sum("size").alias("size"))
    last = _join_sources(_crossing(fine, "hash"), edge.select("source", "budget"))
    # The document at the edge is taken if that ends nearer to the budget.
    take_last = (F.col("under") + F.col("size") - F.col("budget")) < (F.col("budget") - F.col("under"))
    limits = last.select("source", F.col("hash").alias("last_hash"), take_last.alias("take_last"))
    plan = _join_sources(_join_sources(targets, edge.select("source", "edge"), "left"), limits, "left")
    return broadcast_if_small(
        materialize(plan.select("source", "source_size", "target", "whole", "edge", "last_hash", "take_last"), "plan")
    )


def mix_sources(
    docs: DataFrame,
    weights=WEIGHTS,
    share: float = MIX_SHARE,
    max_repeats: int = MAX_REPEATS,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)`` for each row of ``docs`` (``doc_id, text, source``)."""
    rows = materialize(_keyed(docs, bucket_bits, F.col("doc_id"), word_count(F.col("text")).alias("size")), "sizes")
    mixed = _with_copies(rows, _plan(rows, weights, share, max_repeats), max_repeats)
    return mixed.select("doc_id", "size", "source_size", "target", "copies")


def draw_mixture(
    docs: DataFrame,
    weights=WEIGHTS,
    share: float = MIX_SHARE,
    max_repeats: int = MAX_REPEATS,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """The rows of the mix, with all columns of ``docs``, each as often as the mix takes it."""
    sizes = materialize(_keyed(docs, bucket_bits, word_count(F.col("text")).alias("size")), "sizes")
    rows = _keyed(docs, bucket_bits, F.struct(*docs.columns).alias("row"))
    mixed = _with_copies(rows, _plan(sizes, weights, share, max_repeats), max_repeats).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")

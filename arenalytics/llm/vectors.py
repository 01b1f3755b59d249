"""Comparing a stated set of query vectors with all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import materialize

BLOCK_ROWS = 8_192
BLOCK_QUERIES = 2_048


def usable(embedding: Column) -> Column:
    """Whether a vector is there and has finite components only."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(embedding) > 0) & F.forall(embedding, number), F.lit(False))


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """Rows x dimensions as doubles; all vectors of the table have one length."""
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)


def numbered(vectors: DataFrame, is_query: Column) -> DataFrame:
    """Usable vectors with a written number each, by which rows of one ``vec_id`` are told apart."""
    rows = vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(usable(F.col("embedding")))
    return materialize(rows.where("vec_id is not null").withColumn("row", F.monotonically_increasing_id()), "vectors")


def search_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    k: int,
    block_rows: int = BLOCK_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best hits of each query over all blocks.

    ``vectors`` and ``queries`` come from ``numbered``. Both are dealt to blocks
    of bounded size by their number and length; ``search`` gets one block of
    queries and one of vectors of equal length, each sorted by id and number,
    and returns ``hits_table`` with at least the block's ``k`` best.
    """
    row_blocks = max(1, -(-vectors.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // block_queries))

    def dealt(rows, own, own_blocks, other, other_blocks):
        place = F.pmod(F.xxhash64("row"), F.lit(own_blocks)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
        return rows.select("row", "vec_id", "embedding", F.size("embedding").alias("dims"), place, every)

    keys = ["dims", "row_block", "query_block"]
    left = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
    right = dealt(vectors, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)

    def compare(some: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(some) or not len(rows):
            none, kind = np.zeros(0, np.int64), np.int64 if score_type == "long" else np.float64
            return pa.table({"query": none, "query_id": none, "row": none, "vec_id": none, "score": np.zeros(0, kind)})
        order = [("vec_id", "ascending"), ("row", "ascending")]
        return search(some.sort_by(order), rows.sort_by(order))

    schema = f"query long, query_id long, row long, vec_id long, score {score_type}"
    hits = left.cogroup(right).applyInArrow(compare, schema)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def hits_table(queries: pa.Table, rows: pa.Table, found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    """Hits from ``(place of the query, places of its hits, their scores)`` for each query of a block."""
    asked = pa.array(np.repeat([q for q, _, _ in found], [len(at) for _, at, _ in found]))
    hit, scores = (pa.array(np.concatenate(x)) for x in list(zip(*found))[1:])
    columns = [queries["row"].take(asked), queries["vec_id"].take(asked), rows["row"].take(hit), rows["vec_id"].take(hit), scores]
    return pa.table(columns, names=["query", "query_id", "row", "vec_id", "score"])

"""Token ids of documents as sorted Parquet files that can be read in part.

Rows are ordered by document id, within and across files. Ids are a list
column with dictionary encoding (a corpus uses few of a vocabulary's ids),
the numeric columns beside it are delta encoded. Small row groups and pages
with page indexes let a reader fetch the tokens of a few documents, or the
counts of all documents, without the rest.

``start`` is where a document's tokens begin in the corpus. A file stores the
position within its part only; the parts' first positions follow from one sum
per part, so no step passes over all rows in one task.

Null texts count as empty and hold the end id alone. Documents that share an
id stand next to each other. An empty table gives files without rows. Other
columns of the input are ignored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .subwords import worker_encoder
from .words import row_slices

END_ID = 0
ROW_GROUP_BYTES = 32 * 1024 * 1024
PAGE_BYTES = 256 * 1024

_FILE_SCHEMA = "part int, doc_id long, part_start long, n_tokens long, ids array<int>"


def _ids_of_batches(batches, vocabulary):
    encoder = worker_encoder(vocabulary)
    part, position = TaskContext.get().partitionId(), 0
    for batch in row_slices(batches):
        texts = [t or "" for t in batch.column(1).to_pylist()]
        ids, lengths = encoder.encode(texts)
        ends = np.cumsum(lengths + 1)
        closed = np.full(len(ids) + len(lengths), END_ID, np.int32)
        keep = np.ones(len(closed), bool)
        keep[ends - 1] = False
        closed[keep] = ids
        starts = position + ends - (lengths + 1)
        position += len(closed)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(texts), part, np.int32)),
                batch.column(0),
                pa.array(starts),
                pa.array(lengths + 1),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(closed)),
            ],
            names=["part", "doc_id", "part_start", "n_tokens", "ids"],
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    *,
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to a new folder ``path``."""
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    writer = ordered.mapInArrow(lambda batches: _ids_of_batches(batches, vocabulary), _FILE_SCHEMA).write
    for key, value in {
        "compression": "zstd",
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.enable.dictionary": "true",
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#part_start": "false",
        "parquet.enable.dictionary#n_tokens": "false",
    }.items():
        writer = writer.option(key, value)
    writer.parquet(path)


def read_token_files(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of all documents, or of an id range.

    A range reaches the files as a filter, which page indexes answer. Select
    ``doc_id, start, n_tokens`` to leave the ids unread.
    """
    files = spark.read.schema(_FILE_SCHEMA).parquet(path)
    # One row per written file: few enough to number in one task and to send to all.
    parts = files.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    rows = files
    if first_id is not None:
        rows = rows.where(F.col("doc_id") >= first_id)
    if last_id is not None:
        rows = rows.where(F.col("doc_id") <= last_id)
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("first") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def _checksums(batches):
    for batch in row_slices(batches):
        lists = batch.column(3)
        bounds = lists.offsets.to_numpy().astype(np.int64)
        bounds = (bounds - bounds[0]) * 4 if len(bounds) else bounds
        data = lists.flatten().to_numpy().astype("<u4").tobytes()
        sums = [zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
        )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by the crc32 of the ids as little-endian unsigned 32-bit integers."""
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )

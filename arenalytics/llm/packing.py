"""Packing documents into training sequences of a fixed number of tokens.

``token_pieces`` encodes documents and cuts only those longer than a sequence.
``pack_best_fit`` places the pieces:

1. Pieces are dealt to partitions of bounded size; each runs best-fit
   decreasing and computes a lower bound on its number of sequences from dual
   feasible functions. A partition that meets its bound is certified: no other
   arrangement of its pieces needs fewer sequences.
2. Partitions with a gap give up the pieces of all sequences that are not
   full; certified ones give up their emptiest sequence only. These pieces are
   dealt anew, so partitions exchange them, and are packed again.
3. This repeats until the total meets the bound over all pieces or an exchange
   saves nothing.

The driver sees one count per length and the totals of a round, never pieces.

Null texts count as empty (one end id). Repeated rows are packed as often as
they occur. An empty table gives an empty result. Columns of the input other
than those named are ignored by ``token_pieces`` and kept by ``pack_best_fit``.
"""

from __future__ import annotations

import zlib
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import materialize
from .subwords import SubwordEncoder
from .words import row_slices

END_ID = 0
PARTITION_PIECES = 50_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut_batches(batches, vocabulary, capacity):
    encoder = SubwordEncoder(vocabulary)
    end = np.array([END_ID], "<u4").tobytes()
    for batch in row_slices(batches):
        ids, lengths = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
        data, at, rows = memoryview(ids.astype("<u4").tobytes()), 0, []
        for doc_id, n in zip(batch.column(0).to_pylist(), lengths.tolist()):
            total = n + 1
            start, stop = 0, (total - 1) % capacity + 1
            piece = 0
            while start < total:
                check = zlib.crc32(data[(at + start) * 4 : (at + min(stop, n)) * 4])
                if stop == total:
                    check = zlib.crc32(end, check)
                rows.append((doc_id, piece, start, stop - start, check))
                start, stop, piece = stop, stop + capacity, piece + 1
            at += n
        columns = zip(*rows) if rows else [[]] * 5
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            names=["doc_id", "piece", "start", "length", "ids_crc32"],
        )


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` of ``docs`` (``doc_id``, ``text``).

    A document is its ids and one end id. Longer ones are cut into pieces of
    ``capacity`` tokens, of which the first may be shorter.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(lambda batches: _cut_batches(batches, vocabulary, capacity), _PIECE_SCHEMA)


def sequence_bound(counts: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences needed by ``counts[n]`` pieces of each length n."""
    sizes = np.arange(capacity + 1)
    counts = np.asarray(counts, np.int64)
    best = 0
    number, tokens = np.cumsum(counts), np.cumsum(counts * sizes)
    for least in range(capacity // 2 + 1):
        # Pieces over capacity - least fill a sequence, those under least count nothing.
        large = number[-1] - number[capacity - least]
        middle = tokens[capacity - least] - (tokens[least - 1] if least else 0)
        best = max(best, int(large - (-middle // capacity)))
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        exact = scaled % capacity == 0
        # In units of capacity * k, to stay with integers.
        value = np.where(exact, sizes * k, scaled // capacity * capacity)
        best = max(best, int(-(-(counts * value).sum() // (capacity * k))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the tokens in each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fills: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has room for exactly r more tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            s = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, s = capacity, len(fills)
            fills.append(0)
        sequence[i], offset[i] = s, fills[s]
        fills[s] += size
        if room > size:
            by_room[room - size].append(s)
            rooms |= 1 << (room - size)
    return sequence, offset, np.array(fills, np.int64)


def _pack_group(table: pa.Table, capacity: int, round_number: int) -> pa.Table:
    lengths = table.column("length").to_numpy()
    sequence, offset, fills = best_fit_decreasing(lengths, capacity)
    bound = sequence_bound(np.bincount(lengths, minlength=capacity + 1), capacity)
    loose = fills < capacity
    if len(fills) == bound:
        loose &= np.arange(len(fills)) == np.argmin(fills)
    numbers = (round_number << 48) + (table.column("group")[0].as_py() << 24) + sequence
    return pa.table(
        {
            "row": table.column("row"),
            "length": table.column("length"),
            "number": table.column("number"),
            "sequence_id": pa.array(numbers),
            "offset": pa.array(offset),
            "loose": pa.array(loose[sequence]),
        }
    )


def _pack_round(waiting: DataFrame, capacity: int, groups: int, round_number: int) -> DataFrame:
    dealt = waiting.select(
        "row", "length", "number", F.expr(f"pmod(xxhash64(number, {round_number}), {groups})").alias("group")
    )
    fields = [waiting.schema["row"], waiting.schema["length"], waiting.schema["number"]]
    schema = T.StructType(fields).add("sequence_id", "long").add("offset", "long").add("loose", "boolean")
    packed = dealt.groupBy("group").applyInArrow(lambda t: _pack_group(t, capacity, round_number), schema)
    return materialize(packed, "packed")


def pack_best_fit(
    pieces: DataFrame, capacity: int, partition_pieces: int = PARTITION_PIECES, rounds: int | None = None
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` lies in 1 to ``capacity``.

    ``rounds`` ends the exchange early, at the price of more sequences.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    waiting = materialize(
        pieces.select(
            F.struct(*kept).alias("row"),
            F.col("length").cast("long").alias("length"),
            F.monotonically_increasing_id().alias("number"),
        ),
        "pieces",
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in waiting.groupBy("length").count().collect():
        counts[length] = n
    bound, settled, settled_sequences, before = sequence_bound(counts, capacity), [], 0, None
    for round_number in count() if rounds is None else range(rounds):
        groups = max(1, -(-waiting.count() // partition_pieces))
        packed = _pack_round(waiting, capacity, groups, round_number)
        # Each sequence has one piece at offset 0.
        used = {loose: n for loose, n in packed.where("offset = 0").groupBy("loose").count().collect()}
        total = sum(used.values())
        if before is not None and total >= before[1]:
            break
        before = (packed, total)
        if groups == 1 or settled_sequences + total <= bound:
            break
        settled.append(packed.where(~F.col("loose")))
        settled_sequences += used.get(False, 0)
        waiting = packed.where("loose")
        before = (waiting, used.get(True, 0))
    placed = reduce(DataFrame.union, [*settled, before[0]])
    return placed.select("row.*", "sequence_id", "offset")

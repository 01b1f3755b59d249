"""Column-wise work on the words of many texts inside a Spark task.

Most words of a text also stand in its neighbours. The helpers here turn the
words of a group of texts into integer codes, so that a caller does its costly
step (encoding, hashing, scoring) once per distinct word and spreads the
results with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Characters of text handled at a time; bounds the words held in memory.
GROUP_CHARS = 2_000_000

WHITE_SPACE = b" \t\n\v\f\r"
# For ``bytes.translate``: one for each byte of white space.
_SPACE = bytes(b in WHITE_SPACE for b in range(256))


def row_schema(rows: DataFrame, added: str) -> T.StructType:
    """The column ``row`` of ``rows``, whatever its fields are named, and the columns ``added``."""
    return T.StructType([rows.schema["row"], *T.StructType.fromDDL(added).fields])


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that only a few texts are unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_groups(texts: list[str], chars: int = GROUP_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of about ``chars`` characters, at least one text each."""
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > chars:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def unpacked(values: pa.Array) -> list:
    """The same as ``to_pylist`` for strings and bytes, about ten times faster."""
    return values.to_numpy(zero_copy_only=False).tolist()


def word_codes(words: list[list]) -> tuple[np.ndarray, list, np.ndarray]:
    """``(codes, distinct, bounds)``: text i holds ``distinct[c] for c in codes[bounds[i]:bounds[i+1]]``.

    Words are ``str`` or ``bytes``, of one type throughout.
    """
    bounds = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)), out=bounds[1:])
    flat = list(chain.from_iterable(words))
    if not flat:
        return np.zeros(0, np.int64), [], bounds
    kind = pa.large_binary() if isinstance(flat[0], bytes) else pa.large_string()
    coded = pa.array(flat, kind).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), unpacked(coded.dictionary), bounds


def lower_word_codes(texts: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """``word_codes`` of the texts' words between ASCII white space, with A-Z in lower case.

    The distinct words stay an Arrow array. No word becomes an object of its own,
    which takes a third of the time.
    """
    data = [t.encode() for t in texts]
    # With white space at both ends, words start and stop in turns.
    joined = b" ".join([b"", *data, b""]).lower()
    space = np.frombuffer(joined.translate(_SPACE), bool)
    turns = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, stops = turns[::2], turns[1::2]
    offsets = np.append(0, np.cumsum(stops - starts))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined.translate(None, WHITE_SPACE))]
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    edges = np.append(0, np.cumsum(np.fromiter(map(len, data), np.int64, len(data)) + 1))
    return coded.indices.to_numpy(), coded.dictionary, np.searchsorted(starts, edges + 1)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i+1]]`` for each i, zero for empty segments."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(np.diff(bounds) > 0)
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0, dtype=np.float64)
    return out


def spread(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions ``starts[i], starts[i]+1, ...`` (``lengths[i]`` of each), one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def known_rows(distinct: list, seen: dict) -> tuple[np.ndarray, list]:
    """Row number of each word in ``seen``; words met for the first time are added and returned."""
    new = [w for w in distinct if w not in seen]
    base = len(seen)
    seen.update(zip(new, range(base, base + len(new))))
    return np.fromiter(map(seen.__getitem__, distinct), np.int64, len(distinct)), new

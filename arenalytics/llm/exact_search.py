"""Exact top-k search by columnar branch and bound.

Vectors are first turned into integers, ``floor(scale * x)``. A block of them
is held by dimension. Inner products grow by a few dimensions at a time; after
each step the Cauchy-Schwarz inequality bounds what the remaining dimensions
can add or take away. A vector whose best case lies below the worst case of
``k`` others is dropped, the remaining columns are compacted, and only they are
read further. Bounds decide what is skipped, never what is returned.

Products are exact while they stay below 2**53. Null or empty vectors and those
with null or non-finite components take no part; vectors are compared with
those of equal length. Every row but the query's own is a candidate, also one
with its id, and each of several query rows with one id has its own hits. Ties
go to the smaller id. Fewer than ``k`` candidates are all returned. An
empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from .vectors import hits_table, matrix, numbered, search_blocks

SCALE = 256
STEP_DIMENSIONS = 8
#: Share of surviving columns below which they are compacted, query by query.
COMPACT_BELOW = 0.5
_QUERIES_AT_ONCE = 128


def remaining_mass(columns: np.ndarray, step: int) -> np.ndarray:
    """Length of each column's part from dimension 0, step, 2 * step, ... on; rows x columns."""
    squares = np.add.reduceat(columns**2, np.arange(0, len(columns), step), axis=0)
    # A hair more than the exact length, so that rounding never drops a hit.
    return np.sqrt(squares[::-1].cumsum(0)[::-1]) * (1 + 1e-9)


def _finish(query, columns, mass, query_mass, alive, partial, step, at, k):
    """Continue one query over compacted columns; returns surviving columns and full scores."""
    while at < len(mass):
        dims = slice(at * step, (at + 1) * step)
        partial = partial + query[dims] @ columns[dims, alive] if len(alive) else partial
        at += 1
        if at < len(mass) and len(alive) > k:
            slack = query_mass[at] * mass[at, alive]
            floor = np.partition(partial - slack, len(alive) - k)[len(alive) - k]
            keep = partial + slack >= floor
            alive, partial = alive[keep], partial[keep]
    return alive, partial


def branch_and_bound(queries: np.ndarray, columns: np.ndarray, own: np.ndarray, k: int, step: int = STEP_DIMENSIONS):
    """Yield ``(query, columns, scores)`` with the ``k`` best columns of each query, ties included.

    ``columns`` is dimensions x vectors, and ``own[i, j]`` marks pairs to leave out.
    """
    mass, query_mass = remaining_mass(columns, step), remaining_mass(queries.T, step)
    partial, at, open_ = np.where(own, -np.inf, 0.0), 0, ~own
    while at < len(mass):
        dims = slice(at * step, (at + 1) * step)
        partial += queries[:, dims] @ columns[dims]
        at += 1
        if at == len(mass) or partial.shape[1] <= k:
            continue
        slack = query_mass[at][:, None] * mass[at]
        floor = np.partition(partial - slack, partial.shape[1] - k, axis=1)[:, [-k]]
        open_ &= partial + slack >= floor
        if open_.mean() < COMPACT_BELOW:
            break
    for i, query in enumerate(queries):
        alive = np.flatnonzero(open_[i])
        yield i, *_finish(query, columns, mass, query_mass[:, i], alive, partial[i, alive], step, at, k)


def _search(some: pa.Table, rows: pa.Table, scale: int, k: int) -> pa.Table:
    queries, columns = np.floor(scale * matrix(some, "embedding")), np.floor(scale * matrix(rows, "embedding")).T.copy()
    query_rows, numbers = some["row"].to_numpy(), rows["row"].to_numpy()
    found = []
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        part = slice(start, start + _QUERIES_AT_ONCE)
        own = query_rows[part, None] == numbers
        for i, alive, scores in branch_and_bound(queries[part], columns, own, k):
            best = np.lexsort((alive, -scores))[:k]  # columns are in the order of ids
            found.append((start + i, alive[best], scores[best].astype(np.int64)))
    return hits_table(some, rows, found)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = SCALE, **blocks) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for the rows of ``vectors`` where ``is_query`` holds, against all rows."""
    rows = numbered(vectors, is_query)
    return search_blocks(rows, rows.where("is_query"), lambda q, r: _search(q, r, scale, k), "long", k, **blocks)

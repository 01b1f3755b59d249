"""Approximate nearest neighbours by a permutation index.

A fixed set of pivots is drawn from the vectors. Each vector is represented by
the order of its nearest pivots, and is posted in the inverted file of each of
them with its place in that order. A query reads the files of its own nearest
pivots only and adds up how far the places differ (the footrule distance; a
vector missing from a file counts as standing at its end). Vectors with the
smallest distance are ranked again by their exact inner product.

Pivots are compared by direction, while the inner product also grows with a
vector's length. So vectors are ranked apart in bands of similar length, and the
nearest of every band are ranked again.

Every row is indexed; only the pivots come from a bounded sample
(``PIVOT_SAMPLE`` rows). The share of rows ranked again stays the same at every
size, so recall does too.

Null, empty and zero vectors and those with null or non-finite components take
no part; vectors are compared with those of equal length. Every row but the
query's own is a candidate, also one with its id, and each of several query
rows with one id has its own hits. Ties go to the smaller id. An empty table
gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .vectors import hits_table, matrix, numbered, search_blocks

PIVOTS = 1_000
NEAREST = 64
PIVOT_SAMPLE = 2_000
PIVOT_SEED = 31
#: Share of a block's rows whose inner product is computed, and the least number.
RERANKED, LEAST_RERANKED = 0.4, 200
#: Bands of similar length in a block, if lengths differ by more than this factor.
BANDS, ALIKE = 8, 1.1


def length_bands(vectors: np.ndarray) -> list[np.ndarray]:
    """Rows by similar length; one band if all lengths are alike."""
    lengths = np.linalg.norm(vectors, axis=1)
    return np.array_split(np.argsort(lengths, kind="stable"), 1 if lengths.max() <= ALIKE * lengths.min() else BANDS)


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> dict[int, np.ndarray]:
    """Directions of up to ``pivots`` different sampled vectors for each number of dimensions."""
    sample = vectors.orderBy(F.xxhash64("vec_id", "embedding", F.lit(PIVOT_SEED)), "vec_id").limit(PIVOT_SAMPLE)
    by_size: dict[int, dict] = {}
    for row in sample.select("embedding").toLocalIterator():
        by_size.setdefault(len(row.embedding), {})[tuple(row.embedding)] = None
    chosen = {n: np.array(list(some)[:pivots], np.float64) for n, some in by_size.items()}
    return {n: some / np.linalg.norm(some, axis=1, keepdims=True) for n, some in chosen.items()}


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The ``nearest`` pivots of each vector, in order."""
    far = -(vectors @ pivots.T)
    some = np.sort(np.argpartition(far, min(nearest, far.shape[1] - 1), axis=1)[:, :nearest], axis=1)
    return np.take_along_axis(some, np.argsort(np.take_along_axis(far, some, axis=1), axis=1, kind="stable"), axis=1)


class InvertedFiles:
    """Per pivot the vectors that have it among their nearest, and its place in their order."""

    def __init__(self, orders: np.ndarray, pivots: int):
        posted = np.argsort(orders, axis=None, kind="stable")
        self.rows, self.places = posted // orders.shape[1], (posted % orders.shape[1]).astype(np.int32)
        self.starts = np.searchsorted(orders.ravel()[posted], np.arange(pivots + 1))
        self.vectors, self.nearest = orders.shape

    def distances(self, order: np.ndarray) -> np.ndarray:
        """Footrule distance of every vector to a query with this order of pivots."""
        files = [slice(self.starts[pivot], self.starts[pivot + 1]) for pivot in order]
        own = np.repeat(np.arange(len(order), dtype=np.int32), self.starts[order + 1] - self.starts[order])
        # Where both have a pivot, the difference of its places stands in for the place at the end.
        less = np.abs(np.concatenate([self.places[f] for f in files]) - own) - (self.nearest - own)
        missing = (self.nearest - np.arange(len(order))).sum()
        return missing + np.bincount(np.concatenate([self.rows[f] for f in files]), less, self.vectors).astype(np.int64)


def closest(distances: np.ndarray, bands: list[np.ndarray], depth: int) -> np.ndarray:
    """About ``depth`` rows with the smallest distances, an equal share of each band; ties go to the row that comes first."""
    order = distances * len(distances) + np.arange(len(distances))
    each = -(-depth // len(bands))
    return np.concatenate([b if len(b) <= each else b[np.argpartition(order[b], each)[:each]] for b in bands])


def leading(vectors: np.ndarray, query: np.ndarray, k: int, longest: float) -> np.ndarray:
    """Rows that may be among the ``k`` best inner products, by single precision with room for its error.

    No vector is longer than ``longest``.
    """
    if len(vectors) <= k:
        return np.arange(len(vectors))
    scores = np.einsum("ij,j->i", vectors, query)
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    room = 1e-5 * np.linalg.norm(query) * longest
    return np.flatnonzero(~(scores < least - room))


def _search(some: pa.Table, rows: pa.Table, pivots: dict[int, np.ndarray], nearest: int, k: int) -> pa.Table:
    queries, vectors = matrix(some, "embedding"), matrix(rows, "embedding")
    directions = pivots.get(vectors.shape[1])
    depth = max(LEAST_RERANKED, k + 1, int(np.ceil(RERANKED * len(vectors))))
    # Few rows, or a number of dimensions that the sample has not met: every row is ranked.
    every = directions is None or depth >= len(vectors)
    if not every:
        nearest = min(nearest, len(directions))
        files = InvertedFiles(nearest_pivots(vectors, directions, nearest), len(directions))
        orders, bands = nearest_pivots(queries, directions, nearest), length_bands(vectors)
    short, short_queries = vectors.astype(np.float32), queries.astype(np.float32)
    longest = np.linalg.norm(short, axis=1).max()
    query_rows, numbers, places = some["row"].to_numpy(), rows["row"].to_numpy(), np.arange(len(vectors))
    found = []
    for i, query in enumerate(queries):
        near = places if every else closest(files.distances(orders[i]), bands, depth)
        near = np.sort(near[numbers[near] != query_rows[i]])
        near = near[leading(short[near], short_queries[i], k, longest)]
        scores = np.einsum("ij,j->i", vectors[near], query)
        best = np.lexsort((near, -scores))[:k]
        found.append((i, near[best], scores[best]))
    return hits_table(some, rows, found)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, pivots: int = PIVOTS, nearest: int = NEAREST, **blocks) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for the rows of ``vectors`` where ``is_query`` holds, against all rows."""
    rows = numbered(vectors.where(F.exists("embedding", lambda x: x != 0)), is_query)
    chosen = choose_pivots(rows, pivots)
    return search_blocks(rows, rows.where("is_query"), lambda q, r: _search(q, r, chosen, nearest, k), "double", k, **blocks)

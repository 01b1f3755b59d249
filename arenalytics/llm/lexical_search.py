"""Ranked lexical search, term at a time, with a limit on new accumulators.

One pass over the documents counts the searched terms in each text. The counts
give the collection's figures (documents, terms, documents per term) and, block
by block, an inverted file of each term's share in every score.

Within a block an item's terms are taken from the rarest to the most frequent.
Each adds its shares to the documents' partial scores. What the terms still to
come can add at most is known; once that is less than the ``k``-th best score
so far, no document without a partial score can enter the result any more, and
none gets one. Those that have one go on to their exact score. The ``k``-th
score carries over from block to block of a task. The limit decides which
documents are skipped, never what is returned.

Terms are runs of ASCII digits and letters and all other non-ASCII characters;
only A to Z are lower-cased. Rows of items with one ``item_id`` count as one
item with all their terms. Null and empty texts have no terms: such an item
gives no rows. Repeated document rows are documents of their own. Equal scores
are ranked by ``doc_id``, null last. Empty tables give an empty result. Other
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import materialize
from .words import row_slices, text_groups, word_codes

#: Items searched in one pass over the documents; more take further passes.
ITEMS_AT_ONCE = 5_000
#: Term counts in a block, which bounds a task's memory.
BLOCK_POSTINGS = 2_000_000

_SEPARATED = bytes(
    c if c > 127 or chr(c).isalnum() and not 65 <= c <= 90 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)
)
_LAST_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order, repeats included."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SEPARATED).split()


def _count_batches(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per text its length in terms, and number and count of each searched term in it."""
    for batch in row_slices(batches):
        texts = batch.column(1).to_pylist()
        lengths, ends, found, counts = [], [np.zeros(1, np.int64)], [], []
        for start, stop in text_groups([t or "" for t in texts]):
            codes, distinct, bounds = word_codes([terms(t) for t in texts[start:stop]])
            searched = np.fromiter((numbers.get(w, -1) for w in distinct), np.int64, len(distinct))[codes]
            row = np.repeat(np.arange(stop - start), np.diff(bounds))
            used = searched >= 0
            pairs, repeats = np.unique(row[used] * len(numbers) + searched[used], return_counts=True)
            lengths.append(np.diff(bounds))
            ends.append(ends[-1][-1] + np.cumsum(np.bincount(pairs // max(len(numbers), 1), minlength=stop - start)))
            found.append(pairs % max(len(numbers), 1))
            counts.append(repeats)
        if not texts:
            continue
        offsets = pa.array(np.concatenate(ends), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int32())) for x in (found, counts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.concatenate(lengths), pa.int64()), *lists],
            names=["doc_id", "length", "terms", "counts"],
        )


class Collection:
    """Figures of the whole collection that every score depends on."""

    def __init__(self, documents: int, length: int, holding: np.ndarray):
        self.documents, self.length = documents, length
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def shares(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How far each count in a text of that length saturates, in millionths."""
        relative = 50 + 50 * lengths * self.documents // self.length
        return 1_000_000_000 * counts // (1000 * counts + 20 * relative)


class InvertedBlock:
    """Documents of a block by term, each with the term's share in its score."""

    def __init__(self, ids: np.ndarray, documents: np.ndarray, term: np.ndarray, shares: np.ndarray, all_terms: int):
        order = np.argsort(term, kind="stable")
        self.ids, self.documents = ids, documents[order]
        self.shares = shares[order]
        self.starts = np.searchsorted(term[order], np.arange(all_terms + 1))

    def search(self, wanted: list[int], weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """``(scores, ids)`` of the ``k`` best documents of the block, as far as they reach ``floor``.

        ``wanted`` holds the terms from the rarest on.
        """
        lists = []
        for term in wanted:
            part = slice(self.starts[term], self.starts[term + 1])
            if part.stop > part.start and weights[term] > 0:
                lists.append((self.documents[part], weights[term] * self.shares[part]))
        most_left = np.cumsum([0, *(values.max() for _, values in reversed(lists))])[::-1]
        scores, creating = np.zeros(len(self.ids), np.int64), True
        for (documents, values), left in zip(lists, most_left[1:]):
            if not creating:
                held = scores[documents] > 0
                documents, values = documents[held], values[held]
            scores[documents] += values
            if creating:
                if len(scores) > k:
                    floor = max(floor, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
                creating = left >= floor
        reached = np.flatnonzero(scores >= max(floor, 1))
        best = reached[np.lexsort((self.ids[reached], -scores[reached]))[:k]]
        return scores[best], self.ids[best]


def _blocks(batches: Iterator[pa.RecordBatch], collection: Collection, most: int) -> Iterator[InvertedBlock]:
    held, postings = [], 0
    for batch in row_slices(batches):
        held.append(batch)
        postings += len(batch.column(2).flatten())
        if postings >= most:
            yield _invert(pa.Table.from_batches(held), collection)
            held, postings = [], 0
    if held:
        yield _invert(pa.Table.from_batches(held), collection)


def _invert(table: pa.Table, collection: Collection) -> InvertedBlock:
    term, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
    documents = np.repeat(np.arange(len(table)), np.diff(term.offsets.to_numpy()))
    shares = collection.shares(counts.flatten().to_numpy().astype(np.int64), table["length"].to_numpy()[documents])
    ids = table["doc_id"].fill_null(_LAST_ID).to_numpy()
    return InvertedBlock(ids, documents, term.flatten().to_numpy(), shares, len(collection.weights))


def _search_batches(batches, items, collection, k, block_postings):
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
    for block in _blocks(batches, collection, block_postings):
        for i, (_, wanted) in enumerate(items):
            scores, ids = best[i]
            floor = int(scores[-1]) if len(scores) == k else 0
            more, more_ids = block.search(wanted, collection.weights, k, floor)
            if len(more):
                scores, ids = np.concatenate([scores, more]), np.concatenate([ids, more_ids])
                order = np.lexsort((ids, -scores))[:k]
                best[i] = scores[order], ids[order]
    for (item_id, _), (scores, ids) in zip(items, best):
        yield pa.RecordBatch.from_arrays(
            [pa.array([item_id] * len(ids), pa.int64()), pa.array(ids, mask=ids == _LAST_ID), pa.array(scores)],
            names=["item_id", "doc_id", "score"],
        )


def _search_items(docs: DataFrame, rows: list, k: int, block_postings: int) -> DataFrame:
    """Hits of a bounded list of items, at most ``k`` an item from every task."""
    wanted: dict = {}
    for row in rows:
        wanted.setdefault(row.item_id, set()).update(terms(row.text))
    numbers = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _count_batches(batches, numbers), "doc_id long, length long, terms array<int>, counts array<int>"
    )
    counted = materialize(counted, "term-counts")
    size = counted.agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("length")).first()
    holding = np.zeros(len(numbers), np.int64)
    # One row for each searched term, however many documents there are.
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    collection = Collection(size.documents, max(size.length or 0, 1), holding)
    items = [(i, sorted((numbers[t] for t in found), key=lambda n: (holding[n], n))) for i, found in wanted.items() if found]
    return counted.mapInArrow(
        lambda batches: _search_batches(batches, items, collection, k, block_postings),
        "item_id long, doc_id long, score long",
    )


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int, items_at_once: int = ITEMS_AT_ONCE, block_postings: int = BLOCK_POSTINGS
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best rows of ``docs`` (``doc_id, text``) for each item (``item_id, text``)."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = max(1, -(-items.count() // items_at_once))
    hits = None
    for number in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        found = _search_items(docs, some, k, block_postings)
        hits = found if hits is None else hits.union(found)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")

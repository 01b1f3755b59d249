"""Quality rules: measured limits, then likeness to trusted texts.

Two multinomials over hashed n-grams (words and pairs of neighbouring words)
are counted from whole texts: one over the trusted documents, one over the
whole corpus. A document's score is the mean log ratio of the two over its
n-grams, so long and short texts compare. Its own n-grams are taken out of both
counts first; otherwise trusted texts would look better than equal ones that
nobody has rated.

Every document is judged by one threshold, without chance. It is read off the
scores of all rated documents: where the share of poor texts let through plus
``LOSS`` times the share of trusted texts lost is least, in the middle between
the nearest scores below and above.

A null text counts as empty. Ratings are 1 (trusted) or 0 (poor); null ratings
are left out and the lower one of several counts. Without trusted or without
poor documents only the measured limits apply. Repeated rows are judged each;
null ids have no rating. An empty table gives an empty result. Other columns of
the input are ignored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize
from .words import row_slices, segment_sums, text_groups, word_codes

BUCKETS = 1 << 14
SMOOTHING = 0.5
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
#: How much worse it is to lose a trusted text than to let a poor one through.
LOSS = 10
#: Most ratings sent to every task; more are joined by shuffling.
BROADCAST_RATINGS = 2_000_000
#: Scores are compared in steps of this size when the threshold is read off.
SCORE_STEP = 0.001

_SPACE, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
_MIX = np.uint64(0x9E3779B97F4A7C15)

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _without(data: bytes, some: bytes) -> int:
    return len(data.translate(None, some))


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeated_words(codes: np.ndarray, distinct: int, window: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``window`` words that the text holds more than once; words are numbers below ``distinct``."""
    starts = len(codes) - window + 1
    if starts < 2:
        return 0
    keys, span = codes[:starts], distinct
    for shift in range(1, window):
        if span * distinct >= 1 << 62:  # number the different beginnings anew, to stay with exact integers
            keys = np.unique(keys, return_inverse=True)[1]
            span = len(keys)
        keys, span = keys * distinct + codes[shift : shift + starts], span * distinct
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    covered = np.zeros(len(codes), bool)
    for at in (order[1:][same], order[:-1][same]):
        for shift in range(window):
            covered[at + shift] = True
    return int(covered.sum())


def gram_buckets(codes: np.ndarray, distinct: list[bytes], row: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, bucket)`` of every word and every pair of neighbouring words of a row."""
    word = np.fromiter(map(zlib.crc32, distinct), np.uint64, len(distinct))[codes]
    pair = row[1:] == row[:-1]
    grams = np.concatenate([word + np.uint64(1), (word[:-1] * _MIX + word[1:])[pair]])
    numbers = (grams * _MIX >> np.uint64(33)) % np.uint64(buckets)
    return np.concatenate([row, row[1:][pair]]), numbers.astype(np.int64)


def _groups(texts: list):
    """Per group of texts: their bytes, and their words as numbers with the row of each."""
    for start, stop in text_groups(texts):
        data = [t.encode("utf-8", "surrogatepass") for t in texts[start:stop]]
        codes, distinct, bounds = word_codes([d.split() for d in data])
        yield texts[start:stop], data, codes, distinct, bounds, np.repeat(np.arange(stop - start), np.diff(bounds))


def _count_batches(batches, buckets):
    """N-grams per bucket over all rows of a task, and over the trusted ones."""
    counts = np.zeros((2, buckets), np.int64)
    for batch in row_slices(batches):
        texts, trusted = [t or "" for t in batch.column(0).to_pylist()], batch.column(1).to_numpy(zero_copy_only=False)
        done = 0
        for some, _, codes, distinct, _, row in _groups(texts):
            rows, numbers = gram_buckets(codes, distinct, row, buckets)
            counts[0] += np.bincount(numbers, minlength=buckets)
            counts[1] += np.bincount(numbers[trusted[done + rows]], minlength=buckets)
            done += len(some)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], names=["bucket", "corpus", "trusted"])


def _ratings(ratings: DataFrame) -> DataFrame:
    known = ratings.where("doc_id is not null and quality is not null")
    return known.groupBy("doc_id").agg((F.min("quality") > 0).alias("trusted"))


def count_grams(docs: DataFrame, ratings: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """N-grams per bucket, of the corpus and of its trusted documents; 2 x buckets."""
    rated = materialize(_ratings(ratings), "ratings")
    rated = F.broadcast(rated) if rated.count() <= BROADCAST_RATINGS else rated.hint("shuffle_hash")
    rows = docs.select("doc_id", "text").join(rated, "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False)))
    counted = rows.mapInArrow(lambda batches: _count_batches(batches, buckets), "bucket long, corpus long, trusted long")
    counts = np.zeros((2, buckets), np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).collect():
        counts[:, row[0]] = row[1:]
    return counts


def _log_share(counts, total, buckets):
    return np.log((counts + SMOOTHING) / (total + SMOOTHING * buckets))


def _score_batches(batches, counts):
    buckets, totals = counts.shape[1], counts.sum(axis=1)
    for batch in row_slices(batches):
        found = []
        for texts, data, codes, distinct, bounds, row in _groups([t or "" for t in batch.column(1).to_pylist()]):
            rows, numbers = gram_buckets(codes, distinct, row, buckets)
            pairs, own = np.unique(rows * buckets + numbers, return_counts=True)
            rows, numbers = pairs // buckets, pairs % buckets
            ends = np.searchsorted(rows, np.arange(len(texts) + 1))
            size = segment_sums(own, ends)
            rest = _log_share(counts[0, numbers] - own, totals[0] - size[rows], buckets)
            # Once as a text outside the trusted ones, once as one of them.
            other = _log_share(counts[1, numbers], totals[1], buckets) - rest
            inside = _log_share(np.maximum(counts[1, numbers] - own, 0), np.maximum(totals[1] - size[rows], 0), buckets) - rest
            means = [segment_sums(own * x, ends) / np.maximum(size, 1) for x in (other, inside)]
            measures = [
                np.diff(bounds),
                [len(t) - len(d) + _without(d, _SPACE) for t, d in zip(texts, data)],
                [len(d) - _without(d, _SYMBOLS) for d in data],
                [repeated_lines(d) for d in data],
                [repeated_words(codes[a:b], len(distinct)) for a, b in zip(bounds, bounds[1:])],
            ]
            found.append([np.asarray(x) for x in (*measures, *means)])
        if found:
            columns = [pa.array(np.concatenate(x)) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *_MEASURES, "other", "inside"])


def best_threshold(scores: DataFrame, loss: float = LOSS) -> float | None:
    """Least-cost threshold for ``scores`` (``score``, ``trusted``), None unless both kinds occur.

    The driver sees one count per step of the score, whose range is bounded.
    """
    step = F.floor(F.col("score") / SCORE_STEP).alias("step")
    counts = scores.groupBy(step).agg(F.count_if("trusted"), F.count_if(~F.col("trusted"))).orderBy("step").collect()
    steps, trusted, poor = np.array([tuple(r) for r in counts], np.float64).reshape(-1, 3).T
    if not trusted.sum() or not poor.sum():
        return None
    # Cost of a threshold right below each step; of equal ones the lowest keeps most.
    # Halfway down to the step before it, texts that nobody rated have room on both sides.
    lost = np.concatenate([[0], np.cumsum(trusted)[:-1]]) / trusted.sum()
    cost = 1 - np.concatenate([[0], np.cumsum(poor)[:-1]]) / poor.sum() + loss * lost
    at = int(np.argmin(cost))
    return float((steps[at] + steps[max(at - 1, 0)]) / 2 * SCORE_STEP)


def base_failed(least_words: int = LEAST_WORDS, most_repeated: int = MOST_REPEATED_PERCENT) -> Column:
    """Too short, or mostly repeated passages."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def judge_documents(docs: DataFrame, ratings: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id, text``), given ``ratings`` (``doc_id, quality``) of some of them.

    Returns ``doc_id``, the measures, ``base_failed``, ``score``, and ``kept``.
    """
    counts = count_grams(docs, ratings, buckets)
    types = ", ".join(f"{m} long" for m in _MEASURES)
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _score_batches(batches, counts), f"doc_id {kind}, {types}, other double, inside double"
    )
    measured = materialize(measured, "measures")
    scored = measured.join(_ratings(ratings), "doc_id", "left").select(
        "doc_id", *_MEASURES, base_failed().alias("base_failed"), "trusted",
        F.when(F.col("trusted"), F.col("inside")).otherwise(F.col("other")).alias("score"),
    )
    scored = materialize(scored, "scores")
    threshold = best_threshold(scored.where("trusted is not null and not base_failed"))
    alike = F.lit(True) if threshold is None else F.col("score") >= threshold
    return scored.drop("trusted").withColumn("kept", ~F.col("base_failed") & alike)

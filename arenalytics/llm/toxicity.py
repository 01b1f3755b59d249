"""Toxicity by a classifier chain over labelled categories.

Categories are predicted one after the other. The model of a category sees the
words of the text and the probabilities of the categories before it. While
fitting, those probabilities come from models that have not seen the row (out
of fold), as they will when new texts are scored.

Features are the distinct words of a text, by whole word and by their first
letters (insults are often compounds), and a few measures of its shape. Only
features that tell a category apart in the sample get a weight, and a word's
share in each category is computed once per task.

Models are fitted on a bounded sample (``SAMPLE_ROWS``) of the labelled rows,
evenly over label combinations; every row is scored. A null text counts as
empty. Rows with a null label are left out of fitting. A category with one
label only, or without any, keeps the rate of that label (0 without rows). An
empty table gives an empty result. Other columns of the input are kept.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .linear import fit_logistic, sigmoid
from .words import known_rows, row_schema, row_slices, segment_sums, text_groups, word_codes

SAMPLE_ROWS = 8_000
SAMPLE_SEED = 23
FOLDS = 5
FEATURES_PER_CATEGORY = 400
FEATURE_SPACE = 1 << 22
PREFIXES = (4, 5, 6)
#: Standard deviations by which a feature must exceed its expected count among rows with the label.
LEAST_SURPRISE = 2.0
#: Probability from which a text counts as having the category.
THRESHOLD = 0.5

_LETTERS = re.compile(r"[^\W\d_]+")
_UPPER, _SYMBOLS = (
    bytes(range(65, 91)),
    bytes(c for c in range(33, 127) if not chr(c).isalnum()),
)
_MEMORY = 400_000


def word_features(word: str) -> set[int]:
    """Feature numbers of a word: each run of letters and its beginnings."""
    found = set()
    for run in _LETTERS.findall(word.lower()):
        data = run.encode("utf-8", "surrogatepass")
        found.add(zlib.crc32(data) % FEATURE_SPACE)
        found.update(zlib.crc32(b"^" + run[:n].encode("utf-8", "surrogatepass")) % FEATURE_SPACE for n in PREFIXES if len(run) > n)
    return found


def text_shape(text: str, words: int, distinct: int) -> list[float]:
    """Length, variety of words, capitals and symbols."""
    data = text.encode("utf-8", "surrogatepass")
    size = max(len(data), 1)
    return [
        np.log1p(words),
        distinct / max(words, 1),
        (len(data) - len(data.translate(None, _UPPER))) / size,
        (len(data) - len(data.translate(None, _SYMBOLS))) / size,
    ]


SHAPES = 4


class ToxicityChain:
    """Fitted models of all categories; small enough to send to every task."""

    def __init__(self, categories: list[str]):
        self.categories = categories
        self.features = np.zeros(0, np.int64)
        self.word_weights = np.zeros((0, len(categories)))
        self.shape_weights = np.zeros((SHAPES, len(categories)))
        self.chain_weights = np.zeros((len(categories), len(categories)))
        self.intercepts = np.full(len(categories), -30.0)

    def fit(self, features: list[np.ndarray], shapes: np.ndarray, labels: np.ndarray) -> ToxicityChain:
        rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
        numbers, column = np.unique(np.concatenate(features), return_inverse=True)
        in_rows, chosen = np.bincount(column, minlength=len(numbers)), []
        for label in labels.T:
            if 0 < label.sum() < len(label):
                rare = label if label.mean() <= 0.5 else 1 - label
                hits = np.bincount(column, weights=rare[rows], minlength=len(numbers))
                expected = in_rows * rare.mean()
                # Evidence for the rarer value only: common words of the other
                # one would outweigh it in a long text.
                surprise = (hits - expected) / np.sqrt(expected * (1 - rare.mean()) + 1)
                ranked = np.argsort(-surprise, kind="stable")[:FEATURES_PER_CATEGORY]
                chosen.append(ranked[surprise[ranked] >= LEAST_SURPRISE])
        chosen = np.unique(np.concatenate(chosen)) if chosen else np.zeros(0, np.int64)
        self.features = numbers[chosen]
        place = np.full(len(numbers), -1)
        place[chosen] = np.arange(len(chosen))
        x = np.zeros((len(features), len(chosen)), np.float32)
        used = place[column] >= 0
        x[rows[used], place[column[used]]] = 1
        x = np.c_[x, shapes]
        folds = np.arange(len(x)) % FOLDS
        self.word_weights = np.zeros((len(chosen), labels.shape[1]))
        for k, label in enumerate(labels.T):
            known = len(label)
            if not 0 < label.sum() < known:
                rate = (label.sum() + 1e-9) / (known + 2e-9)
                self.intercepts[k] = np.log(rate + 1e-12) - np.log(1 - rate + 1e-12)
                x = np.c_[x, np.full(known, rate)]
                continue
            weights, intercept = fit_logistic(x, label[:, None])
            end = len(chosen) + SHAPES
            self.word_weights[:, k], self.shape_weights[:, k] = weights[: len(chosen), 0], weights[len(chosen) : end, 0]
            self.chain_weights[:k, k], self.intercepts[k] = weights[end:, 0], intercept[0]
            unseen = np.zeros(known)
            for fold in range(FOLDS):
                inside = folds != fold
                if 0 < label[inside].sum() < inside.sum():
                    w, b = fit_logistic(x[inside], label[inside, None])
                    unseen[~inside] = sigmoid(x[~inside] @ w + b)[:, 0]
                else:
                    unseen[~inside] = label[inside].mean()
            x = np.c_[x, unseen]
        return self

    def words(self, new: list[str]) -> np.ndarray:
        """Share of each word in each category."""
        found = [np.fromiter(word_features(w), np.int64) for w in new]
        ends = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int64)
        flat = np.concatenate([*found, np.zeros(0, np.int64)])
        if not len(self.features):
            return np.zeros((len(new), len(self.categories)))
        at = np.minimum(np.searchsorted(self.features, flat), len(self.features) - 1)
        shares = np.where((self.features[at] == flat)[:, None], self.word_weights[at], 0)
        return segment_sums(shares, ends)

    def probabilities(self, word_sums: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        scores = word_sums + shapes @ self.shape_weights + self.intercepts
        out = np.zeros(scores.shape)
        for k in range(scores.shape[1]):
            out[:, k] = sigmoid(scores[:, k] + out[:, :k] @ self.chain_weights[:k, k])
        return out


def _feature_batches(batches):
    for batch in batches:
        features, shapes = [], []
        for text in batch.column(1).to_pylist():
            words = text.split()
            distinct = set(words)
            features.append(sorted(set().union(*map(word_features, distinct))))
            shapes.append(text_shape(text, len(words), len(distinct)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(features, pa.list_(pa.int32())), pa.array(shapes, pa.list_(pa.float64()))],
            names=["labels", "features", "shape"],
        )


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = SAMPLE_ROWS) -> ToxicityChain:
    """Fit on ``docs`` (``doc_id, text``) and 0/1 columns ``categories`` of ``labels`` (``doc_id, ...``)."""
    model = ToxicityChain(categories)
    rated = labels.select("doc_id", F.concat_ws("", *[F.col(c).cast("int").cast("string") for c in categories]).alias("labels"))
    rated = rated.where(F.length("labels") == len(categories)).groupBy("doc_id").agg(F.max("labels").alias("labels"))
    counts = {r["labels"]: r["count"] for r in rated.groupBy("labels").count().collect()}
    if not counts:
        return model
    kept, share = F.lit(False), sample_rows / len(counts)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(SAMPLE_SEED)), F.lit(1_000_003)) / 1_000_003
    for value, n in counts.items():
        kept = kept | ((F.col("labels") == value) & (chance < share / n))
    # The sample is bounded, so its ids can be sent to every task.
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(rated.where(kept)), "doc_id")
    rows = texts.select("labels", "text").mapInArrow(
        _feature_batches, "labels string, features array<int>, shape array<double>"
    ).toArrow()
    if not len(rows):
        return model
    values = np.array([[int(c) for c in v] for v in rows["labels"].to_pylist()], float)
    features = [np.array(f, np.int64) for f in rows["features"].to_pylist()]
    shapes = np.array(rows["shape"].to_pylist())
    order = np.lexsort((*shapes.T, *values.T))  # the same model whatever order the rows came in
    order = order[np.random.default_rng(SAMPLE_SEED).permutation(len(order))]
    return model.fit([features[i] for i in order], shapes[order], values[order])


def _score_batches(batches, model):
    seen, table = {}, np.zeros((0, len(model.categories)))
    for batch in row_slices(batches):
        texts = [t or "" for t in batch.column(1).to_pylist()]
        found = []
        for start, stop in text_groups(texts):
            words = [t.split() for t in texts[start:stop]]
            distinct = [list(set(w)) for w in words]
            shapes = np.array([text_shape(t, len(w), len(d)) for t, w, d in zip(texts[start:stop], words, distinct)])
            codes, unique, bounds = word_codes(distinct)
            if len(seen) > _MEMORY:
                seen, table = {}, table[:0]
            rows, new = known_rows(unique, seen)
            table = np.concatenate([table, model.words(new)])
            sums = segment_sums(table[rows][codes], bounds) if len(codes) else np.zeros((stop - start, table.shape[1]))
            found.append(model.probabilities(sums, shapes))
        chances = np.concatenate(found) if found else np.zeros((0, table.shape[1]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, chances.T)], names=["row", *[f"p{k}" for k in range(chances.shape[1])]]
        )


def score_toxicity(docs: DataFrame, model: ToxicityChain, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with a column ``<category>_probability`` for each category."""
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    numbers = range(len(model.categories))
    schema = row_schema(rows, ", ".join(f"p{k} double" for k in numbers))
    return rows.mapInArrow(lambda batches: _score_batches(batches, model), schema).select(
        "row.*", *[F.col(f"p{k}").alias(f"{c}_probability") for k, c in enumerate(model.categories)]
    )

"""Language of whole texts by error-correcting output codes.

Each language gets a codeword of +1 and -1. One binary classifier over letter
n-grams predicts each bit; a text gets the language whose codeword has the
smallest loss, with bits weighted by how well they separate the training
sample. If two codewords lie nearly as close, the text is marked ambiguous.

Classifiers are linear in n-gram frequencies. A word's share in every bit is
computed once per task and summed over the text.

Training uses a bounded sample (``SAMPLE_DOCS``) of the labelled rows it is
given; every row is predicted. Texts that are null or have no letter are
``und`` with score 0; so is every text if no row has a language. An empty table
gives an empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

import re
import zlib
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .linear import fit_logistic
from .words import known_rows, row_schema, row_slices, segment_sums, text_groups, word_codes

SAMPLE_DOCS = 4_000
SAMPLE_SEED = 11
FEATURES = 2_048
UNDETERMINED = "und"
#: Least lead of the best language over the second, as a share of probability.
AMBIGUOUS_LEAD = 0.2

_LETTERS = re.compile(r"[^\W\d_]+")
_MEMORY = 400_000


class _GramNumbers(dict):
    """Feature number of each n-gram met so far; starts anew when it grows too large."""

    def __missing__(self, gram: str) -> int:
        if len(self) > _MEMORY:
            self.clear()
        number = self[gram] = zlib.crc32(gram.encode("utf-8", "surrogatepass")) % FEATURES
        return number


_NUMBERS = _GramNumbers()


def word_grams(word: str) -> list[int]:
    """Feature numbers of the pairs and triples of letters of a word, edges marked, repeats included."""
    grams = []
    for run in _LETTERS.findall(word.lower()):
        if not run.isalpha():  # the pattern also lets number signs such as 1/2 in one character pass
            run = "".join(filter(str.isalpha, run))
            if not run:
                continue
        run = f" {run} "
        grams += map("".join, zip(run, run[1:]))
        grams += map("".join, zip(run, run[1:], run[2:]))
    return [_NUMBERS[g] for g in grams]


def codewords(languages: int) -> np.ndarray:
    """A +1/-1 codeword per language, one column per binary question.

    Up to six languages have every way to part them in two. More get a fixed
    number of random partings, the best of several draws by least distance.
    """
    if languages <= 6:
        sides = [s for s in range(1, 1 << max(languages - 1, 0))] or [0]
        return np.array([[1 if s >> i & 1 else -1 for s in sides] for i in range(languages)])
    rng, best, width = np.random.default_rng(SAMPLE_SEED), None, 10 * int(np.ceil(np.log2(languages)))
    for _ in range(50):
        code = rng.choice([-1, 1], (languages, width))
        least = min(int((a != b).sum()) for a, b in combinations(code, 2))
        if np.all(np.abs(code.sum(0)) < languages) and (best is None or least > best[0]):
            best = (least, code)
    return best[1]


class LanguageModel:
    """Binary classifiers, codewords and bit weights; small enough to send to every task."""

    def __init__(self, languages: list[str], frequencies: np.ndarray, labels: np.ndarray):
        self.languages = languages
        self.code = codewords(len(languages))
        wanted = (self.code[labels] + 1) // 2
        self.weights, self.intercepts = fit_logistic(frequencies, wanted)
        right = ((frequencies @ self.weights + self.intercepts > 0) == wanted).mean(0)
        trust = np.maximum(right - 0.5, 1e-3)
        self.trust = trust / trust.mean()

    def decode(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number, its probability and its lead over the second, from the classifiers' outputs."""
        loss = np.stack([(np.logaddexp(0, -bits * word) * self.trust).sum(1) for word in self.code], axis=1)
        chance = np.exp(loss.min(1, keepdims=True) - loss)
        chance /= chance.sum(1, keepdims=True)
        ranked = np.sort(chance, axis=1)
        lead = ranked[:, -1] - ranked[:, -2] if chance.shape[1] > 1 else np.ones(len(chance))
        return loss.argmin(1), chance.max(1), lead


def _frequency_batches(batches):
    for batch in batches:
        rows = []
        for text in batch.column(1).to_pylist():
            counts = np.zeros(FEATURES, np.float32)
            for start in range(0, len(text), 1_000_000):
                counts += np.bincount(word_grams(text[start : start + 1_000_000]), minlength=FEATURES)
            rows.append((counts / max(counts.sum(), 1)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["lang", "grams"])


def fit_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Fit on about ``sample_docs`` rows of ``docs`` (``doc_id, text, lang``), evenly over languages."""
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = sample_docs / len(counts)
    kept = F.lit(False)
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit(SAMPLE_SEED)), F.lit(1_000_003)) / 1_000_003
    for lang, n in counts.items():
        kept = kept | ((F.col("lang") == lang) & (chance < share / n))
    rows = labelled.where(kept).select("lang", "text").mapInArrow(_frequency_batches, "lang string, grams binary").toArrow()
    order = np.argsort([hash_ for hash_ in map(zlib.crc32, rows["grams"].to_pylist())], kind="stable")
    names = np.array(rows["lang"].to_pylist(), object)[order]
    grams = np.frombuffer(b"".join(rows["grams"].to_pylist()), np.float32).reshape(len(rows), FEATURES)[order]
    languages = sorted(set(names.tolist()))
    return LanguageModel(languages, grams, np.searchsorted(languages, names)) if languages else None


def _word_shares(words: list[str], model: LanguageModel) -> np.ndarray:
    """Each word's sum of weights in every bit, and its number of n-grams."""
    grams = [word_grams(w) for w in words]
    ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, grams), np.int64, len(grams)))])
    flat = np.fromiter(chain.from_iterable(grams), np.int64, int(ends[-1]))
    return np.c_[segment_sums(model.weights[flat], ends), np.diff(ends)]


def _predict_batches(batches, model):
    width = model.weights.shape[1]
    seen, table = {}, np.zeros((0, width + 1))
    for batch in row_slices(batches):
        texts = [t or "" for t in batch.column(1).to_pylist()]
        totals = np.zeros((len(texts), width + 1))
        for start, stop in text_groups(texts):
            codes, distinct, bounds = word_codes([t.split() for t in texts[start:stop]])
            if len(seen) > _MEMORY:
                seen, table = {}, table[:0]
            rows, new = known_rows(distinct, seen)
            table = np.concatenate([table, *(_word_shares(new[i : i + 5_000], model) for i in range(0, len(new), 5_000))])
            totals[start:stop] = segment_sums(table[rows][codes], bounds) if len(codes) else 0
        lettered = totals[:, -1] > 0
        best, chance, lead = model.decode(totals[:, :-1] / np.maximum(totals[:, -1:], 1) + model.intercepts)
        names = np.where(lettered, np.array(model.languages, object)[best], UNDETERMINED)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(names.tolist(), pa.string()),
                pa.array(np.where(lettered, chance, 0.0)),
                pa.array(lettered & (lead < AMBIGUOUS_LEAD)),
            ],
            names=["row", "lang_pred", "score", "ambiguous"],
        )


def predict_languages(docs: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``lang_pred``, ``score`` and ``ambiguous``, from ``text`` alone."""
    if model is None:
        return docs.select(
            *keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous")
        )
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    schema = row_schema(rows, "lang_pred string, score double, ambiguous boolean")
    return rows.mapInArrow(lambda batches: _predict_batches(batches, model), schema).select(
        "row.*", "lang_pred", "score", "ambiguous"
    )


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: a fixed way to hold rows out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts

"""Quality measures against plain counting, and verdicts on made-up good and poor texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from arenalytics.llm import quality
from texts import frame, odd_texts, prose


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        repeated += line in seen and bool(re.search(r"[^\x20\x09-\x0D]", line))
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def noisy(rng, words):
    """Made-up junk: every word carries a tail of symbols."""
    return " ".join(w + rng.choice(["***", "$$$"]) for w in prose(rng, words).split())


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    good = [prose(rng, rng.randint(60, 200)) for _ in range(300)]
    poor = [noisy(rng, rng.randint(60, 200)) for _ in range(60)]
    repeats = ["a b c " * 40, "x y\nx y\n\n\n x y\nx y", "a b c a b c d", "é|é # # <é> \x1c x"]
    return good + poor + odd_texts() + repeats


def ratings(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, score string")


def test_measures_and_verdicts(spark, corpus):
    # Half of the good and poor texts are rated; the others are to be told apart.
    rated = [(i, int(i < 300), "x") for i in range(0, 360, 2)] + [(2, None, "x"), (None, 1, "x"), (9_999, 0, "x")]
    rows = quality.judge_documents(frame(spark, corpus).repartition(4), ratings(spark, rated)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(corpus)))
    for r in rows:
        found = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        assert found == plain_measures(corpus[r.doc_id])
        assert r.base_failed == (found[0] < 50 or 100 * found[4] > 50 * found[0])
        assert not (r.base_failed and r.kept)
        if r.doc_id < 360:
            assert r.kept == (r.doc_id < 300)


def test_score_leaves_out_the_document_itself(spark):
    """Equal to counting everything but the document, whether or not it is trusted."""
    texts = ["a b", "a c d", "b b a", "e f"]
    rows = quality.judge_documents(frame(spark, texts), ratings(spark, [(0, 1, ""), (1, 1, ""), (2, 0, "")]), 64).collect()

    def grams(text):
        words = text.encode().split()
        codes = np.arange(len(words))
        return quality.gram_buckets(codes, words, np.zeros(len(words), int), 64)[1]

    for r in rows:
        def share(ids):
            counts = np.bincount(np.concatenate([np.zeros(0, int), *[grams(texts[i]) for i in ids if i != r.doc_id]]), minlength=64)
            return np.log((counts + 0.5) / (counts.sum() + 32))

        own = grams(texts[r.doc_id])
        assert r.score == pytest.approx((share([0, 1]) - share(range(4)))[own].mean())


def test_threshold_lies_between_the_kinds(spark):
    scores = [(-0.9, False), (-0.5, False), (-0.1, True), (0.2, True), (0.3, False), *[(0.1 * i, True) for i in range(1, 9)]]
    frame_ = spark.createDataFrame(scores, "score double, trusted boolean")
    assert quality.best_threshold(frame_) == pytest.approx(-0.3, abs=0.002)
    assert quality.best_threshold(frame_.where("trusted")) is None


def test_window_keys_stay_exact_with_many_words():
    codes = np.array([0, 1, 2, 3, 0, 1, 2, 4, 0, 1])
    assert quality.repeated_words(codes, 5) == quality.repeated_words(codes, 1 << 40) == 6


def test_without_ratings_and_empty_tables(spark):
    none = ratings(spark, [])
    text = " ".join(map(str, range(60)))
    rows = quality.judge_documents(frame(spark, [text, None, "x"]), none).collect()
    assert {r.doc_id: r.kept for r in rows} == {0: True, 1: False, 2: False}
    assert quality.judge_documents(frame(spark, []), none).count() == 0

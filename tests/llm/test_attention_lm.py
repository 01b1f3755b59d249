"""Attention model: gradients, probabilities, exact counts and held-out gain."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from arenalytics.llm import attention_lm as lm
from arenalytics.llm.subwords import RANK_FILE, vocabulary_path
from arenalytics.llm.words import lower_word_codes
from texts import SYLLABLES, frame, odd_texts


def small_model():
    rng = np.random.default_rng(1)
    opens = np.array([True, True, False, False, True, False, True, False])
    total = np.ones(5)
    pairs = rng.integers(0, 9, (8, 8)).astype(float)
    pairs[:, 7] = 0  # the start follows nothing
    counts = lm.id_counts(total, total, total, pairs, np.arange(5), opens, 3)
    model = lm.AttentionModel(counts, np.array([0, 1, 2, 2, 0, 2, 3, 4]))
    model.weights["out"] += rng.normal(0, 0.3, model.weights["out"].shape).astype("f4")
    model.weights["near"] += rng.normal(0, 0.3, model.weights["near"].shape).astype("f4")
    return model, rng


def test_gradients_equal_differences():
    model, rng = small_model()
    model.weights = {k: v.astype("f8") for k, v in model.weights.items()}
    symbols = rng.integers(0, 7, (3, lm.CONTEXT + lm.SCORED))
    inside = np.ones(symbols.shape, bool)
    inside[0, : lm.CONTEXT], inside[1, -5:] = False, False
    targets = rng.integers(0, 4, (3, lm.SCORED))
    _, slopes = model.gradients(symbols, inside, targets)
    for name, weights in model.weights.items():
        at = tuple(rng.integers(0, n) for n in weights.shape)
        loss = []
        for sign in (1, -1):
            weights[at] += sign * 1e-3
            loss.append(model.gradients(symbols, inside, targets)[0])
            weights[at] -= sign * 1e-3
        assert slopes[name][at] == pytest.approx((loss[0] - loss[1]) / 2e-3, rel=0.02, abs=2e-5), name


def test_what_may_follow_adds_up_to_one_and_only_the_past_counts():
    model, rng = small_model()
    past = np.concatenate([[7], rng.integers(0, 6, 70)])
    # Each symbol in turn as the last one; the chance of what follows the one before must add up.
    total = sum(math.exp(model.score(np.append(past, s), np.array([72]))[0][70]) for s in range(7))
    assert total == pytest.approx(1, abs=1e-3)
    whole = model.score(past, np.array([71]))[0]
    part = model.score(past[:50], np.array([50]))[0]
    assert np.allclose(whole[:49], part[:49], atol=1e-5)


def test_scores_stay_finite_with_large_weights():
    model, rng = small_model()
    for name in ("embed", "out"):
        model.weights[name] *= 40
    symbols = np.concatenate([[7], rng.integers(0, 6, 70)])
    assert all(np.isfinite(s).all() for s in model.score(symbols, np.array([71])))
    assert np.isfinite(model.gradient_sums(np.append(symbols, 6), np.array([72]))).all()


def test_words_found_column_wise_are_those_of_each_text():
    texts = [t or "" for t in odd_texts()] + ["", " \t", "A\x1cb \x85c  D", " \u00c9a\u00a0 b", "a"]
    codes, distinct, bounds = lower_word_codes(texts)
    words = [distinct[int(c)].as_py() for c in codes]
    assert [words[a:b] for a, b in zip(bounds, bounds[1:])] == [lm.text_words(t) for t in texts]
    encoder = lm.SubwordEncoder(vocabulary_path(RANK_FILE))
    ids, lengths = lm._ids(encoder, words)
    alone = encoder.encode([" " + w.decode() for w in words])
    assert ids.tolist() == alone[0].tolist() and lengths.tolist() == alone[1].tolist()


def test_every_position_is_scored_once():
    lengths = np.array([1, 31, 32, 33, 100])
    places, inside = lm.windows(lengths)
    scored = places[:, lm.CONTEXT :][inside[:, lm.CONTEXT :]]
    assert sorted(scored.tolist()) == list(range(int(lengths.sum())))


def test_unigram_scores_are_exact_and_attention_helps_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(lm, "COMMON_WORDS", 300)  # most distinct words take the way through the join
    rng = random.Random(3)
    texts = odd_texts()
    for i in range(600):  # two languages, which only the context tells apart
        own = SYLLABLES[:6] if i % 2 else SYLLABLES[6:]
        texts.append(" ".join("".join(rng.choices(own, k=rng.randint(1, 4))) for _ in range(rng.randint(0, 80))))
    docs = frame(spark, texts)
    held = F.col("doc_id") % 5 == 1
    model, words = lm.fit_language_model(docs.where(~held), vocabulary_path(RANK_FILE))
    rows = {r.doc_id: r for r in lm.score_texts(docs, model, words, ["doc_id"]).collect()}
    split = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(split) if i % 5 != 1 for w in t)
    tokens = sum(counts.values())
    for i, t in enumerate(split):
        base = sum(math.log10((counts[w] + 0.5) / (tokens + 0.5 * (len(counts) + 1))) for w in t)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), tokens)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    # A word's count matters equally whether it is sent to the tasks or joined.
    model.common = {r.word: r.n for r in words.collect()}
    sent = {r.doc_id: r.score for r in lm.score_texts(docs, model, words, ["doc_id"]).collect()}
    assert all(rows[i].score == pytest.approx(sent[i], rel=1e-9) for i in rows)
    model.attention.weights["out"][:] = 0  # the counts alone
    plain = {r.doc_id: r.score for r in lm.score_texts(docs, model, words, ["doc_id"]).collect()}
    unseen = [i for i in rows if i % 5 == 1]
    assert sum(rows[i].score for i in unseen) > 0.97 * sum(plain[i] for i in unseen)


def test_every_training_text_reaches_the_attention_layer(spark, monkeypatch):
    monkeypatch.setattr(lm, "ROUNDS", 3)
    monkeypatch.setattr(lm, "PART_IDS", 1_000)
    positions = []

    def train(model, round_sums):
        positions.extend(round_sums(model, i)[-1] for i in range(3))

    monkeypatch.setattr(lm.AttentionModel, "train", train)
    texts = odd_texts() + [f"w{i % 7}" for i in range(2_500)]
    vocabulary = vocabulary_path(RANK_FILE)
    lm.fit_language_model(frame(spark, texts), vocabulary)
    _, lengths = lm._ids(lm.SubwordEncoder(vocabulary), [w for t in texts for w in lm.text_words(t)])
    assert min(positions) > 0 and sum(positions) == lengths.sum() + len(texts)


def test_without_training_texts(spark):
    docs = frame(spark, ["a b", None])
    model, words = lm.fit_language_model(docs.limit(0), vocabulary_path(RANK_FILE))
    rows = lm.score_texts(docs, model, words, ["doc_id"]).collect()
    assert [(r.n_known, r.train_tokens) for r in rows] == [(0, 0)] * 2 and all(r.score < 0 for r in rows)
    assert lm.score_texts(docs.limit(0), model, words, ["doc_id"]).count() == 0

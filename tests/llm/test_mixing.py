"""Source mixture: targets, closeness and repeatability."""

import random

import pytest

from arenalytics.llm import mixing
from texts import frame, odd_texts, prose


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Share out by weight, fix what is full, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full, target = share * sum(sizes.values()), set(), {}
    while True:
        open_weight = sum(weight[s] for s in names if s not in full)
        target.update({s: left * weight[s] / open_weight for s in names if s not in full})
        over = [s for s in names if s not in full and target[s] > repeats * sizes[s]]
        if not over:
            return target
        for s in over:
            full.add(s)
            target[s] = repeats * sizes[s]
            left -= target[s]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = odd_texts()[:8] + [prose(rng, rng.randint(0, 30)) for _ in range(1500)]
    sources = [rng.choice(["a", "a", "a", "a", "b", "Ä", "Z", None, "c"]) for _ in texts]
    return texts, sources


def test_targets_and_taken_words(spark, corpus):
    texts, sources = corpus
    rows = mixing.mix_sources(frame(spark, texts, sources)).collect()
    words = [len((t or "").encode().split()) for t in texts]
    sizes, taken = dict.fromkeys(sources, 0), dict.fromkeys(sources, 0)
    for n, s in zip(words, sources):
        sizes[s] += n
    target = plain_targets(sizes)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        s = sources[r.doc_id]
        assert r.size == words[r.doc_id] and r.source_size == sizes[s] and 0 <= r.copies <= 2
        assert r.target == pytest.approx(target[s])
        taken[s] += r.copies * r.size
    assert all(abs(taken[s] - target[s]) <= 15 for s in sizes)


def test_same_mix_from_other_partitions_and_nested_budgets(spark, corpus):
    docs = frame(spark, *corpus)
    one = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    again = {r.doc_id: r.copies for r in mixing.mix_sources(docs.repartition(7), bucket_bits=3).collect()}
    small = {r.doc_id: r.copies for r in mixing.mix_sources(docs, share=0.7).collect()}
    assert one == again
    assert all(small[i] <= one[i] for i in one)


def test_empty_tables_and_empty_texts(spark):
    assert mixing.mix_sources(frame(spark, [])).count() == 0
    rows = mixing.mix_sources(frame(spark, [None, ""], ["a", "b"])).collect()
    assert [(r.size, r.target) for r in rows] == [(0, 0.0)] * 2

"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import pytest

from arenalytics.llm import lexical_search
from texts import frame, odd_texts, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs, items, k):
    """Score every document for every item by the definition."""
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    documents, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    found = set()
    for item_id, text in items:
        scores = Counter()
        for term in set(plain_terms(text)):
            holding = [(i, c) for i, c in counts if term in c]
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * len(holding) + 1)))
            for i, c in holding:
                norm = 100 - 50 + (50 * sum(c.values()) * documents) // length
                scores[i] += weight * ((1_000_000_000 * c[term]) // (1000 * c[term] + 20 * norm))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        found |= {(item_id, r + 1, i, -s) for r, (s, i) in enumerate(ranked)}
    return found


def hits(rows):
    return {(r.item_id, r["rank"], r.doc_id, r.score) for r in rows.collect()}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    same = prose(rng, 25)
    texts = odd_texts() + [prose(rng, rng.randint(1, 80)) for _ in range(700)] + [same] * 150 + ["Straße_x-y 3.5 ÄÖ\x00b", "SU,su;Su"]
    items = [(0, prose(rng, 20)), (1, same), (2, "straße 3 5 nowhere"), (3, None), (4, "-- !"), (5, "su su SU"), (6, "one"), (-7, prose(rng, 200))]
    return texts, items


@pytest.mark.parametrize("settings", [{}, {"block_postings": 300}, {"items_at_once": 3}])
def test_equal_to_scoring_every_document(spark, corpus, settings):
    texts, items = corpus
    docs = frame(spark, texts).repartition(3)
    found = lexical_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 50, **settings)
    assert hits(found) == plain_ranking(list(enumerate(texts)), items, 50)


def test_new_accumulators_stop_without_changing_scores():
    """A frequent last term no longer opens documents, yet completes those already found."""
    import numpy as np

    ids = np.arange(100)
    documents = np.r_[[3, 5], np.arange(100)]
    term = np.r_[[0, 0], np.full(100, 1)]
    block = lexical_search.InvertedBlock(ids, documents, term, np.full(102, 10), 2)
    scores, found = block.search([0, 1], np.array([900, 1]), 2, 0)
    assert found.tolist() == [3, 5] and scores.tolist() == [9010, 9010]


def test_repeated_items_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "ba de", 1), (4, "ba de", 1), (4, "ba de", 1), (5, "fi", 1)], "doc_id long, text string, score int")
    items = spark.createDataFrame([(1, "ba"), (1, "fi"), (1, "ba")], "item_id long, text string")
    rows = lexical_search.rank_documents(docs, items, 10).collect()
    assert [(r.item_id, r["rank"]) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 1), (1, 2), (1, 3), (1, 4)]
    assert {r.doc_id for r in rows} == {None, 4, 5}
    assert lexical_search.rank_documents(docs.limit(0), items, 10).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0), 10).count() == 0

"""Classifier chain on made-up categories with held-out texts."""

import random

from arenalytics.llm import toxicity
from texts import frame, odd_texts, prose

# Invented words stand for insults and threats.
INSULTS, THREATS = ["zorgal", "zorgalix", "zorgalum", "quibblo"], ["krazzen", "krazzer"]
KINDS = ["insult", "threat", "any"]


def corpus(rng, n):
    texts, labels = [], []
    for _ in range(n):
        words = prose(rng, rng.choice([5, 40, 40, 2000])).split()
        insult, threat = rng.random() < 0.2, rng.random() < 0.1
        for pool, used in ((INSULTS, insult), (THREATS, threat)):
            for _ in range(3 * used):
                words.insert(rng.randrange(len(words) + 1), rng.choice(pool) + rng.choice(["", ",", "."]))
        texts.append(" ".join(words))
        labels.append((int(insult), int(threat), int(insult or threat)))
    return texts, labels


def test_held_out_texts_of_any_length(spark):
    texts, labels = corpus(random.Random(1), 900)
    docs = frame(spark, texts)
    rated = spark.createDataFrame([(i, *v) for i, v in enumerate(labels[:600])], "doc_id long, insult int, threat int, any int")
    model = toxicity.fit_chain(docs, rated, KINDS)
    rows = toxicity.score_toxicity(docs.where("doc_id >= 600"), model, ["doc_id"]).collect()
    assert len(rows) == 300
    for k, kind in enumerate(KINDS):
        right = sum((r[f"{kind}_probability"] >= 0.5) == labels[r.doc_id][k] for r in rows)
        assert right >= 290, (kind, right)


def test_odd_texts_labels_and_clashing_columns(spark):
    docs = frame(spark, odd_texts()).withColumnRenamed("n_chars", "labels")
    schema = "doc_id long, toxic int"
    for ratings in ([], [(3, None)], [(3, 1)], [(3, 1), (5, 0), (5, 0), (99, 1)]):
        model = toxicity.fit_chain(docs, spark.createDataFrame(ratings, schema), ["toxic"])
        rows = toxicity.score_toxicity(docs, model, docs.columns).collect()
        assert len(rows) == len(odd_texts()) and all(0 <= r.toxic_probability <= 1 for r in rows)
    assert toxicity.score_toxicity(frame(spark, []), model, ["doc_id"]).count() == 0

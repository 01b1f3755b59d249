"""Language prediction on made-up languages with held-out texts."""

import random
from itertools import combinations

import pytest

from arenalytics.llm import language
from texts import frame, odd_texts

LETTERS = {"aa": "abcdef", "bb": "defghi", "cc": "ghijkl", "dd": "klmnab", "ee": "opqrst", "ff": "opqruv", "gg": "xyzäöü"}


def speech(rng, lang, words=30):
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(words))


@pytest.mark.parametrize("names", [["aa", "bb"], ["aa", "bb", "cc", "dd"], list(LETTERS), ["aa"]])
def test_held_out_texts(spark, names):
    rng = random.Random(1)
    langs = [rng.choice(names) for _ in range(300)]
    docs = frame(spark, [speech(rng, lang) for lang in langs], langs=langs)
    model = language.fit_languages(docs.where("doc_id < 200"))
    rows = language.predict_languages(docs.where("doc_id >= 200"), model, ["doc_id"]).collect()
    right = sum(r.lang_pred == langs[r.doc_id] for r in rows)
    assert len(rows) == 100 and right >= 97 and all(0 <= r.score <= 1 for r in rows)


def test_texts_between_two_languages_are_marked(spark):
    rng = random.Random(2)
    docs = frame(spark, [speech(rng, lang) for lang in ("aa", "ee") * 100], langs=["aa", "ee"] * 100)
    model = language.fit_languages(docs)
    both = frame(spark, [speech(rng, "aa", 500) + " " + speech(rng, "ee", n) for n in range(300, 900, 10)])
    flags = [r.ambiguous for r in language.predict_languages(both, model, ["doc_id"]).collect()]
    clear = [r.ambiguous for r in language.predict_languages(docs, model, ["doc_id"]).collect()]
    assert any(flags) and not any(clear)


def test_odd_texts_and_missing_labels(spark):
    texts = [*odd_texts(), "123 !!", "½ ² ①", "x² ①"]
    docs = frame(spark, texts)
    unlabelled = frame(spark, texts, langs=[None] * len(texts))
    assert language.fit_languages(unlabelled) is None
    for model in (language.fit_languages(docs), None):
        rows = {r.doc_id: r for r in language.predict_languages(docs, model, ["doc_id", "lang"]).collect()}
        assert len(rows) == len(texts)
        for i, t in enumerate(texts):
            if model is None or not any(c.isalpha() for c in t or ""):
                assert (rows[i].lang_pred, rows[i].score) == ("und", 0.0)
    assert language.predict_languages(frame(spark, []), None, ["doc_id"]).count() == 0
    assert language.fit_languages(frame(spark, [])) is None


def test_codewords_are_far_apart():
    for n in (3, 5, 6, 7, 12, 30):
        code = language.codewords(n)
        assert len(code) == n and min((a != b).sum() for a, b in combinations(code, 2)) >= 2

"""Small document frames for the tests of this folder. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve".split()


def word(rng):
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))


def prose(rng, words):
    return " ".join(word(rng) for _ in range(words))


def frame(spark, texts, sources=None, langs=None):
    """One row per text with ids from 0."""
    rows = [
        (i, t, langs[i] if langs else "en", sources[i] if sources else "web", len(t or ""))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Null, empty, blank, tiny, very long, repeated and unusual texts."""
    rng = random.Random(5)
    same = prose(rng, 40)
    return [None, "", "  \n\t", "one", "Ä b", same, same, same.upper(), prose(rng, 30_000), "x" * 5000, "a  b \n  c ", "é ü 🙂", "<|endoftext|> end"]

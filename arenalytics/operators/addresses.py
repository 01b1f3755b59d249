"""Finding the place of addresses typed by hand.

Two addresses are compared word by word, in any order, without case, accents
and punctuation. The distance is the fewest changed letters over the best
pairing of their words; words with a digit have to be equal.

Comparing all pairs is avoided by keys that matching addresses must share: the
number of words, the words with digits, and one further word. If up to two
letters may differ in all, then of three letter words at least one is equal. So
each place is filed under its three rarest words. Places with two or one such
words are filed under the forms that are left when up to one or two letters are
dropped, as are the typed words: two words within that distance share a form.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Largest distance at which two addresses count as the same; the keys are made for this value.
MOST_CHANGES = 2

_WORD = re.compile(r"[^\W_]+")
_TEXTS = T.ArrayType(T.StringType())


def address_words(text: str) -> list[str]:
    """Words of an address: runs of letters and decimal digits, in lower case and without accents."""
    plain = (c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(c).startswith("M"))
    kept = (c if c.isalpha() or c.isdecimal() else " " for c in plain)
    return _WORD.findall("".join(kept))


@F.pandas_udf(T.StructType().add("numbers", _TEXTS).add("words", _TEXTS))
def _split(texts: pd.Series) -> pd.DataFrame:
    found = [sorted(address_words(t or "")) for t in texts]
    numbered = [[any(map(str.isdecimal, w)) for w in words] for words in found]
    return pd.DataFrame(
        {
            "numbers": [[w for w, n in zip(words, flags) if n] for words, flags in zip(found, numbered)],
            "words": [[w for w, n in zip(words, flags) if not n] for words, flags in zip(found, numbered)],
        }
    )


def _one_less(word: Column) -> Column:
    """The word without each of its letters in turn."""
    places = F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))


def _forms(filed: Column, count: Column) -> Column:
    """Keys of the words in ``filed`` for an address of ``count`` letter words."""
    one = F.flatten(F.transform(filed, _one_less))
    two = F.flatten(F.transform(one, _one_less))
    forms = F.when(count == 1, F.concat(filed, one, two)).when(count == 2, F.concat(filed, one)).otherwise(filed)
    return F.when(F.size(filed) > 0, F.array_distinct(forms)).otherwise(F.array(F.lit("")))


def _with_words(texts: DataFrame, column: str) -> DataFrame:
    """Distinct sets of words, each with the ``column`` values it stands for."""
    return texts.select(column).where(F.col(column).isNotNull()).distinct().select(column, _split(column).alias("w")).select(
        column, "w.*"
    ).where((F.size("words") > 0) | (F.size("numbers") > 0))


def _numbered(words: str) -> Column:
    """Words with the number of their repeat, so that set operations respect repeated words."""
    return F.expr(f"transform({words}, (w, i) -> struct(w, size(filter(slice({words}, 1, i + 1), v -> v = w)) as n))")


def word_distance(one: str, other: str) -> Column:
    """Distance of two equally long lists of letter words, null above ``MOST_CHANGES``.

    Words that both lists hold may always be paired with each other. At most
    two can remain on either side, as each costs a letter at least.
    """
    rest = lambda a, b: F.transform(F.array_except(_numbered(a), _numbered(b)), lambda x: x["w"])
    left, right = rest(one, other), rest(other, one)
    cost = lambda i, j: F.levenshtein(F.get(left, i), F.get(right, j))
    cheapest = (
        F.when(F.size(left) == 0, 0)
        .when(F.size(left) == 1, cost(0, 0))
        .when(F.size(left) == 2, F.least(cost(0, 0) + cost(1, 1), cost(0, 1) + cost(1, 0)))
    )
    return F.when(cheapest <= MOST_CHANGES, cheapest)


def candidates(typed: DataFrame, places: DataFrame) -> DataFrame:
    """Pairs of typed and stored word lists that share a key; every pair within ``MOST_CHANGES`` is among them."""
    # Rare words first, so that few places stand under one key.
    frequency = places.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = places.select("numbers", "words", F.explode_outer("words").alias("word")).join(frequency, "word", "left")
    by_rarity = F.array_sort(F.collect_list(F.when(F.col("word").isNotNull(), F.struct("n", "word"))))
    filed = ranked.groupBy("numbers", "words").agg(F.slice(by_rarity, 1, MOST_CHANGES + 1)["word"].alias("filed"))
    keyed = lambda rows, words: rows.withColumn("form", F.explode(_forms(F.col(words), F.size("words")))).withColumn("size", F.size("words"))
    theirs = keyed(filed, "filed").select("size", "numbers", "form", F.col("words").alias("place_words"))
    return keyed(typed, "words").join(theirs, ["size", "numbers", "form"]).select("numbers", "words", "place_words").distinct()


def place_addresses(typed: DataFrame, gazetteer: DataFrame, text: str = "address") -> DataFrame:
    """Add ``distance`` and the best place of ``gazetteer`` to every row of ``typed``; nulls where none is near enough.

    The smallest distance wins, then the smallest ``rank``, then the smallest
    ``place_id``.
    """
    fields = [c for c in gazetteer.columns if c not in ("source_address", "rank")]
    known = materialize(_with_words(gazetteer, "source_address"), "place-words")
    best = F.min(F.struct("rank", "place_id", F.struct(*fields).alias("place"))).alias("best")
    places = known.join(gazetteer, "source_address").groupBy("numbers", "words").agg(best)
    asked = materialize(_with_words(typed, text), "typed-words")
    pairs = candidates(asked.select("numbers", "words").distinct(), known.select("numbers", "words").distinct())
    near = pairs.withColumn("distance", word_distance("words", "place_words")).where("distance is not null")
    offered = near.join(places.withColumnRenamed("words", "place_words"), ["numbers", "place_words"])
    chosen = offered.groupBy("numbers", "words").agg(F.min(F.struct("distance", "best.rank", "best.place_id", "best.place")).alias("c"))
    found = asked.join(chosen, ["numbers", "words"]).select(text, "c.distance", "c.place.*")
    return typed.join(found, text, "left").select(*typed.columns, "distance", *fields)

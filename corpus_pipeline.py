"""From raw documents to packed training sequences in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last return the columns of ``docs``. ``run`` writes the result of a stage
before the next one reads it, so a lost executor never repeats earlier stages.

Empty tables pass through every stage. Null and blank texts are rejected by the
first stage, as no language can be told. Null ids and sources are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.llm import language, mixing, packing, simhash, toxicity
from arenalytics.llm.jobs import SEQUENCE_TOKENS, TOXICITY_CATEGORIES
from arenalytics.llm.subwords import vocabulary_path
from arenalytics.runtime import materialize
from arenalytics.tables import table_path


def _whole_rows(docs: DataFrame) -> DataFrame:
    """The text, and all columns of the row in one, so that none can clash with a stage's own."""
    return docs.select(F.struct("*").alias("whole"), "text")


def keep_clear_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; those without one or between two go.

    Without any labelled document to learn from, all texts with a letter stay.
    """
    model = language.fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict_languages(_whole_rows(docs), model, ["whole"])
    return found.where(~F.col("ambiguous") & (F.col("lang_pred") != language.UNDETERMINED)).select("whole.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = toxicity.fit_chain(docs, labels, TOXICITY_CATEGORIES)
    scored = toxicity.score_toxicity(_whole_rows(docs), model, ["whole"])
    return scored.where(F.col("toxic_probability") < toxicity.THRESHOLD).select("whole.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, a null id only if there is no other."""
    # Ids may repeat or be null, so rows are told apart by a written number.
    rows = materialize(_whole_rows(docs).withColumn("row_number", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(rows.select(F.col("row_number").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_number"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_number")
    first = rows.select("row_number", F.col("whole.doc_id").alias("doc_id")).join(groups, "row_number").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row_number"), "row_number", "left_semi").select("whole.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a mixture of the sources by weight takes them."""
    return mixing.draw_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    pieces = packing.token_pieces(docs, vocabulary_path(), SEQUENCE_TOKENS)
    return packing.pack_best_fit(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_clear_language),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

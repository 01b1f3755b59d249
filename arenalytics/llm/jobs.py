"""The operators of this package applied to the tables of a folder.

Each job takes ``(spark, tables_dir)``, reads whole tables and returns one row
per document, piece or hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import run_folder
from ..tables import table_path
from . import (
    attention_lm,
    exact_search,
    language,
    lexical_search,
    mixing,
    packing,
    permutation_index,
    quality,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from .subwords import RANK_FILE, vocabulary_path

SEQUENCE_TOKENS = 2048
SHARDS = 8
TOXICITY_CATEGORIES = ["quality", "toxic"]


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, tables_dir))


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in eight shards that all hold the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, tables_dir).select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.interleave_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_documents(spark, tables_dir), vocabulary_path(), SEQUENCE_TOKENS)
    return packing.pack_best_fit(pieces, SEQUENCE_TOKENS)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mixture of the sources takes from every document."""
    mixed = mixing.mix_sources(_documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report each document's tokens as read back from them."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, tables_dir), path, vocabulary_path())
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, tables_dir)
    held_out = language.id_remainder(F.col("doc_id"), 3) == 1
    model = language.fit_languages(docs.where(~held_out))
    found = language.predict_languages(docs, model, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each labelled category for every document, and whether it counts as toxic."""
    docs = _documents(spark, tables_dir)
    model = toxicity.fit_chain(docs, spark.read.parquet(table_path(tables_dir, "labels")), TOXICITY_CATEGORIES)
    scored = toxicity.score_toxicity(docs, model, ["doc_id"])
    return scored.withColumn("is_toxic", F.col("toxic_probability") >= toxicity.THRESHOLD)


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by integer inner product for every fiftieth vector, among all vectors."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return exact_search.exact_top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty near vectors by inner product for every twentieth vector, among all vectors."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return permutation_index.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 20)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    docs = _documents(spark, tables_dir)
    held_out = language.id_remainder(F.col("doc_id"), 5) == 1
    model, words = attention_lm.fit_language_model(docs.where(~held_out), vocabulary_path(RANK_FILE))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return attention_lm.score_texts(rows, model, words, ["doc_id", "held_out"])


def ranked_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return lexical_search.rank_documents(_documents(spark, tables_dir), items, 50)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it reads like those labelled good."""
    return quality.judge_documents(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels")))

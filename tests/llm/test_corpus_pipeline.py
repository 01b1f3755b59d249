"""Stages of the corpus pipeline on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from texts import frame, odd_texts, prose

#: Names that stages use for their own columns.
CLASHING = ["score", "lang_pred", "ambiguous", "toxic_probability", "row_number", "component_id", "size", "my col", "whole", "sequence_id"]


def test_without_language_labels_texts_with_letters_stay(spark):
    docs = frame(spark, ["ba de fi", None, "", " 12 !", "é", "go lu"], langs=[None] * 6)
    kept = corpus_pipeline.keep_clear_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 4, 5]


def test_one_document_of_each_group_stays_with_repeated_and_null_ids(spark):
    rng = random.Random(4)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    ids = [None, 7, 3, 3, None, None, 5, 5]
    docs = frame(spark, [a, a, a, a, b, b, c, d])
    docs = docs.withColumn("doc_id", F.element_at(F.array(*map(F.lit, ids)), (F.col("doc_id") + 1).cast("int")).cast("long"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 3), (b, None), (c, 5), (d, 5)])


def corpus(spark):
    """Two made-up languages, some rude texts, copies, odd texts and columns that clash with the stages' own."""
    rng = random.Random(6)
    texts = [prose(rng, 60) for _ in range(40)] + [prose(rng, 60).replace("a", "ö").replace("o", "ü") for _ in range(40)]
    texts = [t + " wretchword" * 3 if i % 5 == 0 else t for i, t in enumerate(texts)]
    docs = frame(spark, texts + texts[:4] + odd_texts(), langs=["en"] * 40 + ["xx"] * 40 + [None] * (4 + len(odd_texts())))
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(80)], "doc_id long, quality int, toxic int")
    return docs.select("*", *[F.col("doc_id").alias(c) for c in CLASHING]), labels


def test_filters_keep_clean_rows_unchanged(spark, tmp_path):
    docs, labels = corpus(spark)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.keep_clear_language, corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).count() == 0
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert len(ids & set(range(80))) >= (64 if stage is corpus_pipeline.drop_toxic else 80)
        if stage is corpus_pipeline.drop_toxic:
            assert not ids & set(range(0, 80, 5))


@pytest.mark.parametrize("rows", [None, 0])
def test_whole_run(spark, tmp_path, rows):
    docs, labels = corpus(spark)
    (docs if rows is None else docs.limit(0)).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    if rows == 0:
        assert packed == []
        return
    fill = {}
    for r in packed:
        fill[r.sequence_id] = fill.get(r.sequence_id, 0) + r.length
    assert packed and max(fill.values()) <= corpus_pipeline.SEQUENCE_TOKENS
    clean = {i for i in range(80) if i % 5}
    assert {r.doc_id for r in packed} >= clean and not {r.doc_id for r in packed} & set(range(0, 80, 5))

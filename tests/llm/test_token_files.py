"""Token files: exact round trip, order, partial reads."""

import random

from arenalytics.llm import token_files
from arenalytics.llm.subwords import vocabulary_path
from arenalytics.runtime import run_folder
from test_packing import plain_ids
from texts import frame, odd_texts, prose


def test_round_trip_in_document_order(spark):
    rng = random.Random(1)
    texts = odd_texts() + [prose(rng, rng.randint(0, 50)) for _ in range(200)]
    docs = frame(spark, texts).repartition(5)
    path = run_folder(spark, "round-trip")
    token_files.write_token_files(docs, path, vocabulary_path())
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, ids in zip(rows, plain_ids(texts), strict=True):
        assert (row.start, row.n_tokens, list(row.ids)) == (start, len(ids), ids)
        start += len(ids)
    some = token_files.read_token_files(spark, path, first_id=10, last_id=12)
    assert {r.doc_id: r.start for r in some.collect()} == {r.doc_id: r.start for r in rows[10:13]}


def test_partial_reads_leave_ids_unread(spark):
    path = run_folder(spark, "partial")
    token_files.write_token_files(frame(spark, ["a b", None]), path, vocabulary_path())
    counts = token_files.read_token_files(spark, path, first_id=1).select("doc_id", "start", "n_tokens")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(doc_id,1)" in plan and "ids" not in plan.split("ReadSchema")[1]


def test_empty_table(spark):
    path = run_folder(spark, "empty")
    token_files.write_token_files(frame(spark, []), path, vocabulary_path())
    assert token_files.token_checksums(token_files.read_token_files(spark, path)).count() == 0

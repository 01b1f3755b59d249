"""Interleaved shards: sizes, slots and mixture."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from arenalytics.llm import sharding
from arenalytics.runtime import run_folder
from texts import frame


def test_every_shard_has_the_mixture(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "mid", "small", None], [60, 25, 10, 5], k=2003)
    docs = frame(spark, [f"text {i}" for i in range(len(sources))], sources)
    rows = sharding.interleave_shards(docs, 8, bucket_rows=50).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(sources)))
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.shard][r.source] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, n in Counter(sources).items():
        assert all(abs(mixture[s][source] - n / 8) <= 2 for s in range(8))
    again = sharding.interleave_shards(docs.repartition(5), 8, bucket_rows=50).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}


def test_repeated_rows_clashing_columns_and_few_rows(spark):
    docs = frame(spark, ["a", "a", None], ["s", "s", None]).withColumns({"shard": F.lit(9), "bucket": F.lit("kept")})
    rows = sharding.interleave_shards(docs.union(docs), 8).collect()
    assert len(rows) == 6 and {r.bucket for r in rows} == {"kept"}
    assert Counter(r.shard for r in rows).most_common(1)[0][1] == 1
    assert sharding.interleave_shards(frame(spark, []), 8).count() == 0


def test_written_shards(spark):
    docs = frame(spark, [str(i) for i in range(50)], ["a", "b"] * 25)
    path = run_folder(spark, "shards")
    sharding.write_shards(sharding.interleave_shards(docs, 4), path)
    assert {r["shard"]: r["count"] for r in spark.read.parquet(path).groupBy("shard").count().collect()} == {
        0: 13, 1: 12, 2: 13, 3: 12
    }

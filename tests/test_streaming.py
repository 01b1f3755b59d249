"""Streaming jobs over small landing folders: restarts, late rows and arrival order."""

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from arenalytics.operators import attendance as att
from arenalytics.operators import catalog as cat
from arenalytics.operators import cleaning
from arenalytics.sources.sessions import conform_session_columns
from arenalytics.streaming import catalog as stream_catalog
from arenalytics.streaming import sessions as stream_sessions
from arenalytics.tables import PROVIDER_LISTINGS_SCHEMA, PROVIDERS_SCHEMA, RAW_SESSION_SCHEMA
from helpers import raw_rows, session


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_ingest_is_exactly_once_across_restarts(spark, tmp_root):
    root = f"{tmp_root}/ingest"
    first = raw_rows(spark, [session(i, "a", 2020, duration=d) for i, d in [(1, 5), (2, 0), (3, 7), (3, 7)]])
    second = raw_rows(spark, [session(i, "Atelier QA" if i == 5 else "b", 2021) for i in (4, 5, 6)])
    land(first, f"{root}/landing")
    stream_sessions.ingest_valid_sessions(spark, f"{root}/landing", f"{root}/table", f"{root}/ckpt")
    stream_sessions.ingest_valid_sessions(spark, f"{root}/landing", f"{root}/table", f"{root}/ckpt")
    land(second, f"{root}/landing")
    stream_sessions.ingest_valid_sessions(spark, f"{root}/landing", f"{root}/table", f"{root}/ckpt", files_per_batch=1)
    got = sorted(r.id for r in spark.read.parquet(f"{root}/table").collect())
    assert got == [1, 3, 3, 4, 6]


def test_stream_fails_with_too_few_columns(spark, tmp_root):
    narrow = T.StructType(RAW_SESSION_SCHEMA.fields[:20])
    folder = f"{tmp_root}/narrow"
    land(spark.createDataFrame([], narrow), folder)
    with pytest.raises(ValueError):
        stream_sessions.valid_session_stream(spark, folder, schema=narrow)


def test_live_attendance_counts_late_rows_in_their_year(spark, tmp_root):
    root = f"{tmp_root}/live"
    early = [session(1, "a", 2020), session(2, "a", 2021), session(3, "b", 2021), session(4, "b", 2022)]
    late = [session(5, "b", 2019), session(6, "a", 2021)]
    land(raw_rows(spark, early), f"{root}/landing")
    stream_sessions.live_attendance(spark, f"{root}/landing", f"{root}/result", f"{root}/ckpt", state_partitions=2)
    got = sorted(tuple(r) for r in stream_sessions.current_attendance(spark, f"{root}/result").collect())
    assert got == [(2021, "a", 1), (2022, "b", 1)]
    land(raw_rows(spark, late), f"{root}/landing")
    stream_sessions.live_attendance(spark, f"{root}/landing", f"{root}/result", f"{root}/ckpt", state_partitions=2)
    got = sorted(tuple(r) for r in stream_sessions.current_attendance(spark, f"{root}/result").collect())
    everything = cleaning.valid_sessions(cleaning.exclude_test_venues(conform_session_columns(raw_rows(spark, early + late))))
    assert got == sorted(tuple(r) for r in att.established_attendance(everything).collect())
    assert got == [(2021, "a", 2), (2021, "b", 1), (2022, "b", 1)]


def test_live_attendance_writes_changed_venues_only(spark, tmp_root):
    root = f"{tmp_root}/changes"
    run = lambda: stream_sessions.live_attendance(spark, f"{root}/landing", f"{root}/result", f"{root}/ckpt", state_partitions=2)
    written = lambda: sorted(tuple(r) for r in spark.read.parquet(f"{root}/result").collect())
    land(raw_rows(spark, [session(1, "a", 2020), session(2, "a", 2021), session(3, "b", 2021), session(4, "b", 2022)]), f"{root}/landing")
    run()
    run()  # nothing new has landed
    assert written() == [(2021, "a", 1), (2022, "b", 1)]
    land(raw_rows(spark, [session(5, "a", 2021)]), f"{root}/landing")
    run()
    assert written() == [(2021, "a", 1), (2021, "a", 2), (2022, "b", 1)]


def test_catalog_upsert_is_independent_of_arrival_order(spark, tmp_root):
    providers = spark.createDataFrame([("P", 1, "#000", None, ["key"], "addr_phone_coords")], PROVIDERS_SCHEMA)
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    files = [
        (1, "P", t1, {"k": ["old", "01", [1, 2]], "j": ["j-only", "02", "err"]}),
        (2, "P", t3, {"k": ["newest", "03", [3, 4]]}),
        (3, "P", t2, {"k": ["middle", "04", [5, 6]], "m": ["m", None, [7, 8]]}),
    ]
    frames = [spark.createDataFrame([(i, p, t, json.dumps(b))], PROVIDER_LISTINGS_SCHEMA) for i, p, t, b in files]
    expected = sorted(tuple(r) for r in cat.catalog(frames[0].unionByName(frames[1]).unionByName(frames[2]), providers).collect())
    results = []
    for name, order in (("fwd", [0, 1, 2]), ("rev", [2, 1, 0])):
        root = f"{tmp_root}/upsert-{name}"
        last = None
        for i in order:
            land(frames[i], f"{root}/landing")
            q = stream_catalog.upsert_catalog(spark, f"{root}/landing", providers, f"{root}/table", f"{root}/ckpt")
            ids = [p["batchId"] for p in q.recentProgress if p.get("numInputRows", 0) > 0]
            last = max(ids) if ids else last
        results.append(sorted(tuple(r) for r in stream_catalog.latest_catalog(spark, f"{root}/table", last).collect()))
    assert results[0] == results[1] == expected

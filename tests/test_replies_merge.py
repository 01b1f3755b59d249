"""Stored-reply resolution and keyed merges."""

import datetime as dt
import json
from pathlib import Path

from arenalytics.functions.text import ustrip
from arenalytics.operators import replies as rep
from arenalytics.operators.enrich import ask_in_rounds, unresolved
from arenalytics.operators.geocoding import ADMIN_COLUMNS, PLACE_COLUMNS
from arenalytics.plans import replies
from arenalytics.sources.results import read_result
from arenalytics.streaming.merge import merge_latest, merge_sessions
from arenalytics.tables import LOOKUP_REPLIES_SCHEMA

T = dt.datetime(2024, 1, 1)


def test_resolution_classes(spark):
    ok_geo = json.dumps({"address": "X", "latitude": 1.0, "longitude": 2.0, "address_components": []})
    zero = json.dumps({"status": "ZERO_RESULTS", "results": []})
    limit = json.dumps({"status": {"value": 18, "message": "limit"}})
    none = json.dumps({"status": {"value": 15, "message": "no result"}})
    ok_admin = json.dumps({"countryCode": "FR", "adminName1": "R", "geonames": [{"adminCodes1": {"ISO3166_2": "HDF"}}]})
    rows = [
        (1, "geocode", "a", T, 500, None), (2, "geocode", "a", T, 200, ok_geo),
        (3, "geocode", "b", T, 429, None),
        (4, "geocode", "c", T, 200, zero),
        (5, "admin", "1,2", T, 200, limit), (6, "admin", "1,2", T, 200, ok_admin),
        (7, "admin", "3,4", T, 200, none), (8, "admin", "5,6", T, 404, None),
    ]
    df = spark.createDataFrame(rows, LOOKUP_REPLIES_SCHEMA)
    got = {(r.service, r.request_key): (r.attempts, r.final_reply_id, r.outcome) for r in rep.resolve_lookup_replies(df).collect()}
    assert got == {
        ("geocode", "a"): (2, 2, "ok"), ("geocode", "b"): (1, None, "failed"), ("geocode", "c"): (1, 4, "not_found"),
        ("admin", "1,2"): (2, 6, "ok"), ("admin", "3,4"): (1, 7, "not_found"), ("admin", "5,6"): (1, 8, "not_found"),
    }
    outcomes = {r.reply_id: (r.outcome, r.iso_3166_2) for r in rep.parse_admin_replies(df).collect()}
    assert outcomes == {5: ("retry", None), 6: ("ok", "HDF"), 7: ("error", None), 8: ("error", None)}


def test_merge_latest_is_order_independent(spark, tmp_root):
    a = spark.createDataFrame([("p", "k", 1, 10, "old"), ("p", "j", 1, 11, "j1")], "provider string, key string, ts int, file_id int, v string")
    b = spark.createDataFrame([("p", "k", 2, 12, "new"), ("p", "j", 0, 13, "stale")], a.schema)
    one = merge_latest(spark, f"{tmp_root}/m1", 0, a, ["provider", "key"], ["ts", "file_id"])
    one = merge_latest(spark, f"{tmp_root}/m1", 1, b, ["provider", "key"], ["ts", "file_id"])
    two = merge_latest(spark, f"{tmp_root}/m2", 0, b, ["provider", "key"], ["ts", "file_id"])
    two = merge_latest(spark, f"{tmp_root}/m2", 1, a, ["provider", "key"], ["ts", "file_id"])
    first_result = sorted(map(tuple, one.collect()))
    assert first_result == sorted(map(tuple, two.collect())) == [("p", "j", 1, 11, "j1"), ("p", "k", 2, 12, "new")]
    again = merge_latest(spark, f"{tmp_root}/m1", 1, b, ["provider", "key"], ["ts", "file_id"])
    assert sorted(map(tuple, again.collect())) == first_result


def test_merge_sessions_keeps_one_row_per_id_newest_wins(spark, tmp_root):
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id bigint, location string")
    second = spark.createDataFrame([(2, "b2"), (3, "c")], first.schema)
    for _ in range(2):  # repeating a merge changes nothing
        merge_sessions(f"{tmp_root}/s", first.where("id < 2 or location = 'b'"))
        merged = merge_sessions(f"{tmp_root}/s", second)
        assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "b2"), (3, "c")]


def test_merge_sessions_rewrites_only_touched_ranges(spark, tmp_root):
    root = f"{tmp_root}/ranges"
    files = lambda part: sorted(p.name for p in Path(f"{root}/bucket={part}").glob("*.parquet"))
    first = spark.createDataFrame([(1, "a"), (2_500_000, "b")], "id bigint, location string")
    merge_sessions(root, first)
    untouched, touched = files(0), files(2)
    merged = merge_sessions(root, spark.createDataFrame([(2_500_000, "b2"), (2_600_000, "c")], first.schema))
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2_500_000, "b2"), (2_600_000, "c")]
    assert files(0) == untouched and files(2) != touched


def test_merging_no_sessions_gives_an_empty_table(spark, tmp_root):
    none = spark.createDataFrame([], "id bigint, location string")
    merge_sessions(f"{tmp_root}/none", none)
    assert merge_sessions(f"{tmp_root}/none", none).collect() == []


def reply(i, service, key, http, **body):
    return i, service, key, T, http, json.dumps(body) if body else None


def test_lookups_ask_again_only_for_passing_failures(spark):
    """Made-up replies: retried, given up after three attempts, final failures, and keys nobody answers."""
    place = dict(address="1 Rue X", latitude=1.5, longitude=-2.0, address_components=[{"long_name": "Y", "types": ["locality"]}])
    rows = [
        reply(9, "geocode", "late", 200, **place), reply(3, "geocode", "late", 429), reply(5, "geocode", "late", 503),
        *[reply(10 + i, "geocode", "tired", 500) for i in range(3)], reply(20, "geocode", "tired", 200, **place),
        reply(30, "geocode", "zero", 200, status="ZERO_RESULTS", results=[]), reply(31, "geocode", "zero", 200, **place),
        reply(40, "geocode", "once", 500), reply(41, "geocode", "gone", 404),
    ]
    stored = spark.createDataFrame(rows, LOOKUP_REPLIES_SCHEMA)
    keys = spark.createDataFrame([(k,) for k in ["late", "late", "tired", "zero", "once", "gone", "never", None]], "address string")
    asked = []

    def counted(waiting, attempt):
        asked.append(sorted(r.address for r in waiting.collect()))
        return rep.recorded_geocoder(stored)(waiting, attempt)

    settled = ask_in_rounds(keys, counted)
    found = {r.address: (r.attempts, r.outcome, r.reason, r.latitude, r.city) for r in settled.collect()}
    assert found == {
        "late": (3, "ok", None, 1.5, "Y"), "tired": (3, "retry", "HTTP 500", None, None),
        "zero": (1, "not_found", "ZERO_RESULTS", None, None), "once": (2, "not_found", "no reply", None, None),
        "gone": (1, "not_found", "HTTP 404", None, None), "never": (1, "not_found", "no reply", None, None),
    }
    assert asked == [["gone", "late", "never", "once", "tired", "zero"], ["late", "once", "tired"], ["late", "tired"]]
    assert {r.address for r in unresolved(settled).collect()} == set(found) - {"late"}


def test_points_are_compared_as_numbers(spark):
    rows = [
        reply(1, "admin", "48.80,2.0", 200, status={"value": 18, "message": "hourly limit"}),
        reply(2, "admin", "48.8,2", 200, countryCode="FR", adminName1="R", geonames=[{"adminCodes1": {"ISO3166_2": "HDF"}}]),
        reply(3, "admin", "1,1", 200, status={"value": 15, "message": "no result"}), reply(4, "admin", "odd", 200, countryCode="XX"),
    ]
    points = spark.createDataFrame([(48.8, 2.0), (1.0, 1.0), (None, 2.0)], "latitude double, longitude double")
    settled = ask_in_rounds(points, rep.recorded_subdivisions(spark.createDataFrame(rows, LOOKUP_REPLIES_SCHEMA)))
    found = {(r.latitude, r.attempts, r.outcome, r.reason, r.country_iso2, r.iso_3166_2) for r in settled.collect()}
    assert found == {(48.8, 2, "ok", None, "FR", "HDF"), (1.0, 1, "not_found", "no result", None, None)}


def test_sessions_enriched_by_lookup_keep_their_rows(spark, sf001):
    rows = replies.enrich_sessions_by_lookup(spark, sf001)
    before = replies.attach_places_from_replies(spark, sf001)
    assert rows.count() == before.count()
    texts = rows.select(ustrip("location").alias("text"), *[c for c in rows.columns if c in PLACE_COLUMNS + ADMIN_COLUMNS]).distinct()
    assert texts.groupBy("text").count().where("count > 1").count() == 0
    assert rows.where("iso_3166_2 is not null").count() > 0
    report = read_result(spark, "unresolved_lookups")
    assert report.where("reason is null or attempts > 3 or outcome = 'ok'").count() == 0

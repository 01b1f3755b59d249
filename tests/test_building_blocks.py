"""Smaller building blocks: standalone filters, array helpers, provider union, preview, lookups."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenalytics.functions.text import as_array, zip_by_position
from arenalytics.operators import cleaning
from arenalytics.operators.catalog import union_providers
from arenalytics.operators.enrich import TransientLookupError, enrich_distinct


def test_standalone_validity_filters_compose_to_strict(spark):
    s = dt.datetime(1900, 1, 1)
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 10, t, t, 5), (2, 15, t, t, 5), (3, None, None, t, 5), (4, 10, s, t, 5), (5, 10, t, t, 3600), (6, 10, t, t, None)]
    df = spark.createDataFrame(rows, "id int, state int, start timestamp_ntz, end timestamp_ntz, duration bigint")
    chained = cleaning.filter_duration(cleaning.exclude_sentinel_times(cleaning.exclude_error_states(df)))
    assert sorted(r.id for r in chained.collect()) == sorted(r.id for r in cleaning.valid_sessions(df, strict=True).collect()) == [1, 3]


def test_drop_unopened_and_standardize_missing(spark):
    df = spark.createDataFrame([("A",), ("B Coming soon",), (None,), ("n/a",)], "label string")
    assert [r.label for r in cleaning.drop_unopened(df, "label").collect()] == ["A", None, "n/a"]
    assert [r.label for r in cleaning.standardize_missing(df, ["label"], ["n/a"]).collect()] == ["A", "B Coming soon", None, None]


def test_preview_rows_orders_and_limits(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(10)], "k int, v int")
    got = [tuple(r) for r in cleaning.preview_rows(df, ["v"], [F.desc("v")], F.col("k") == 0, n=2).collect()]
    assert got == [(1, 9), (2, 6)]


def test_as_array_and_zip_by_position(spark):
    df = spark.createDataFrame([('["a", "b"]', ["n1", "n2", "n3"], ["x", "y"]), ("plain", [], ["x"]), (None, None, ["x"])],
                               "s string, a array<string>, b array<string>")
    rows = df.select(as_array("s").alias("arr"), zip_by_position("a", "b").alias("z")).collect()
    assert rows[0].arr == ["a", "b"] and rows[1].arr == ["plain"] and rows[2].arr is None
    assert [(p.left, p.right) for p in rows[0].z] == [("n1", "x"), ("n2", "y")]
    assert rows[1].z == [] and rows[2].z is None


def test_union_providers_tags_and_fills(spark):
    a = spark.createDataFrame([("k1", "p1")], "key string, phone string")
    b = spark.createDataFrame([("k1", "addr")], "key string, address string")
    got = sorted(tuple(r) for r in union_providers({"A": a, "B": b}).select("provider", "key", "phone", "address").collect())
    assert got == [("A", "k1", "p1", None), ("B", "k1", None, "addr")]


def test_enrich_distinct_retries_and_keeps_rows(spark, tmp_path):
    met = str(tmp_path)  # shared by all worker processes

    def flaky_resolver(name):
        # made-up lookup: fails once transiently for names starting with "t", permanently for "x"
        import os

        if name.startswith("x"):
            return None
        if name.startswith("!"):
            raise ValueError("a mistake in the resolver")
        if name.startswith("t"):
            marker = os.path.join(met, name)
            if not os.path.exists(marker):
                open(marker, "w").close()
                raise TransientLookupError("try later")
        return {"size": len(name)}

    df = spark.createDataFrame([("ab",), ("ab",), ("tcd",), ("xyz",), (None,)], "name string")
    schema = T.StructType([T.StructField("size", T.LongType())])
    out = enrich_distinct(df, ["name"], flaky_resolver, schema, backoff=0.01, partitions=2)
    got = sorted(((r.name or ""), r.size) for r in out.collect())
    assert got == [("", None), ("ab", 2), ("ab", 2), ("tcd", 3), ("xyz", None)]
    with pytest.raises(Exception, match="a mistake in the resolver"):
        enrich_distinct(spark.createDataFrame([("!",)], "name string"), ["name"], flaky_resolver, schema).count()


def test_url_builders(spark):
    from arenalytics.functions.urls import absolute_url, from_template, rewrite_path

    df = spark.createDataFrame([("/a/b", "https://h.example/x?y=1", "https://h.example/locations/z")], "href string, page string, u string")
    r = df.select(
        absolute_url("href", "page").alias("abs"),
        rewrite_path("u", "/locations/", "/venue/").alias("rw"),
        from_template("https://h.example/{}/info", F.lit("fr")).alias("tpl"),
    ).collect()[0]
    assert (r.abs, r.rw, r.tpl) == ("https://h.example/a/b", "https://h.example/venue/z", "https://h.example/fr/info")


def test_rank_selected_providers_and_collision_variants(spark):
    from arenalytics.operators import catalog as cat
    from arenalytics.operators.geocoding import coordinate_collisions
    from arenalytics.tables import PROVIDERS_SCHEMA

    providers = spark.createDataFrame(
        [("A", 1, "#1", None, ["key"], "coords_only"), ("B", 2, "#2", "u", ["key"], "coords_only")], PROVIDERS_SCHEMA
    )
    catalog = spark.createDataFrame([("A", "k", 1.0, 2.0), ("B", "j", 3.0, 4.0), ("B", "i", 5.0, 6.0)],
                                    "provider string, key string, latitude double, longitude double")
    assert [tuple(r) for r in cat.rank_providers(catalog, providers, active=["A"]).collect()] == [(1, "A", 1, None)]
    placed = spark.createDataFrame([("v", 1.0, 1.0), ("v", 1.0, 1.0), ("w", 2.0, 2.0), ("x", 2.0, 2.0)],
                                   "location string, latitude double, longitude double")
    assert sorted(r.latitude for r in coordinate_collisions(placed).collect()) == [2.0]
    assert sorted(r.latitude for r in coordinate_collisions(placed, distinct=False).collect()) == [1.0, 2.0]


def test_broadcast_only_within_the_budget(spark):
    from arenalytics import runtime

    small = spark.range(10).withColumn("s", F.lit("x"))
    assert runtime.row_limit(small) == runtime.BROADCAST_BYTES_LIMIT // (8 + 64 + 16)
    marked = runtime.broadcast_if_small(small)
    unmarked = runtime.broadcast_if_small(small, limit=5)
    plan = lambda df: df._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in plan(marked).lower()
    assert "broadcast" not in plan(unmarked).lower()


def test_dimensions_are_measured_by_their_texts(spark, monkeypatch):
    from arenalytics import runtime

    short = spark.range(100).selectExpr("id", "'ab' as name")
    assert runtime.measured_bytes(short) == 100 * (8 + 16 + 16 + 2)
    assert runtime.measured_bytes(short.selectExpr("id", "repeat(name, 500) as name")) == 100 * (8 + 16 + 16 + 1000)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES_LIMIT", 100 * 60)
    plan = lambda dim: spark.range(5).join(runtime.bounded_dimension(dim), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan(short) and "broadcast" not in plan(short.withColumn("name", F.repeat("name", 500)))

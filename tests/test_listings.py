"""Listing files: parsing, layouts, placeholders, latest entry and exports."""

import datetime as dt
import json

from arenalytics.operators import catalog as cat
from arenalytics.plans.catalog import CATALOG_SCHEMA
from arenalytics.sources import sinks
from arenalytics.sources.listings import read_listing_files
from arenalytics.tables import PROVIDER_LISTINGS_SCHEMA, PROVIDERS_SCHEMA

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)


def providers(spark):
    rows = [
        ("P5", 1, "#111", None, ["key", "phone"], "contact5"),
        ("PL", 2, "#222", "https://pl.example/", ["key", "address", "phone"], "lists_site_coords"),
        ("PC", 3, "#333", None, ["key"], "coords_only"),
        ("PK", 4, "#444", None, ["key", "phone"], "phone_coords"),
        ("PA", 5, "#555", None, ["address"], "addr_phone_coords"),
    ]
    return spark.createDataFrame(rows, PROVIDERS_SCHEMA)


def listings(spark, files):
    rows = [(i, p, t, json.dumps(body, ensure_ascii=False)) for i, (p, t, body) in enumerate(files, start=1)]
    return spark.createDataFrame(rows, PROVIDER_LISTINGS_SCHEMA)


def test_read_listing_files_keeps_keys_and_slot_types(spark):
    files = [("P5", T1, {"a.b/é": ["x", None, [1.5, 2], 3], "solo": "text", "empty": []}), ("P5", T2, {})]
    got = {r.key: r.slots for r in read_listing_files(listings(spark, files)).collect()}
    assert set(got) == {"a.b/é", "solo", "empty"}
    assert got["a.b/é"][:2] == ["x", None]
    assert json.loads(got["a.b/é"][2]) == [1.5, 2] and json.loads(got["a.b/é"][3]) == 3
    assert got["solo"] == ["text"] and got["empty"] == []


def test_normalize_layouts_placeholders_and_coordinates(spark):
    files = [
        ("P5", T1, {"k1": ["0102", "Email non trouvé", "s", "1 rue A", [48.5, 2]], "k2": ["Erreur de chargement"]}),
        ("PL", T1, {"k3": [["1 rue B", "x"], "0203", "site", "Adresse vide"], "k4": [[], [], "s", [1, 2, 3]]}),
        ("PC", T1, {"k5": [[10, 20]], "k6": ["Erreur géocodage : ZERO_RESULTS"]}),
        ("PK", T1, {"8 rue C": ["0304", ["a", "b"]]}),
    ]
    rows = {r.key: r for r in cat.normalize_listings(listings(spark, files), providers(spark)).collect()}
    assert (rows["k1"].phone, rows["k1"].email, rows["k1"].address, rows["k1"].latitude) == ("0102", None, "1 rue A", 48.5)
    assert rows["k2"].phone is None and rows["k2"].no_address
    assert (rows["k3"].address, rows["k3"].phone, rows["k3"].latitude) == ("1 rue B", "0203", None)
    assert rows["k4"].address is None and rows["k4"].latitude is None
    assert (rows["k5"].latitude, rows["k5"].longitude) == (10.0, 20.0)
    assert rows["8 rue C"].address == "8 rue C" and rows["8 rue C"].latitude is None


def test_latest_entry_and_status(spark):
    files = [
        ("PA", T1, {"v": ["old", "01", [1, 1]], "w": [" ", "02", "err"], "x": ["addr", "03", "err"]}),
        ("PA", T2, {"v": ["new", "01", "err"]}),
        ("PA", T2, {"v": ["tie-larger-file", "01", [2, 2]]}),
        ("PC", T1, {"y": ["err"]}),
    ]
    got = {r.key: (r.address, r.geocode_status) for r in cat.catalog(listings(spark, files), providers(spark)).collect()}
    assert got == {
        "v": ("tie-larger-file", "ok"),
        "w": (" ", "empty_address"),
        "x": ("addr", "not_found"),
        "y": (None, "no_address"),
    }


def test_csv_and_json_lines_round_trip_odd_values(spark, tmp_root):
    # made-up values chosen to stress quoting, line breaks and Unicode
    rows = [
        ("P,1", 'k "quoted"', "", None, " lead", "line1\nline2\r\nend", 1.25, -0.5, "ok"),
        ("Pé", "k🎮", "01 02", "a@b", None, "tab\there", None, None, "not_found"),
    ]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    sinks.export_csv(df, f"{tmp_root}/csv")
    back = sinks.read_csv(spark, f"{tmp_root}/csv", CATALOG_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    sinks.write_json_lines(df, f"{tmp_root}/jsonl")
    back = sinks.read_json_lines(spark, f"{tmp_root}/jsonl", CATALOG_SCHEMA).select(*CATALOG_SCHEMA.fieldNames())
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    text = spark.read.text(f"{tmp_root}/jsonl").collect()[0].value
    assert "null" in text or all(v is not None for v in rows[0])


def test_repeated_key_within_a_file_keeps_its_last_occurrence(spark):
    body = '{"k": ["first", "01", [1, 1]], "j": ["x", "02", "err"], "k": ["last", "03", [2, 2]]}'
    rows = [(1, "PA", T1, body)]
    df = spark.createDataFrame(rows, PROVIDER_LISTINGS_SCHEMA)
    got = {r.key: (r.address, r.latitude) for r in cat.catalog(df, providers(spark)).collect()}
    assert got == {"k": ("last", 2.0), "j": ("x", None)}

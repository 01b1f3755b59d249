"""Geocoding, point-in-polygon and holiday flags on hand-built tables."""

import datetime as dt


from arenalytics.functions.text import match_key, ustrip
from arenalytics.operators import geocoding as geo
from arenalytics.operators.holidays import flag_holidays
from arenalytics.tables import BOUNDARIES_SCHEMA, GAZETTEER_SCHEMA, HOLIDAY_CALENDAR_SCHEMA


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"lon": float(x), "lat": float(y)} for x, y in pts]


def test_strip_and_match_key_follow_unicode_white_space(spark):
    df = spark.createDataFrame([(" \tLumen  Arena ",), ("   ",), (None,)], "s string")
    got = df.select(ustrip("s").alias("a"), match_key("s").alias("k")).collect()
    assert [tuple(r) for r in got] == [("Lumen  Arena", "lumen arena"), ("", ""), (None, None)]


def test_gazetteer_prefers_france_then_rank(spark):
    gaz = spark.createDataFrame(
        [
            ("Alpha", 1, "Alpha DE", 1.0, 1.0, None, "c", "d", "r", "Allemagne"),
            ("alpha ", 2, "Alpha FR", 2.0, 2.0, "75000", "c", "d", "r", "France"),
            ("Beta", 2, "Beta 2", 3.0, 3.0, None, "c", "d", "r", "Suisse"),
            ("BETA", 1, "Beta 1", 4.0, 4.0, None, "c", "d", "r", "Belgique"),
        ],
        GAZETTEER_SCHEMA,
    )
    addresses = spark.createDataFrame([("ALPHA",), ("Beta",), ("Gamma",)], "address string")
    got = {r.address: r.formatted_address for r in geo.geocode_addresses(addresses, gaz).collect()}
    assert got == {"ALPHA": "Alpha FR", "Beta": "Beta 1", "Gamma": None}


def boundaries(spark):
    outer_with_hole = [ring((0, 0), (10, 0), (0, 10)), ring((1, 1), (3, 1), (1, 3))]
    enclave = [ring((1, 1), (3, 1), (1, 3))]
    other_triangle = [ring((10, 0), (10, 10), (0, 10))]
    return spark.createDataFrame(
        [(2, "FR", "Outer", outer_with_hole), (5, "FR", "Enclave", enclave), (7, "BE", "Upper", other_triangle)],
        BOUNDARIES_SCHEMA,
    )


def test_reverse_geocode_even_odd_with_holes_and_triangles(spark):
    pts = spark.createDataFrame(
        [(0.5, 0.5), (1.5, 1.5), (8.0, 8.0), (3.0, 8.0), (50.0, 50.0)], "latitude double, longitude double"
    )
    got = {(r.latitude, r.longitude): r.admin1_name for r in geo.reverse_geocode(pts, boundaries(spark)).collect()}
    assert got == {
        (0.5, 0.5): "Outer",
        (1.5, 1.5): "Enclave",
        (8.0, 8.0): "Upper",
        (3.0, 8.0): "Upper",
        (50.0, 50.0): None,
    }


def test_overlap_takes_smallest_boundary_id(spark):
    square = [ring((0, 0), (4, 0), (4, 4), (0, 4))]
    b = spark.createDataFrame([(9, "FR", "Nine", square), (3, "BE", "Three", square)], BOUNDARIES_SCHEMA)
    pts = spark.createDataFrame([(2.0, 2.0)], "latitude double, longitude double")
    assert geo.reverse_geocode(pts, b).collect()[0].admin1_name == "Three"


def test_holiday_flags_national_regional_and_repeats(spark):
    d1, d2, d3 = dt.date(2024, 5, 1), dt.date(2024, 5, 8), dt.date(2024, 3, 19)
    cal = spark.createDataFrame(
        [("FR", None, d1), ("FR", None, d1), ("FR", "FR-HDF", d1), ("FR", "FR-HDF", d2), ("ES", "CT", d3)],
        HOLIDAY_CALENDAR_SCHEMA,
    )
    rows = spark.createDataFrame(
        [
            (1, "FR", "FR-HDF", d1), (2, "FR", "HDF", d2), (3, "FR", "FR-IDF", d2), (4, "FR", None, d1),
            (5, None, None, d1), (6, "FR", "FR-HDF", None), (7, "ES", "ES-CT", d3), (8, "DE", "DE-BY", d1),
        ],
        "id int, country_iso2 string, iso_3166_2 string, date date",
    )
    got = {r.id: r.is_holiday for r in flag_holidays(rows, cal).collect()}
    assert got == {1: True, 2: True, 3: False, 4: True, 5: False, 6: False, 7: True, 8: False}

"""Hand-worked cases of session cleaning, validity and attendance."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arenalytics.operators import attendance as att
from arenalytics.operators import cleaning
from arenalytics.sources.sessions import conform_session_columns
from helpers import conformed_columns, raw_rows, session

SENTINEL = dt.datetime(1900, 1, 1)


def cleaned(spark, rows):
    return cleaning.exclude_test_venues(conform_session_columns(raw_rows(spark, rows)))


def test_conform_drops_export_columns_and_renames(spark):
    df = conform_session_columns(raw_rows(spark, [session(1, "A", 2020)]))
    assert df.columns == conformed_columns()


def test_conform_fails_with_too_few_columns(spark):
    raw = raw_rows(spark, [session(1, "A", 2020)]).drop("Comment", "RelPartySourceId")
    with pytest.raises(ValueError):
        conform_session_columns(raw)


def test_exclusions_are_exact_and_keep_nulls(spark):
    rows = [
        session(1, "Atelier QA", 2020),
        session(2, " Atelier QA", 2020),
        session(3, "Lumen Str", 2020),
        session(4, "LUMEN STR", 2020),
        session(5, None, 2020),
        session(6, "Parc Vitrine", 2020),
    ]
    got = {r.id: r.location for r in cleaned(spark, rows).collect()}
    assert got == {2: " Atelier QA", 3: "Lumen - Arena Centrale", 4: "LUMEN STR", 5: None}


@pytest.mark.parametrize(
    "state,start,duration,default,strict",
    [
        (10, None, 1, True, True),
        (10, None, 3599, True, True),
        (15, None, 600, True, False),
        (25, None, 600, True, False),
        (10, SENTINEL, 600, True, False),
        (10, None, 3600, True, False),
        (10, None, 0, False, False),
        (10, None, -5, False, False),
        (10, None, None, False, False),
        (None, "null", 600, True, True),
    ],
)
def test_validity_rules(spark, state, start, duration, default, strict):
    row = session(1, "A", 2020, duration=duration, state=state)
    if start is SENTINEL:
        row["Start"] = SENTINEL
    elif start == "null":
        row["Start"] = None
    df = cleaned(spark, [row])
    assert cleaning.valid_sessions(df).count() == int(default)
    assert cleaning.valid_sessions(df, strict=True).count() == int(strict)


def test_established_attendance_hand_worked(spark):
    rows = [
        session(1, "a", 2018), session(2, "a", 2019), session(3, "a", 2019),
        session(4, "b", 2019), session(5, "b", 2022),
        session(6, "c", 2017), session(7, "c", 2019),
        session(8, "d", 2025), session(9, "d", 2026),
        session(10, None, 2018), session(11, None, 2019),
    ]
    got = sorted(tuple(r) for r in att.established_attendance(cleaned(spark, rows)).collect())
    assert got == [(2019, "a", 2), (2022, "b", 1)]


def test_established_rows_count_to_attendance(spark):
    rows = [session(i, v, y) for i, (v, y) in enumerate(
        [("a", 2018), ("a", 2019), ("a", 2019), ("a", 2020), ("b", 2020), ("b", 2020), ("c", 2021), ("c", 2024)]
    )]
    df = cleaning.valid_sessions(cleaned(spark, rows))
    counted = att.established_rows(df).groupBy(F.year("end").alias("year"), F.col("location").alias("venue")).count()
    want = sorted(tuple(r) for r in att.established_attendance(df).collect())
    assert sorted(tuple(r) for r in counted.collect()) == want


def test_rank_breaks_ties_by_venue(spark):
    df = spark.createDataFrame([(2020, "b", 3), (2020, "a", 3), (2020, "c", 5), (2021, "z", 1)], "year int, venue string, players bigint")
    got = [tuple(r) for r in att.rank_venues(df).orderBy("year", "position").collect()]
    assert got == [(2020, 1, "c", 5), (2020, 2, "a", 3), (2020, 3, "b", 3), (2021, 1, "z", 1)]


def test_rollforward_equals_window_form(spark, tmp_root):
    rows = [session(i, v, y) for i, (v, y) in enumerate(
        [("a", 2018), ("a", 2019), ("b", 2019), ("b", 2023), ("c", 2020), ("c", 2020), ("a", 2025), ("d", 2017), ("d", 2019)]
    )]
    valid = cleaning.valid_sessions(cleaned(spark, rows))
    rolled = att.yearly_rollforward(spark, valid, f"{tmp_root}/roll/result", work_path=f"{tmp_root}/roll/work")
    assert sorted(tuple(r) for r in rolled.collect()) == sorted(tuple(r) for r in att.established_attendance(valid).collect())

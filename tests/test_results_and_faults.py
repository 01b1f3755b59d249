"""Result tables that are replaced, unreadable files, time zones and page markup. All inputs are made up."""

import datetime as dt
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from arenalytics.functions.calendar import calendar_features
from arenalytics.operators import pages as pg
from arenalytics.operators.extraction import page_text
from arenalytics.plans import replies
from arenalytics.runtime import run_folder
from arenalytics.sources import results, sinks
from arenalytics.sources.listings import read_listing_files
from arenalytics.tables import RAW_SESSION_SCHEMA, SCHEMAS, table_path
from helpers import raw_rows, session



def jobs_of(spark, action):
    """Number of Spark jobs that ``action`` runs; a shuffle has one of its own."""
    group = f"count-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_prepared_rows_are_written_without_another_shuffle(spark, tmp_path):
    rows = spark.range(300).selectExpr("id", "id % 3 as year", "id % 2 as duration")
    write = lambda: sinks.write_prepared(rows, f"{tmp_path}/all", f"{tmp_path}/valid", F.col("duration") > 0)
    assert jobs_of(spark, write) == 2
    assert spark.read.parquet(f"{tmp_path}/all").count() == 300 and spark.read.parquet(f"{tmp_path}/valid").count() == 150


def test_result_by_year_is_written_without_another_shuffle(spark):
    rows = spark.range(300).selectExpr("id", "id % 3 as year")
    assert jobs_of(spark, lambda: results.replace_result(rows, "made_up_years", ["year"])) == 1
    assert results.read_result(spark, "made_up_years").count() == 300


def test_second_run_replaces_the_result_table(spark):
    with pytest.raises(AnalysisException):
        results.read_result(spark, "made_up")
    for n in (5, 3):
        assert results.replace_result(spark.range(n), "made_up").count() == n
        assert spark.table("made_up").count() == spark.read.parquet(results.result_path(spark, "made_up")).count() == n
    # A new session may not know the table yet, though its rows are in place.
    spark.sql("drop table made_up")
    assert results.read_result(spark, "made_up").count() == 3
    assert results.replace_result(spark.range(4), "made_up").count() == results.read_result(spark, "made_up").count() == 4


def test_unreadable_listing_file_stops_the_run(spark):
    def read(body):
        row = [(7, "Nova", dt.datetime(2024, 1, 1), body)]
        return read_listing_files(spark.createDataFrame(row, "file_id long, provider string, scraped_at timestamp, body string")).collect()

    assert read("{}") == [] and len(read('{"a": ["x"]}')) == 1
    for broken in ('{"a": ["x"', "[1, 2]", "<html>"):
        with pytest.raises(Exception, match="file_id 7"):
            read(broken)


def test_calendar_columns_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.range(1).select(F.expr("timestamp_ntz'2024-03-31 02:30:00'").alias("end"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")  # this hour does not exist there
        row = calendar_features(rows).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.hour, row.weekday, row.year, str(row.date)) == ("02:00", "Sunday", 2024, "2024-03-31")


def test_json_lines_hold_the_folder_column(spark):
    path = run_folder(spark, "lines")
    sinks.write_json_lines(spark.createDataFrame([("Nova", None)], "provider string, phone string"), path)
    assert [r.value for r in spark.read.text(path).select("value").collect()] == ['{"provider":"Nova","phone":null}']


def test_blank_venue_gets_no_place_from_a_blank_request(spark):
    tables = run_folder(spark, "tables")
    raw_rows(spark, [session(1, "  ", 2024), session(2, "Lumen", 2024)]).write.parquet(table_path(tables, "play_sessions"))
    body = '{"address": "1 Rue X", "latitude": 1.0, "longitude": 2.0, "address_components": []}'
    found = [(i, "geocode", key, dt.datetime(2024, 1, 1), 200, body) for i, key in enumerate(["", "Lumen"])]
    spark.createDataFrame(found, SCHEMAS["lookup_replies"]).write.parquet(table_path(tables, "lookup_replies"))
    rows = {r.id: r.latitude for r in replies.attach_places_from_replies(spark, tables).collect()}
    assert rows == {1: None, 2: 1.0}
    assert RAW_SESSION_SCHEMA is SCHEMAS["play_sessions"]


def test_page_markup(spark):
    html = '<div class="acc-item open"><ul><p class="addr">A<li>B</ul></div><i>a<3b</i>c<!-- x -->d'
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert page_text(pages).first().text == "A B a<3b c d"
    sections = pg.accordion_sections(pages)
    assert sections.first().address == "A"
    assert "MapInPandas" not in sections._jdf.queryExecution().toString()

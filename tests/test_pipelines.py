"""Whole-job runs: their written outputs equal the frames computed step by step."""

from pyspark.sql import functions as F

from arenalytics.operators import catalog as cat
from arenalytics.operators import mapping
from arenalytics.plans import catalog as catalog_jobs
from arenalytics.plans import enrichment
from arenalytics.tables import read_table
from oracle import data_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_prepare_sessions_writes_all_and_valid_outputs(spark):
    tables = data_dir("sf0.01")
    summary = {r.output: r for r in enrichment.prepare_sessions(spark, tables).collect()}
    flagged = enrichment.holiday_flags(spark, tables)
    valid = flagged.where(F.col("duration") > 0)
    assert summary["clean"].rows == flagged.count()
    assert summary["valid"].rows == valid.count()
    assert summary["clean"].holiday_rows == flagged.where("is_holiday").count()
    written = spark.read.parquet(summary["valid"].path).select(*valid.columns)
    assert written.exceptAll(valid).count() == 0 and valid.exceptAll(written).count() == 0


def test_prepared_outputs_have_few_files_a_year(spark):
    tables = data_dir("sf0.01")
    by_year = enrichment.enriched_by_year(spark, tables)
    flagged = enrichment.holiday_flags(spark, tables)
    assert by_year.columns == flagged.columns
    assert by_year.exceptAll(flagged).count() == 0 and flagged.exceptAll(by_year).count() == 0
    for r in enrichment.prepare_sessions(spark, tables).collect():
        written = spark.read.parquet(r.path)
        assert len(written.inputFiles()) <= written.select("year").distinct().count() + 2


def test_map_publication_tables_match_their_builders(spark):
    tables = data_dir("sf0.01")
    published = {r.table: r for r in catalog_jobs.map_publication(spark, tables).collect()}
    assert set(published) == {"markers", "clusters", "ranking"}
    providers = read_table(spark, tables, "providers")
    c = catalog_jobs.catalog_frame(spark, tables)
    expected = {
        "markers": cat.marker_rows(c, providers),
        "clusters": mapping.cluster_points(cat.mappable(c)),
        "ranking": cat.rank_providers(c, providers),
    }
    for name, df in expected.items():
        written = spark.read.parquet(published[name].path)
        assert published[name].rows == df.count()
        assert rows(written.select(*df.columns)) == rows(df)

"""Result tables in a lasting place, replaced as a whole.

They are ordinary Spark tables with a fixed folder each: any session that
shares the catalogue opens them by name, any other reader by folder. Writing a
table again leaves the new rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .sinks import open_files

#: Session setting that names the folder of result tables.
RESULTS_SETTING = "spark.arenalytics.results.dir"


def results_root(spark: SparkSession) -> str:
    """Folder of result tables: the setting, else one in the session's warehouse."""
    root = spark.conf.get(RESULTS_SETTING, None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/arenalytics"
    return root.rstrip("/")


def result_path(spark: SparkSession, name: str) -> str:
    """Folder of a result table."""
    return f"{results_root(spark)}/{name}"


def replace_result(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the content of result table ``name``; returns it as read back.

    With ``partition_by``, the rows of a partition should lie together, so that few files result.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format("parquet").option("path", result_path(spark, name))
    with open_files(spark):
        (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(name)
    return read_result(spark, name).select(*df.columns)


def read_result(spark: SparkSession, name: str) -> DataFrame:
    """Current rows of a result table."""
    return spark.table(name) if spark.catalog.tableExists(name) else spark.read.parquet(result_path(spark, name))

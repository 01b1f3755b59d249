"""Writers of result tables and exports.

Every writer replaces its target and raises on failure, so a run never
leaves a half-written result behind silently.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Partitions of which a task keeps a file open; it sorts its rows only if it meets more.
OPEN_FILES = 32


@contextmanager
def open_files(spark: SparkSession, count: int = OPEN_FILES) -> Iterator[None]:
    """Within it, writes by partition keep up to ``count`` files open in a task rather than sort, and maybe spill, its rows."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(count))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Overwrite a Parquet table at ``path``.

    With ``partition_by``, each task writes a file for every partition it has
    rows of. So that few files result, the rows of a partition should lie
    together, as they do after a rebalance by it or in a table written by it.
    """
    writer = df.write.mode("overwrite")
    with open_files(df.sparkSession):
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def write_prepared(df: DataFrame, all_path: str, valid_path: str, valid_rule, partition_by=("year",)) -> DataFrame:
    """Write every enriched row, then the valid rows as a second output.

    Both outputs are partitioned by ``partition_by`` (the calendar year by
    default), so readers filtering on it skip whole folders. The valid
    output is computed from the written all-rows table, so the enrichment
    runs once. No row is shuffled: ``df`` should have the rows of a partition
    together, and so has the written table. Returns the valid output as read
    back, with the original column order and types.
    """
    spark = df.sparkSession
    parts = [c for c in partition_by if c in df.columns]
    write_table(df, all_path, parts)
    written = spark.read.schema(df.schema).parquet(all_path).select(*df.columns)
    write_table(written.where(valid_rule), valid_path, parts)
    return spark.read.schema(df.schema).parquet(valid_path).select(*df.columns)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write a CSV file set with a header row and no index column.

    Quotes are doubled, white space is kept, a null is an empty field and an
    empty string is a quoted empty field, so both survive a round trip.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Stand-in the CSV reader gives a quoted empty field, so it is not taken for a null
# (an unquoted empty field); it is turned back into "" right after reading.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a CSV file set written by :func:`export_csv`; null and "" stay distinct."""
    from pyspark.sql import functions as F

    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_json_lines(df: DataFrame, path: str, partition_by=("provider",)) -> None:
    """Write UTF-8 JSON Lines, one folder per partition value, nulls written explicitly.

    Folders are named by copies of the columns, so every line still holds them.
    """
    copies = {f"by_{c}": df[c] for c in partition_by}
    writer = df.withColumns(copies).write.mode("overwrite").partitionBy(*copies)
    writer.option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)

"""Raw play-log reader and its column conformance.

The play log is exported with vendor column names, a varying number of
device (``EVA*``) columns and a time-zone column. Downstream jobs rely on
the first 25 remaining columns, which are given standard names by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..tables import RAW_SESSION_SCHEMA

# Standard names of the first 25 columns left after dropping export-only ones.
SESSION_COLUMNS = [
    "id", "id_party", "id_device", "party_source_db", "start", "end", "area", "Server",
    "game_value", "game_mode_value", "difficulty_value", "duration", "state",
    "player_count", "player_name", "player_email", "device", "rel_party_source_db",
    "location", "common_score", "id_location", "type_group", "language_slloc",
    "party_source_id", "RelPartySourceId",
]

DROP_PREFIXES = ("EVA",)
DROP_NAMES = ("TimeZone_slloc",)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw play-log Parquet file with its declared column types.

    Columns keep the file's order; known columns take the declared type and
    any other column keeps the type stored in the file.
    """
    declared = {f.name: f for f in RAW_SESSION_SCHEMA.fields}
    stored = spark.read.parquet(path).schema
    schema = T.StructType([declared.get(f.name, f) for f in stored.fields])
    return spark.read.schema(schema).parquet(path)


def drop_columns(df: DataFrame, prefixes=DROP_PREFIXES, names=DROP_NAMES) -> DataFrame:
    """Drop columns whose name starts with one of ``prefixes`` (case-sensitive) or is in ``names``."""
    keep = [c for c in df.columns if not c.startswith(tuple(prefixes)) and c not in names]
    return df.select(*[df[c] for c in keep])


def rename_by_position(df: DataFrame, names=SESSION_COLUMNS) -> DataFrame:
    """Rename the first ``len(names)`` columns by position; later columns keep their names.

    Raises when the frame has fewer columns than names.
    """
    if len(df.columns) < len(names):
        raise ValueError(
            f"expected at least {len(names)} columns after dropping export-only ones, "
            f"found {len(df.columns)}: {df.columns}"
        )
    return df.toDF(*names, *df.columns[len(names):])


def conform_session_columns(raw: DataFrame) -> DataFrame:
    """Drop export-only columns and give the first 25 their standard names."""
    return rename_by_position(drop_columns(raw))

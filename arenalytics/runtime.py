"""Session-level helpers: scratch locations and bounded dimension joins."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension shipped whole to every executor, in estimated in-memory
# bytes. Dimensions here are keyed by venue, point, provider or calendar day,
# so they stay far below this even for very large logs; above it the join is
# shuffled instead (and adaptive execution splits skewed keys).
BROADCAST_BYTES_LIMIT = 256 * 1024 * 1024

# Estimated in-memory bytes per value: fixed-width types, then text and
# nested values (a typical short string or small array with its overhead).
_FIXED_BYTES = 8
_VARIABLE_BYTES = 64


def estimated_row_bytes(df: DataFrame) -> int:
    """Rough in-memory width of one row of ``df``, from its schema."""
    from pyspark.sql import types as T

    fixed = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    width = sum(_FIXED_BYTES if isinstance(f.dataType, fixed) else _VARIABLE_BYTES for f in df.schema.fields)
    return max(width, _FIXED_BYTES) + 16


def measured_bytes(df: DataFrame) -> int:
    """Rough in-memory size of ``df``, with the texts as long as they are."""
    texts = [c for c, kind in df.dtypes if kind == "string"]
    length = sum((F.coalesce(F.octet_length(F.col(c)), F.lit(0)) for c in texts), F.lit(0).cast("bigint"))
    rows, in_texts = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(length), F.lit(0))).first()
    return rows * (estimated_row_bytes(df) - len(texts) * (_VARIABLE_BYTES - 2 * _FIXED_BYTES)) + in_texts


def row_limit(df: DataFrame, byte_limit: int = BROADCAST_BYTES_LIMIT) -> int:
    """Most rows of ``df`` that fit the broadcast budget."""
    return byte_limit // estimated_row_bytes(df)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    A cluster names this folder in its configuration. Only a local session
    (a laptop run or a test) without one gets a fresh local folder, which is
    then registered as its checkpoint directory; on a cluster a missing
    setting is an error, since executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="arenalytics-")
        # The folder was made here, for this process only: remove it at exit.
        atexit.register(shutil.rmtree, root, True)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and continue from the written copy.

    One job computes the plan once; the returned frame reads the files, so
    its lineage is cut (a lost executor does not recompute the upstream
    plan) and a value computed once can be read many times. Unlike an RDD
    checkpoint, which runs the plan a second time to write it, this costs a
    single pass.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bounded_dimension(dim: DataFrame, limit: int | None = None) -> DataFrame:
    """Materialise a dimension and mark it for broadcast only if its size is proven small.

    The size is measured on the materialised copy; above ``limit`` rows (by
    default, above the byte budget) the dimension is returned unmarked and
    joins against it are shuffled.
    """
    dim = materialize(dim, "dimension")
    small = measured_bytes(dim) <= BROADCAST_BYTES_LIMIT if limit is None else dim.count() <= limit
    return F.broadcast(dim) if small else dim


def broadcast_if_small(dim: DataFrame, limit: int | None = None, bound: DataFrame | None = None) -> DataFrame:
    """Mark a cheaply recomputed dimension for broadcast once its size is proven small.

    For dimensions derived from small reference tables (calendar, polygons,
    codes, providers); no copy is written. The proof is a row count of
    ``bound`` when given -- a source table the dimension cannot outgrow, such
    as the table it groups, whose Parquet count is read from file footers --
    else of the dimension itself.
    """
    rows = (bound if bound is not None else dim).count()
    limit = row_limit(dim) if limit is None else limit
    return F.broadcast(dim) if rows <= limit else dim

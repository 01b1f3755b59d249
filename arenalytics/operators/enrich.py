"""Enrichment by lookup services, asked once per distinct key and again only where that can help.

Rows are reduced to their distinct keys first. All keys are asked in a first
round; the next round asks again for those whose reply was a passing failure (a
rate limit, a server error), up to a given number of attempts. The replies of a
round are written before the next one starts, so a lost executor or a
recomputed later stage never repeats a finished round.

A service is a function ``(waiting keys, attempt) -> replies`` on DataFrames.
Its result has one row for each key, the columns of the reply, ``outcome``
(``ok``, ``not_found`` or ``retry``) and ``reason``, a text for keys without a
result. ``resolver_service`` makes one from a Python function, ``recorded_service``
from a table of stored replies.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import bounded_dimension, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ATTEMPTS = 3

Service = Callable[[DataFrame, int], DataFrame]


class TransientLookupError(Exception):
    """Raised by a resolver for failures worth retrying (rate limits, server errors)."""


def ask_in_rounds(keys: DataFrame, service: Service, attempts: int = ATTEMPTS, backoff: float = 0.0) -> DataFrame:
    """The last reply for each distinct key without nulls, and its number of ``attempts``.

    Before round ``n + 1`` the job waits ``n * backoff`` seconds. A key whose
    last allowed attempt failed keeps the outcome ``retry``.
    """
    settled, waiting = None, materialize(keys.na.drop("any").distinct(), "lookup-keys")
    for attempt in range(1, attempts + 1):
        replies = materialize(service(waiting, attempt).withColumn("attempts", F.lit(attempt)), "lookup-round")
        again = F.col("outcome") == "retry"
        final = replies if attempt == attempts else replies.where(~again)
        settled = final if settled is None else settled.unionByName(final)
        waiting = replies.where(again).select(*keys.columns)
        if attempt == attempts or waiting.isEmpty():
            return settled
        time.sleep(backoff * attempt)


def unresolved(settled: DataFrame) -> DataFrame:
    """Keys without a result and why."""
    return settled.where(F.col("outcome") != "ok")


def recorded_service(replies: DataFrame, keys: list[str], order: str) -> Service:
    """A service that plays back stored replies: those of a key, by ``order``, answer its attempts in turn."""
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    numbered = replies.withColumn("_attempt", nth).where(F.col("_attempt") <= ATTEMPTS).drop(order)

    def ask(waiting: DataFrame, attempt: int) -> DataFrame:
        answered = waiting.join(numbered.where(F.col("_attempt") == attempt).drop("_attempt"), keys, "left")
        silent = F.col("outcome").isNull()
        return answered.withColumns(
            {
                "reason": F.when(silent, "no reply").otherwise(F.col("reason")),
                "outcome": F.when(silent, "not_found").otherwise(F.col("outcome")),
            }
        )

    return ask


def resolver_service(
    resolver: Callable[..., dict | None], schema: T.StructType, pause: float = 0.0, partitions: int | None = None
) -> Service:
    """A service that calls ``resolver(**key)`` in tasks, ``pause`` seconds apart.

    ``partitions`` bounds the concurrent calls. The resolver returns the fields
    of ``schema`` or None, and raises ``TransientLookupError`` to be asked
    again; any other error ends the run. A retried task repeats its calls, so
    the resolver must be idempotent.
    """
    names = schema.fieldNames()

    def ask(waiting: DataFrame, attempt: int) -> DataFrame:
        def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for key in batch.to_dict("records"):
                    try:
                        found, outcome, reason = resolver(**key), "ok", None
                    except TransientLookupError as error:
                        found, outcome, reason = None, "retry", str(error)
                    if found is None and outcome == "ok":
                        outcome, reason = "not_found", "no result"
                    rows.append({**key, **{n: (found or {}).get(n) for n in names}, "outcome": outcome, "reason": reason})
                    time.sleep(pause)
                if rows:
                    yield pd.DataFrame(rows)

        fields = T.StructType([*waiting.schema.fields, *schema.fields]).add("outcome", "string").add("reason", "string")
        return (waiting.repartition(partitions) if partitions else waiting).mapInPandas(answers, fields)

    return ask


def enrich_distinct(
    df: DataFrame,
    keys: list[str],
    resolver: Callable[..., dict | None],
    schema: T.StructType,
    attempts: int = ATTEMPTS,
    backoff: float = 0.5,
    pause: float = 0.0,
    partitions: int | None = None,
) -> DataFrame:
    """Add the fields of ``schema`` returned by ``resolver(**key)`` to every row of ``df``.

    Rows with a null key, keys without a result and keys whose last attempt
    still met a passing failure get null fields. The row count is unchanged.
    """
    settled = ask_in_rounds(df.select(*keys), resolver_service(resolver, schema, pause, partitions), attempts, backoff)
    names = schema.fieldNames()
    return df.join(bounded_dimension(settled.select(*keys, *names)), keys, "left").select(*df.columns, *names)

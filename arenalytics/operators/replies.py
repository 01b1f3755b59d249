"""Stored lookup replies: flattening, outcome classes and per-key resolution.

Lookups are retried on transient failures, so a request key can have
several replies. Resolution keeps the last non-transient reply per key; the
enrichment then uses exactly one answer per distinct key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import replies as fr
from .enrich import Service, recorded_service
from .geocoding import ADMIN_COLUMNS, PLACE_COLUMNS


def parse_geocode_replies(replies: DataFrame) -> DataFrame:
    ok = replies.where((F.col("service") == "geocode") & (F.col("http_status") == 200) & F.col("body").isNotNull())
    fields = fr.parse_geocode_reply("body")
    return ok.select("reply_id", "request_key", *[fields[c].alias(c) for c in PLACE_COLUMNS])


def parse_admin_replies(replies: DataFrame) -> DataFrame:
    admin = replies.where(F.col("service") == "admin")
    fields = fr.parse_admin_reply("body")
    outcome = fr.admin_outcome("body", "http_status")
    parsed = admin.select("reply_id", "request_key", outcome.alias("outcome"), *[fields[c].alias(c) for c in ("country_iso2", "admin1_name", "iso_3166_2")])
    return parsed.select(
        "reply_id", "request_key", "outcome",
        *[F.when(F.col("outcome") == "ok", F.col(c)).alias(c) for c in ("country_iso2", "admin1_name", "iso_3166_2")],
    )


def resolve_lookup_replies(replies: DataFrame) -> DataFrame:
    """One row per (service, request_key): attempts, final reply and its outcome.

    A single aggregation: the final reply is the maximum of a
    (reply_id, usable) struct over non-transient replies.
    """
    geo = F.from_json("body", fr.GEOCODE_REPLY_SCHEMA)
    adm = F.from_json("body", fr.ADMIN_REPLY_SCHEMA)
    is_admin = F.col("service") == "admin"
    retryable = fr.transient_http("http_status") | (
        is_admin & F.coalesce(adm["status"]["value"].isin(list(fr.RETRY_STATUS_VALUES)), F.lit(False))
    )
    usable = (F.col("http_status") == 200) & F.col("body").isNotNull() & F.when(
        is_admin, adm["status"].isNull()
    ).otherwise(F.coalesce(F.length(geo["address"]) > 0, F.lit(False)))
    final = F.max(F.when(~retryable, F.struct(F.col("reply_id"), usable.alias("usable")))).alias("final")
    agg = replies.groupBy("service", "request_key").agg(F.count(F.lit(1)).alias("attempts"), final)
    return agg.select(
        "service",
        "request_key",
        "attempts",
        F.col("final.reply_id").alias("final_reply_id"),
        F.when(F.col("final").isNull(), "failed").when(F.col("final.usable"), "ok").otherwise("not_found").alias("outcome"),
    )


def resolved_places(replies: DataFrame) -> DataFrame:
    """Place fields per geocode request key, from its final successful reply."""
    resolved = resolve_lookup_replies(replies).where((F.col("service") == "geocode") & (F.col("outcome") == "ok"))
    parsed = parse_geocode_replies(replies).drop("request_key")
    return resolved.join(parsed, resolved["final_reply_id"] == parsed["reply_id"]).select(
        F.col("request_key").alias("address"), *PLACE_COLUMNS
    )


def _reason(message) -> F.Column:
    """Why a reply holds no result: the service's own words, else the HTTP status."""
    return F.coalesce(message, F.when(F.col("http_status") != 200, F.concat(F.lit("HTTP "), F.col("http_status"))), F.lit("no result"))


def recorded_geocoder(replies: DataFrame) -> Service:
    """The geocoder played back from its stored replies; asked for an ``address``."""
    body = F.from_json("body", fr.GEOCODE_REPLY_SCHEMA)
    has_body = (F.col("http_status") == 200) & F.col("body").isNotNull()
    found = F.coalesce(has_body & (F.length(body["address"]) > 0), F.lit(False))
    fields = fr.parse_geocode_reply("body")
    rows = replies.where(F.col("service") == "geocode").select(
        F.col("request_key").alias("address"),
        "reply_id",
        *[F.when(has_body, fields[c]).alias(c) for c in PLACE_COLUMNS],
        F.when(fr.transient_http("http_status"), "retry").when(found, "ok").otherwise("not_found").alias("outcome"),
        F.when(~found, _reason(body["status"])).alias("reason"),
    )
    return recorded_service(rows, ["address"], "reply_id")


def recorded_subdivisions(replies: DataFrame) -> Service:
    """The administrative service played back from its stored replies; asked for a ``latitude`` and ``longitude``.

    Points are compared as numbers, however the request wrote them.
    """
    body = F.from_json("body", fr.ADMIN_REPLY_SCHEMA)
    outcome, fields = fr.admin_outcome("body", "http_status"), fr.parse_admin_reply("body")
    point = F.split("request_key", ",")
    rows = replies.where(F.col("service") == "admin").select(
        F.get(point, 0).try_cast("double").alias("latitude"),
        F.get(point, 1).try_cast("double").alias("longitude"),
        "reply_id",
        *[F.when(outcome == "ok", fields[c]).alias(c) for c in ADMIN_COLUMNS],
        F.when(outcome == "error", "not_found").otherwise(outcome).alias("outcome"),
        F.when(outcome != "ok", _reason(body["status"]["message"])).alias("reason"),
    )
    return recorded_service(rows.na.drop("any", subset=["latitude", "longitude"]), ["latitude", "longitude"], "reply_id")

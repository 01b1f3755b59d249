"""Parsing of stored lookup-service replies (JSON text) with built-in JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GEOCODE_REPLY_SCHEMA = (
    "address string, latitude double, longitude double, "
    "address_components array<struct<long_name: string, types: array<string>>>, "
    "status string"
)

ADMIN_REPLY_SCHEMA = (
    "countryCode string, adminName1 string, "
    "geonames array<struct<adminCodes1: struct<ISO3166_2: string>>>, "
    "status struct<value: int, message: string>"
)

# Component types and the place field each one fills.
COMPONENT_FIELDS = {
    "postal_code": "postal_code",
    "locality": "city",
    "administrative_area_level_2": "department",
    "administrative_area_level_1": "region",
    "country": "country",
}

# Service status codes that mean "try again later" (rate limits).
RETRY_STATUS_VALUES = (18, 19)


def first_component(components: Column, type_name: str) -> Column:
    """long_name of the first component whose types contain ``type_name``."""
    return F.get(F.filter(components, lambda c: F.array_contains(c["types"], type_name)), 0)["long_name"]


def parse_geocode_reply(body) -> dict[str, Column]:
    """Place fields of a geocoder reply; absent fields give null."""
    r = F.from_json(F.col(body) if isinstance(body, str) else body, GEOCODE_REPLY_SCHEMA)
    fields = {
        "formatted_address": r["address"],
        "latitude": r["latitude"],
        "longitude": r["longitude"],
    }
    for type_name, field in COMPONENT_FIELDS.items():
        fields[field] = first_component(r["address_components"], type_name)
    return fields


def transient_http(status) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return (s == 429) | s.between(500, 599)


def admin_outcome(body, status) -> Column:
    """'retry' for rate limits and server errors, 'error' for other failures, else 'ok'."""
    r = F.from_json(F.col(body) if isinstance(body, str) else body, ADMIN_REPLY_SCHEMA)
    value = r["status"]["value"]
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(transient_http(s) | F.coalesce(value.isin(list(RETRY_STATUS_VALUES)), F.lit(False)), "retry")
        .when((s != 200) | r["status"].isNotNull(), "error")
        .otherwise("ok")
    )


def parse_admin_reply(body) -> dict[str, Column]:
    r = F.from_json(F.col(body) if isinstance(body, str) else body, ADMIN_REPLY_SCHEMA)
    return {
        "country_iso2": r["countryCode"],
        "admin1_name": r["adminName1"],
        "iso_3166_2": F.get(r["geonames"], 0)["adminCodes1"]["ISO3166_2"],
        "status": r["status"],
    }

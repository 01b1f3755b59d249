"""Declared schemas of the input tables and a reader for a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SESSION_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("IdParty", T.LongType()),
        T.StructField("IdDevice", T.LongType()),
        T.StructField("PartySourceDb", T.StringType()),
        T.StructField("Start", T.TimestampNTZType()),
        T.StructField("End", T.TimestampNTZType()),
        T.StructField("EVAHeadsetFw", T.StringType()),
        T.StructField("Area", T.StringType()),
        T.StructField("Server", T.StringType()),
        T.StructField("GameValue", T.StringType()),
        T.StructField("GameModeValue", T.StringType()),
        T.StructField("DifficultyValue", T.StringType()),
        T.StructField("Duration", T.LongType()),
        T.StructField("State", T.IntegerType()),
        T.StructField("PlayerCount", T.IntegerType()),
        T.StructField("PlayerName", T.StringType()),
        T.StructField("PlayerEmail", T.StringType()),
        T.StructField("Device", T.StringType()),
        T.StructField("RelPartySourceDb", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("TimeZone_slloc", T.StringType()),
        T.StructField("CommonScore", T.DoubleType()),
        T.StructField("IdLocation", T.LongType()),
        T.StructField("TypeGroup", T.StringType()),
        T.StructField("Language_slloc", T.StringType()),
        T.StructField("PartySourceId", T.LongType()),
        T.StructField("RelPartySourceId", T.LongType()),
        T.StructField("EVABatteryPct", T.IntegerType()),
        T.StructField("Comment", T.StringType()),
    ]
)

GAZETTEER_SCHEMA = T.StructType(
    [
        T.StructField("source_address", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("formatted_address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

BOUNDARIES_SCHEMA = T.StructType(
    [
        T.StructField("boundary_id", T.LongType()),
        T.StructField("country_iso2", T.StringType()),
        T.StructField("admin1_name", T.StringType()),
        T.StructField(
            "rings",
            T.ArrayType(
                T.ArrayType(
                    T.StructType(
                        [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
                    )
                )
            ),
        ),
    ]
)

SUBDIVISION_CODES_SCHEMA = T.StructType(
    [
        T.StructField("country_iso2", T.StringType()),
        T.StructField("admin1_name", T.StringType()),
        T.StructField("feature_code", T.StringType()),
        T.StructField("iso_3166_2", T.StringType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

HOLIDAY_CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("country_iso2", T.StringType()),
        T.StructField("subdivision", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

PROVIDERS_SCHEMA = T.StructType(
    [
        T.StructField("provider", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("color", T.StringType()),
        T.StructField("site_url", T.StringType()),
        T.StructField("popup_fields", T.ArrayType(T.StringType())),
        T.StructField("layout", T.StringType()),
    ]
)

PROVIDER_LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

PROVIDER_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

LOOKUP_REPLIES_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

TYPED_ADDRESSES_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("entered_at", T.TimestampNTZType()),
        T.StructField("address", T.StringType()),
    ]
)

ADDRESS_GAZETTEER_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("source_address", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("formatted_address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

SCHEMAS = {
    "typed_addresses": TYPED_ADDRESSES_SCHEMA,
    "address_gazetteer": ADDRESS_GAZETTEER_SCHEMA,
    "site_pages": PROVIDER_PAGES_SCHEMA,
    "play_sessions": RAW_SESSION_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
    "boundaries": BOUNDARIES_SCHEMA,
    "subdivision_codes": SUBDIVISION_CODES_SCHEMA,
    "holiday_calendar": HOLIDAY_CALENDAR_SCHEMA,
    "providers": PROVIDERS_SCHEMA,
    "provider_listings": PROVIDER_LISTINGS_SCHEMA,
    "provider_pages": PROVIDER_PAGES_SCHEMA,
    "lookup_replies": LOOKUP_REPLIES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir`` with its declared schema.

    The file's own schema is checked first, so a missing or renamed column
    raises instead of silently becoming a column of nulls.
    """
    path = table_path(tables_dir, name)
    schema = SCHEMAS[name]
    found = set(spark.read.parquet(path).schema.fieldNames())
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise ValueError(f"{path} lacks declared columns {missing}")
    return spark.read.schema(schema).parquet(path)

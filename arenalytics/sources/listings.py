"""Scraped listing files: one JSON object per file mapping a venue key to a positional list.

Bodies are parsed on the JVM into ``map<string, variant>``, so keys stay
data (dots, accents and URLs included) and every slot keeps its JSON type:
a string slot, a list slot and a number can be told apart without guessing
from text. Parsing scales across files; each file is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Slot value as text: a JSON string as its text, null as null, anything else
# (list, number, object) as its JSON text.
_SLOT_TEXT = (
    "CASE WHEN {e} IS NULL OR is_variant_null({e}) THEN NULL "
    "WHEN schema_of_variant({e}) = 'STRING' THEN variant_get({e}, '$', 'string') "
    "ELSE to_json({e}) END"
)


def slot_text(e: str) -> Column:
    return F.expr(_SLOT_TEXT.format(e=e))


def listing_entries(listings: DataFrame) -> DataFrame:
    """One row per (file, key): ``items`` holds the entry's slots as variants.

    A body that is not a JSON object stops the run with the file's id: losing a
    whole scrape unnoticed would look like closed venues. A non-list value becomes a one-element list; an empty object gives no
    rows. ``entry`` is the member's position in its file, so a key repeated
    within one file can be resolved to its last occurrence downstream.
    """
    unreadable = F.raise_error(F.concat(F.lit("listing file is not a JSON object: file_id "), F.col("file_id").cast("string")))
    entries = F.coalesce(F.from_json("body", "map<string,variant>"), unreadable.cast("map<string,variant>"))
    exploded = listings.select(
        "file_id", "provider", "scraped_at", F.posexplode(entries).alias("entry", "key", "value")
    )
    items = F.expr(
        "CASE WHEN schema_of_variant(value) LIKE 'ARRAY%' "
        "THEN variant_get(value, '$', 'array<variant>') ELSE array(value) END"
    )
    return exploded.select("file_id", "provider", "scraped_at", "entry", "key", items.alias("items"))


def read_listing_files(listings: DataFrame) -> DataFrame:
    """Entries with their slots as text (``array<string>``)."""
    return listing_entries(listings).select(
        "file_id", "provider", "scraped_at", "key",
        F.expr(f"transform(items, e -> {_SLOT_TEXT.format(e='e')})").alias("slots"),
    )

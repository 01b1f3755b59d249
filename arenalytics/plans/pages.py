"""Jobs over stored provider pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import extraction
from ..operators import pages as pg
from ..operators.crawling import crawl
from ..tables import read_table


def _pages(spark, d):
    return read_table(spark, d, "provider_pages")


def latest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent stored fetch of each page URL."""
    return pg.latest_pages(_pages(spark, tables_dir))


def page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue links of index pages with absolute URLs, skipping venues not open yet."""
    return pg.page_links(_pages(spark, tables_dir))


def detail_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, phone, email, site and address of each venue detail page; no heading means failed."""
    return pg.detail_page_fields(_pages(spark, tables_dir))


def accordion_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City, address and phone of each open block of accordion pages."""
    return pg.accordion_sections(_pages(spark, tables_dir))


def card_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card names paired with card addresses by position."""
    return pg.card_venues(_pages(spark, tables_dir))


def side_panel_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All addresses and phones of the first side panel of each page."""
    return pg.side_panel_contacts(_pages(spark, tables_dir))


def phone_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side-panel phone entries that look like phone numbers."""
    return pg.phone_tokens(pg.side_panel_contacts(_pages(spark, tables_dir)))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of each stored page."""
    return extraction.page_text(_pages(spark, tables_dir))


def text_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First phone-like number in each page's visible text."""
    return pg.text_phones(extraction.page_text(_pages(spark, tables_dir)))


def page_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone of each detail page by a chain of fallbacks, with the rule that gave it."""
    return pg.page_phones(_pages(spark, tables_dir))


def catalog_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue catalogue built from stored pages across page shapes, geocoded against the gazetteer."""
    gazetteer, addresses = (read_table(spark, tables_dir, t) for t in ("gazetteer", "address_gazetteer"))
    places = gazetteer.unionByName(addresses.drop("place_id"), allowMissingColumns=True)
    return pg.catalog_from_pages(_pages(spark, tables_dir), read_table(spark, tables_dir, "providers"), places)


def crawl_venue_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL that the providers' sites link to from their start pages: venue pages, index pages and pages to fetch."""
    starts = read_table(spark, tables_dir, "providers").select("provider", F.col("site_url").alias("url"))
    return crawl(starts, read_table(spark, tables_dir, "site_pages"))

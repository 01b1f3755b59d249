"""Venue fields from stored provider pages, built on matched-element rows.

Each function states its element matchers, runs one parse per page
(:func:`extract_matches`) and reduces the matched rows with Spark: the
first element of a kind is a ``min`` over ``(ordinal, value)`` structs per
page, positional pairing is a join on (page, position), and containment is
a join on the container's ordinal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_text, find_phone, has_text, keep_prefixed, match_key, null_if_in, strip_prefix, ustrip
from ..functions.urls import absolute_url
from ..runtime import bounded_dimension, broadcast_if_small, materialize
from .catalog import PLACEHOLDERS
from .extraction import PAGE_TEXT, Matcher, extract_matches
from .geocoding import best_gazetteer_places

# Element matchers of the provider page shapes.
LOC_LINK = Matcher("loc_link", "a", ("loc-link",), attr="href")
VENUE_TITLE = Matcher("venue_title", "h1", ("venue-title",))
TEL_LINK = Matcher("tel_link", "a", attr="href", attr_prefix="tel:")
MAILTO_LINK = Matcher("mailto_link", "a", attr="href", attr_prefix="mailto:", text=False)
SITE_LINK = Matcher("site_link", "a", ("site",), attr="href", text=False)
ADDRESS_BLOCK = Matcher("address_block", "div", ("address",))
PHONE_ELEMENT = Matcher("phone_element", "span", ("phone-number",))
CONTACT_ELEMENT = Matcher("contact_element", "div", ("contact-phone",))
CARD_NAME = Matcher("card_name", "h3", ("card-name",))
CARD_ADDRESS = Matcher("card_address", "p", ("card-addr",))
OPEN_BLOCK = Matcher("open_block", "div", ("acc-item", "open"), container=True, text=False)
BLOCK_CITY = Matcher("block_city", "button", ("acc-city",))
ADDR = Matcher("addr", "p", ("addr",))
TEL = Matcher("tel", "p", ("tel",))
SIDE_PANEL = Matcher("side_panel", "aside", ("side-panel",), container=True, text=False)

# Label of index links to venues that are not open yet.
NOT_OPEN_MARKER = "Coming soon"
# Path prefix of venue detail pages.
DETAIL_PATH_PREFIX = "/locations/"
# Prefixes of entries that look like phone numbers.
PHONE_PREFIXES = ("0", "+")

_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)"


def url_path(col: str) -> Column:
    return F.regexp_extract(F.col(col), _PATH, 1)


ALL_MATCHERS = (
    LOC_LINK, VENUE_TITLE, TEL_LINK, MAILTO_LINK, SITE_LINK, ADDRESS_BLOCK, PHONE_ELEMENT,
    CONTACT_ELEMENT, CARD_NAME, CARD_ADDRESS, OPEN_BLOCK, BLOCK_CITY, ADDR, TEL, SIDE_PANEL,
)


def _matches(pages: DataFrame, matches: DataFrame | None, matchers, with_text: bool = False) -> DataFrame:
    """Matched elements of ``pages``: parsed now, or taken from a shared parse of all matchers."""
    if matches is None:
        return extract_matches(pages, matchers, with_text)
    names = [m.name for m in matchers] + ([PAGE_TEXT] if with_text else [])
    return matches.where(F.col("matcher").isin(names)).join(pages.select("page_id"), "page_id", "left_semi")


def _parsed_once(pages: DataFrame, matches: DataFrame | None, matchers) -> DataFrame:
    """Like ``_matches``, for results that read the elements more than once: pages are parsed and written first."""
    found = _matches(pages, matches, matchers)
    return materialize(found, "page_matches") if matches is None else found


def _first(matcher: str, value: Column) -> Column:
    """First (lowest ordinal) value of a matcher within a page group, plus whether one exists."""
    return F.min(F.when(F.col("matcher") == matcher, F.struct(F.col("ordinal"), value.alias("v"))))


def page_links(pages: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Venue links of index pages; 'not open yet' links dropped, positions kept."""
    m = _matches(pages, matches, (LOC_LINK,))
    w = Window.partitionBy("page_id").orderBy("ordinal")
    links = m.withColumn("position", F.row_number().over(w).cast("int")).where(
        ~F.coalesce(F.col("text").contains(NOT_OPEN_MARKER), F.lit(False))
    )
    urls = pages.select("page_id", "url")
    return links.join(urls, "page_id").select(
        "page_id", "position", ustrip("text").alias("label"), F.col("attr").alias("href"),
        absolute_url(F.col("attr"), F.col("url")).alias("detail_url"),
    )


def detail_pages(pages: DataFrame) -> DataFrame:
    return pages.where(url_path("url").startswith(DETAIL_PATH_PREFIX))


def detail_page_fields(pages: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Name, phone, email, site and address of each detail page; no heading means 'failed'."""
    details = detail_pages(pages)
    m = _matches(details, matches, (VENUE_TITLE, TEL_LINK, MAILTO_LINK, SITE_LINK, ADDRESS_BLOCK))
    per = m.groupBy("page_id").agg(
        _first("venue_title", F.col("text")).alias("title"),
        _first("tel_link", F.col("attr")).alias("tel"),
        _first("mailto_link", F.col("attr")).alias("mail"),
        _first("site_link", F.col("attr")).alias("site"),
        _first("address_block", F.col("text")).alias("address"),
    )
    return details.select("page_id", "url").join(per, "page_id", "left").select(
        "page_id", "url",
        ustrip(F.col("title.v")).alias("name"),
        strip_prefix(F.col("tel.v"), "tel:").alias("phone"),
        strip_prefix(F.col("mail.v"), "mailto:").alias("email"),
        F.col("site.v").alias("site"),
        clean_text(F.col("address.v")).alias("address"),
        F.when(F.col("title").isNull(), "failed").otherwise("ok").alias("status"),
    )


def page_phones(pages: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Phone of each detail page by fallbacks, with the rule that decided.

    The first rule whose element exists decides, even when it yields no
    text: a 'tel:' link (its text, else its target), a phone span, a contact
    block, then the first phone-like run of the page text.
    """
    details = detail_pages(pages)
    m = _matches(details, matches, (TEL_LINK, PHONE_ELEMENT, CONTACT_ELEMENT), with_text=True)
    per = m.groupBy("page_id").agg(
        _first("tel_link", F.struct("text", "attr")).alias("tel"),
        _first("phone_element", F.col("text")).alias("span"),
        _first("contact_element", F.col("text")).alias("block"),
        F.max(F.when(F.col("matcher") == PAGE_TEXT, F.col("text"))).alias("page_text"),
    )

    def non_empty(c):
        s = ustrip(c)
        return F.when(s != "", s)

    tel_value = F.coalesce(non_empty(F.col("tel.v.text")), strip_prefix(F.col("tel.v.attr"), "tel:"))
    text_phone = find_phone(F.col("page_text"))
    rule = (
        F.when(F.col("tel").isNotNull(), "tel_link")
        .when(F.col("span").isNotNull(), "phone_element")
        .when(F.col("block").isNotNull(), "contact_element")
        .when(text_phone.isNotNull(), "text")
        .otherwise("none")
    )
    phone = (
        F.when(F.col("tel").isNotNull(), tel_value)
        .when(F.col("span").isNotNull(), non_empty(F.col("span.v")))
        .when(F.col("block").isNotNull(), non_empty(F.col("block.v")))
        .otherwise(text_phone)
    )
    return details.select("page_id").join(per, "page_id", "left").select("page_id", phone.alias("phone"), rule.alias("rule"))


def accordion_sections(pages: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """City, address and phone of each open accordion block, in document order."""
    m = _parsed_once(pages, matches, (OPEN_BLOCK, BLOCK_CITY, ADDR, TEL))
    blocks = m.where(F.col("matcher") == "open_block").select(
        "page_id", F.col("ordinal").alias("block"),
        F.row_number().over(Window.partitionBy("page_id").orderBy("ordinal")).cast("int").alias("position"),
    )
    inner = (
        m.where(F.col("matcher") != "open_block")
        .withColumn("block", F.explode(F.col("parents")["open_block"]))
        .groupBy("page_id", "block")
        .agg(
            _first("block_city", F.col("text")).alias("city"),
            _first("addr", F.col("text")).alias("address"),
            _first("tel", F.col("text")).alias("phone"),
        )
    )
    return blocks.join(inner, ["page_id", "block"], "left").select(
        "page_id", "position",
        ustrip(F.col("city.v")).alias("city"),
        ustrip(F.col("address.v")).alias("address"),
        ustrip(F.col("phone.v")).alias("phone"),
    )


def card_venues(pages: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Card names paired with card addresses by position, up to the shorter list."""
    m = _parsed_once(pages, matches, (CARD_NAME, CARD_ADDRESS))
    w = Window.partitionBy("page_id", "matcher").orderBy("ordinal")
    m = m.withColumn("position", F.row_number().over(w).cast("int")).withColumn("text", ustrip("text"))
    names = m.where(F.col("matcher") == "card_name").select("page_id", "position", F.col("text").alias("name"))
    addrs = m.where(F.col("matcher") == "card_address").select("page_id", "position", F.col("text").alias("address"))
    return names.join(addrs, ["page_id", "position"]).select("page_id", "position", "name", "address")


def side_panel_contacts(pages: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """All addresses and phones inside the first side panel of each page."""
    m = _parsed_once(pages, matches, (SIDE_PANEL, ADDR, TEL))
    panels = m.where(F.col("matcher") == "side_panel").groupBy("page_id").agg(F.min("ordinal").alias("panel"))
    inside = m.where(F.col("matcher").isin("addr", "tel")).withColumn("panel", F.explode(F.col("parents")["side_panel"]))
    lists = inside.groupBy("page_id", "panel").agg(
        F.array_sort(F.collect_list(F.when(F.col("matcher") == "addr", F.struct("ordinal", ustrip("text").alias("t"))))).alias("a"),
        F.array_sort(F.collect_list(F.when(F.col("matcher") == "tel", F.struct("ordinal", ustrip("text").alias("t"))))).alias("p"),
    )
    joined = panels.join(lists, ["page_id", "panel"], "left")
    addresses = F.coalesce(F.transform("a", lambda s: s["t"]), F.array().cast("array<string>"))
    phones = F.coalesce(F.transform("p", lambda s: s["t"]), F.array().cast("array<string>"))
    return joined.select(
        "page_id", addresses.alias("addresses"), phones.alias("phones"),
    ).select("page_id", "addresses", "phones", F.get("addresses", 0).alias("first_address"), F.get("phones", 0).alias("first_phone"))


def phone_tokens(contacts: DataFrame) -> DataFrame:
    """Side-panel phone entries that start with a phone prefix, order and repeats kept."""
    return contacts.select("page_id", keep_prefixed("phones", PHONE_PREFIXES).alias("phones"))


def text_phones(texts: DataFrame) -> DataFrame:
    return texts.select("page_id", find_phone("text").alias("phone"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """Most recent fetch of each URL (ties: larger page_id), all columns unchanged."""
    current = latest_fetches(pages).select("page_id")
    return pages.join(current, "page_id", "left_semi").select("page_id", "provider", "url", "fetched_at", "html")


def latest_fetches(pages: DataFrame) -> DataFrame:
    """``latest_pages`` without the HTML: which page_id is current for each URL.

    Aggregates narrow columns only, so choosing the current fetch never
    moves page bodies across the network.
    """
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "provider")).alias("p"))
    return latest.select(
        F.col("p.page_id").alias("page_id"), F.col("p.provider").alias("provider"), "url",
        F.col("p.fetched_at").alias("fetched_at"),
    )


#: Layout of providers whose pages only name their venues; the name is what gets looked up.
NAMES_ONLY = "coords_only"


def catalog_from_pages(pages: DataFrame, providers: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Venue catalogue from stored pages across providers.

    Latest fetch per URL; index links lead to detail pages (fields and
    phone fallbacks); card, accordion and side-panel pages list venues
    directly. Providers that publish no addresses are taken by the labels of
    their index links. Addresses, or else such labels, are geocoded against the
    gazetteer. One row per (provider, key) of the listed ``providers``, the most
    recently fetched wins.
    """
    meta = materialize(latest_fetches(pages), "latest_fetches")
    current = pages.join(bounded_dimension(meta.select("page_id")), "page_id", "left_semi")
    m = materialize(extract_matches(current, ALL_MATCHERS, with_text=True), "page_matches")

    links = page_links(meta, m).select("detail_url").distinct()
    linked = meta.join(links, meta["url"] == links["detail_url"], "left_semi")
    phones = page_phones(linked, m).select("page_id", "phone")
    details = detail_page_fields(linked, m).drop("phone").join(phones, "page_id", "left")
    details = details.where(F.col("status") == "ok").select(
        "page_id", F.col("url").alias("key"), "name", "phone", "email", "site", "address",
        F.lit("detail").alias("shape"), F.lit(0).alias("position"),
    )
    none = F.lit(None).cast("string")
    cards = card_venues(meta, m).select(
        "page_id", F.col("name").alias("key"), "name", none.alias("phone"), none.alias("email"), none.alias("site"),
        "address", F.lit("card").alias("shape"), "position",
    )
    blocks = accordion_sections(meta, m).where(has_text("city")).select(
        "page_id", F.col("city").alias("key"), F.col("city").alias("name"), "phone", none.alias("email"),
        none.alias("site"), "address", F.lit("accordion").alias("shape"), "position",
    )
    panels = side_panel_contacts(meta, m).join(meta.select("page_id", "url"), "page_id").select(
        "page_id", F.col("url").alias("key"), none.alias("name"),
        F.get(keep_prefixed("phones", PHONE_PREFIXES), 0).alias("phone"), none.alias("email"), none.alias("site"),
        F.col("first_address").alias("address"), F.lit("side_panel").alias("shape"), F.lit(0).alias("position"),
    )
    known = broadcast_if_small(providers.select("provider", (F.col("layout") == NAMES_ONLY).alias("names_only")))
    named = meta.join(known.where("names_only"), "provider", "left_semi").select("page_id", "url")
    labels = page_links(named, m).where(has_text("label")).select(
        "page_id", F.col("label").alias("key"), F.col("label").alias("name"), *[none.alias(c) for c in ("phone", "email", "site", "address")],
        F.lit("link").alias("shape"), "position",
    )
    shapes = details.unionByName(cards).unionByName(blocks).unionByName(panels).unionByName(labels)
    entries = shapes.join(meta, "page_id").join(known, "provider")
    entries = entries.withColumns({c: null_if_in(c, PLACEHOLDERS) for c in ("phone", "address")})
    latest_entry = entries.groupBy("provider", "key").agg(
        F.max(F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("position")).alias("neg_position"),
                       "name", "phone", "email", "site", "address", "shape", "names_only")).alias("e")
    ).select("provider", "key", *[F.col(f"e.{c}").alias(c) for c in ("name", "phone", "email", "site", "address", "shape", "names_only")])
    asked = F.when(has_text("address"), F.col("address")).when(F.col("names_only"), F.col("name"))
    best = broadcast_if_small(best_gazetteer_places(gazetteer).select("match_key", "latitude", "longitude"), bound=gazetteer)
    placed = latest_entry.withColumn("match_key", match_key(asked)).join(
        best, "match_key", "left"
    )
    status = (
        F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), "ok")
        .when(F.col("match_key").isNull(), "empty_address")
        .otherwise("not_found")
    )
    return placed.select(
        "provider", "key", "name", "phone", "email", "site", "address", "latitude", "longitude",
        status.alias("geocode_status"), "shape",
    )

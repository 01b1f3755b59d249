"""Competitor venue catalogue from scraped listing files.

Each provider writes its listings in its own positional layout. The layouts
are described as data below; one CASE expression per catalogue column picks
the right slot by the provider's layout, so all providers are normalised in
a single pass over the entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import has_text, html_escape
from ..runtime import broadcast_if_small
from ..sources.listings import listing_entries, slot_text

CATALOG_FIELDS = ["phone", "email", "site", "address"]
CATALOG_COLUMNS = ["provider", "key", "phone", "email", "site", "address", "latitude", "longitude"]

# Slot layouts of the providers' listing files, slots counted from 1.
# "text" is a plain slot, "first" the first element of a list slot (a bare
# string counts as a one-element list), "key" takes the entry key itself and
# "coords" a [latitude, longitude] pair.
LAYOUTS = {
    "contact5": {"phone": ("text", 1), "email": ("text", 2), "site": ("text", 3), "address": ("text", 4), "coords": 5},
    "addr_coords_coords": {"address": ("text", 1), "coords": 2},
    "addr_phone_coords": {"address": ("text", 1), "phone": ("text", 2), "coords": 3},
    "city_addr_phone_coords": {"address": ("text", 1), "phone": ("text", 2), "coords": 3},
    "lists_site_coords": {"address": ("first", 1), "phone": ("first", 2), "site": ("text", 3), "coords": 4},
    "coords_only": {"coords": 1},
    "phone_coords": {"address": ("key", None), "phone": ("text", 1), "coords": 2},
}

# Texts the scrapers wrote in place of a missing value.
PLACEHOLDERS = (
    "Téléphone non trouvé",
    "Email non trouvé",
    "Site non trouvé",
    "Adresse non trouvée",
    "Adresse non disponible",
    "Téléphone non disponible",
    "Erreur de chargement",
)

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _slot(i: int) -> str:
    return f"get(items, {i - 1})"


def _field_expr(kind: str, slot) -> Column:
    if kind == "key":
        return F.col("key")
    if kind == "text":
        return slot_text(_slot(slot))
    e = _slot(slot)
    first = (
        f"CASE WHEN schema_of_variant({e}) LIKE 'ARRAY%' "
        f"THEN get(variant_get({e}, '$', 'array<variant>'), 0) ELSE {e} END"
    )
    return slot_text(f"({first})")


def _coord(slot: int, index: int) -> Column:
    e = _slot(slot)
    pair = f"try_variant_get({e}, '$', 'array<variant>')"
    ok = f"(size({pair}) = 2 AND forall({pair}, x -> coalesce(schema_of_variant(x) RLIKE '{_NUMERIC}', false)))"
    return F.expr(f"CASE WHEN {ok} THEN variant_get({e}, '$[{index}]', 'double') END")


def _by_layout(per_layout: dict[str, Column]) -> Column:
    expr = None
    for layout, value in per_layout.items():
        expr = (F.when(F.col("layout") == layout, value) if expr is None else expr.when(F.col("layout") == layout, value))
    return expr if expr is not None else F.lit(None)


def _address_slot() -> Column:
    """Slot number holding the address, 0 when it comes from the key, null when the layout has none."""
    per = {}
    for layout, spec in LAYOUTS.items():
        if "address" in spec:
            per[layout] = F.lit(spec["address"][1] or 0)
    return _by_layout(per)


def _null_placeholder(c: Column) -> Column:
    return F.when(~c.isin(list(PLACEHOLDERS)) | c.isNull(), c)


def normalize_listings(listings: DataFrame, providers: DataFrame) -> DataFrame:
    """Map every entry's slots to catalogue columns by its provider's layout.

    Missing slots give null, placeholder texts become null, and coordinates
    are taken only from a list of exactly two numbers. Adds ``scraped_at``
    and ``address_slot_missing`` (the entry is too short to hold its address).
    """
    entries = listing_entries(listings)
    prov = broadcast_if_small(providers.select("provider", "layout"), bound=providers)
    e = entries.join(prov, "provider", "left")
    cols = {}
    for field in CATALOG_FIELDS:
        per = {lay: _field_expr(*spec[field]) for lay, spec in LAYOUTS.items() if field in spec}
        cols[field] = _null_placeholder(_by_layout(per))
    cols["latitude"] = _by_layout({lay: _coord(spec["coords"], 0) for lay, spec in LAYOUTS.items()})
    cols["longitude"] = _by_layout({lay: _coord(spec["coords"], 1) for lay, spec in LAYOUTS.items()})
    slot = _address_slot()
    cols["no_address"] = slot.isNull() | ((slot > 0) & (F.size("items") < slot))
    return e.select(
        "file_id", "scraped_at", "entry", "provider", "key",
        *[cols[c].alias(c) for c in CATALOG_FIELDS], cols["latitude"].alias("latitude"),
        cols["longitude"].alias("longitude"), cols["no_address"].alias("no_address"),
    )


def latest_per_key(normalized: DataFrame) -> DataFrame:
    """One row per (provider, key) from the latest scrape (ties: larger file_id).

    A single aggregation whose maximum is a struct led by (scraped_at,
    file_id, entry); it combines partially before the shuffle, so a key
    repeated in many files costs one row per task. A key repeated within one
    file resolves to its last occurrence. Also counts the entries seen per key.
    """
    order = ["scraped_at", "file_id"] + (["entry"] if "entry" in normalized.columns else [])
    rest = [c for c in normalized.columns if c not in ("provider", "key", *order)]
    agg = normalized.groupBy("provider", "key").agg(
        F.max(F.struct(*order, *rest)).alias("latest"),
        F.count(F.lit(1)).alias("entries_seen"),
    )
    return agg.select(
        F.col("latest.file_id").alias("file_id"),
        F.col("latest.scraped_at").alias("scraped_at"),
        "provider", "key",
        *[F.col(f"latest.{c}").alias(c) for c in rest],
        "entries_seen",
    )


def geocode_status() -> Column:
    """'ok', 'no_address', 'empty_address' or 'not_found' for a normalised listing."""
    return (
        F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), "ok")
        .when(F.col("no_address"), "no_address")
        .when(~has_text("address"), "empty_address")
        .otherwise("not_found")
    )


def catalog(listings: DataFrame, providers: DataFrame, keep_counts: bool = False) -> DataFrame:
    """The venue catalogue: latest entry per (provider, key) with its geocoding status."""
    latest = latest_per_key(normalize_listings(listings, providers))
    extra = ["entries_seen"] if keep_counts else []
    return latest.select(*CATALOG_COLUMNS, geocode_status().alias("geocode_status"), *extra)


def mappable(cat: DataFrame) -> DataFrame:
    """Venues with both coordinates (any two-number pair; no range check)."""
    return cat.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def provider_counts(cat: DataFrame, providers: DataFrame) -> DataFrame:
    """Mapped venues per provider, every provider listed, zero included."""
    counts = mappable(cat).groupBy("provider").agg(F.count(F.lit(1)).alias("venues"))
    return providers.select("provider", "position").join(counts, "provider", "left").select(
        "provider", "position", F.coalesce("venues", F.lit(0)).cast("bigint").alias("venues")
    )


def rank_providers(cat: DataFrame, providers: DataFrame, active=None) -> DataFrame:
    """Providers ranked by mapped venues; ties keep display order. One row per provider.

    ``active`` restricts the ranking to the named providers (all by default).
    """
    if active is not None:
        providers = providers.where(F.col("provider").isin(list(active)))
    counts = provider_counts(cat, providers).join(providers.select("provider", "site_url"), "provider")
    w = Window.orderBy(F.desc("venues"), F.asc("position"), F.asc("provider"))
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "provider", "venues", "site_url")


def contact_completeness(cat: DataFrame) -> DataFrame:
    return cat.groupBy("provider").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(has_text("address") & has_text("phone")).alias("with_address_and_phone"),
    )


def extraction_audit(cat_with_counts: DataFrame) -> DataFrame:
    """Entries seen and keys kept per (provider, geocode_status)."""
    return cat_with_counts.groupBy("provider", "geocode_status").agg(
        F.sum("entries_seen").cast("bigint").alias("entries_seen"),
        F.count(F.lit(1)).alias("keys"),
    )


def point_collisions(cat: DataFrame) -> DataFrame:
    """Points holding more than one listing, with the sorted 'provider | key' entries."""
    return (
        mappable(cat)
        .groupBy("latitude", "longitude")
        .agg(F.array_sort(F.collect_list(F.concat_ws(" | ", "provider", "key"))).alias("entries"))
        .withColumn("entry_count", F.size("entries"))
        .where(F.col("entry_count") > 1)
    )


POPUP_SEPARATOR = "<br>"


def marker_rows(cat: DataFrame, providers: DataFrame) -> DataFrame:
    """One styled marker per mapped venue: colour, tooltip and HTML popup text."""
    prov = broadcast_if_small(providers.select("provider", "color", "popup_fields"), bound=providers)
    m = mappable(cat).join(prov, "provider")

    def value_of(name):
        expr = None
        for field in ["key", "phone", "email", "site", "address"]:
            expr = F.when(name == field, F.col(field)) if expr is None else expr.when(name == field, F.col(field))
        return html_escape(expr)

    popup = F.concat_ws(POPUP_SEPARATOR, F.transform("popup_fields", value_of))
    return m.select(
        "provider", "key", "latitude", "longitude", "color", F.col("key").alias("tooltip"), popup.alias("popup")
    )


def union_providers(frames: dict) -> DataFrame:
    """Union-all of per-provider listing frames, tagged with the provider name.

    Columns absent from a frame are null; nothing is deduplicated across
    providers.
    """
    tagged = [df.withColumn("provider", F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out

"""Page URLs built from links, templates or path rewrites."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME_HOST = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def scheme_and_host(url) -> Column:
    """'https://host.example' of an absolute URL, '' otherwise."""
    return F.regexp_extract(_c(url), SCHEME_HOST, 1)


def absolute_url(href, page_url) -> Column:
    """``href`` when it starts with 'http', else the page's scheme and host followed by it."""
    h = _c(href)
    return F.when(h.startswith("http"), h).otherwise(F.concat(scheme_and_host(page_url), h))


def rewrite_path(url, old: str, new: str) -> Column:
    """Replace the first occurrence of ``old`` in the URL by ``new`` (e.g. '/locations/' -> '/venue/')."""
    u = _c(url)
    pos = F.instr(u, old)
    return F.when(
        pos > 0, F.concat(u.substr(F.lit(1), pos - 1), F.lit(new), u.substr(pos + len(old), F.length(u)))
    ).otherwise(u)


def from_template(template: str, value) -> Column:
    """Fill the single '{}' of ``template`` with the value (a link, slug or country code)."""
    head, _, tail = template.partition("{}")
    return F.concat(F.lit(head), _c(value), F.lit(tail))

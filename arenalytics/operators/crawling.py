"""Following the links of stored web sites, from a start page to whatever it leads to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ustrip
from ..runtime import bounded_dimension, materialize
from . import extraction
from . import pages as pg


def crawl(starts: DataFrame, pages: DataFrame) -> DataFrame:
    """Every URL that links lead to from ``starts`` (``provider, url``), with its page and the fewest links to it.

    Returns ``provider, url, depth, page_id, name``; ``page_id`` is null for a
    URL without a stored page, which is still to be fetched. Pages are parsed
    once. Each round then follows the links of the URLs that the last round
    found for the first time, so cycles end by themselves.
    """
    newest = F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id")
    site = bounded_dimension(pages.groupBy("provider", "url").agg(newest))  # page bodies stay where they are
    pages = pages.join(site.select("page_id"), "page_id", "left_semi")
    matches = materialize(extraction.extract_matches(pages, (pg.LOC_LINK, pg.VENUE_TITLE)), "page-elements")
    links = pg.page_links(pages, matches).where("detail_url is not null").join(site, "page_id")
    links = materialize(links.select("provider", "url", F.col("detail_url").alias("to")).distinct(), "site-links")
    found = frontier = materialize(starts.where("url is not null").select("provider", "url", F.lit(0).alias("depth")).distinct(), "reached")
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        ahead = links.join(frontier, ["provider", "url"], "left_semi").select("provider", F.col("to").alias("url")).distinct()
        new = ahead.join(found, ["provider", "url"], "left_anti").withColumn("depth", F.lit(depth))
        frontier = materialize(new, "reached")
        found = found.unionByName(frontier)
    title = F.min_by("text", "ordinal")
    names = matches.where(F.col("matcher") == pg.VENUE_TITLE.name).groupBy("page_id").agg(ustrip(title).alias("name"))
    return found.join(site, ["provider", "url"], "left").join(names, "page_id", "left").select("provider", "url", "depth", "page_id", "name")

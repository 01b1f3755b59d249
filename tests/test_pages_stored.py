"""Page extraction on the stored pages, against a regular-expression brute force.

The brute force removes scripts, styles and comments, then reads the simple
shapes (headings and links) straight from the markup.
"""

import html
import re

import pytest

from arenalytics.operators import pages as pg
from arenalytics.tables import read_table
from oracle import data_dir, odd_dir

NOISE = re.compile(r"<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->", re.S | re.I)
TAG = re.compile(r"<[^>]+>")


def visible(markup):
    return NOISE.sub("", markup)


def first(pattern, text):
    m = re.search(pattern, text, re.S)
    return m.group(1) if m else None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_detail_fields_match_brute_force(spark, which):
    tables = data_dir(which) if which != "odd" else odd_dir()
    pages = read_table(spark, tables, "provider_pages")
    got = {r.page_id: r for r in pg.detail_page_fields(pages).collect()}
    assert got
    for p in pages.collect():
        if p.page_id not in got:
            continue
        text = visible(p.html)
        title = first(r'<h1 class="venue-title">(.*?)</h1>', text)
        tel = first(r'<a\b[^>]*href="tel:([^"]*)"', text)
        mail = first(r'<a\b[^>]*href="mailto:([^"]*)"', text)
        site = first(r'<a class="site" href="([^"]*)"', text)
        row = got[p.page_id]
        assert row.name == (html.unescape(TAG.sub("", title)).strip() if title is not None else None)
        assert row.phone == (html.unescape(tel) if tel is not None else None)
        assert row.email == (html.unescape(mail) if mail is not None else None)
        assert row.site == (html.unescape(site) if site is not None else None)
        assert row.status == ("ok" if title is not None else "failed")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_index_links_match_brute_force(spark, which):
    tables = data_dir(which) if which != "odd" else odd_dir()
    pages = read_table(spark, tables, "provider_pages")
    got = sorted(tuple(r) for r in pg.page_links(pages).collect())
    want = []
    for p in pages.collect():
        base = re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", p.url).group(0)
        links = re.findall(r'<a class="loc-link" href="([^"]*)">(.*?)</a>', visible(p.html), re.S)
        for pos, (href, label) in enumerate(links, start=1):
            label = html.unescape(TAG.sub("", label))
            if "Coming soon" in label:
                continue
            href = html.unescape(href)
            want.append((p.page_id, pos, label.strip(), href, href if href.startswith("http") else base + href))
    assert got == sorted(want)

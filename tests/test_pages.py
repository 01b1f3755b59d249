"""Page extraction on hand-built pages with broken markup (all content made up for the tests)."""

import datetime as dt

import pytest

from arenalytics.operators import extraction
from arenalytics.operators import pages as pg
from arenalytics.tables import PROVIDER_PAGES_SCHEMA

HEAD = (
    "<html><head><style>p.addr:before{content:'<b>'}</style>"
    "<script>var x = \"<p class='addr'>fake</p><a href='tel:000'>x</a>\"; if (a < b) {}</script></head><body>"
)
TAIL = "<footer><p>Legal<p>2025<!-- <a href=\"tel:0000\">x</a> --></footer></body></html>"

PAGES = {
    1: ("https://p.example/locations?part=0",
        HEAD + '<ul><li><a class="loc-link" href="/locations/a-0"> Alpha &amp; Co </a>'
        '<li><a class="loc-link" href="https://p.example/locations/b-1">Beta</a>'
        '<li><a class="loc-link" href="/locations/c">Gamma Coming soon</a>'
        '<li><a class="loc-link" href="/locations/a-0"> Alpha &amp; Co </a></ul>' + TAIL),
    2: ("https://p.example/locations/a-0",
        HEAD + '<main><h1 class="venue-title"> Alpha </h1><p>Call: <a class="tel" href="tel:0102030405"></a></p>'
        '<p>Mail <a href="mailto:a@p.example">a@p.example</a><a class="site" href="https://a.example">site</a>'
        '<div class="address">\n  1 rue Neuve,\r\n  Ville\n</div><p>text 2021-03-15</main>' + TAIL),
    3: ("https://p.example/locations/b-1",
        HEAD + '<main><div class="address">2 rue B</div><span class="phone-number">  </span>'
        '<a href="tel:0607">  06 07  </a></main>' + TAIL),
    4: ("https://p.example/locations/c",
        HEAD + '<main><h1 class="venue-title">C</h1><div class="contact-phone"> 01 23 </div></main>' + TAIL),
    5: ("https://p.example/locations/d",
        HEAD + '<main><h1 class="venue-title">D</h1><p>Ring +33 1 23 45 67 89 now</main>' + TAIL),
    6: ("https://p.example/locations/e", HEAD + '<main><h1 class="venue-title">E</h1><p>none here</main>' + TAIL),
    7: ("https://p.example/cards",
        HEAD + '<section><div class="card"><h3 class="card-name">N1</h3></div>'
        '<div class="card"><h3 class="card-name">N1</h3><p class="card-addr"> A1 </div>'
        '<div class="card"><h3 class="card-name">N2</h3><p class="card-addr">A2</p></div>'
        '<div class="card"><h3 class="card-name">N3</h3></div></section>' + TAIL),
    8: ("https://p.example/acc",
        HEAD + '<div class="acc-item open"><button class="acc-city"> Lyon </button><p class="addr">A<p class="tel">T</div>'
        '<div class="acc-item"><button class="acc-city">Closed</button><p class="addr">X</div>'
        '<div class="acc-item open"><button class="acc-city">Lyon</button><p class="tel">T2</div>' + TAIL),
    9: ("https://p.example/venue/x",
        HEAD + '<aside class="side-panel"><p class="addr">A1</p><p class="tel">+33 1</p><p class="addr">A2'
        '<p class="tel">Fax</p><p class="tel">06 1</p></aside><p class="addr">outside</p>'
        '<aside class="side-panel"><p class="addr">second</p></aside>' + TAIL),
}


@pytest.fixture(scope="module")
def pages(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(pid, "P", url, t, html) for pid, (url, html) in PAGES.items()]
    return spark.createDataFrame(rows, PROVIDER_PAGES_SCHEMA)


def test_parser_ignores_scripts_comments_and_closes_open_items():
    rows, nodes = extraction.parse_page(PAGES[1][1], (pg.LOC_LINK, extraction.Matcher("li", "li")))
    links = [r for r in rows if r[0] == "loc_link"]
    assert [r[3] for r in links] == ["/locations/a-0", "https://p.example/locations/b-1", "/locations/c", "/locations/a-0"]
    lis = [r for r in rows if r[0] == "li"]
    assert len(lis) == 4 and lis[0][2] == " Alpha & Co "
    assert "fake" not in extraction.visible_text(nodes)


def test_page_links(pages):
    got = sorted(tuple(r) for r in pg.page_links(pages).collect())
    assert got == [
        (1, 1, "Alpha & Co", "/locations/a-0", "https://p.example/locations/a-0"),
        (1, 2, "Beta", "https://p.example/locations/b-1", "https://p.example/locations/b-1"),
        (1, 4, "Alpha & Co", "/locations/a-0", "https://p.example/locations/a-0"),
    ]


def test_detail_page_fields(pages):
    got = {r.page_id: r for r in pg.detail_page_fields(pages).collect()}
    assert set(got) == {2, 3, 4, 5, 6}
    a = got[2]
    assert (a.name, a.phone, a.email, a.site, a.address, a.status) == (
        "Alpha", "0102030405", "a@p.example", "https://a.example", "1 rue Neuve,    Ville", "ok"
    )
    assert (got[3].name, got[3].phone, got[3].address, got[3].status) == (None, "0607", "2 rue B", "failed")


def test_page_phones_fallback_chain(pages):
    got = {r.page_id: (r.phone, r.rule) for r in pg.page_phones(pages).collect()}
    assert got == {
        2: ("0102030405", "tel_link"),
        3: ("06 07", "tel_link"),
        4: ("01 23", "contact_element"),
        5: ("+33 1 23 45 67 89", "text"),
        6: (None, "none"),
    }


def test_cards_pair_by_position(pages):
    got = sorted(tuple(r) for r in pg.card_venues(pages).collect())
    assert got == [(7, 1, "N1", "A1"), (7, 2, "N1", "A2")]


def test_accordion_open_blocks(pages):
    got = sorted(tuple(r) for r in pg.accordion_sections(pages).collect())
    assert got == [(8, 1, "Lyon", "A", "T"), (8, 2, "Lyon", None, "T2")]


def test_side_panel_and_phone_tokens(pages):
    contacts = pg.side_panel_contacts(pages)
    got = {r.page_id: tuple(r) for r in contacts.collect()}
    assert got == {9: (9, ["A1", "A2"], ["+33 1", "Fax", "06 1"], "A1", "+33 1")}
    tokens = {r.page_id: r.phones for r in pg.phone_tokens(contacts).collect()}
    assert tokens == {9: ["+33 1", "06 1"]}


def test_text_phones_match_python_regex(pages):
    import re

    pattern = re.compile(r"\+?\d[\d\s().\-]{6,}\d")
    texts = {r.page_id: r.text for r in extraction.page_text(pages).collect()}
    got = {r.page_id: r.phone for r in pg.text_phones(extraction.page_text(pages)).collect()}
    for pid, text in texts.items():
        m = pattern.search(text)
        assert got[pid] == (m.group(0) if m else None)
    assert got[2] == "2021-03-15"


def test_latest_pages(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, "P", "u", t1, "a"), (2, "P", "u", t2, "b"), (3, "P", "u", t2, "c"), (4, "P", "v", t1, "d")]
    df = spark.createDataFrame(rows, PROVIDER_PAGES_SCHEMA)
    got = sorted((r.url, r.page_id) for r in pg.latest_pages(df).collect())
    assert got == [("u", 3), ("v", 4)]


def test_nested_containers_count_for_every_enclosing_block(spark):
    t = dt.datetime(2024, 1, 1)
    html = (
        '<aside class="side-panel"><p class="addr">A<aside class="side-panel"><p class="addr">B</p></aside>'
        '<p class="tel">0 1</aside><aside class="side-panel"><p class="addr">C</p></aside>'
        '<div class="acc-item open"><div class="acc-item open"><p class="addr">inner</div></div>'
    )
    df = spark.createDataFrame([(1, "P", "https://p.example/x", t, html)], PROVIDER_PAGES_SCHEMA)
    row = pg.side_panel_contacts(df).collect()[0]
    assert (row.addresses, row.phones) == (["AB", "B"], ["0 1"])
    blocks = sorted(tuple(r) for r in pg.accordion_sections(df).collect())
    assert blocks == [(1, 1, None, "inner", None), (1, 2, None, "inner", None)]


def test_catalog_from_pages_shapes(spark, pages):
    from arenalytics.tables import GAZETTEER_SCHEMA, PROVIDERS_SCHEMA

    places = [("Lyon", 1, "Lyon FR", 45.0, 4.0, None, "Lyon", "d", "r", "France"), (" a1", 1, "A1 FR", 46.0, 5.0, None, "A", "d", "r", "France")]
    gazetteer = spark.createDataFrame(places, GAZETTEER_SCHEMA)
    providers = spark.createDataFrame([("P", 1, "#1", None, ["key"], "contact5"), ("Q", 2, "#2", None, ["key"], "coords_only")], PROVIDERS_SCHEMA)
    index = '<a class="loc-link" href="/lyon"> Lyon </a><a class="loc-link" href="/x">Nowhere</a><a class="loc-link">Coming soon</a>'
    more = [(70, "Q", "https://q.example/", dt.datetime(2024, 1, 1), index), (71, "Unlisted", "https://u.example/", dt.datetime(2024, 1, 1), index)]
    pages = pages.select(*PROVIDER_PAGES_SCHEMA.fieldNames()).union(spark.createDataFrame(more, PROVIDER_PAGES_SCHEMA))
    got = sorted(tuple(r) for r in pg.catalog_from_pages(pages, providers, gazetteer).collect())
    assert got == [
        ("P", "Lyon", "Lyon", "T", None, None, "A", None, None, "not_found", "accordion"),
        ("P", "N1", "N1", None, None, None, "A1", 46.0, 5.0, "ok", "card"),
        ("P", "https://p.example/locations/a-0", "Alpha", "0102030405", "a@p.example", "https://a.example",
         "1 rue Neuve,    Ville", None, None, "not_found", "detail"),
        ("P", "https://p.example/venue/x", None, "+33 1", None, None, "A1", 46.0, 5.0, "ok", "side_panel"),
        ("Q", "Lyon", "Lyon", None, None, None, None, 45.0, 4.0, "ok", "link"),
        ("Q", "Nowhere", "Nowhere", None, None, None, None, None, None, "not_found", "link"),
    ]

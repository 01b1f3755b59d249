"""Extraction of venue fields from stored web pages.

Pages are parsed once each, in Python's standard ``html.parser`` inside
``mapInPandas`` (Arrow batches). The parser does no selection logic of its
own beyond testing each element against a list of declarative matchers;
it emits one small row per matched element:

    (page_id, matcher, ordinal, text, attr, parents)

``ordinal`` is the element's position in document order, ``text`` its
decoded descendant text (scripts, styles and comments excluded), ``attr``
the matcher's chosen attribute, and ``parents`` maps each container matcher
to the ordinals of all enclosing elements it matched (outermost first). Everything
else -- first match, pairing by position, containment, fallbacks -- is done
by Spark over those rows with aggregations and equi-joins.

Parsing is lenient, as browsers are with the scraped markup: an end tag
closes every element opened after its start tag; a stray end tag is
ignored; an unclosed ``p`` or ``li`` ends when the next ``p`` or ``li``
starts (closing inline elements left open inside it) or when its parent
ends.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Functions of this module run inside Python workers. Shipping them by value
# lets a session use them even where the package is not installed on the
# executors (an installed package is still the better deployment).
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Matcher:
    """Selects elements: tag, required classes, and optional attribute tests.

    ``attr`` is the attribute whose value is emitted; ``attr_prefix``
    requires that attribute to start with the prefix. ``container``
    matchers are reported as ``parents`` of the elements inside them.
    """

    name: str
    tag: str
    classes: tuple = ()
    attr: str | None = None
    attr_prefix: str | None = None
    container: bool = False
    text: bool = True

    def matches(self, tag: str, attrs: dict, classes: set) -> bool:
        if tag != self.tag:
            return False
        if any(c not in classes for c in self.classes):
            return False
        if self.attr_prefix is not None:
            value = attrs.get(self.attr)
            if value is None or not value.startswith(self.attr_prefix):
                return False
        return True


VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIP_TAGS = frozenset(("script", "style"))
# Elements that may sit open inside a paragraph or list item and end with it.
PHRASING_TAGS = frozenset(
    "a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span "
    "strong sub sup time u var".split()
)
AUTO_CLOSE = frozenset(("p", "li"))

MATCH_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("matcher", T.StringType()),
        T.StructField("ordinal", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("attr", T.StringType()),
        T.StructField("parents", T.MapType(T.StringType(), T.ArrayType(T.LongType()))),
    ]
)

PAGE_TEXT = "page_text"


class _PageParser(HTMLParser):
    def __init__(self, matchers: tuple[Matcher, ...]):
        super().__init__(convert_charrefs=True)
        self.matchers = matchers
        self.stack: list[list] = []  # [tag, ordinal, matched, text_start, skip, parents, attrs]
        self.chunks: list[str] = []
        self.nodes: list[str] = []
        self.rows: list[tuple] = []
        self.count = 0
        self.skipping = 0
        self.in_text = False  # whether the last event was text, which the next piece continues

    # -- tree building -------------------------------------------------------------
    def _pop(self) -> None:
        tag, ordinal, matched, start, skip, parents, attrs = self.stack.pop()
        if skip:
            self.skipping -= 1
        if matched:
            text = "".join(self.chunks[start:])
            for m in matched:
                self.rows.append((m.name, ordinal, text if m.text else None, attrs.get(m.attr) if m.attr else None, parents))

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        if tag in AUTO_CLOSE:
            self._close_open_item(tag)
        self._open(tag, attrs, void=tag in VOID_TAGS)

    def _close_open_item(self, tag: str) -> None:
        """End an unclosed ``p`` (at a new ``p`` or ``li``) or ``li`` (at a new ``li``).

        Inline elements left open inside it end with it; a block element in
        between means the open item is an ancestor, which stays open.
        """
        ends_at = len(self.stack)
        for i in range(len(self.stack) - 1, -1, -1):
            open_tag = self.stack[i][0]
            if open_tag == tag or (open_tag == "p" and tag == "li"):
                ends_at = i
                if open_tag == tag:
                    break
            elif open_tag not in PHRASING_TAGS:
                break
        while len(self.stack) > ends_at:
            self._pop()

    def handle_startendtag(self, tag, attrs):
        self.in_text = False
        self._open(tag, attrs, void=True)

    def _open(self, tag, attrs, void: bool):
        self.count += 1
        attr_map = {k: (v if v is not None else "") for k, v in attrs}
        classes = set(attr_map.get("class", "").split())
        matched = [m for m in self.matchers if m.matches(tag, attr_map, classes)] if not self.skipping else []
        parents: dict[str, list[int]] = {}
        for entry in self.stack:
            for m in entry[2]:
                if m.container:
                    parents.setdefault(m.name, []).append(entry[1])
        skip = tag in SKIP_TAGS
        entry = [tag, self.count, matched, len(self.chunks), skip, parents, attr_map]
        if void:
            if matched:
                for m in matched:
                    self.rows.append((m.name, self.count, "" if m.text else None, attr_map.get(m.attr) if m.attr else None, parents))
            return
        if skip:
            self.skipping += 1
        self.stack.append(entry)

    def handle_comment(self, data):
        self.in_text = False

    def handle_endtag(self, tag):
        self.in_text = False
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    self._pop()
                return

    def handle_data(self, data):
        if self.skipping:
            return
        self.chunks.append(data)
        if self.in_text:  # a bare "<" makes the parser hand over one text in pieces
            self.nodes[-1] += data
        else:
            self.nodes.append(data)
        self.in_text = True

    def finish(self):
        self.close()
        while self.stack:
            self._pop()


def parse_page(html: str, matchers: tuple[Matcher, ...]):
    """Matched elements of one page in document order, and its text nodes."""
    p = _PageParser(matchers)
    p.feed(html or "")
    p.finish()
    p.rows.sort(key=lambda r: r[1])
    return p.rows, p.nodes


def visible_text(nodes) -> str:
    """Text nodes stripped of surrounding white space, empty ones dropped, joined by spaces."""
    return " ".join(s for s in (n.strip() for n in nodes) if s)


def extract_matches(pages: DataFrame, matchers, with_text: bool = False) -> DataFrame:
    """One row per element matched by ``matchers`` on every page (see module doc).

    With ``with_text``, each page also gets one row with matcher
    ``'page_text'`` holding its visible text.
    """
    matchers = tuple(matchers)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {"page_id": [], "matcher": [], "ordinal": [], "text": [], "attr": [], "parents": []}
            for page_id, html in zip(batch["page_id"], batch["html"]):
                rows, nodes = parse_page(html, matchers)
                for name, ordinal, text, attr, parents in rows:
                    out["page_id"].append(int(page_id))
                    out["matcher"].append(name)
                    out["ordinal"].append(ordinal)
                    out["text"].append(text)
                    out["attr"].append(attr)
                    out["parents"].append(parents)
                if with_text:
                    out["page_id"].append(int(page_id))
                    out["matcher"].append(PAGE_TEXT)
                    out["ordinal"].append(0)
                    out["text"].append(visible_text(nodes))
                    out["attr"].append(None)
                    out["parents"].append({})
            if out["page_id"]:
                yield pd.DataFrame(out)

    return pages.select("page_id", "html").mapInPandas(run, MATCH_SCHEMA)


def page_text(pages: DataFrame) -> DataFrame:
    """Visible text of each page: text nodes outside scripts, styles and comments."""
    return extract_matches(pages, (), with_text=True).select("page_id", "text")

"""Text helpers that follow Python's notion of white space and Unicode digits.

Spark's ``trim`` removes only the space character, while the data carries
tabs, no-break spaces and other Unicode spaces. These helpers use Java
regular expressions with the ``(?U)`` flag (Unicode character classes) plus
the four ASCII separators 0x1C-0x1F that Python also treats as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character, as Python's str.isspace() defines it.
WS = r"[\s\x{1c}-\x{1f}]"

_STRIP = rf"(?U)^{WS}+|{WS}+$"
_RUNS = rf"(?U){WS}+"

# Phone-like run: optional '+', a digit, six or more digits, white space,
# brackets, dots or hyphens, then a digit.
PHONE_PATTERN = r"(?U)\+?\d[\d\s\x{1c}-\x{1f}().\-]{6,}\d"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ustrip(col) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_c(col), _STRIP, "")


def is_blank(col) -> Column:
    """True when the text is empty or only white space; null stays null."""
    return ustrip(col) == F.lit("")


def has_text(col) -> Column:
    """True when the value is non-null and holds something besides white space."""
    return F.coalesce(~is_blank(col), F.lit(False))


def match_key(col) -> Column:
    """Lookup key for loose text matching.

    Strips the ends, collapses inner white-space runs to one space and
    lower-cases, so 'Lumen  Arena' and ' lumen arena ' share a key.
    """
    return F.lower(F.regexp_replace(ustrip(col), _RUNS, " "))


def clean_text(col) -> Column:
    """Turn each CR and each LF into a space, then strip the ends.

    Inner runs are kept as they are.
    """
    return ustrip(F.translate(_c(col), "\r\n", "  "))


def strip_prefix(col, prefix: str) -> Column:
    """Drop ``prefix`` from the start of the text when present."""
    c = _c(col)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def find_phone(col) -> Column:
    """First phone-like run in the text (leftmost, longest), or null."""
    found = F.regexp_extract(_c(col), f"({PHONE_PATTERN})", 1)
    return F.when(found != "", found)


def after_first_hyphen(col) -> Column:
    """Text after the first hyphen, or the whole text when there is none.

    'FR-HDF' and 'HDF' both give 'HDF', so prefixed and bare subdivision
    codes compare equal.
    """
    c = _c(col)
    pos = F.instr(c, "-")
    return F.when(pos > 0, c.substr(pos + 1, F.length(c))).otherwise(c)


def null_if_in(col, values) -> Column:
    """Null when the value is one of ``values`` (exact match), else the value."""
    c = _c(col)
    return F.when(~c.isin(list(values)), c)


def html_escape(col) -> Column:
    """Escape & < > " ' for safe inclusion in HTML."""
    c = _c(col)
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def keep_prefixed(col, prefixes) -> Column:
    """Keep, in order, the array entries that start with one of ``prefixes``."""
    prefixes = list(prefixes)

    def keep(x):
        cond = F.lit(False)
        for p in prefixes:
            cond = cond | x.startswith(p)
        return F.coalesce(cond, F.lit(False))

    return F.filter(_c(col), keep)


def as_array(col) -> Column:
    """A JSON list text as ``array<string>``; any other value as a one-element array.

    Element texts follow the JSON reader: strings unquoted, nested values as
    JSON text.
    """
    c = _c(col)
    parsed = F.when(F.ltrim(c).startswith("["), F.from_json(c, "array<string>"))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.coalesce(parsed, F.array(c)))


def zip_by_position(left, right) -> Column:
    """Pair two arrays element by element, stopping at the shorter one.

    Spark's ``arrays_zip`` pads the shorter array with nulls; this keeps
    Python's ``zip`` semantics. Elements are structs ``(left, right)``.
    """
    a, b = _c(left), _c(right)
    n = F.least(F.size(a), F.size(b))
    return F.slice(F.arrays_zip(a.alias("left"), b.alias("right")), 1, F.greatest(n, F.lit(0)))

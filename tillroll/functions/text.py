"""Text predicates and parsers shared by search, validation and change application.

All of them build JVM-side column expressions; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts, as a regex character class body:
# tab, LF, VT, FF, CR, the four information separators U+001C..U+001F, space, NEL,
# no-break space, ogham space, U+2000..U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

BLANK_REGEX = f"^[{WHITESPACE_CLASS}]*$"
EDGE_WHITESPACE_REGEX = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"

# A well-formed key as typed into a form: ASCII digits only.
ID_REGEX = r"^[0-9]+$"
# A well-formed price as typed: optional minus, 1 to 10 digits, optionally a point and 1 or 2 digits.
PRICE_REGEX = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?$"

LIKE_ESCAPE = "\\"


def is_blank(col: Column) -> Column:
    """NULL, empty, or only whitespace in Python's sense (tabs and no-break spaces included)."""
    return col.isNull() | col.rlike(BLANK_REGEX)


def strip(col: Column) -> Column:
    """Remove leading and trailing whitespace, as Python's str.strip() does."""
    return F.regexp_replace(col, EDGE_WHITESPACE_REGEX, "")


def search_pattern(text: str | None) -> str | None:
    """Turn a search text into a LIKE pattern matching names that contain it.

    The text is stripped first; an empty text gives None (no search). ``%`` and
    ``_`` in the text stay wildcards. A backslash makes the next character
    literal, and a trailing backslash stands for itself. The result uses the
    backslash as its escape character and is wrapped in ``%...%``.
    """
    if text is None:
        return None
    text = text.strip()
    if not text:
        return None
    out = ["%"]
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            literal = text[i + 1] if i + 1 < len(text) else "\\"
            out.append(LIKE_ESCAPE + literal if literal in "%_\\" else literal)
            i += 2
            continue
        out.append(ch)
        i += 1
    out.append("%")
    return "".join(out)


def contains_text(col: Column, text: str | None, empty_matches_null: bool = False) -> Column:
    """Case-insensitive "contains" with LIKE wildcards, for the search boxes.

    With an empty text every row matches, except that ``empty_matches_null=False``
    still rejects NULL values (the product and phone searches behave that way).
    """
    pattern = search_pattern(text)
    if pattern is None:
        return F.lit(True) if empty_matches_null else col.isNotNull()
    return col.ilike(pattern)


def well_formed_id(raw: Column) -> Column:
    """True when the stripped text is ASCII digits that fit a BIGINT."""
    return parse_id(raw).isNotNull()


def parse_id(raw: Column) -> Column:
    """The BIGINT a well-formed id text stands for, else NULL."""
    s = strip(raw)
    return F.when(s.rlike(ID_REGEX), s.try_cast("bigint"))


def well_formed_price(raw: Column) -> Column:
    return strip(raw).rlike(PRICE_REGEX)


def parse_price(raw: Column) -> Column:
    """The DECIMAL(12,2) a well-formed price text stands for, else NULL."""
    s = strip(raw)
    return F.when(s.rlike(PRICE_REGEX), s.try_cast("decimal(12,2)"))


def html_escape(col: Column) -> Column:
    """Escape text for an HTML cell: & first, then <, >, double and single quotes."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out

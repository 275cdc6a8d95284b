"""Column expressions for the text found in landed list pages.

Every function takes and returns a Column, so the work stays inside Spark's
generated code; nothing here runs Python per row.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeflow.functions.payload import once

# Characters that Python's str.isspace() treats as whitespace, written as a Java
# regex character-class body. Stripping with exactly this set keeps the meaning
# of "strip" equal to the one used when the pages were first scraped.
UNICODE_SPACE = (
    "\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000"
)

#: The rest of a tag after its name, up to its end; a quoted value may hold ">".
ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
COMMENT = r"(?s)<!--.*?-->"
_TAG = r"</?[A-Za-z!]" + ATTRIBUTES + r">|</?[A-Za-z!][^>]*>"

_ENTITY_TOKEN = r"(&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[A-Za-z][A-Za-z0-9]*;?|&|[^&]+)"


def strip_text(c: Column) -> Column:
    """Remove Unicode whitespace from both ends; inner whitespace is kept."""
    return F.regexp_replace(c, f"^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+\\z", "")


#: What the numbers 128 to 159 stand for in pages: characters of Windows-1252, where it
#: has one, and the controls themselves where it has none.
_WINDOWS = "".join(bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160))
#: Names that may do without their semicolon, and be followed by more letters; longest first.
_OPEN_NAMES = sorted((n for n in html5 if not n.endswith(";")), key=len, reverse=True)


def _code_point_text(cp: Column) -> Column:
    """What a numeric reference stands for: invalid numbers give U+FFFD, controls and
    code points that are no characters give nothing."""
    valid = (cp > 0) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    nothing = (
        cp.between(1, 8) | cp.between(14, 31) | cp.isin(11, 127) | cp.between(0xFDD0, 0xFDEF)
        | (cp.bitwiseAND(F.lit(0xFFFE)) == 0xFFFE)
    )
    char = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
    return (
        F.when(~valid, F.lit("\ufffd"))
        .when(cp.between(128, 159), F.substring(F.lit(_WINDOWS), (cp - 127).cast("int"), F.lit(1)))
        .when(nothing, F.lit(""))
        .otherwise(char)
    )


def _decode_token(t: Column) -> Column:
    # All names that HTML defines; a constant, so it is read once per query.
    names = F.from_json(F.lit(json.dumps(html5)), "map<string,string>")
    named = F.try_element_at(names, F.substring(t, 2, 40))
    begun = F.regexp_extract(t, f"^&({'|'.join(_OPEN_NAMES)})", 1)
    rest = F.substring(t, F.length(begun) + 2, F.length(t))

    def number(digits: str, most: int, read: Callable[[Column], Column]) -> Column:
        found = once(
            F.regexp_extract(t, digits, 1),
            lambda d: F.when(F.length(d) > most, F.lit(0x110000)).otherwise(read(d).try_cast("bigint")),
        )
        return once(found, _code_point_text)

    return (
        F.when(~t.startswith("&"), t)
        .when(t.rlike("^&#[0-9]"), number("^&#0*([0-9]+)", 7, lambda d: d))
        .when(t.rlike("^&#[xX]"), number("^&#[xX]0*([0-9a-fA-F]+)", 6, lambda d: F.conv(d, 16, 10)))
        .otherwise(F.coalesce(named, F.concat(F.try_element_at(names, begun), rest), t))
    )


def decode_entities(c: Column) -> Column:
    """Decode HTML character references; text without '&' passes untouched."""
    tokens = F.regexp_extract_all(c, F.lit(_ENTITY_TOKEN), 1)
    decoded = F.array_join(F.transform(tokens, _decode_token), "")
    return F.when(F.instr(c, "&") > 0, decoded).otherwise(c)


def html_text(fragment: Column) -> Column:
    """All nested text of an HTML fragment: comments and tags dropped, entities
    decoded, Unicode whitespace stripped at both ends."""
    no_tags = F.regexp_replace(F.regexp_replace(fragment, COMMENT, ""), _TAG, "")
    return strip_text(decode_entities(no_tags))


def first_link_title(fragment: Column) -> Column:
    """The decoded title attribute of the fragment's first <a> tag, or null when
    there is no <a> or it has no title."""
    attrs = F.regexp_extract(fragment, r"(?is)<a\b(" + ATTRIBUTES + ")>", 1)
    has_a = fragment.rlike(r"(?is)<a\b" + ATTRIBUTES + ">")
    dq = r"""(?is)(?:^|\s)title\s*=\s*"([^"]*)\""""
    sq = r"""(?is)(?:^|\s)title\s*=\s*'([^']*)'"""
    raw = (
        F.when(attrs.rlike(dq), F.regexp_extract(attrs, dq, 1))
        .when(attrs.rlike(sq), F.regexp_extract(attrs, sq, 1))
    )
    return F.when(has_a, decode_entities(raw))


def city_from_title(title: Column) -> Column:
    """City name from a link title such as 'Alpha City, Ohio': strip, cut before
    the first comma, strip again."""
    return strip_text(F.substring_index(strip_text(title), ",", 1))


_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(?i)[+-]?(inf|infinity|nan)$"


def parse_population(text: Column) -> Column:
    """Population text with thousands commas removed, read as a base-10 bigint;
    null when it is not a plain integer (footnotes such as '12[a]' fail)."""
    s = strip_text(F.replace(text, F.lit(","), F.lit("")))
    return F.when(s.rlike(_INTEGER), s.try_cast("bigint"))


def parse_decimal(token: Column) -> Column:
    """A decimal number such as '-73.9604' or '1e3' as double, else null."""
    return F.when(token.rlike(_DECIMAL), token.try_cast("double"))


def coordinate_tokens(text: Column) -> Column:
    """Whitespace-separated tokens of the last ' / ' segment of a location cell."""
    segment = strip_text(F.substring_index(text, " / ", -1))
    return F.split(segment, f"[{UNICODE_SPACE}]+")


def parse_latitude(text: Column) -> Column:
    """First token of the last segment, without ';'."""
    return parse_decimal(F.replace(F.get(coordinate_tokens(text), 0), F.lit(";"), F.lit("")))


def parse_longitude(text: Column) -> Column:
    """Second token of the last segment, without the U+FEFF that follows it."""
    return parse_decimal(
        F.replace(F.get(coordinate_tokens(text), 1), F.lit("\ufeff"), F.lit(""))
    )


def city_label(city: Column, state: Column) -> Column:
    """'City, ST' label of a record."""
    return F.concat(city, F.lit(", "), state)


def label_name(label: Column) -> Column:
    """City name of a label: the text before its first comma, not trimmed."""
    return F.substring_index(label, ",", 1)


def label_state(label: Column) -> Column:
    """State part of a label: the text after its first comma, stripped; null
    when the label has no comma."""
    return F.when(
        F.instr(label, ",") > 0,
        strip_text(F.substring(label, F.instr(label, ",") + 1, 1 << 30)),
    )

"""Normalize names, venues and titles, and parse XML character references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    conv,
    decode,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    unhex,
    when,
)

_LAST_CODE_POINT = 0x10FFFF
_SURROGATES = (0xD800, 0xDFFF)


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase tokens, dropping the numbers used to disambiguate identical names."""
    tokens = split(lower(name), r"[ \t\xA0]")
    return F.filter(tokens, lambda token: token.rlike("[^0-9]"))


def normalize_venue(venue: Column | str) -> Column:
    """Normalize a venue to lowercase ASCII letters and digits, stripping XML entities."""
    return lower(regexp_replace(venue, "&#?[A-Za-z0-9]+;|[^A-Za-z0-9]", ""))


def tokenize_title(title: Column | str) -> Column:
    """Strip markup from a title and return its distinct lowercase tokens."""
    plain_text = lower(regexp_replace(title, "<[^<>]*>", " "))
    return array_distinct(regexp_extract_all(plain_text, lit(r"[\p{L}\p{N}]+"), 0))


def split_character_references(text: Column | str) -> Column:
    """Split ``text`` so that each ``&...;`` reference is a separate token."""
    return regexp_extract_all(text, lit("&[^&;]*;|&?[^&]+|&"), 0)


def parse_numeric_reference(token: Column | str) -> Column:
    """Return the code point of a reference such as ``&#233;`` or ``&#xE9;``, or null for any other token."""
    decimal = regexp_extract(token, r"\A&#0*([0-9]{1,7});\z", 1)
    hexadecimal = conv(
        regexp_extract(token, r"\A&#x0*([0-9A-Fa-f]{1,6});\z", 1), 16, 10
    )
    return coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))


def code_point_to_char(code_point: Column) -> Column:
    """Return the character for ``code_point``, or null if it is invalid."""
    is_valid = code_point.between(1, _LAST_CODE_POINT) & ~code_point.between(
        *_SURROGATES
    )
    # Prepend a byte-order mark so the decoder does not strip a literal U+FEFF.
    encoded = unhex(concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0")))
    return when(is_valid, decode(encoded, "UTF-32"))

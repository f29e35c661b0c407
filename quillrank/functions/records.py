"""Extract fields from the XML text of a publication record.

Fields are matched line by line with regular expressions instead of an XML parser. This is an order
of magnitude faster, needs no DTD, and tolerates truncated or malformed records. Values are not
trimmed or decoded unless noted. Every function reads the ``record_xml`` column by default.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from quillrank.settings import PUBLICATION_ELEMENTS, PUBLICATION_TAGS, RecordTags

XML_COLUMN = "record_xml"

# Field extraction patterns. They are greedy, and a dot never matches a line break.
NAME_PATTERN = r"<(author|editor).*>(.*)</(author|editor)>"
VENUE_PATTERN = (
    r"<(journal|publisher|school|booktitle)>(.*)</(journal|publisher|school|booktitle)>"
)
KEY_PATTERN = r'\skey="([^"]*)"'
MDATE_PATTERN = r'\smdate="([0-9]{4}-[0-9]{2}-[0-9]{2})"'
YEAR_PATTERN = r"<year>([0-9]{4})</year>"
TITLE_PATTERN = r"<title>(.*)</title>"
CROSSREF_PATTERN = r"<crossref>(.*)</crossref>"
TOLERANT_NAME_PATTERN = r"<(?i:author|editor)(?: [^>]*)?>([^<]*)"


def _extract_first_match(text: Column | str, pattern: str, group: int) -> Column:
    """Return the first match or null. Unlike ``regexp_extract``, this distinguishes no match from an empty match."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def extract_records(
    text: Column | str = XML_COLUMN, tags: RecordTags = PUBLICATION_TAGS
) -> Column:
    """Split ``text`` into records using the same rules as the dump file reader."""
    start_tags, end_tags = (
        list(map(re.escape, tag_group)) for tag_group in (tags.start, tags.end)
    )
    record_pattern = "|".join(
        f"{start}.*?{end}" for start, end in zip(start_tags, end_tags)
    )
    # An unclosed start tag consumes the rest of the text and leaves the capture group empty.
    pattern = f"(?s)({record_pattern})|(?:{'|'.join(start_tags)}).*"
    return array_remove(regexp_extract_all(text, lit(pattern), 1), "").alias("records")


def names(text: Column | str = XML_COLUMN) -> Column:
    """Extract authors and editors in order, including empty and duplicate names. Null input returns null."""
    return regexp_extract_all(text, lit(NAME_PATTERN), 2).alias("names")


def extract_distinct_names(text: Column | str = XML_COLUMN) -> Column:
    """Extract distinct non-empty names in order of first appearance."""
    return array_remove(array_distinct(names(text)), "").alias("names")


def tolerant_names(text: Column | str = XML_COLUMN) -> Column:
    """Extract and trim names, allowing several per line, multiline values and uppercase tags."""
    matches = regexp_extract_all(text, lit(TOLERANT_NAME_PATTERN), 1)
    return transform(matches, lambda name: btrim(name, lit(" \t\r\n"))).alias("names")


def venue(text: Column | str = XML_COLUMN) -> Column:
    """Extract the first journal, publisher, school or book title. An empty string is valid; null means no venue."""
    return _extract_first_match(text, VENUE_PATTERN, 2).alias("venue")


def extract_venue_element(text: Column | str = XML_COLUMN) -> Column:
    """Extract the venue element including its tags, or an empty string if there is none.

    Reading both the venue and its tag from this result avoids scanning the record twice.
    """
    return regexp_extract(text, VENUE_PATTERN, 0).alias("venue_element")


def venue_tag(text: Column | str = XML_COLUMN) -> Column:
    """Extract the tag name of the venue element."""
    return nullif(regexp_extract(text, VENUE_PATTERN, 1), lit("")).alias("venue_tag")


def key(text: Column | str = XML_COLUMN) -> Column:
    """Extract the record key shared by all versions of a publication."""
    return _extract_first_match(text, KEY_PATTERN, 1).alias("record_key")


def mdate(text: Column | str = XML_COLUMN) -> Column:
    """Extract the last-modified date, or null if it is invalid (e.g. year 0000)."""
    raw_date = regexp_extract(text, MDATE_PATTERN, 1)
    return regexp_replace(raw_date, "^0000.*", "").try_cast("date").alias("mdate")


def year(text: Column | str = XML_COLUMN) -> Column:
    """Extract the four-digit publication year."""
    return regexp_extract(text, YEAR_PATTERN, 1).try_cast("int").alias("pub_year")


def title(text: Column | str = XML_COLUMN) -> Column:
    """Extract the title, preserving inline markup."""
    return _extract_first_match(text, TITLE_PATTERN, 1).alias("title")


def crossref(text: Column | str = XML_COLUMN) -> Column:
    """Extract the key of the volume that contains the publication."""
    return _extract_first_match(text, CROSSREF_PATTERN, 1).alias("crossref")


def extract_opening_tag(text: Column | str = XML_COLUMN) -> Column:
    """Extract the tag name of the publication element at the start of ``text``."""
    pattern = rf"\A<({'|'.join(PUBLICATION_ELEMENTS)}) "
    return nullif(regexp_extract(text, pattern, 1), lit("")).alias("tag")

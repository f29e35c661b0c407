"""Attribute publications to roster members.

The core table is *credits*: one row per record with at least one member, containing the record's
key columns, any fields parsed from it, and ``members``, an array of its distinct primary names.
The array is never longer than the record's own list of names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_min,
    array_remove,
    bool_and,
    bool_or,
    col,
    collect_set,
    concat,
    explode,
    posexplode_outer,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from quillrank.functions import records
from quillrank.workspace import materialize


def explode_names(parsed: DataFrame) -> DataFrame:
    """Explode ``names`` into ``position, name`` rows; both are null for a record with no names."""
    # With a plain explode, Spark would infer a filter on the array and evaluate the name regex three times.
    return parsed.select("*", posexplode_outer("names").alias("position", "name")).drop(
        "names"
    )


def _resolve_mentions(
    parsed: DataFrame, roster: DataFrame, scope: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Explode ``names`` into ``position, name`` rows and resolve each name to its roster ``member``."""
    return explode_names(parsed).join(_build_alias_lookup(roster, scope), "name", how)


def _build_alias_lookup(roster: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return roster.select(
        *scope, col("alias").alias("name"), col("primary_name").alias("member")
    )


def _record_key_columns(parsed: DataFrame) -> list[str]:
    """List key columns, ids and offsets first: Spark sorts to collect sets and compares the first column fastest."""
    ids_first = sorted(parsed.dtypes, key=lambda column: column[1] != "bigint")
    return [name for name, _ in ids_first if name != "names"]


def credit_members(
    parsed: DataFrame, roster: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Resolve ``names`` to ``members``, using the other columns of ``parsed`` as the record key.

    Duplicate records are merged before the shuffle, and records with no member are dropped. With a
    ``scope``, a record is credited once per roster in that scope.
    """
    grouped = _resolve_mentions(parsed, roster, scope).groupBy(
        *_record_key_columns(parsed), *scope
    )
    return materialize(grouped.agg(collect_set("member").alias("members")))


def credit_members_with_xml(parsed: DataFrame, roster: DataFrame) -> DataFrame:
    """Like :func:`credit_members`, for input where some records still include ``record_xml``.

    The XML is kept only on the row for the record's first name. The left join retains unmatched names, so Spark
    cannot collect the records to the driver for a broadcast, however low its size estimate is.
    """
    columns = _record_key_columns(parsed)
    xml = col(records.XML_COLUMN)
    names = explode_names(parsed.withColumn("text_digest", unhex(sha2(xml, 256))))
    names = names.withColumn(records.XML_COLUMN, when(col("position") == 0, xml))
    mentions = names.join(_build_alias_lookup(roster), "name", "left").filter(
        col("member").isNotNull() | xml.isNotNull()
    )
    grouped = mentions.groupBy(
        *(column for column in columns if column != records.XML_COLUMN), "text_digest"
    )
    credits = grouped.agg(
        F.max(xml).alias(records.XML_COLUMN), collect_set("member").alias("members")
    )
    return materialize(credits.filter(size("members") > 0).select(*columns, "members"))


def credit_all_names(parsed: DataFrame) -> DataFrame:
    """Build credits without a roster, treating every non-empty name, as written, as a member."""
    members = array_remove(array_distinct("names"), "").alias("members")
    return materialize(
        parsed.select(*_record_key_columns(parsed), members).distinct()
    ).filter(size("members") > 0)


def filter_with_venue(credits: DataFrame) -> DataFrame:
    """Return the records with a venue, which are the ones included in the graph."""
    return credits.filter(col("venue").isNotNull())


def filter_missing_venue(credits: DataFrame) -> DataFrame:
    """Return the records excluded from the graph because they have no venue."""
    return credits.filter(col("venue").isNull()).drop("venue")


def explode_members(credits: DataFrame) -> DataFrame:
    """Explode ``members`` into one row per record and ``member``."""
    return credits.withColumn("member", explode("members")).drop("members")


def explode_sides(credits: DataFrame) -> DataFrame:
    """Unpivot the ``before`` and ``after`` flags into ``members, venue, side``, with one row per true flag."""
    return (
        credits.unpivot(["members", "venue"], ["before", "after"], "side", "holds")
        .filter("holds")
        .drop("holds")
    )


def flag_members(parsed: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per record, replacing ``names`` with a ``has_member`` flag."""
    grouped = _resolve_mentions(parsed, roster, how="left").groupBy(
        *_record_key_columns(parsed)
    )
    return grouped.agg(bool_or(col("member").isNotNull()).alias("has_member"))


def classify_filter_outcomes(parsed: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per record with the first ``outcome`` that applies: ``no_member``, ``no_venue`` or ``kept``."""
    outcome = (
        when(~col("has_member"), "no_member")
        .when(col("venue").isNull(), "no_venue")
        .otherwise("kept")
    )
    return (
        flag_members(parsed, roster)
        .withColumn("outcome", outcome)
        .drop("has_member", "venue")
    )


def summarize_member_mentions(publications: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the mention count and the first mention's position and spelling for each record and member."""
    parsed = publications.select("record_id", records.names())
    grouped = _resolve_mentions(parsed, roster).groupBy("record_id", "member")
    mentions = grouped.agg(collect_set(struct("position", "name")).alias("named"))
    first_mention = array_min("named")
    return mentions.select(
        "record_id",
        "member",
        size("named").alias("mentions"),
        (first_mention["position"] + 1).alias("first_name_no"),
        first_mention["name"].alias("spelling"),
    )


def find_missed_credits(publications: DataFrame, roster: DataFrame) -> DataFrame:
    """Return ``record_id, member, has_venue`` for members found only by the layout-tolerant parser."""
    parsed = publications.select(
        "record_id",
        records.venue().isNotNull().alias("has_venue"),
        records.names().alias("usual"),
        records.tolerant_names().alias("tolerant"),
    )
    # Nearly all records parse the same both ways and are filtered out before any shuffle.
    mismatched = parsed.filter(size(array_except("tolerant", "usual")) > 0).select(
        "record_id",
        "has_venue",
        size("usual").alias("usual_names"),
        concat("usual", "tolerant").alias("names"),
    )
    return (
        _resolve_mentions(mismatched, roster)
        .groupBy("record_id", "member", "has_venue")
        .agg(bool_and(col("position") >= col("usual_names")).alias("lost"))
        .filter("lost")
        .drop("lost")
    )

"""Publication versioning: deduplicate records, select the latest version and apply a change feed.

Functions that take ``fields`` evaluate them before any shuffle, so a record's full text is shuffled
only if it is one of those fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from quillrank.functions import records
from quillrank.operators.edge_lists import build_record_edges
from quillrank.operators.numbering import top_n_per_group
from quillrank.workspace import materialize

MAX_BROADCAST_IDS = 4_000_000


def deduplicate_records(publications: DataFrame) -> DataFrame:
    """Return one row per ``record_id``, assuming rows with the same ID are exact duplicates.

    IDs are counted first. If at most ``MAX_BROADCAST_IDS`` are duplicated, only their rows are shuffled;
    otherwise all rows are.
    """
    duplicate_ids = materialize(
        publications.groupBy("record_id")
        .count()
        .filter("count > 1")
        .select("record_id")
    )
    if duplicate_ids.count() > MAX_BROADCAST_IDS:
        return publications.distinct()
    unique_rows, duplicate_rows = (
        publications.join(broadcast(duplicate_ids), "record_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.distinct())


def change_validation_error() -> Column:
    """Return the validation error code for a change, or null if it is valid."""
    kind = col("change_kind")
    return (
        when(col("record_key").isNull(), "no_key")
        .when(col("changed_at").isNull(), "no_time")
        .when(kind.isNull() | ~kind.isin("upsert", "delete"), "unknown_kind")
        .when((kind == "upsert") & col(records.XML_COLUMN).isNull(), "no_text")
    )


def base_versions(publications: DataFrame, *fields: Column | str) -> DataFrame:
    """Return ``record_key, record_id, fields...`` for each key's latest record by mdate, then by highest ID."""
    # Drop null keys with explode, because a filter would evaluate the key regex a second time.
    key = explode(array_compact(array(records.key()))).alias("record_key")
    keyed = publications.select(key, records.mdate(), "record_id", *fields)
    latest = top_n_per_group(
        keyed, ["record_key"], [desc_nulls_last("mdate"), desc("record_id")], 1
    )
    return latest.drop("mdate", "place")


def valid_changes(changes: DataFrame, *fields: Column | str) -> DataFrame:
    """Return ``record_key, changed_at, change_id, deleted, fields...`` for changes that pass validation."""
    is_deleted = (col("change_kind") == "delete").alias("deleted")
    return changes.filter(change_validation_error().isNull()).select(
        "record_key", "changed_at", "change_id", is_deleted, *fields
    )


def as_baseline_changes(base: DataFrame) -> DataFrame:
    """Convert base versions to the change schema. Their timestamp is null, so any real change supersedes them."""
    return base.selectExpr(
        "*",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS deleted",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each key's latest row by ``changed_at``, then ``change_id``.

    The result does not depend on input order, batching or duplicates.
    """
    sort_keys = [desc_nulls_last("changed_at"), desc_nulls_last("change_id")]
    return top_n_per_group(versions, ["record_key"], sort_keys, 1).drop("place")


def compute_version_deltas(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` versions newer than ``current`` with ``sign`` 1, and those they replace with -1.

    Each input must have at most one row per key. Stale or duplicate changes produce no rows.
    """
    signed_versions = current.withColumn("sign", lit(-1)).unionByName(
        incoming.withColumn("sign", lit(1))
    )
    latest_sign = max_by("sign", struct("changed_at", "change_id", -col("sign")))
    return (
        signed_versions.withColumn(
            "winner", latest_sign.over(Window.partitionBy("record_key"))
        )
        .filter("winner = 1")
        .drop("winner")
    )


def build_before_after_versions(
    publications: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return record versions before and after ``changes`` as ``record_key, names, venue, before, after``.

    The flags mark when each version is current. An unchanged record appears once, with both flags set.
    """
    fields = (records.names(), records.venue())
    latest_changes = materialize(latest_versions(valid_changes(changes, *fields)))
    base = base_versions(publications, *fields).join(
        latest_changes.select("record_key", "change_id"), "record_key", "left"
    )
    common_columns = ["record_key", "names", "venue"]
    return base.selectExpr(
        *common_columns, "true AS before", "change_id IS NULL AS after"
    ).union(
        latest_changes.filter("NOT deleted").selectExpr(
            *common_columns, "false", "true"
        )
    )


def edge_differences(credits: DataFrame) -> DataFrame:
    """Return the edges whose record count differs between ``before`` and ``after``, with their ``status``."""
    edge_counts = (
        build_record_edges(credits.select("members", "venue", "before", "after"))
        .groupBy("src", "dst")
        .agg(
            count_if("before").alias("records_before"),
            count_if("after").alias("records_after"),
        )
    )
    status = when(col("records_before") == 0, "added").when(
        col("records_after") == 0, "removed"
    )
    return edge_counts.filter("records_before <> records_after").withColumn(
        "status", status.otherwise("recounted")
    )


def record_validation_error() -> Column:
    """Return the validation error code for a record, or null if its XML is a complete publication with a key."""
    xml = col(records.XML_COLUMN)
    tag = records.extract_opening_tag()
    return (
        when(xml.isNull(), "no_text")
        .when(tag.isNull(), "no_start_tag")
        .when(~xml.endswith(concat(lit("</"), tag, lit(">"))), "no_end_tag")
        .when(~xml.rlike(records.KEY_PATTERN), "no_key")
    )


def catalog_entries(publications: DataFrame) -> DataFrame:
    """Return the typed fields of each key's latest valid record, and its number of valid ``versions``."""
    fields = (
        records.extract_opening_tag(),
        records.mdate(),
        records.year(),
        records.title(),
        records.venue(),
        records.names(),
    )
    valid_records = publications.filter(record_validation_error().isNull()).select(
        records.key(), "record_id", *fields
    )
    latest = max_by(struct(*valid_records.columns), struct("mdate", "record_id")).alias(
        "latest"
    )
    latest_per_key = valid_records.groupBy("record_key").agg(
        latest, count_distinct("record_id").alias("versions")
    )
    return latest_per_key.select("latest.*", "versions")


def inherit_venues(parsed: DataFrame) -> DataFrame:
    """Look up the parent record's venue for records that have a crossref but no venue.

    The parent is the highest-ID record with the referenced key and a venue, if any. ``parsed`` has columns
    ``record_id, record_key, crossref, venue``. It is read twice, so it should be materialized.
    """
    missing_venue = (
        parsed.filter("venue IS NULL AND crossref IS NOT NULL")
        .select("record_id", "crossref")
        .distinct()
    )
    volumes = parsed.selectExpr(
        "record_key AS crossref", "record_id AS parent_record_id", "venue"
    ).dropna()
    parents = materialize(
        top_n_per_group(volumes, ["crossref"], [desc("parent_record_id")], 1)
    )
    return missing_venue.join(parents, "crossref", "left").select(
        "record_id", "crossref", "parent_record_id", "venue"
    )

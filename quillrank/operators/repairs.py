"""Publication records before and after fixing the data quality issues found by the audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, coalesce, col, expr

from quillrank.functions import records
from quillrank.operators.spelling import venue_variants
from quillrank.operators.versions import inherit_venues
from quillrank.workspace import materialize


def with_repairs(publications: DataFrame) -> DataFrame:
    """Return the original and repaired versions of each record as ``record_id, names, venue, before, after``.

    ``before`` flags the original and ``after`` the repaired version. A record that needs no repair
    appears once, with both flags set.

    A repair adds names missed because of non-standard formatting, fills a missing venue from the
    cross-referenced volume, and replaces each venue with its preferred spelling.
    """
    fields = (
        records.names(),
        records.tolerant_names().alias("more_names"),
        records.venue(),
    )
    parsed = publications.select(
        "record_id", records.key(), records.crossref(), *fields
    )
    parsed = materialize(
        parsed.withColumn("more_names", array_except("more_names", "names")).distinct()
    )
    inherited_venues = inherit_venues(parsed).selectExpr("record_id", "venue AS filled")
    spellings = venue_variants(parsed).selectExpr("venue AS filled", "preferred")
    missing_venue = parsed.filter("venue IS NULL").join(
        inherited_venues, "record_id", "left"
    )
    filled = (
        parsed.filter("venue IS NOT NULL")
        .withColumn("filled", col("venue"))
        .unionByName(missing_venue)
    )
    repaired = filled.join(materialize(spellings), "filled", "left")
    repaired = repaired.withColumn("mended", coalesce("preferred", "filled"))
    repaired = repaired.withColumn(
        "sound", expr("mended <=> venue AND (size(more_names) > 0) IS NOT TRUE")
    )
    original_sql = "names, venue, true, sound"
    repaired_sql = "concat(names, more_names), mended, false, NOT sound"
    versions = repaired.selectExpr(
        "record_id",
        f"stack(2, {original_sql}, {repaired_sql}) AS (names, venue, before, after)",
    )
    return versions.filter("before OR after")

"""Queries that parse, validate and maintain the publication records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, posexplode

from quillrank.filesystem import replacement_for
from quillrank.functions import records
from quillrank.jobs.current_publications import (
    CurrentPublications,
    split_by_arrival_time,
)
from quillrank.jobs.rank_reports import RECORDS_WITHOUT_VENUE
from quillrank.operators import credits, spelling, versions
from quillrank.plans.bibliography import Bibliography
from quillrank.settings import PUBLICATION_TAGS, RecordTags
from quillrank.sinks.quarantine import write_quarantine
from quillrank.workspace import materialize, new_folder


def cut_text_records(
    spark: SparkSession, sf_dir: str, tags: RecordTags = PUBLICATION_TAGS
) -> DataFrame:
    """Extract complete publication elements from each input text, skipping truncated and unrelated content."""
    texts = versions.deduplicate_records(Bibliography(spark, sf_dir).texts())
    extracted = texts.select(
        "record_id", posexplode(records.extract_records(tags=tags))
    )
    return extracted.selectExpr(
        "record_id", "pos + 1 AS record_no", "col AS record_xml"
    )


def extract_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each record's authors and editors with their 1-based positions."""
    name_lists = (
        Bibliography(spark, sf_dir)
        .publications.select("record_id", records.names())
        .distinct()
    )
    return (
        credits.explode_names(name_lists)
        .dropna()
        .selectExpr("record_id", "position + 1 AS name_no", "name")
    )


def extract_venue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each record's venue and the XML tag it comes from."""
    elements = (
        Bibliography(spark, sf_dir)
        .publications.select("record_id", records.extract_venue_element())
        .distinct()
    )
    return elements.select(
        "record_id", records.venue_tag("venue_element"), records.venue("venue_element")
    )


def record_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the roster members credited on each record, under their primary names."""
    tables = Bibliography(spark, sf_dir)
    return credits.summarize_member_mentions(tables.publications, tables.roster)


def record_gate_report(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Count records by series and graph filter outcome, and quarantine those rejected for a missing venue."""
    tables = Bibliography(spark, sf_dir)
    outcomes = materialize(
        credits.classify_filter_outcomes(tables.parsed("series_key"), tables.roster)
    )
    missing_venue = tables.publications.filter(records.venue().isNull()).distinct()
    rejected = missing_venue.join(
        outcomes.filter("outcome = 'no_venue'"), "record_id", "left_semi"
    )
    write_quarantine(
        rejected, output or new_folder(spark, "gate"), RECORDS_WITHOUT_VENUE
    )
    return outcomes.groupBy("series_key", "outcome").agg(count("*").alias("records"))


def extraction_loss_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find credits that the fast line-based parser misses because of unusual formatting."""
    tables = Bibliography(spark, sf_dir)
    return credits.find_missed_credits(tables.publications, tables.roster)


def decode_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the names and venues that contain XML entities."""
    tables = Bibliography(spark, sf_dir)
    values = spelling.values_with_ampersand(tables.publications)
    return spelling.decode_references(values, tables.table("entity_codes")).select(
        "kind", "raw", "decoded", "records"
    )


def crossref_venue_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill in missing venues from each record's cross-referenced volume."""
    fields = (records.key(), records.crossref(), records.venue())
    return versions.inherit_venues(
        materialize(
            Bibliography(spark, sf_dir).publications.select("record_id", *fields)
        )
    )


def publication_catalog(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the typed catalog with each publication's latest version, and quarantine invalid records."""
    publications = Bibliography(spark, sf_dir).publications
    output = output or new_folder(spark, "catalog")
    rejected = (
        publications.withColumn("reason", versions.record_validation_error())
        .dropna(subset="reason")
        .distinct()
    )
    write_quarantine(rejected, output, "rejected_records")
    entries = versions.catalog_entries(publications)
    with replacement_for(spark, f"{output}/catalog") as staging_dir:
        entries.write.parquet(staging_dir)
    return spark.read.schema(entries.schema).parquet(f"{output}/catalog")


def merge_record_changes(
    spark: SparkSession, sf_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Load the base publications, merge the change feed in arrival order, and return the resulting table."""
    tables = Bibliography(spark, sf_dir)
    current = CurrentPublications(spark, output or new_folder(spark, "current"))
    current.load_base(tables.publications)
    for changes in split_by_arrival_time(tables.table("record_changes"), batches):
        current.apply(changes)
    return current.read()

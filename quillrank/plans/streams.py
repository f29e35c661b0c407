"""Queries that backfill each stream from the stored tables in three batches, stopping and restarting after each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from quillrank.functions import records
from quillrank.operators.credits import classify_filter_outcomes
from quillrank.plans.bibliography import Bibliography
from quillrank.sources.dump_archive import with_archived_names
from quillrank.streaming.backfill import backfill_dumps, backfill_rows
from quillrank.streaming.dumps import DumpIngest
from quillrank.streaming.member_totals import MemberTotals
from quillrank.streaming.publications import EdgeTable, RankReports, VenueActivity
from quillrank.streaming.roster_updates import RosterCredits
from quillrank.workspace import new_folder


def stream_dump_files(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming dump files, and count the total records and those kept for the graph per file and tag."""
    tables = Bibliography(spark, sf_dir)
    ingested = backfill_dumps(
        DumpIngest(spark, *_stream_folders(spark, output)), tables.table("dump_blocks")
    )
    parsed = ingested.select(
        "file_name", "start_offset", "tag", records.names(), records.venue()
    )
    grouped = classify_filter_outcomes(parsed, tables.roster).groupBy(
        "file_name", "tag"
    )
    return with_archived_names(
        grouped.agg(
            count("*").alias("records"), expr("count_if(outcome = 'kept') AS kept")
        )
    )


def stream_graph_edges(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the graph's edge table from a stream of publication records."""
    tables = Bibliography(spark, sf_dir)
    return backfill_rows(
        EdgeTable(spark, *_stream_folders(spark, output), tables.roster),
        tables.publications,
    )


def stream_venue_activity(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming publications per venue and week, handling late and duplicate records."""
    tables = Bibliography(spark, sf_dir)
    return backfill_rows(
        VenueActivity(spark, *_stream_folders(spark, output), tables.roster),
        tables.publications,
    )


def stream_rank_reports(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Republish the faculty and venue reports as new records arrive."""
    tables = Bibliography(spark, sf_dir)
    return backfill_rows(
        RankReports(spark, *_stream_folders(spark, output), tables.roster),
        tables.publications,
    )


def stream_member_totals(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each member's publication and venue counts from a stream of updates and deletes."""
    tables = Bibliography(spark, sf_dir)
    job = MemberTotals(
        spark, *_stream_folders(spark, output), tables.publications, tables.roster
    )
    return backfill_rows(job, tables.table("record_changes"))


def stream_roster_updates(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute each member's aliases and credited records as roster lines arrive."""
    tables = Bibliography(spark, sf_dir)
    return backfill_rows(
        RosterCredits(spark, *_stream_folders(spark, output), tables.publications),
        tables.roster_lines,
    )


def _stream_folders(spark: SparkSession, output: str | None) -> tuple[str, str]:
    """Return the stream's input and output directories."""
    output = output or new_folder(spark, "stream")
    return f"{output}/inbox", output

"""Queries over the XML dump files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from quillrank import cli
from quillrank.filesystem import replacement_for
from quillrank.jobs.journal import Journal
from quillrank.jobs.rank_reports import rank_dumps, read_records_without_venue
from quillrank.operators.roster import build_roster_from_person_pages
from quillrank.plans.bibliography import Bibliography
from quillrank.settings import (
    DEFAULT_SETTINGS,
    PERSON_PAGE_TAGS,
    PUBLICATION_TAGS,
    RankSettings,
    RecordTags,
)
from quillrank.sinks.reports import read_reports
from quillrank.sources.dump_archive import with_archived_names
from quillrank.sources.dump_files import audit_dumps, read_dump_records
from quillrank.workspace import materialize, new_folder


def cut_dump_records(
    spark: SparkSession, sf_dir: str, tags: RecordTags = PUBLICATION_TAGS
) -> DataFrame:
    """Split the dump files into one row per publication, with its byte range."""
    return with_archived_names(
        read_dump_records(spark, Bibliography(spark, sf_dir).restored_dumps(), tags)
    )


def dump_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each dump file is parsed into records, what is skipped, and whether it is truncated."""
    return with_archived_names(
        audit_dumps(spark, Bibliography(spark, sf_dir).restored_dumps())
    )


def roster_from_person_pages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build a draft roster from the dumps' person pages and write it as ``alias = primary`` lines."""
    pages = read_dump_records(
        spark, Bibliography(spark, sf_dir).restored_dumps(), PERSON_PAGE_TAGS
    )
    draft_roster = materialize(build_roster_from_person_pages(pages))
    lines = draft_roster.orderBy("primary_name", "alias").select(
        concat_ws(" = ", "alias", "primary_name")
    )
    with replacement_for(
        spark, f"{output or new_folder(spark, 'roster')}/roster_draft"
    ) as staging_path:
        lines.write.text(staging_path)
    return draft_roster


def dump_to_rank_reports(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: RankSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the job end to end: parse the dumps, build and rank the member-venue graph, and write both reports."""
    tables = Bibliography(spark, sf_dir)
    output = output or new_folder(spark, "reports")
    return rank_dumps(
        spark, tables.restored_dumps(), output, tables.roster_lines, settings
    )


def rank_job_journal(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: RankSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the job end to end and return its saved journal of iterations, reports and dropped records."""
    tables = Bibliography(spark, sf_dir)
    journal = Journal()
    output = output or new_folder(spark, "reports")
    rank_dumps(
        spark, tables.restored_dumps(), output, tables.roster_lines, settings, journal
    )
    return journal.store(
        with_archived_names(read_records_without_venue(spark, output)), output
    )


def rank_job_command_line(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    rounds_args: Sequence[str] = ("0", "2", "many"),
) -> DataFrame:
    """Run the CLI once per ``rounds_args`` value, reusing one output directory, and union the runs' reports."""
    tables = Bibliography(spark, sf_dir)
    dump_dir = tables.restored_dumps()
    output = output or new_folder(spark, "reports")
    run_reports = []
    for rounds_arg in rounds_args:
        cli.main(
            [dump_dir, output, rounds_arg, "--roster", tables.path("roster_lines")],
            spark,
        )
        run_reports.append(
            read_reports(spark, output).select(
                lit(rounds_arg).alias("rounds_arg"), "report", "node", "rank"
            )
        )
    return reduce(DataFrame.union, run_reports)

"""The main job: build the faculty and venue reports from publication records and a roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quillrank.functions import records
from quillrank.graph.model import build_graph
from quillrank.jobs.journal import Journal
from quillrank.operators.credits import (
    credit_members,
    credit_members_with_xml,
    filter_missing_venue,
)
from quillrank.operators.roster import load_roster, malformed_lines, with_report
from quillrank.ranking.damped import rank_graph
from quillrank.settings import DEFAULT_SETTINGS, RankSettings
from quillrank.sinks.quarantine import read_quarantine, write_quarantine
from quillrank.sinks.reports import write_reports, write_partitioned_reports
from quillrank.sources.dump_files import read_dump_records

MALFORMED_ROSTER_LINES = "malformed_roster_lines"
RECORDS_WITHOUT_VENUE = "records_without_venue"


def rank_dumps(
    spark: SparkSession,
    dump_path: str,
    output: str,
    roster_lines: DataFrame,
    settings: RankSettings = DEFAULT_SETTINGS,
    journal: Journal | None = None,
) -> DataFrame:
    """Rank the records in an XML file, directory or glob; see :func:`rank_records`."""
    publications = read_dump_records(spark, dump_path, settings.tags).drop("tag")
    return rank_records(publications, output, roster_lines, settings, journal)


def rank_records(
    publications: DataFrame,
    output: str,
    roster_lines: DataFrame,
    settings: RankSettings = DEFAULT_SETTINGS,
    journal: Journal | None = None,
) -> DataFrame:
    """Overwrite both reports in ``output`` and return their rows as ``report, node, rank``.

    ``publications`` contains ``record_xml`` and columns that identify a record; the XML is read once.
    Malformed roster lines and member records without a venue (including their XML) are written to
    ``<output>/quarantine``. Every stage and round is logged, and recorded in ``journal`` if provided.
    """
    journal = journal or Journal()
    journal.begin("loading the roster")
    roster = validate_roster(roster_lines, output, settings.strict_roster)
    journal.begin("crediting records to members")
    credits = build_validated_credits(publications, roster, output)
    journal.begin("building the graph")
    graph = build_graph(credits, numbered=True)
    journal.begin("ranking")
    ranks = rank_graph(graph, settings.rounds, settings.damping, journal.finish_rounds)
    journal.begin("writing the reports")
    ranks = with_report(ranks, roster, settings.reports).select(
        "report", "node", "rank"
    )
    ranks = write_reports(ranks, output, settings)
    journal.finish_rounds(settings.rounds)
    journal.finish_reports(ranks, settings.reports)
    return ranks


def read_records_without_venue(spark: SparkSession, output: str) -> DataFrame:
    """Read the member records that the latest run in ``output`` quarantined for a missing venue."""
    return read_quarantine(spark, output, RECORDS_WITHOUT_VENUE)


def rank_departments(
    publications: DataFrame,
    output: str,
    roster_lines: DataFrame,
    settings: RankSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank all departments in one run, each using only its own roster, and overwrite their reports."""
    scope = ["department"]
    roster = load_roster(roster_lines, scope, settings.strict_roster)
    graph = build_graph(
        credit_members(
            _parse_publications(publications).drop(records.XML_COLUMN), roster, scope
        ),
        scope,
        numbered=True,
    )
    ranks = with_report(
        rank_graph(graph, settings.rounds, settings.damping),
        roster,
        settings.reports,
        scope,
    )
    ranks = ranks.select(*scope, "report", "node", "rank")
    return write_partitioned_reports(
        roster_lines.select(scope), ranks, output, settings
    )


def validate_roster(
    roster_lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Quarantine malformed lines and return the parsed roster."""
    write_quarantine(malformed_lines(roster_lines), output, MALFORMED_ROSTER_LINES)
    return load_roster(roster_lines, strict=strict)


def build_validated_credits(
    publications: DataFrame, roster: DataFrame, output: str
) -> DataFrame:
    """Return all records credited to members, after copying those without a venue to quarantine."""
    credits = credit_members_with_xml(_parse_publications(publications), roster)
    write_quarantine(filter_missing_venue(credits), output, RECORDS_WITHOUT_VENUE)
    return credits


def _parse_publications(publications: DataFrame) -> DataFrame:
    """Add the ``names`` and ``venue`` columns, retaining the XML only for records without a venue."""
    parsed = publications.select("*", records.names(), records.venue())
    return parsed.withColumn(
        records.XML_COLUMN, when(col("venue").isNull(), col(records.XML_COLUMN))
    )

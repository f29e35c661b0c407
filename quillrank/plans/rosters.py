"""Queries that load, validate and extend the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillrank.jobs.rank_reports import validate_roster
from quillrank.operators import members, roster, spelling
from quillrank.plans.bibliography import Bibliography
from quillrank.sources.text_lines import read_roster_lines
from quillrank.workspace import new_folder


def roster_load(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    source: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the alias-to-primary-name lookup from the table or text files, and quarantine invalid lines."""
    lines = (
        read_roster_lines(spark, source)
        if source
        else Bibliography(spark, sf_dir).roster_lines
    )
    return validate_roster(lines, output or new_folder(spark, "roster"), strict)


def roster_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find roster lines that are malformed, overridden or duplicated, or whose primary name is not its own alias."""
    return roster.validate_lines(Bibliography(spark, sf_dir).roster_lines)


def roster_alias_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each alias transitively, following primary names that are themselves aliases."""
    return roster.resolve_alias_chains(Bibliography(spark, sf_dir).roster)


def roster_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each member is included in the ranking, with the reason for any exclusion."""
    tables = Bibliography(spark, sf_dir)
    return members.ranking_coverage(
        tables.credits(), roster.distinct_members(tables.roster)
    )


def alias_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find non-roster names that differ from an alias by one character, or by middle names, case or whitespace."""
    tables = Bibliography(spark, sf_dir)
    return spelling.propose_aliases(tables.parsed(), tables.roster)

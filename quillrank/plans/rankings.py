"""Queries for member and venue PageRank, its variants, and ranking diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from quillrank.functions import records
from quillrank.functions.calendar import period_start
from quillrank.graph.model import build_graph, graph_from_tables
from quillrank.jobs.rank_reports import rank_departments, rank_records
from quillrank.jobs.resumable import ResumableRanking
from quillrank.learning.homonyms import (
    credit_persons,
    separate_namesakes,
    with_person_names,
)
from quillrank.operators import departments, venues
from quillrank.operators.credits import credit_all_names, credit_members, explode_sides
from quillrank.operators.edge_lists import build_edge_list
from quillrank.operators.repairs import with_repairs
from quillrank.operators.roster import with_report
from quillrank.operators.versions import build_before_after_versions
from quillrank.plans.bibliography import Bibliography
from quillrank.ranking import convergence
from quillrank.ranking.damped import (
    compare_rankings,
    compute_contributions,
    rank_graph,
    rank_with_dampings,
)
from quillrank.ranking.reinforcement import compute_hits_scores
from quillrank.ranking.walks import rank_with_restart
from quillrank.settings import (
    DEFAULT_DAMPING,
    DEFAULT_ROUNDS,
    DEFAULT_SETTINGS,
    RankSettings,
)
from quillrank.sinks.reports import read_reports
from quillrank.workspace import run_with_cleanup, materialize, new_folder


def records_to_rank_reports(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: RankSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank the publication records, write the faculty and venue reports, and read them back."""
    tables = Bibliography(spark, sf_dir)
    output = output or new_folder(spark, "reports")
    rank_records(tables.texts(), output, tables.roster_lines, settings)
    return read_reports(spark, output, settings.reports)


def rank_job_resume(
    spark: SparkSession, sf_dir: str, output: str | None = None, pause_after: int = 40
) -> DataFrame:
    """Stop a ranking job early, then resume it in a second run that shares only the work directory."""
    tables = Bibliography(spark, sf_dir)
    work_dir = new_folder(spark, "progress")
    sources = [tables.path("publications"), tables.path("roster_lines")]
    job_args = (
        tables.texts(),
        output or new_folder(spark, "reports"),
        tables.roster_lines,
    )
    ResumableRanking(spark, work_dir, sources=sources).run(
        *job_args, stop_after=pause_after
    )
    result = ResumableRanking(spark, work_dir, sources=sources).run(*job_args)
    return result.reports.withColumn("resumed_after", lit(result.resumed_after))


def rank_by_department(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: RankSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank each department using only its own roster, and write per-department reports."""
    tables = Bibliography(spark, sf_dir)
    return rank_departments(
        tables.texts(),
        output or new_folder(spark, "reports"),
        tables.roster_lines,
        settings,
    )


def top_venues(spark: SparkSession, sf_dir: str, places: int = 100) -> DataFrame:
    """Return the highest-ranked venues."""
    tables = Bibliography(spark, sf_dir)
    return venues.leading_venues(
        rank_graph(tables.graph(numbered=True)), tables.roster, places
    )


def department_league(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare departments by their members' ranks in the combined graph."""
    tables = Bibliography(spark, sf_dir)
    return departments.summarize_department_ranks(
        rank_graph(tables.graph(numbered=True)), tables.affiliations
    )


def rank_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each final rank by neighbour contribution in the last iteration."""
    credits = Bibliography(spark, sf_dir).credits()
    return compute_contributions(
        build_edge_list(credits),
        rank_graph(build_graph(credits, numbered=True), DEFAULT_ROUNDS - 1),
    )


def rank_convergence_trace(
    spark: SparkSession, sf_dir: str, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Return per-iteration metrics on dropped nodes, rank absorbed by venues, and convergence."""
    return convergence.trace_rounds(Bibliography(spark, sf_dir).graph(), rounds)


def rank_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank nodes with each edge weighted by the number of records that produce it."""
    tables = Bibliography(spark, sf_dir)
    ranks = rank_graph(build_graph(tables.credits(), weighted=True))
    return with_report(ranks, tables.roster).select("report", "node", "rank")


def rank_personalized(
    spark: SparkSession, sf_dir: str, department: str | None = None
) -> DataFrame:
    """Compute personalized PageRank for a department, by default the one with the most publishing members."""
    tables = Bibliography(spark, sf_dir)
    credits = tables.credits()
    seeds = departments.publishing_members(
        credits, tables.affiliations, department
    ).toDF("node")
    scores = rank_with_restart(build_graph(credits), seeds)
    flagged_scores = scores.join(
        seeds.withColumn("is_seed", lit(True)), "node", "left"
    ).fillna(False)
    return flagged_scores.selectExpr("node", "is_seed", "rank AS score")


def rank_damping_sweep(
    spark: SparkSession, sf_dir: str, percents: Sequence[int] = (50, 70, 85, 95)
) -> DataFrame:
    """Compute ranks for several damping factors in one pass."""
    tables = Bibliography(spark, sf_dir)
    ranks = rank_with_dampings(
        tables.graph(numbered=True),
        {f"rank_{percent}": percent / 100 for percent in percents},
    )
    stack_args = ", ".join(f"{percent}, rank_{percent}" for percent in percents)
    stacked = with_report(ranks, tables.roster).selectExpr(
        "report",
        "node",
        f"stack({len(percents)}, {stack_args}) AS (damping_percent, rank)",
    )
    return stacked.select("damping_percent", "report", "node", "rank")


def rank_by_period(spark: SparkSession, sf_dir: str, years: int = 5) -> DataFrame:
    """Rank each ``years``-year period independently, and include each node's rank in the previous period."""
    credits = Bibliography(spark, sf_dir).credits(
        period_start(records.year(), years).alias("period_start")
    )
    ranks = rank_graph(
        build_graph(
            credits.dropna(subset="period_start"), ["period_start"], numbered=True
        )
    )
    previous_period = (
        Window.partitionBy("node").orderBy("period_start").rangeBetween(-years, -years)
    )
    return ranks.select(
        "period_start",
        "node",
        "rank",
        F.max("rank").over(previous_period).alias("previous_rank"),
    )


def rank_after_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each node's rank before and after applying the change feed."""
    tables = Bibliography(spark, sf_dir)
    credits = credit_members(
        build_before_after_versions(
            tables.publications, tables.table("record_changes")
        ),
        tables.roster,
    )
    return compare_rankings(explode_sides(credits))


def rank_after_repairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each node's rank before and after repairing missed names, missing venues and venue spellings."""
    tables = Bibliography(spark, sf_dir)
    return compare_rankings(
        explode_sides(credit_members(with_repairs(tables.publications), tables.roster))
    )


def rank_distinct_persons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank nodes after author name disambiguation, so one person's records do not inflate another's rank.

    ``person_no`` distinguishes people who share a name, and is null for venues.
    """
    tables = Bibliography(spark, sf_dir)

    def rank_persons() -> DataFrame:
        parsed = materialize(tables.parsed(records.key()))
        credits = credit_persons(parsed, separate_namesakes(parsed, tables.roster))
        return with_person_names(
            rank_graph(build_graph(credits, numbered=True))
        ).selectExpr(
            "node",
            "if(has_links, person_no, NULL) AS person_no",
            "if(has_links, 'person', 'venue') AS kind",
            "rank",
        )

    return run_with_cleanup(spark, rank_persons)


def rank_all_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank every author and venue in the bibliography, without filtering by roster."""
    ranks = rank_graph(
        build_graph(
            credit_all_names(Bibliography(spark, sf_dir).parsed()), numbered=True
        )
    )
    return ranks.selectExpr("node", "if(has_links, 'author', 'venue') AS kind", "rank")


def rank_relational_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank relational data, treating orders as records, parts as members and customers as venues."""
    tables = Bibliography(spark, sf_dir)
    line_items = tables.table("lineitem").join(
        tables.table("part"), expr("l_partkey = p_partkey"), "left_semi"
    )
    graph = graph_from_tables(
        line_items.selectExpr(
            "l_orderkey AS record_id", "concat('part:', l_partkey) AS member"
        ),
        tables.table("orders").selectExpr(
            "o_orderkey AS record_id", "concat('customer:', o_custkey) AS venue"
        ),
    )
    return rank_graph(graph).selectExpr(
        "node", "substring_index(node, ':', 1) AS kind", "rank"
    )


def hubs_and_authorities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute HITS scores with members as hubs and venues as authorities."""
    return compute_hits_scores(
        venues.member_venues(Bibliography(spark, sf_dir).credits())
    )


def rank_link_lists(
    spark: SparkSession,
    sf_dir: str,
    rounds: int = DEFAULT_ROUNDS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Rank the citation graph with the same PageRank update rule as the member graph."""
    return rank_graph(Bibliography(spark, sf_dir).link_graph(), rounds, damping).select(
        "node", "rank"
    )


def rank_until_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the citation graph until no more nodes are dropped and the ranks converge."""
    return convergence.rank_until_settled(Bibliography(spark, sf_dir).link_graph())


def rank_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute normalized PageRank on the citation graph: no node is dropped and the ranks sum to 1."""
    return rank_with_restart(Bibliography(spark, sf_dir).link_graph())

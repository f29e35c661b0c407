"""Queries that build, describe and export the graph of members and venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillrank.graph.components import strong_components
from quillrank.jobs.rank_reports import build_validated_credits
from quillrank.operators import edge_lists, versions
from quillrank.operators.credits import credit_members
from quillrank.operators.roster import with_report
from quillrank.plans.bibliography import Bibliography
from quillrank.sinks.graph_files import read_graph, write_graph
from quillrank.workspace import new_folder


def records_to_graph(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build the merged adjacency lists of members and venues, and report members' records that have no venue."""
    tables = Bibliography(spark, sf_dir)
    credits = build_validated_credits(
        tables.texts(), tables.roster, output or new_folder(spark, "graph")
    )
    return edge_lists.build_adjacency_lists(edge_lists.build_edge_list(credits))


def record_neighbor_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-record adjacency lists, so that any edge can be traced to its source records."""
    return edge_lists.build_record_adjacency(Bibliography(spark, sf_dir).credits())


def node_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the out-degree and in-degree of every member and venue."""
    tables = Bibliography(spark, sf_dir)
    return with_report(tables.graph().degrees(), tables.roster).select(
        "node", "report", "out_degree", "in_degree"
    )


def graph_export(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export the graph as CSV files with numeric node IDs, and return the edges read back from them."""
    output = output or new_folder(spark, "export")
    write_graph(
        edge_lists.build_edge_list(Bibliography(spark, sf_dir).credits()), output
    )
    return read_graph(spark, output)


def graph_edge_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges that the change feed adds or removes, or whose record count it changes."""
    tables = Bibliography(spark, sf_dir)
    record_versions = versions.build_before_after_versions(
        tables.publications, tables.table("record_changes")
    )
    return versions.edge_differences(credit_members(record_versions, tables.roster))


def link_rank_traps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the strongly connected components of the citation graph and flag those that are rank sinks."""
    return strong_components(Bibliography(spark, sf_dir).link_graph())

"""Aggregate member statistics by department; ``affiliations`` contains distinct ``member, department`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from quillrank.graph.model import Graph, coauthor_graph
from quillrank.operators.credits import (
    explode_members,
    explode_names,
    filter_with_venue,
)
from quillrank.operators.numbering import top_n_per_group
from quillrank.operators.tiles import expand_in_tiles
from quillrank.workspace import materialize

_DEPARTMENT_PAIR = ["department_a", "department_b"]


def count_department_collaborations(
    credits: DataFrame, affiliations: DataFrame
) -> DataFrame:
    """Count co-author pairs and shared records per department pair: ``department_a, department_b, pairs, records``."""
    coauthored = filter_with_venue(credits).filter(size("members") > 1)
    pairs = materialize(
        _count_cross_department_pairs(coauthor_graph(coauthored), affiliations)
    )
    return pairs.join(
        materialize(_count_cross_department_records(coauthored, affiliations)),
        _DEPARTMENT_PAIR,
    )


def top_external_coauthors(
    parsed: DataFrame, roster: DataFrame, affiliations: DataFrame, n: int = 10
) -> DataFrame:
    """Return each department's top ``n`` external co-authors by record count: ``department, place, name, records``.

    ``parsed`` has the columns ``record_id, names, venue``; records without a venue are ignored.
    """
    alias_departments = roster.selectExpr(
        "alias AS name", "primary_name AS member"
    ).join(affiliations, "member")
    mentions = explode_names(
        parsed.selectExpr("record_id", "venue IS NOT NULL AS counts", "names")
    )
    per_record = (
        mentions.join(materialize(alias_departments.drop("member")), "name", "left")
        .groupBy("record_id", "counts")
        .agg(
            collect_set("department").alias("department"),
            expr(
                "collect_set(name) FILTER (WHERE department IS NULL AND name <> '') AS name"
            ),
        )
    )
    pairs = expand_in_tiles(
        materialize(per_record).filter("counts"), "department", "name"
    )
    record_counts = pairs.groupBy("department", "name").agg(count("*").alias("records"))
    top_coauthors = top_n_per_group(
        record_counts, ["department"], [desc("records"), "name"], n
    )
    return top_coauthors.select("department", "place", "name", "records")


def summarize_department_ranks(ranks: DataFrame, affiliations: DataFrame) -> DataFrame:
    """Return each department's member count, ranked member count, total rank and top-ranked member."""
    sort_key = when(col("rank").isNotNull(), struct(-F.round("rank", 6), "member"))
    return (
        affiliations.join(ranks.selectExpr("node AS member", "rank"), "member", "left")
        .groupBy("department")
        .agg(
            count("*").alias("members"),
            count("rank").alias("ranked_members"),
            coalesce(F.sum("rank"), lit(0.0)).alias("total_rank"),
            min_by("member", sort_key).alias("top_member"),
        )
    )


def publishing_members(
    credits: DataFrame, affiliations: DataFrame, department: str | None = None
) -> DataFrame:
    """Return a department's members that have out-edges. Defaults to the department with the most such members."""
    active = materialize(
        affiliations.join(
            explode_members(filter_with_venue(credits)).select("member").distinct(),
            "member",
        )
    )
    if department is None:
        largest = (
            active.groupBy("department")
            .count()
            .orderBy(desc("count"), "department")
            .first()
        )
        department = largest.department if largest else None
    return active.filter(col("department") == lit(department)).select("member")


def _count_cross_department_pairs(graph: Graph, affiliations: DataFrame) -> DataFrame:
    """Count co-author pairs per department pair, aggregating by department *set* first to avoid expanding cohorts."""
    per_node = affiliations.groupBy(col("member").alias("node"))
    department_sets = materialize(
        per_node.agg(sort_array(collect_list("department")).alias("homes"))
    )
    edges = (
        graph.edges.join(department_sets.toDF("src", "src_homes"), "src")
        .join(department_sets.toDF("dst", "dst_homes"), "dst")
        .select("src_homes", "dst_homes", "weight")
    )
    if graph.cohorts:
        node_counts = materialize(
            graph.cohorts.seats.join(department_sets, "node")
            .groupBy("cohort", "homes")
            .count()
        )
        is_same_group = "cohort = other AND src_homes = dst_homes"
        edges = edges.union(
            graph.cohorts.meetings.join(
                node_counts.toDF("cohort", "src_homes", "senders"), "cohort"
            )
            .join(node_counts.toDF("other", "dst_homes", "receivers"), "other")
            .selectExpr(
                "src_homes",
                "dst_homes",
                f"senders * (receivers - int({is_same_group}))",
            )
        )
    edge_counts = materialize(
        edges.groupBy("src_homes", "dst_homes").agg(F.sum("weight").alias("links"))
    )
    endpoints = edge_counts.selectExpr("*", "src_homes AS one", "dst_homes AS another")
    department_pairs = expand_in_tiles(endpoints, "one", "another")
    is_duplicate = expr(
        "one > another AND array_contains(src_homes, another) AND array_contains(dst_homes, one)"
    )
    return (
        department_pairs.filter(~is_duplicate)
        .groupBy(
            least("one", "another").alias("department_a"),
            greatest("one", "another").alias("department_b"),
        )
        .agg(expr("sum(links) div 2 AS pairs"))
    )


def _count_cross_department_records(
    coauthored: DataFrame, affiliations: DataFrame
) -> DataFrame:
    """Count shared records per department pair, excluding those where both have only the same single member."""
    record_departments = (
        explode_members(coauthored)
        .join(affiliations, "member")
        .groupBy("record_id", "department")
        .agg(when(count("*") == 1, first("member")).alias("sole_member"))
        .groupBy("record_id")
        .agg(collect_list(struct("department", "sole_member")).alias("a"))
    )
    return (
        expand_in_tiles(
            materialize(record_departments).selectExpr("record_id", "a", "a AS b"),
            "a",
            "b",
        )
        .filter(
            "a.department <= b.department AND coalesce(a.sole_member <> b.sole_member, true)"
        )
        .groupBy(
            col("a.department").alias("department_a"),
            col("b.department").alias("department_b"),
        )
        .agg(count("*").alias("records"))
    )

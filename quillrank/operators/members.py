"""Statistics for members and member pairs, computed from credits with ``venue`` and ``pub_year``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    min_by,
    percentile_approx,
    size,
    struct,
    when,
)

from quillrank.graph.components import walk_ends
from quillrank.graph.model import coauthor_graph
from quillrank.operators.credits import explode_members, filter_with_venue
from quillrank.operators.edge_lists import build_coauthor_edges
from quillrank.settings import DEFAULT_ROUNDS
from quillrank.workspace import materialize


def profile_members(credits: DataFrame, members: DataFrame) -> DataFrame:
    """Return record, co-author and venue counts, active years and top venue for all members, even without records."""
    eligible = filter_with_venue(credits)
    per_venue = (
        explode_members(eligible)
        .groupBy("member", "venue")
        .agg(count("*").alias("records"), *_year_span())
    )
    publication_stats = per_venue.groupBy("member").agg(
        F.sum("records").alias("records"),
        count("*").alias("venues"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        min_by("venue", struct(-col("records"), "venue")).alias("top_venue"),
    )
    coauthor_counts = (
        coauthor_graph(eligible)
        .degrees()
        .selectExpr("node AS member", "out_degree AS coauthors")
    )
    return (
        members.join(publication_stats, "member", "left")
        .join(coauthor_counts, "member", "left")
        .fillna(0, ["records", "coauthors", "venues"])
        .select(
            "member",
            "records",
            "coauthors",
            "venues",
            "first_year",
            "last_year",
            "top_venue",
        )
    )


def summarize_coauthor_pairs(credits: DataFrame) -> DataFrame:
    """Return each co-author pair's record count, year range and Newman strength (1/(m-1) per record with m members)."""
    records = filter_with_venue(credits).select(
        "members", "pub_year", (size("members") - 1).alias("partners")
    )
    pairs = build_coauthor_edges(records).filter("src < dst")
    return pairs.groupBy(
        col("src").alias("member_a"), col("dst").alias("member_b")
    ).agg(
        count("*").alias("records"),
        F.sum(1 / col("partners")).alias("strength"),
        *_year_span(),
    )


def ranking_coverage(
    credits: DataFrame, members: DataFrame, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Label each member ``ranked``, or with the reason for exclusion: ``never_named``, ``no_venue`` or ``vanished``.

    No ranks are computed. Co-authors form a cycle and so stay ranked in every round, which lets a single
    self-loop replace a member's co-author edges. Other members stay ranked if a long enough walk ends at them.
    """
    members = materialize(members)
    authorships = explode_members(
        credits.withColumn("has_coauthor", size("members") > 1)
    )
    venue_edges = authorships.selectExpr("member AS src", "venue AS dst").join(
        members.toDF("dst"), "dst", "left_semi"
    )
    self_loops = (
        filter_with_venue(authorships)
        .filter("has_coauthor")
        .selectExpr("member AS src", "member AS dst")
    )
    reachable = walk_ends(self_loops.unionByName(venue_edges).distinct(), rounds)
    ranked = reachable.selectExpr("node AS member", "true AS ranked")
    counts = authorships.groupBy("member").agg(
        count("*").alias("records"), count("venue").alias("venue_records")
    )
    status = (
        when(col("ranked"), "ranked")
        .when(col("records") == 0, "never_named")
        .when(col("venue_records") == 0, "no_venue")
        .otherwise("vanished")
    )
    return (
        members.join(counts, "member", "left")
        .join(ranked, "member", "left")
        .fillna(0)
        .select("member", "records", "venue_records", status.alias("status"))
    )


def degree_quantiles(
    credits: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Return yearly percentiles of co-author counts as ``pub_year, percentile, authors, degree``.

    Degrees are exact. Quantiles come from a mergeable sketch with a relative rank error of at most 1/``accuracy``.
    """
    with_year = credits.dropna(subset="pub_year")
    all_authors = explode_members(with_year).selectExpr("pub_year", "member AS node")
    degrees = replace(
        coauthor_graph(with_year, ["pub_year"]), extra_nodes=all_authors
    ).degrees()
    summary = degrees.groupBy("pub_year").agg(
        count("*").alias("authors"),
        percentile_approx(
            "out_degree", [percent / 100 for percent in percentiles], accuracy
        ).alias("degree"),
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)).alias("percentile"), "degree"))
    return summary.select("pub_year", "authors", quantiles).select(
        "pub_year", "percentile", "authors", "degree"
    )


def _year_span() -> list[Column]:
    return [F.min("pub_year").alias("first_year"), F.max("pub_year").alias("last_year")]

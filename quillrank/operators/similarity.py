"""Member and venue similarity based on common neighbors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quillrank.graph.matches import MatchRule, find_top_matches
from quillrank.graph.model import Graph
from quillrank.graph.overlaps import find_similar_pairs
from quillrank.graph.sets import SetFamily


def suggest_collaborators(
    coauthors: Graph, min_shared: int = 2, top_n: int = 5
) -> DataFrame:
    """Return ``member, place, candidate, shared`` for the non-co-authors with the most co-authors in common."""
    top_matches = find_top_matches(
        SetFamily.of_neighbors(coauthors),
        MatchRule(top_n, min_shared, skip_linked=True),
    )
    return top_matches.selectExpr(
        "node_a AS member", "place", "node_b AS candidate", "shared"
    )


def find_similar_venues(
    member_venues: DataFrame, min_shared: int = 3, top_n: int = 5
) -> DataFrame:
    """Return ``venue, place, other_venue, shared, similarity`` for the venues with the most similar member sets."""
    member_sets = SetFamily.of_rows(
        member_venues.selectExpr("venue AS node", "member AS item"), min_size=min_shared
    )
    top_matches = find_top_matches(
        member_sets, MatchRule(top_n, min_shared, by_similarity=True)
    )
    return top_matches.withColumnsRenamed({"node_a": "venue", "node_b": "other_venue"})


def find_similar_members(
    graph: Graph, min_links: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Return ``member_a, member_b, similarity`` for all member pairs with similar sets of out-neighbors."""
    pairs = find_similar_pairs(SetFamily.of_neighbors(graph), min_similarity, min_links)
    return pairs.selectExpr(
        "least(node_a, node_b) AS member_a",
        "greatest(node_a, node_b) AS member_b",
        "similarity",
    )

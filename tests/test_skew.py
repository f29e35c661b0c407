"""Tests that skew handling for hubs and wide records (those with many authors) does not change results.

The skew thresholds are lowered so that a small random graph contains many overlapping hubs and wide records.
"""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from quillrank.graph import matches, model
from quillrank.graph.cohesion import count_triangles
from quillrank.operators.numbering import join_top_n, with_position
from quillrank.operators.similarity import (
    find_similar_venues,
    find_similar_members,
    suggest_collaborators,
)
from quillrank.ranking.damped import rank_graph
from quillrank.workspace import derive_session, materialize
from tests.support.compare import assert_rows
from tests.support.plain import edges_of, group_by_key, leaders, rank


def generate_random_publications():
    rng = random.Random(3)
    people = [f"p{i}" for i in range(160)]
    author_lists = [
        rng.sample(people[start : start + 22], 20) for start in (0, 0, 20, 50, 80)
    ]
    author_lists += [rng.sample(people, rng.randint(1, 3)) for _ in range(90)]
    author_lists += [
        [hub, person]
        for hub in ("hub1", "hub2", "p3")
        for person in people[4:]
        if rng.random() < 0.5
    ]
    return [
        (authors, rng.choice(["v1", "v1", "v2", "v3", "p5", authors[0]]))
        for authors in author_lists
    ]


PUBLICATIONS = generate_random_publications()
EDGES = [
    edge for authors, venue in PUBLICATIONS for edge in edges_of(set(authors), venue)
]
COAUTHORS = dict(
    group_by_key(
        pair for authors, _ in PUBLICATIONS for pair in permutations(authors, 2)
    )
)


@pytest.fixture(scope="module")
def credits(spark):
    return materialize(
        spark.createDataFrame(PUBLICATIONS, "members array<string>, venue string")
    )


def test_ranks_match_reference_with_skewed_memberships(spark):
    rows = [
        (i, member) for i, (authors, _) in enumerate(PUBLICATIONS) for member in authors
    ]
    memberships_df = spark.createDataFrame(
        rows + rows[:20] * 100 + rows[-1:] * 50, ["record_id", "member"]
    )
    venues_df = spark.createDataFrame(
        [(i, venue) for i, (_, venue) in enumerate(PUBLICATIONS)],
        ["record_id", "venue"],
    )
    graph = model.graph_from_tables(memberships_df, venues_df)
    assert graph.cohorts
    assert_rows(
        rank_graph(graph, 3).select("node", "rank"), rank(set(EDGES), 3).items()
    )


def test_triangle_counts_match_reference(credits):
    expected = [
        (a, sum(len(neighbors & COAUTHORS[b]) for b in neighbors) // 2)
        for a, neighbors in COAUTHORS.items()
    ]
    assert_rows(
        count_triangles(model.coauthor_graph(credits)).select("node", "triangles"),
        expected,
    )


def test_collaborator_suggestions_match_reference(credits):
    expected = []
    for member, neighbors in COAUTHORS.items():
        shared_counts = {
            other: len(neighbors & COAUTHORS[other])
            for other in COAUTHORS.keys() - neighbors - {member}
        }
        expected += [(member, *row) for row in leaders(shared_counts, 5) if row[2] >= 2]
    assert_rows(suggest_collaborators(model.coauthor_graph(credits)), expected)


def test_similar_venues_match_brute_force_jaccard(spark):
    expected = []
    for venue, members in COAUTHORS.items():
        candidates = {
            other: items
            for other, items in COAUTHORS.items()
            if other != venue and len(members & items) >= 2
        }
        similarity = {
            other: len(members & items) / len(members | items)
            for other, items in candidates.items()
        }
        expected += [(venue, *row) for row in leaders(similarity, 5)]
    venue_members_df = spark.createDataFrame(
        [(a, b) for a in COAUTHORS for b in COAUTHORS[a]], ["venue", "member"]
    )
    assert_rows(
        find_similar_venues(venue_members_df, min_shared=2).drop("shared"), expected
    )


def test_similar_members_match_brute_force_jaccard(credits):
    targets = {
        node: neighbors
        for node, neighbors in group_by_key(EDGES).items()
        if len(neighbors) >= 3
    }
    scored_pairs = [
        (a, b, len(targets[a] & targets[b]) / len(targets[a] | targets[b]))
        for a, b in permutations(targets, 2)
    ]
    expected = [
        (a, b, similarity)
        for a, b, similarity in scored_pairs
        if a < b and similarity >= 0.5
    ]
    assert_rows(find_similar_members(model.build_graph(credits), min_links=3), expected)


def test_row_numbering_and_top_n_join_across_partitions(spark):
    session = derive_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    numbered_df = with_position(
        session.range(1000).selectExpr("id", "id < 900 AS hot"), [desc("id")], ["hot"]
    )
    assert_rows(
        numbered_df.drop("hot"),
        [(n, (899 if n < 900 else 999) - n) for n in range(1000)],
    )
    requests_df = session.createDataFrame(
        [(True, 1), (True, 16), (True, 17), (False, 5000)], ["hot", "depth"]
    )
    actual_df = (
        join_top_n(requests_df, numbered_df, ["hot"])
        .groupBy("depth")
        .agg(count("*"), F.max("position"))
    )
    assert_rows(actual_df, [(1, 1, 0), (16, 16, 15), (17, 17, 16), (5000, 100, 99)])

"""Tests for graphs that assign numeric node IDs before expanding their edges."""

import pytest

from quillrank.graph import model, numbered
from quillrank.ranking.damped import rank_graph
from quillrank.ranking.flow import TransitionGraph
from quillrank.workspace import materialize
from tests.support.compare import assert_rows
from tests.support.plain import edges_of, rank
from tests.support.shuffles import measure_shuffle_bytes, shuffle_retaining_session
from tests.test_skew import PUBLICATIONS


def test_adjacency_lists_hubs_and_wide_records_match_edge_list_ranks(
    spark, monkeypatch
):
    monkeypatch.setattr(model, "WIDE_ABOVE", 5)
    monkeypatch.setattr(model, "FEW_WIDE_EDGES", 0)
    monkeypatch.setattr(numbered, "MAX_LISTED_LINKS", 30)
    teams_by_side = {"all": PUBLICATIONS, "some": PUBLICATIONS[::2]}
    rows = [
        (side, *team)
        for side, teams in teams_by_side.items()
        for team in [*teams, ([], "unused"), (["lost"], None)]
    ]
    credits_df = materialize(
        spark.createDataFrame(rows, "side string, members array<string>, venue string")
    )
    graph = model.build_graph(credits_df, ["side"], numbered=True)
    assert graph.lists.filter("size(targets) > 30").isEmpty()
    for iterations in (0, 4):
        ranks_df = materialize(rank_graph(graph, iterations))
        for side, teams in teams_by_side.items():
            edges = {
                edge for team, venue in teams for edge in edges_of(set(team), venue)
            }
            assert_rows(
                ranks_df.filter(ranks_df.side == side).select("node", "rank"),
                rank(edges, iterations).items(),
            )


def test_assigning_ids_first_reduces_shuffle_by_more_than_half(spark):
    members_expr = "array_distinct(transform(sequence(1, 6), n -> md5(string(pmod(hash(id, n), 4000))))) AS members"
    credits_df = materialize(
        shuffle_retaining_session(spark)
        .range(8000)
        .selectExpr(members_expr, "string(id % 50) AS venue")
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: TransitionGraph.of(model.build_graph(credits_df))
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: TransitionGraph.of(model.build_graph(credits_df, numbered=True)),
        )
        < baseline_bytes / 2
    )

"""Tests for how often ranking scans its large tables. All teams are synthetic."""

import pytest

from quillrank.graph import model
from quillrank.graph.network import BlockNetwork
from quillrank.ranking.damped import IterativeRanker, rank_graph
from quillrank.ranking.flow import TransitionGraph
from quillrank.workspace import materialize
from tests.support.compare import assert_rows
from tests.support.plain import edges_of, rank
from tests.support.reads import track_planned_scans
from tests.test_skew import PUBLICATIONS

DAMPINGS = {"rank": 0.85}


def numbered_graph(spark, teams):
    credits_df = materialize(
        spark.createDataFrame(teams, "members array<string>, venue string").coalesce(1)
    )
    return model.build_graph(credits_df, numbered=True)


def test_edges_of_wide_team_members_are_built_from_their_own_teams_only(
    spark, monkeypatch
):
    input_files = []
    original_link_members = model._link_members

    def spy_link_members(teams_df, *args):
        input_files.extend(teams_df.inputFiles())
        return original_link_members(teams_df, *args)

    monkeypatch.setattr(model, "WIDE_ABOVE", 2)
    monkeypatch.setattr(model, "_link_members", spy_link_members)
    numbered_graph(
        spark, [(["a", "b", "c"], "V"), (["a", "d"], "V"), *[(["d", "e"], "V")] * 20]
    )
    assert spark.read.parquet(*input_files).count() == 2


def test_block_layout_from_adjacency_list_counts_matches_layout_from_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(model, "WIDE_ABOVE", 5)
    monkeypatch.setattr(model, "FEW_WIDE_EDGES", 0)
    graph = TransitionGraph.of(numbered_graph(spark, PUBLICATIONS))
    scan_counts = track_planned_scans(monkeypatch)
    layout = IterativeRanker(graph, DAMPINGS)._layout
    assert scan_counts["src, targets, out_degree, onward"] == 1
    edges_df, counts_df = graph.counted_links()
    assert "targets" not in counts_df._jdf.queryExecution().executedPlan().toString()
    totals = counts_df.selectExpr("sum(links)", "sum(onward)").first()
    assert totals == edges_df.selectExpr("count(*)", "count_if(onward)").first()
    assert layout == BlockNetwork(graph.links(), graph.nodes, DAMPINGS)._layout


@pytest.mark.parametrize(
    "sound", [[], [(["a", "b"], ""), (["a", "b", "c"], "a"), (["d"], "V")]]
)
def test_null_empty_and_duplicate_teams_do_not_affect_ranks(spark, sound):
    graph = numbered_graph(
        spark, [*sound, (None, "V"), ([], "W"), (["a", "d"], None)] * 2
    )
    edges = {edge for team, venue in sound for edge in edges_of(set(team), venue)}
    assert_rows(rank_graph(graph, 2).select("node", "rank"), rank(edges, 2).items())

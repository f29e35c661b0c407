"""Tests for the ranking algorithm on graphs small enough to verify by hand."""

import pytest

from quillrank.graph import network
from quillrank.graph.model import build_graph, graph_from_link_lists
from quillrank.ranking.convergence import rank_until_settled
from quillrank.ranking.damped import rank_graph
from quillrank.workspace import checkpoint


@pytest.fixture
def ranks(spark):
    def compute_ranks(records, rounds, damping=0.85):
        credits_df = spark.createDataFrame(
            records, "members array<string>, venue string"
        )
        return {
            row.node: row.rank
            for row in rank_graph(build_graph(credits_df), rounds, damping).collect()
        }

    return compute_ranks


def test_two_authors_of_one_publication(ranks):
    assert ranks([(["A", "B"], "V")], 40) == pytest.approx(
        {"A": 0.26087, "B": 0.26087, "V": 0.37174}, abs=1e-5
    )


def test_two_publications_with_a_common_author(ranks):
    expected = {"A": 0.24301, "B": 0.21885, "V": 0.21885, "W": 0.31187}
    assert ranks([(["A"], "V"), (["A", "B"], "W")], 40) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize(
    ("rounds", "expected"),
    [
        (-1, dict.fromkeys("ABSVW", 1.0)),
        (0, dict.fromkeys("ABSVW", 1.0)),
        (1, {"A": 0.575, "B": 0.575, "V": 1.425, "W": 0.575}),
        (2, {"A": 0.394375, "B": 0.394375, "V": 0.63875}),
    ],
)
def test_nodes_without_incoming_contributions_are_dropped_each_round(
    ranks, rounds, expected
):
    records = [(["A", "B"], "V"), (["S"], "V"), (["S"], "W"), (["A", "N"], None)]
    assert ranks(records, rounds) == pytest.approx(expected)


def test_solo_author_keeps_rank_when_venue_has_same_name(ranks):
    assert ranks([(["A"], "A")], 3) == pytest.approx({"A": 1.0})


def test_edges_are_deduplicated_and_damping_is_configurable(ranks):
    records = [(["A", "B"], "V"), (["B", "A"], "V"), (["A"], "V")]
    assert ranks(records, 1, damping=0.5) == pytest.approx(
        {"A": 0.75, "B": 0.75, "V": 1.0}
    )


def test_ranking_recovers_from_lost_shuffle_outputs_and_cached_blocks(
    spark, ranks, monkeypatch
):
    def checkpoint_and_simulate_executor_loss(state_df):
        checkpointed_df = checkpoint(state_df)
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        checkpoints.append(checkpointed_df)
        return checkpointed_df

    checkpoints = []
    monkeypatch.setattr(network, "checkpoint", checkpoint_and_simulate_executor_loss)
    assert ranks([(["A", "B"], "V")], 25) == pytest.approx(
        {"A": 0.26087, "B": 0.26087, "V": 0.37174}, abs=1e-5
    )
    assert len(checkpoints) == 2


def test_empty_input_returns_no_ranks(ranks):
    assert ranks([], 12) == {}


@pytest.mark.parametrize(
    ("lists", "outcome"),
    [
        ([("a", ["b"]), ("b", ["a"])], (1, True)),
        ([("a", ["b", "v"]), ("b", ["a"])], (3, False)),
    ],
)
def test_ranking_stops_at_convergence_or_max_rounds(spark, lists, outcome):
    graph = graph_from_link_lists(
        spark.createDataFrame(lists, "node_name string, neighbors array<string>")
    )
    assert {
        (row.rounds, row.converged)
        for row in rank_until_settled(graph, max_rounds=3).collect()
    } == {outcome}

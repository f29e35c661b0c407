"""Tests for ranking iterations over packed blocks."""

import pytest

from quillrank.graph import model, network
from quillrank.ranking.convergence import trace_rounds
from quillrank.ranking.damped import IterativeRanker, rank_with_dampings
from quillrank.ranking.flow import TransitionGraph
from quillrank.workspace import materialize
from tests.support.compare import assert_rows
from tests.support.plain import rank
from tests.support.shuffles import measure_shuffle_bytes, shuffle_retaining_session
from tests.test_skew import EDGES, PUBLICATIONS

NODES = 5000


@pytest.mark.parametrize("dampings", [{"rank": 0.85}, {"low": 0.5, "high": 0.95}])
def test_iteration_shuffle_bytes_per_node_are_bounded(spark, dampings):
    session = shuffle_retaining_session(spark)
    endpoint_exprs = f"id % {NODES} AS src", f"pmod(xxhash64(id), {NODES}) AS dst"
    transitions_df = materialize(
        session.range(40 * NODES).selectExpr(
            *endpoint_exprs, "rand(1) / 20 AS share", "true AS onward"
        )
    )
    with IterativeRanker(
        TransitionGraph(
            session.range(NODES).selectExpr("id", "true AS has_links"), transitions_df
        ),
        dampings,
    ) as ranker:
        state = ranker.advance(ranker.start(), 1)
        assert measure_shuffle_bytes(
            spark, lambda: ranker.advance(state, 8)
        ) < 8 * NODES * 22 * len(dampings)


def test_ranks_do_not_depend_on_the_number_of_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(model, "WIDE_ABOVE", 5)
    monkeypatch.setattr(model, "FEW_WIDE_EDGES", 0)
    monkeypatch.setattr(network, "MAX_NODES_PER_BLOCK", 40)
    monkeypatch.setattr(network, "LINKS_PER_TILE", 25)
    graph = model.build_graph(
        materialize(
            spark.createDataFrame(PUBLICATIONS, "members array<string>, venue string")
        )
    )
    ranks_df = rank_with_dampings(graph, {"low": 0.5, "usual": 0.85}, 4)
    assert_rows(ranks_df.select("node", "usual"), rank(set(EDGES), 4).items())
    assert_rows(ranks_df.select("node", "low"), rank(set(EDGES), 4, 0.5).items())


def test_convergence_trace_does_not_shuffle_history_per_edge(spark, monkeypatch):
    session = shuffle_retaining_session(spark)
    endpoint_exprs = (
        f"string(id % {NODES}) AS src",
        f"string(pmod(xxhash64(id), {NODES})) AS dst",
    )
    graph = model.Graph(
        materialize(
            session.range(20 * NODES)
            .selectExpr(*endpoint_exprs, "1L AS weight")
            .distinct()
        )
    )
    original_history = network.BlockNetwork.history
    shuffle_bytes = []

    def spy_history(block_network, state, iterations):
        states = [original_history(block_network, state, 1)]
        shuffle_bytes.append(
            measure_shuffle_bytes(
                spark,
                lambda: states.append(
                    original_history(block_network, state, iterations)
                ),
            )
        )
        return states[-1]

    monkeypatch.setattr(network.BlockNetwork, "history", spy_history)
    for iterations in (1, 4):
        trace_rounds(graph, iterations)
    short_trace_bytes, long_trace_bytes = shuffle_bytes
    assert long_trace_bytes - short_trace_bytes < 3 * NODES * 45

"""Tests for partitioning graph nodes into blocks for ranking."""

from quillrank.graph import network
from quillrank.ranking.damped import IterativeRanker
from quillrank.ranking.flow import TransitionGraph
from quillrank.workspace import materialize
from tests.support.shuffles import measure_shuffle_bytes, shuffle_retaining_session

NODES = 8000


def make_transition_graph(spark, src_expr, dst_expr, onward="true"):
    session = shuffle_retaining_session(spark)
    columns = (
        f"{src_expr} AS src",
        f"{dst_expr} AS dst",
        "rand(1) / 20 AS share",
        f"{onward} AS onward",
    )
    nodes_df = session.range(NODES).selectExpr("id", "true AS has_links")
    return TransitionGraph(
        nodes_df, materialize(session.range(40 * NODES).selectExpr(*columns))
    )


def bytes_per_node_and_round(spark, graph):
    with IterativeRanker(graph, {"rank": 0.85}) as ranker:
        state = ranker.advance(ranker.start(), 1)
        return (
            measure_shuffle_bytes(spark, lambda: ranker.advance(state, 8)) / 8 / NODES
        )


def test_disconnected_components_send_no_messages_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(network, "MAX_NODES_PER_BLOCK", 2100)
    graph = make_transition_graph(
        spark,
        f"id % {NODES}",
        f"id % {NODES} div 2000 * 2000 + pmod(xxhash64(id), 2000)",
    )
    assert bytes_per_node_and_round(spark, graph) < 16


def test_high_degree_nodes_with_adjacent_ids_are_balanced_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(network, "MAX_LINKS_PER_BLOCK", 10 * NODES)
    graph = make_transition_graph(spark, "id % 800", f"pmod(xxhash64(id), {NODES})")
    block_counts_df = graph.shares.groupBy(
        IterativeRanker(graph, {"rank": 0.85})._block("src")
    ).count()
    assert block_counts_df.filter(f"count > {11 * NODES}").isEmpty()


def test_edges_to_sink_nodes_do_not_increase_shuffle_per_iteration(spark, monkeypatch):
    monkeypatch.setattr(network, "MIN_LINKS_PER_BLOCK", 5 * NODES)
    graph = make_transition_graph(
        spark,
        f"id % {NODES}",
        f"pmod(xxhash64(id), {NODES})",
        onward=f"id < {10 * NODES}",
    )
    assert bytes_per_node_and_round(spark, graph) < 22

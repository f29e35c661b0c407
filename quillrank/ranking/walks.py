"""Random walk rankings, where each step follows a link with probability ``damping``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from quillrank.graph.model import Graph
from quillrank.graph.network import Network
from quillrank.operators.numbering import with_names
from quillrank.operators.tiles import repartition_for_fanout
from quillrank.ranking.flow import RESTART_NODE_ID, TransitionGraph
from quillrank.settings import DEFAULT_DAMPING, DEFAULT_ROUNDS
from quillrank.workspace import leaves_only_result, materialize

MAX_BROADCAST_SINKS = 1_000_000
_POOL_ERROR_FRACTION = 0.1
# Push slightly below the residual tolerance to avoid cascades where each push takes the next node over it.
_PUSH_THRESHOLD_RATIO = 0.8


def rank_with_restart(
    graph: Graph,
    seeds: DataFrame | None = None,
    rounds: int = DEFAULT_ROUNDS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Return ``node, rank`` for a random walk with restart; the ranks sum to 1.

    Rank that would be lost to damping or at a sink is redistributed to the seeds. ``seeds`` holds
    distinct ``node`` names and defaults to all nodes. Nodes that are never reached are omitted.
    """
    transitions = TransitionGraph.of(graph)
    seed_nodes = (
        transitions.nodes
        if seeds is None
        else transitions.nodes.join(seeds, "node", "left_semi")
    )
    transitions = transitions.with_restart(seed_nodes.select("id"), damping)
    initial_state = transitions.nodes.sparkSession.range(
        RESTART_NODE_ID, RESTART_NODE_ID + 1
    ).withColumn("rank", lit(1.0))
    with Network(transitions.links().drop("onward")) as network:
        state = network.store(
            network.spread(initial_state, ["sum(rank * share) AS rank"] * rounds)
        )
    return transitions.settle(state).filter(col("rank") > 0).select("node", "rank")


@leaves_only_result
def estimate_absorption(
    graph: Graph,
    damping: float = DEFAULT_DAMPING,
    max_error: float = 0.019,
    report_from: float = 0.03,
) -> DataFrame:
    """Estimate the probability that a walk from each node ends in each sink (a node without out-edges).

    Returns ``node, sink, probability`` for estimates of at least ``report_from``.

    Runs reverse push from all sinks at once (Andersen et al. 2007). A node pushes its residual for
    a sink once it reaches a threshold. Unpushed residuals make an estimate too low by less than
    ``max_error``, never too high.
    """
    transitions = TransitionGraph.of(graph)
    residual_budget = max_error * (1 - damping) / damping
    pool_budget = residual_budget * _POOL_ERROR_FRACTION if graph.cohorts else 0.0
    tolerance = when(col("id") < 0, pool_budget).otherwise(
        residual_budget - pool_budget
    )
    should_push, is_unconverged = (
        F.abs("pending") >= tolerance * ratio for ratio in (_PUSH_THRESHOLD_RATIO, 1)
    )
    reverse_links = materialize(_reverse_transitions(transitions, damping))
    sink_links = transitions.shares.filter("NOT onward").select(
        "src", "dst", col("share") * damping
    )
    # Most nodes never push, so only one of a row's two values (pending, passed) takes up storage.
    state = sink_links.toDF("id", "sink", "pending").withColumn("passed", lit(0.0))
    probability = col("passed") + col("pending")
    updated_cols = when(should_push, 0.0).otherwise(col("pending")), when(
        should_push, probability
    ).otherwise(col("passed"))
    while num_active := (
        active_sinks := materialize(
            state.filter(is_unconverged).select("sink").distinct()
        )
    ).count():
        pushed = repartition_for_fanout(state.filter(should_push), "sink", "id").join(
            reverse_links, "id"
        )
        active_sinks = (
            broadcast(active_sinks)
            if num_active <= MAX_BROADCAST_SINKS
            else active_sinks
        ).withColumn("open", lit(True))
        # Sinks are independent, so a converged sink is final and its rows below report_from can be pruned.
        pruned_state = state.join(active_sinks, "sink", "left").filter(
            col("open") | (probability >= report_from)
        )
        state = materialize(
            pushed.selectExpr(
                "sender AS id", "sink", "pending * share AS pending", "0D AS passed"
            )
            .union(pruned_state.select("id", "sink", *updated_cols))
            .groupBy("id", "sink")
            .agg(F.sum("pending").alias("pending"), F.sum("passed").alias("passed"))
            .sortWithinPartitions("sink", "id")
        )
    estimates = state.select("id", "sink", probability).toDF(
        "node_id", "sink_id", "probability"
    )
    estimates = estimates.filter(col("probability") >= report_from)
    return with_names(
        estimates, transitions.nodes, node_id="node", sink_id="sink"
    ).select("node", "sink", "probability")


def _reverse_transitions(transitions: TransitionGraph, damping: float) -> DataFrame:
    """Return ``id, sender, share``, where ``share`` is the transition probability from ``sender`` to ``id``.

    A transition into a pool represents a transition to any of its member nodes.
    """
    links = transitions.shares.filter("onward").selectExpr(
        "dst AS id", "src AS sender", f"{damping}D * share AS share"
    )
    if transitions.payouts is None:
        return links
    pool_sizes = materialize(transitions.payouts.groupBy("pool").count())
    node_to_pool = links.join(pool_sizes.toDF("id", "count"), "id").selectExpr(
        "id", "sender", "share * count"
    )
    pool_to_node = transitions.payouts.join(pool_sizes, "pool").selectExpr(
        "id", "pool", "1 / count"
    )
    return links.filter("id >= 0").union(node_to_pool).union(pool_to_node)

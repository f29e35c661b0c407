"""Unnormalized PageRank.

Ranks start at 1. In each iteration, every ranked node splits its rank across its out-edges, and
every node that receives a contribution gets ``(1 - damping) + damping * sum``. All other nodes are
dropped from the ranking. Sinks (nodes without out-edges) contribute nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quillrank.graph.model import Graph, NumberedGraph, build_graph
from quillrank.graph.network import BlockNetwork
from quillrank.ranking.flow import TransitionGraph
from quillrank.settings import DEFAULT_DAMPING, DEFAULT_ROUNDS
from quillrank.workspace import materialize


def rank_graph(
    graph: Graph | NumberedGraph,
    rounds: int = DEFAULT_ROUNDS,
    damping: float = DEFAULT_DAMPING,
    on_progress: Callable[[int], None] = lambda completed: None,
) -> DataFrame:
    """Return ``scope..., node, has_links, rank`` for every node still ranked after ``rounds`` iterations.

    ``on_progress`` is called periodically with the number of completed iterations, but not for the last one.
    """
    return rank_with_dampings(graph, {"rank": damping}, rounds, on_progress)


def rank_with_dampings(
    graph: Graph | NumberedGraph,
    dampings: Mapping[str, float],
    rounds: int = DEFAULT_ROUNDS,
    on_progress: Callable[[int], None] = lambda completed: None,
) -> DataFrame:
    """Rank with several damping factors in one pass; each key of ``dampings`` becomes a rank column."""
    if rounds <= 0:
        if isinstance(graph, NumberedGraph):
            nodes = graph.nodes.drop("id")
        else:
            nodes = graph.degrees().select(
                *graph.scope, "node", (col("out_degree") > 0).alias("has_links")
            )
        return nodes.withColumns(dict.fromkeys(dampings, lit(1.0)))
    with IterativeRanker(TransitionGraph.of(graph), dampings) as ranker:
        return ranker.finish(ranker.advance(ranker.start(), rounds - 1, on_progress))


def compare_rankings(
    credits: DataFrame, rounds: int = DEFAULT_ROUNDS, damping: float = DEFAULT_DAMPING
) -> DataFrame:
    """Return ``node, rank_before, rank_after``, ranking the credits for both ``side`` values in one pass."""
    ranks = rank_graph(build_graph(credits, ["side"], numbered=True), rounds, damping)
    pivoted = ranks.groupBy("node").pivot("side", ["before", "after"]).max("rank")
    return pivoted.toDF("node", "rank_before", "rank_after")


class IterativeRanker(BlockNetwork):
    """Stepwise PageRank runner for callers that need to pause between iterations.

    Sinks do not affect other nodes' ranks. Edges into them, including all edges into the most
    popular venues, are therefore processed only in the final iteration.
    """

    def __init__(
        self, transitions: TransitionGraph, dampings: Mapping[str, float]
    ) -> None:
        self._flow = transitions
        links, counts = transitions.counted_links()
        super().__init__(links, transitions.nodes, dampings, counts)

    def start(self) -> DataFrame:
        """Return the initial rank state."""
        return (
            self._flow.nodes.filter("has_links")
            .select("id")
            .withColumns(dict.fromkeys(self._dampings, lit(1.0)))
        )

    def advance(
        self,
        state: DataFrame,
        rounds: int,
        on_progress: Callable[[int], None] = lambda completed: None,
    ) -> DataFrame:
        """Run ``rounds`` iterations from ``state`` and return the materialized result."""
        state = self.spread(state, rounds, only_onward=True, on_checkpoint=on_progress)
        on_progress(rounds)
        return state

    def finish(self, state: DataFrame) -> DataFrame:
        """Run the final iteration, including sinks, and return the ranks with node names."""
        return self._flow.settle(self.spread(state, 1, only_onward=False))


def compute_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return each distinct edge's ``receiver, sender, amount, share`` for the iteration after ``ranks``."""
    edges = materialize(
        edges.select(col("src").alias("sender"), col("dst").alias("receiver"))
    )
    senders = (
        edges.groupBy("sender")
        .count()
        .join(ranks.withColumnRenamed("node", "sender"), "sender")
    )
    contributions = edges.join(
        materialize(senders.selectExpr("sender", "rank / count AS amount")), "sender"
    )
    totals = materialize(
        contributions.groupBy("receiver").agg(F.sum("amount").alias("total"))
    )
    return contributions.join(totals, "receiver").selectExpr(
        "receiver", "sender", "amount", "amount / total AS share"
    )

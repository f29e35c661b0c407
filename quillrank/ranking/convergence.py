"""Convergence detection and per-iteration metrics for PageRank."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, when

from quillrank.graph.model import Graph
from quillrank.graph.network import ROUNDS_PER_CHECKPOINT, BlockNetwork
from quillrank.ranking.flow import TransitionGraph
from quillrank.settings import DEFAULT_DAMPING, DEFAULT_ROUNDS


def rank_until_settled(
    graph: Graph,
    tolerance: float = 1e-4,
    max_rounds: int = DEFAULT_ROUNDS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Return ``node, rank, rounds, converged`` at the first converged iteration, or after ``max_rounds``.

    An iteration has converged if no node is dropped and no rank's relative change exceeds ``tolerance``.
    """
    is_unconverged = col("rank").isNull() | (
        F.abs(col("rank") - col("previous")) > tolerance * col("previous")
    )
    with closing(_iter_rank_history(graph, max_rounds, damping)) as batches:
        for batch_rounds, history in batches:
            unconverged_rounds = (
                history.filter(is_unconverged).agg(collect_set("round_no")).first()[0]
            )
            if converged_rounds := set(batch_rounds) - set(unconverged_rounds):
                break
    final_round = min(converged_rounds, default=max_rounds)
    ranks = history.filter((col("round_no") == final_round) & col("rank").isNotNull())
    return ranks.select(
        "node",
        "rank",
        lit(final_round).alias("rounds"),
        lit(bool(converged_rounds)).alias("converged"),
    )


def trace_rounds(
    graph: Graph,
    rounds: int = DEFAULT_ROUNDS,
    damping: float = DEFAULT_DAMPING,
    change_threshold: float = 1e-6,
) -> DataFrame:
    """Return counts of ranked, dropped and still-changing nodes, plus total and sink rank, per ``round_no``."""
    history = reduce(
        DataFrame.unionByName,
        (batch for _, batch in _iter_rank_history(graph, rounds, damping)),
    )
    rank = col("rank")
    totals = history.groupBy("round_no").agg(
        count(rank).alias("nodes"),
        count_if(rank.isNull()).alias("vanished"),
        count_if(F.abs(rank - col("previous")) > change_threshold).alias("moving"),
        F.sum(rank).alias("total_rank"),
        F.sum(when(~col("has_links"), rank)).alias("sink_rank"),
    )
    all_rounds = history.sparkSession.range(1, rounds + 1).select(
        col("id").cast("int").alias("round_no")
    )
    return all_rounds.join(totals, "round_no", "left").fillna(0)


def _iter_rank_history(
    graph: Graph, rounds: int, damping: float
) -> Iterator[tuple[range, DataFrame]]:
    """Yield the iteration range and ``node, has_links, round_no, previous, rank`` for each batch of iterations.

    A null rank marks a dropped node. Each node block carries its earlier ranks forward as packed
    vectors in messages to itself, so a whole batch runs as one job, with nothing to materialize or
    compare between iterations.
    """
    if rounds < 1:
        raise ValueError("at least one round is needed")
    transitions = TransitionGraph.of(graph)
    state = transitions.nodes.select("id", lit(1.0).alias("r"))
    with BlockNetwork(
        transitions.links(), transitions.nodes, {"r": damping}
    ) as network:
        for completed in range(0, rounds, ROUNDS_PER_CHECKPOINT):
            steps = range(1, min(ROUNDS_PER_CHECKPOINT, rounds - completed) + 1)
            wide_history = network.history(state, len(steps))
            stack_args = ", ".join(
                f"{completed + step}, r{step - 1}, r{step}" for step in steps
            )
            history = transitions.settle(wide_history).selectExpr(
                "node",
                "has_links",
                f"stack({len(steps)}, {stack_args}) AS (round_no, previous, rank)",
            )
            yield range(completed + 1, completed + len(steps) + 1), history.dropna(
                subset="previous"
            )
            state = wide_history.selectExpr("id", f"r{len(steps)} AS r").dropna()

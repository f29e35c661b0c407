"""Transition tables that propagate rank between integer-indexed nodes in each ranking iteration.

Rank distributed uniformly to many nodes is accumulated in a *pool* instead of being sent to each
node. A pool is a virtual node with a negative id; its payouts define how much each member receives.
Pools represent both the cohorts of wide records and the restart of a random walk. They are not
distributed between iterations: each pool propagates rank along the aggregated out-edges of its
members, so an iteration still needs only one join and one aggregation. A node's actual rank is its
own value plus the payouts from its pools.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit, size, when

from quillrank.graph.cohorts import pool_id
from quillrank.graph.model import Graph, NumberedGraph
from quillrank.graph.network import count_links
from quillrank.graph.numbered import has_links, node_id
from quillrank.operators.numbering import with_dense_ids
from quillrank.workspace import materialize

RESTART_NODE_ID = -1
MAX_BROADCAST_PAYOUTS = 100_000


@dataclass(frozen=True)
class TransitionGraph:
    """The DataFrames that define a graph's rank transitions.

    ``nodes``: ``scope..., node, has_links, id``; the ids are contiguous.
    ``shares``: transition weights ``src, dst, share, onward``; ``onward`` is false if ``dst`` is a dangling node.
    ``payouts``: ``pool, id, payout``, or None if there are no pools.
    ``pooled_shares``: an optional subset of ``shares`` that includes every transition from a pool member.
    ``lists``: for a numbered graph, the rest of ``shares`` as encoded adjacency lists
    ``src, targets, out_degree, onward``.
    """

    nodes: DataFrame
    shares: DataFrame
    payouts: DataFrame | None = None
    pooled_shares: DataFrame | None = None
    lists: DataFrame | None = None

    @classmethod
    def of(cls, graph: Graph | NumberedGraph) -> TransitionGraph:
        """Build transitions that split each node's rank across its out-edges in proportion to their weight."""
        if isinstance(graph, NumberedGraph):
            return cls._of_numbered(graph)
        scope = graph.scope
        nodes = with_dense_ids(
            graph.degrees()
            .drop("in_degree")
            .withColumn("has_links", col("out_degree") > 0)
        )
        shares = (
            graph.edges.join(
                nodes.selectExpr(*scope, "node AS src", "id AS src_id", "out_degree"),
                [*scope, "src"],
            )
            .join(
                nodes.selectExpr(*scope, "node AS dst", "id AS dst_id", "has_links"),
                [*scope, "dst"],
            )
            .selectExpr(
                "src_id AS src",
                "dst_id AS dst",
                "weight / out_degree AS share",
                "has_links AS onward",
            )
        )
        payouts = None
        if graph.cohorts:
            cohort_shares, payouts = _pools(
                graph.cohorts.seats.join(nodes, [*scope, "node"]),
                graph.cohorts.meetings,
            )
            shares = shares.union(cohort_shares)
        return cls(nodes.drop("out_degree"), materialize(shares), payouts)

    @classmethod
    def _of_numbered(cls, graph: NumberedGraph) -> TransitionGraph:
        """Build transitions from a numbered graph.

        An adjacency list's length gives its out-degree, so only the edges in ``graph.crowded`` need a degree join.
        """
        high_degree, payouts = graph.crowded, None
        out_weights = high_degree.edges.select("src", "weight")
        if high_degree.cohorts:
            out_weights = out_weights.union(
                high_degree.cohorts.degrees().select("node", "weight")
            )
        degrees = materialize(
            out_weights.groupBy("src").agg(F.sum("weight").alias("out_degree"))
        )
        shares = _equal_shares(high_degree.edges.join(degrees, "src", "left"))
        if high_degree.cohorts:
            members = high_degree.cohorts.seats.withColumnRenamed("node", "src").join(
                degrees, "src"
            )
            members = materialize(
                members.select(node_id(col("src")).alias("id"), "cohort", "out_degree")
            )
            cohort_shares, payouts = _pools(members, high_degree.cohorts.meetings)
            shares = shares.union(cohort_shares)
        shares = materialize(shares)
        count_columns = {
            "out_degree": size("targets"),
            "onward": size(F.filter("targets", has_links)),
        }
        adjacency = materialize(graph.lists.withColumns(count_columns))
        return cls(
            graph.nodes,
            _shares_from_adjacency(adjacency).union(shares),
            payouts,
            shares,
            adjacency,
        )

    def with_restart(self, seeds: DataFrame, damping: float) -> TransitionGraph:
        """Apply damping and conserve total rank by splitting unpropagated rank evenly among the ``seeds`` ids."""
        damped = self.shares.select("src", "dst", col("share") * damping, lit(True))
        restart_probability = when(col("has_links"), 1 - damping).otherwise(1.0)
        restarts = self.nodes.select(
            "id", lit(RESTART_NODE_ID), restart_probability, lit(True)
        )
        payouts = seeds.select(
            lit(RESTART_NODE_ID).cast("bigint").alias("pool"),
            "id",
            lit(1 / max(seeds.count(), 1)).alias("payout"),
        )
        if self.payouts is not None:
            payouts = payouts.unionByName(self.payouts)
        # Materialize the payouts so Spark cannot constant-fold the pool id and leave the join without a key.
        return TransitionGraph(
            self.nodes,
            damped.union(restarts).toDF(*self.shares.columns),
            materialize(payouts),
        )

    def links(self) -> DataFrame:
        """Return ``shares`` plus each pool's outgoing transitions, aggregated from those of its members."""
        if self.payouts is None:
            return self.shares
        # Materialized links are a tenth of their in-memory size, so Spark would collect them on the driver
        # for a broadcast. Choose the join strategy from the payout row count instead.
        payouts = materialize(self.payouts).withColumnRenamed("id", "src")
        payouts = payouts.hint(
            "broadcast" if payouts.count() <= MAX_BROADCAST_PAYOUTS else "merge"
        )
        shares = self.shares if self.pooled_shares is None else self.pooled_shares
        pool_links = (
            shares.join(payouts, "src")
            .groupBy(col("pool").alias("src"), "dst", "onward")
            .agg(F.sum(col("payout") * col("share")).alias("share"))
        )
        return self.shares.unionByName(materialize(pool_links))

    def counted_links(self) -> tuple[DataFrame, DataFrame]:
        """Return the :meth:`links` and their counts (see :func:`count_links`).

        Adjacency lists use precomputed counts, which avoids reading their targets.
        """
        if self.lists is None:
            links = self.links()
            return links, count_links(links)
        other_links = replace(self, shares=self.pooled_shares, lists=None).links()
        list_counts = self.lists.select(
            node_id(col("src")), "out_degree", "onward", lit(0)
        )
        return _shares_from_adjacency(self.lists).unionByName(other_links), count_links(
            other_links
        ).union(list_counts)

    def settle(self, state: DataFrame) -> DataFrame:
        """Distribute pool values in a materialized state ``id, values...`` to members, then join with ``nodes``."""
        if self.payouts is not None:
            value_cols = [column for column in state.columns if column != "id"]
            pool_state = self.payouts.join(
                state.filter("id < 0").withColumnRenamed("id", "pool"), "pool"
            )
            distributed = pool_state.select(
                "id", *((col(name) * col("payout")).alias(name) for name in value_cols)
            )
            state = (
                state.unionByName(distributed)
                .groupBy("id")
                .agg(*(F.sum(name).alias(name) for name in value_cols))
            )
        return self.nodes.join(state, "id").drop("id")


def _pools(members: DataFrame, cohort_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return shares and payouts representing the implicit edges of cohort members ``id, cohort, out_degree``."""
    member_edges = members.join(cohort_edges, "cohort")
    share = col("weight") / col("out_degree")
    shares_to_pools = member_edges.select("id", pool_id("other"), share, lit(True))
    # A node does not link to itself, so a negative self-loop cancels the rank it gets back from its own pool.
    self_loop_corrections = member_edges.filter("cohort = other").select(
        "id", "id", -share, lit(True)
    )
    payouts = members.select(
        pool_id("cohort").alias("pool"), "id", lit(1.0).alias("payout")
    )
    return shares_to_pools.union(self_loop_corrections), payouts


def _shares_from_adjacency(lists: DataFrame) -> DataFrame:
    return _equal_shares(
        lists.select("src", "out_degree", explode_outer("targets").alias("dst"))
    )


def _equal_shares(edges: DataFrame) -> DataFrame:
    """Compute uniform transition weights for encoded edges ``src, dst, out_degree``."""
    src = col("src")
    dst = col("dst")
    share = 1 / col("out_degree")
    return edges.select(node_id(src), node_id(dst), share, has_links(dst)).toDF(
        "src", "dst", "share", "onward"
    )

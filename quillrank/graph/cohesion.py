"""Triangle counting, k-core decomposition and community detection for symmetric graphs."""

from __future__ import annotations

import itertools
import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from quillrank.graph.components import lowest_ancestors, name_components
from quillrank.graph.model import Graph
from quillrank.graph.network import NeighborNetwork
from quillrank.graph.sets import SetFamily, parts_of_owner
from quillrank.workspace import checkpoint, leaves_only_result, materialize

_CORE_ROUNDS_PER_CHECK = 4
_MODULARITY_DECIMALS = 3
_MAX_STALLED_SWEEPS = 2
_SKIP_NODE_ONE_IN = 5


def count_triangles(graph: Graph) -> DataFrame:
    """Count triangles per node and return ``node, degree, triangles, clustering``.

    A node's triangle count is half the sum of its common-neighbour counts with each neighbour.
    Neighbour sets are sums of parts, so each pair of parts is intersected once and weighted by its
    frequency. A wide record therefore costs one self-intersection of its pool instead of cubic work.
    """
    family = SetFamily.of_neighbors(graph)
    neighbor_parts = family.items.join(
        family.parts().selectExpr("id AS item", "part AS part_b"), "item"
    )
    part_pairs = materialize(
        neighbor_parts.groupBy(col("part").alias("id"), "part_b")
        .agg(F.sum("weight").alias("times"))
        .join(family.owners.select("id", "pool"), "id", "left")
        .select(
            col("id").alias("part"),
            explode(parts_of_owner()).alias("part_a"),
            "part_b",
            "times",
        )
    )
    # Edges between a node's own part and its pool are found in one direction only, so count them twice.
    endpoint_count = expr("sum(times * weight * if(part = part_a, 1, 2)) AS link_ends")
    per_part = materialize(
        family.common_items(part_pairs).groupBy("part").agg(endpoint_count)
    )
    per_node = (
        family.parts()
        .join(per_part, "part", "left")
        .groupBy("node", col("size").alias("degree"))
    )
    return per_node.agg(
        expr("coalesce(sum(link_ends) div 2, 0) AS triangles")
    ).withColumn(
        "clustering", expr("if(degree > 1, 2D * triangles / degree / (degree - 1), 0D)")
    )


def compute_core_numbers(graph: Graph) -> DataFrame:
    """Return ``node, degree, core``, where ``core`` is the largest k for which the node is in the k-core.

    Each node starts at its degree and repeatedly takes the h-index of its neighbours' values
    (Montresor, De Pellegrini and Miorandi 2013). The h-index is computed from a histogram, which stays
    small even for hubs. Values never increase, so an unchanged total indicates convergence.
    """
    family = SetFamily.of_neighbors(graph)
    cumulative_count = F.sum("amount").over(
        Window.partitionBy("id").orderBy(desc("core"))
    )
    # With pools, the state is read twice per round, so it must be checkpointed every round.
    rounds_per_check = 1 if family.has_pools else _CORE_ROUNDS_PER_CHECK
    with NeighborNetwork(family) as network:
        cores, total, previous_total = (
            family.owners.selectExpr("id", "size AS core"),
            0,
            -1,
        )
        while total != previous_total:
            for _ in range(rounds_per_check):
                messages = network.tell(cores.selectExpr("*", "1L AS amount"))
                histogram = messages.groupBy(col("dst").alias("id"), "core").agg(
                    F.sum("amount").alias("amount")
                )
                candidates = histogram.select(
                    "id", least("core", cumulative_count).alias("core")
                )
                cores = candidates.groupBy("id").agg(F.max("core").alias("core"))
            cores = checkpoint(cores)
            previous_total, total = total, cores.agg(F.sum("core")).first()[0]
        cores = network.store(cores)
    return family.owners.join(cores, "id").selectExpr(
        "node", "size AS degree", "int(core) AS core"
    )


@leaves_only_result
def find_communities(graph: Graph) -> DataFrame:
    """Return ``node, community`` for connected, high-modularity communities, each labelled by its smallest node.

    Each node starts with a random neighbour's label. Nodes then move synchronously to the neighbouring
    community with the highest modularity gain. Unlike plain label propagation, this is robust to hubs
    because joining a large community is penalised. Sweeps continue until modularity stops improving,
    and the best assignment is kept. Disconnected communities are split at the end.
    Randomness comes from hashing node names, so the result does not depend on partitioning.
    """
    family = SetFamily.of_neighbors(graph)
    nodes = family.owners.withColumn("lot", xxhash64("node"))
    node_count, total_degree = nodes.agg(count("*"), F.sum("size")).first()
    initial_labels = graph.gather(
        nodes.selectExpr("node", "lot AS label"), F.min("label").alias("label")
    )
    labels = materialize(
        nodes.join(initial_labels, "node").select("id", "size", "lot", "label")
    )
    edges = materialize(
        family.items.join(nodes.selectExpr("id AS item", "size", "lot"), "item")
    )
    with NeighborNetwork(replace(family, items=edges)) as network:
        labels = _optimize_modularity(network, labels, total_degree or 1)
    components = nodes.join(
        lowest_ancestors(_get_intra_community_links(family, labels)), "id", "left"
    )
    components = materialize(
        components.selectExpr("node", "coalesce(label, id) AS label")
    )
    return name_components(components).selectExpr("node", "component AS community")


def _optimize_modularity(
    network: NeighborNetwork, labels: DataFrame, total_degree: int
) -> DataFrame:
    """Return the labels with the highest modularity found.

    Synchronous moves can temporarily lower modularity, so one sweep without improvement is tolerated.
    """
    best_labels = labels
    best_modularity = -math.inf
    best_sweep = 0
    for sweep in itertools.count():
        moves = network.store(_compute_best_moves(network, labels, total_degree, sweep))
        modularity = round(
            (moves.agg(F.sum("merit")).first()[0] or 0) / total_degree,
            _MODULARITY_DECIMALS,
        )
        if modularity > best_modularity:
            best_labels = labels
            best_modularity = modularity
            best_sweep = sweep
        elif sweep - best_sweep >= _MAX_STALLED_SWEEPS:
            return best_labels
        labels = moves.drop("merit")


def _compute_best_moves(
    network: NeighborNetwork, labels: DataFrame, total_degree: int, sweep: int
) -> DataFrame:
    """Return the next ``id, size, lot, label`` plus ``merit``, each node's modularity contribution before the move.

    Each sweep skips some nodes to prevent two neighbours from swapping labels indefinitely.
    """
    volumes = materialize(labels.groupBy("label").agg(F.sum("size").alias("volume")))
    state = materialize(labels.join(volumes, "label"), network.session)
    node_cols = ["id", "size", "lot"]
    community_cols = ["label", "volume"]
    messages = network.tell(
        state.selectExpr("id", *community_cols, "1L AS amount")
    ).withColumnRenamed("dst", "id")
    candidates = (
        messages.selectExpr(*node_cols, *community_cols, "amount", "false AS is_own")
        .union(state.selectExpr(*node_cols, *community_cols, "0", "true"))
        .groupBy(*node_cols, *community_cols)
        .agg(F.sum("amount").alias("ties"), bool_or("is_own").alias("is_own"))
    )
    can_move = pmod(xxhash64("lot", lit(sweep)), lit(_SKIP_NODE_ONE_IN)) > 0
    gain = expr(
        f"ties - size / {total_degree} * (volume - if(is_own, size, 0)) AS gain"
    )
    contribution = expr(
        f"max(ties - size / {total_degree} * volume) FILTER (WHERE is_own) AS merit"
    )
    per_node = candidates.filter(col("is_own") | can_move).groupBy(*node_cols)
    return per_node.agg(
        F.max(struct(gain, "is_own", "label"))["label"].alias("label"), contribution
    )


def _get_intra_community_links(family: SetFamily, labels: DataFrame) -> DataFrame:
    """Return undirected edges that preserve connectivity within each community, replacing pools with star graphs."""
    part_owners = materialize(
        family.parts().select("part", "id").join(labels.select("id", "label"), "id")
    )
    anchors = materialize(
        part_owners.groupBy("part", "label").agg(F.min("id").alias("anchor"))
    )
    neighbors = family.items.selectExpr("part", "item AS id").join(
        labels.select("id", "label"), "id"
    )
    star_edges = neighbors.unionByName(part_owners).join(anchors, ["part", "label"])
    return star_edges.selectExpr("stack(2, id, anchor, anchor, id) AS (src, dst)")

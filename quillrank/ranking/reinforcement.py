"""HITS scoring with members as hubs and venues as authorities (Kleinberg 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quillrank.graph.network import ROUNDS_PER_CHECKPOINT, Network
from quillrank.operators.numbering import with_ids
from quillrank.workspace import checkpoint, materialize

_KINDS = ("member", "venue")


def compute_hits_scores(pairs: DataFrame, rounds: int = 20) -> DataFrame:
    """Return HITS scores as ``kind, node, score`` for distinct ``member, venue`` pairs.

    Each iteration sums member scores into venues, then venue scores into members; the scores of each
    kind sum to 1. Scaling commutes with summation, so scores are normalized only often enough to
    prevent overflow.
    """
    if rounds < 1:
        raise ValueError("venues have no score before the first round")
    pairs = materialize(pairs)
    nodes = with_ids(pairs.unpivot([], _KINDS, "kind", "node").distinct())
    for kind in _KINDS:
        pairs = pairs.join(
            nodes.filter(col("kind") == kind).selectExpr(
                f"node AS {kind}", f"id AS {kind}_id"
            ),
            kind,
        )
    links = materialize(
        pairs.selectExpr(
            "stack(2, member_id, venue_id, venue_id, member_id) AS (src, dst)"
        )
    )
    scores = nodes.filter("kind = 'member'").select("id", lit(1.0).alias("score"))
    with Network(links) as network:
        for remaining_half_rounds in range(2 * rounds - 1, 0, -ROUNDS_PER_CHECKPOINT):
            scores = _propagate_and_normalize(
                network, scores, min(remaining_half_rounds, ROUNDS_PER_CHECKPOINT)
            )
        all_scores = network.store(
            scores.union(_propagate_and_normalize(network, scores, 1))
        )
    return nodes.join(all_scores, "id").select("kind", "node", "score")


def _propagate_and_normalize(
    network: Network, scores: DataFrame, half_rounds: int
) -> DataFrame:
    raw_scores = checkpoint(
        network.spread(scores, ["sum(score) AS score"] * half_rounds)
    )
    return raw_scores.withColumn(
        "score", col("score") / lit(raw_scores.agg(F.sum("score")).first()[0])
    )

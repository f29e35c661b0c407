"""Link prediction for future co-authorships.

Most new collaborations arise through triadic closure. The model estimates the probability that a member
connects any two of their co-authors, and treats each common neighbor of an unlinked pair as an independent
trial (noisy-OR). Training data is aggregated per member, so enumerating all pairs is never necessary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from quillrank.graph.matches import MatchRule, find_top_matches
from quillrank.graph.model import coauthor_graph
from quillrank.graph.sets import SetFamily
from quillrank.learning.evaluation import HitRate
from quillrank.learning.logistic import LogisticModel, fit_logistic
from quillrank.operators.credits import explode_members
from quillrank.operators.numbering import with_endpoint_ids
from quillrank.workspace import materialize

# Fallback when there is no training history: the odds are inversely proportional to the co-author count.
_DEFAULT_MODEL = LogisticModel(
    {"log_coauthors": -1.0, "log_records": 0.0, "log_idle_years": 0.0}, intercept=-1.0
)
# Sum weights as fixed-point integers so that summation order cannot break ties.
_FIXED_POINT_SCALE = 1e9


@dataclass(frozen=True)
class _Snapshot:
    """The co-author network at the end of a year; ``features`` holds ``item, size`` and the model's inputs."""

    neighbors: SetFamily
    features: DataFrame

    @classmethod
    def of(cls, teams: DataFrame, year: int) -> _Snapshot:
        history = teams.filter(col("pub_year") <= year)
        neighbors = SetFamily.of_neighbors(coauthor_graph(history))
        activity = (
            explode_members(history)
            .groupBy(col("member").alias("node"))
            .agg(
                log(count("*")).alias("log_records"),
                log1p(year - F.max("pub_year")).alias("log_idle_years"),
            )
        )
        members = neighbors.owners.selectExpr(
            "node", "id AS item", "size", "ln(size) AS log_coauthors"
        )
        return cls(neighbors, members.join(activity, "node"))


def predict_coauthors(
    credits: DataFrame,
    last_year: int,
    lead_years: int = 4,
    places: int = 10,
    partners: int = 8,
) -> tuple[DataFrame, HitRate]:
    """Predict new co-authors from data through ``last_year``.

    Returns ``member, place, candidate, score`` and the hit rate on later years.

    Labels come from the last ``lead_years`` years of the training period. A record with m members
    contributes each of its pairs with weight 1 / (m - 1). Training uses a bounded sample of those pairs,
    ``partners`` per member and record, reweighted to represent all pairs.
    """
    teams = credits.dropna(subset=["venue", "pub_year"]).filter(size("members") > 1)
    snapshot = _Snapshot.of(teams, last_year)
    recent_pairs = _sample_team_pairs(
        teams.filter(col("pub_year").between(last_year - lead_years + 1, last_year)),
        partners,
    )
    model = fit_logistic(
        _build_triadic_closure_examples(
            _Snapshot.of(teams, last_year - lead_years), recent_pairs
        ),
        _DEFAULT_MODEL,
    )
    weight = ceil(log1p(exp(model.margin())) * _FIXED_POINT_SCALE).alias("worth")
    neighbor_weights = materialize(snapshot.features.select("item", weight))
    top_matches = find_top_matches(
        snapshot.neighbors, MatchRule(places, skip_linked=True), neighbor_weights
    )
    score_expr = f"-expm1(-shared / {_FIXED_POINT_SCALE}D) AS score"
    predictions = materialize(
        top_matches.selectExpr(
            "node_a AS member", "place", "node_b AS candidate", score_expr
        )
    )
    return predictions, _compute_hit_rate(
        predictions, teams, snapshot.neighbors.owners, last_year
    )


def _sample_team_pairs(teams: DataFrame, max_partners: int) -> DataFrame:
    """Sample co-author pairs as ``src, dst, closeness``, with ``closeness`` capped at 1.

    Members are ordered pseudo-randomly by hash, and each is paired with up to ``max_partners``
    following members, wrapping around at the end.
    """
    hashed_members = transform(
        "members", lambda name: struct(xxhash64("record_id", name), name.alias("name"))
    )
    ring = sort_array(hashed_members)
    max_offset = f"least(size(ring) - 1, {max_partners})"
    rotated_ring = "concat(slice(ring, step + 1, size(ring)), slice(ring, 1, step))"
    return (
        teams.select(ring["name"].alias("ring"))
        .selectExpr(
            "ring",
            f"0.5D / {max_offset} AS weight",
            f"explode(sequence(1, {max_offset})) AS step",
        )
        .selectExpr(
            "weight", f"inline(arrays_zip(ring, {rotated_ring})) AS (one, other)"
        )
        .groupBy(
            least("one", "other").alias("src"), greatest("one", "other").alias("dst")
        )
        .agg(least(F.sum("weight"), lit(1.0)).alias("closeness"))
    )


def _build_triadic_closure_examples(
    snapshot: _Snapshot, recent_pairs: DataFrame
) -> DataFrame:
    """Build a weighted positive and negative example per member.

    The positive covers the pairs of their co-authors that became linked after ``snapshot``, and the
    negative covers the remaining pairs.
    """
    family = snapshot.neighbors
    pairs = materialize(
        with_endpoint_ids(recent_pairs, family.owners).toDF("id_a", "id_b", "closeness")
    )
    existing_pairs = pairs.join(
        family.parts().selectExpr("id AS id_a", "part"), "id_a"
    ).join(
        family.items.withColumnRenamed("item", "id_b"), ["part", "id_b"], "left_semi"
    )
    new_pairs = pairs.join(materialize(existing_pairs), ["id_a", "id_b"], "left_anti")
    common_neighbors = family.common_items(materialize(family.part_pairs(new_pairs)))
    members = snapshot.features.join(
        common_neighbors.groupBy("item").agg(expr("sum(weight * closeness) AS met")),
        "item",
        "left",
    )
    labels_expr = (
        "stack(2, true, met, false, size * (size - 1) div 2 - met) AS (label, weight)"
    )
    return members.fillna(0, "met").selectExpr("*", labels_expr).filter("weight > 0")


def _compute_hit_rate(
    predictions: DataFrame, teams: DataFrame, active_members: DataFrame, last_year: int
) -> HitRate:
    """Compute the hit rate over active members who gain an active co-author after ``last_year``.

    A member counts as a hit if at least one of those new co-authors was predicted.
    """
    memberships = explode_members(teams).join(
        active_members.selectExpr("node AS member"), "member", "left_semi"
    )
    active_teams = materialize(
        memberships.groupBy("record_id", "pub_year").agg(
            collect_list("member").alias("members")
        )
    )
    test_members = (
        coauthor_graph(active_teams)
        .degrees()
        .join(active_members, "node")
        .filter("out_degree > size")
    )
    holdout = explode_members(active_teams.filter(col("pub_year") > last_year)).select(
        "record_id", "member"
    )
    hits = predictions.join(holdout, "member").join(
        holdout.toDF("record_id", "candidate"), ["record_id", "candidate"]
    )
    return HitRate(test_members.count(), hits.select("member").distinct().count())

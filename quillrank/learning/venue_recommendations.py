"""Recommend venues to members using collaborative filtering over their collaborators."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, sort_array, xxhash64

from quillrank.learning.evaluation import HitRate
from quillrank.learning.votes import FIRST_DEPTH, leading_venues, learn_votes
from quillrank.operators.credits import explode_members
from quillrank.operators.numbering import top_n_per_group, join_top_n, with_position
from quillrank.operators.tiles import repartition_for_fanout
from quillrank.workspace import materialize

PROLIFIC_ABOVE = 256
_HALF_LIFE_YEARS = 8
_POPULARITY_WEIGHT = 0.5


class Recommendations(NamedTuple):
    """``member, place, venue, score`` rows, with the hit rates of the model and the popularity baseline."""

    venues: DataFrame
    model: HitRate
    popularity: HitRate


def recommend_venues(
    credits: DataFrame, last_year: int, places: int = 5
) -> Recommendations:
    """Recommend new venues to each member, training on data through ``last_year`` and evaluating on later years.

    Scores combine three feature types: the full team on each of the member's records, which scores venues
    where that team's members publish; each venue the member has used, which scores venues where its authors
    publish; and overall popularity. Recent records have the highest weight.
    """
    valid_credits = credits.filter("venue <> '' AND pub_year IS NOT NULL")
    recency_weight = F.pow(0.5, (last_year - col("pub_year")) / _HALF_LIFE_YEARS).alias(
        "weight"
    )
    team_id = xxhash64(sort_array("members")).alias("team")
    history = valid_credits.filter(col("pub_year") <= last_year).select(
        "members", "venue", team_id, recency_weight
    )
    history = materialize(explode_members(history))
    interactions = history.groupBy("member", "venue").agg(
        F.sum("weight").alias("weight"), count("*").alias("times")
    )
    interactions = materialize(interactions)
    used_venues = interactions.select("member", "venue")
    venue_popularity = with_position(
        used_venues.groupBy("venue").count(), [desc("count"), "venue"]
    )
    baseline = materialize(
        _recommend_popular_unused_venues(used_venues, venue_popularity, places)
    )

    memberships = _build_memberships(history, interactions)
    features = _with_member_features(_extract_features(history), memberships)
    top_venues = leading_venues(
        features,
        learn_votes(_build_observations(memberships, interactions)),
        "member",
        places,
        excluded=used_venues,
    )
    holdout = materialize(
        explode_members(valid_credits.filter(col("pub_year") > last_year))
        .join(used_venues, ["member", "venue"], "left_anti")
        .join(baseline, "member", "left_semi")
        .join(venue_popularity, "venue", "left_semi")
        .select("member", "venue")
    )
    return Recommendations(
        top_venues,
        HitRate.of_members(top_venues, holdout),
        HitRate.of_members(baseline, holdout),
    )


def _build_memberships(history: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return ``member, clue, say, venues, part, own_voice`` for each member of each team and venue.

    ``clue`` is the team or venue feature ID, ``say`` is the member's weight multiplier, and ``part`` is their
    share of the feature's total weight. Team members contribute equally. For a venue, the multiplier is the
    fraction of the member's records published there.

    Copying a prolific member's venues into each of their teams and venues would be quadratic in their record
    count. Where it is cheaper, they are flagged with ``own_voice`` and get a member-level feature: a single
    venue list that the team or venue feature references.
    """
    member_stats = interactions.groupBy("member").agg(
        F.sum("weight").alias("total"),
        F.sum("times").alias("records"),
        count("*").alias("venues"),
    )
    teams = history.selectExpr(
        "member", "xxhash64('team', team) AS clue", "bigint(NULL) AS times"
    ).distinct()
    memberships = teams.union(
        interactions.selectExpr("member", "xxhash64('venue', venue)", "times")
    )
    multiplier = expr("coalesce(times / records, 1 / total)")
    memberships = materialize(
        memberships.join(materialize(member_stats), "member").withColumn(
            "say", multiplier
        )
    )
    feature_stats = materialize(
        memberships.groupBy("clue").agg(
            count("*").alias("crowd"), expr("sum(say * total) AS whole")
        )
    )
    use_member_feature = (
        f"venues > greatest({PROLIFIC_ABOVE}, crowd * {FIRST_DEPTH}) AS own_voice"
    )
    memberships = memberships.join(feature_stats, "clue")
    return materialize(
        memberships.selectExpr(
            "member",
            "clue",
            "say",
            "venues",
            "say * total / whole AS part",
            use_member_feature,
        )
    )


def _build_observations(memberships: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return ``venue, clue, weight`` observations for the team, venue, member-level and popularity features."""
    pooled_memberships = memberships.filter("NOT own_voice")
    fanout_rows = pooled_memberships.agg(F.sum("venues")).first()[0] or 0
    pooled = repartition_for_fanout(
        pooled_memberships, "member", work=fanout_rows
    ).join(interactions, "member")
    member_level = interactions.join(
        memberships.filter("own_voice").select("member").distinct(),
        "member",
        "left_semi",
    )
    return (
        pooled.selectExpr("venue", "clue", "weight * say AS weight")
        .union(member_level.selectExpr("venue", "xxhash64('member', member)", "weight"))
        .union(interactions.selectExpr("venue", "xxhash64('anyone')", "1D"))
    )


def _with_member_features(features: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return ``member, clue, weight``, moving each ``own_voice`` member's share to their member-level feature."""
    features = materialize(features)
    prolific_memberships = memberships.filter("own_voice")
    reassigned_shares = materialize(
        prolific_memberships.groupBy("clue").agg(F.sum("part").alias("ceded"))
    )
    pooled_features = features.join(reassigned_shares, "clue", "left").selectExpr(
        "member", "clue", "weight * greatest(1 - coalesce(ceded, 0), 0) AS weight"
    )
    member_features = features.join(
        prolific_memberships.selectExpr(
            "clue", "xxhash64('member', member) AS voice", "part"
        ),
        "clue",
    )
    return pooled_features.union(
        member_features.groupBy("member", "voice").agg(expr("sum(weight * part)"))
    )


def _extract_features(history: DataFrame) -> DataFrame:
    """Return ``member, clue, weight``. One feature per team, not per pair, keeps the cost linear in team size."""
    member_totals = materialize(
        history.groupBy("member").agg(F.sum("weight").alias("total"))
    )
    feature_exprs = "xxhash64('team', team), xxhash64('venue', venue)"
    history_features = history.join(member_totals, "member").selectExpr(
        "member", f"explode(array({feature_exprs})) AS clue", "weight / total AS weight"
    )
    popularity_features = member_totals.selectExpr(
        "member", "xxhash64('anyone')", f"{_POPULARITY_WEIGHT}D"
    )
    return (
        history_features.groupBy("member", "clue")
        .agg(F.sum("weight").alias("weight"))
        .union(popularity_features)
    )


def _recommend_popular_unused_venues(
    used_venues: DataFrame, venue_popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` most popular venues that each member has not used.

    For a member who has used k venues, only the k + ``top_n`` most popular need to be considered.
    """
    search_depths = used_venues.groupBy("member").agg(
        (count("*") + top_n).alias("depth")
    )
    unused_venues = join_top_n(search_depths, venue_popularity).join(
        used_venues, ["member", "venue"], "left_anti"
    )
    return top_n_per_group(unused_venues, ["member"], ["position"], top_n).select(
        "member", "venue"
    )

"""A sparse linear model that scores venues from features (``clue``), such as words or people.

A feature's coefficient (``vote``) is the venue's share of its occurrences, and small coefficients are not pruned.
A common word thus contributes to every venue, but need not be joined with all of them: the exact top k is
computed from prefixes of the features' sorted posting lists, using the last vote read as an upper bound on
the remaining ones (Fagin, Lotem and Naor 2003).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    nth_value,
    pmod,
    sequence,
    xxhash64,
)

from quillrank.operators.numbering import top_n_per_group, with_position
from quillrank.operators.tiles import repartition_for_fanout
from quillrank.workspace import leaves_only_result, materialize

FIRST_DEPTH = 32
VOTES_PER_STRIP = 100_000
_DEPTH_GROWTH_FACTOR = 8
# Sum votes as fixed-point integers, so that summation order cannot affect ties.
_FIXED_POINT_SCALE = 1e9
_VOTE_DECIMALS = 12


def learn_votes(occurrences: DataFrame, smoothing: float = 0.0) -> DataFrame:
    """Compute ``clue, venue, vote, position`` from ``clue, venue, weight`` rows.

    A feature's highest vote has position 0. ``smoothing`` down-weights rare features.
    """
    pair_weights = materialize(
        occurrences.groupBy("clue", "venue").agg(F.sum("weight").alias("weight"))
    )
    totals = materialize(
        pair_weights.groupBy("clue").agg(F.sum("weight").alias("total"))
    )
    vote = F.round(col("weight") / (col("total") + smoothing), _VOTE_DECIMALS).alias(
        "vote"
    )
    votes = pair_weights.join(totals, "clue").select("clue", "venue", vote)
    return materialize(with_position(votes, [desc("vote"), "venue"], ["clue"]))


@leaves_only_result
def leading_venues(
    clues: DataFrame,
    votes: DataFrame,
    case: str,
    places: int,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``places`` venues per query as ``<case>, place, venue, score``.

    ``case`` names the query key column. Venues are ranked by descending sum of ``weight * vote``, then by name.
    ``clues`` holds distinct ``<case>, clue`` with their ``weight``; ``excluded`` holds ``<case>, venue``. Posting
    lists are scanned deeper only for queries where an unseen venue could still reach the top ``places``.
    """
    clues = materialize(clues)
    rankings = []
    depth = FIRST_DEPTH
    while not rankings or not clues.isEmpty():
        rankings.append(
            _rank_venues_at_depth(clues, votes, case, places, excluded, depth)
        )
        unranked = clues.join(rankings[-1].filter("place = 1"), case, "left_anti")
        unresolved = unranked.join(
            votes.filter(col("position") == depth), "clue", "left_semi"
        )
        clues = materialize(clues.join(unresolved.select(case), case, "left_semi"))
        depth = depth * _DEPTH_GROWTH_FACTOR
    return reduce(DataFrame.union, rankings).select(
        case, "place", "venue", (col("amount") / _FIXED_POINT_SCALE).alias("score")
    )


@leaves_only_result
def _rank_venues_at_depth(
    clues: DataFrame,
    votes: DataFrame,
    case: str,
    places: int,
    excluded: DataFrame | None,
    depth: int,
) -> DataFrame:
    """Return the top ``<case>, venue, amount, place`` for queries resolved by each feature's first ``depth`` votes.

    Each query's votes are shuffled once. A single task sums them, computes the top-k score threshold and prunes
    the venues that cannot reach it.
    """
    tail_bounds = votes.filter(col("position") == depth).selectExpr(
        "clue", "vote AS tail"
    )
    feature_stats = materialize(
        clues.groupBy("clue")
        .agg(count("*").alias("crowd"))
        .join(tail_bounds, "clue", "left")
    )
    clues = materialize(clues.join(feature_stats, "clue"))
    heads = materialize(
        votes.filter(col("position") < depth).join(feature_stats.drop("tail"), "clue")
    )
    tail_contribution = coalesce(_vote_contribution("tail"), lit(0))
    work = _sum_column(heads, "crowd")
    contributions = _cast_votes(clues, heads, case, depth, work)
    contributions = contributions.select(
        case,
        "venue",
        _vote_contribution("vote").alias("amount"),
        tail_contribution.alias("covered"),
    )
    if excluded is not None:
        contributions = contributions.union(
            excluded.selectExpr(case, "venue", "NULL", "NULL")
        )
    partial_scores = (
        repartition_for_fanout(contributions, case, work=work)
        .groupBy(case, "venue")
        .agg(
            *map(
                expr,
                (
                    "sum(amount) AS amount",
                    "sum(amount - covered) AS lead",
                    "any(covered IS NULL) AS barred",
                ),
            )
        )
        .filter("NOT barred")
    )
    score_window = Window.partitionBy(case).orderBy(desc("amount"))
    unbounded_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bounds = clues.groupBy(case).agg(
        F.sum(tail_contribution).alias("unread"), count("tail").alias("lookups")
    )
    candidates = materialize(
        partial_scores.withColumn(
            "bar", coalesce(nth_value("amount", places).over(unbounded_window), lit(0))
        )
        .join(bounds, case)
        .filter("(unread = 0 OR unread < bar) AND lead + unread >= bar")
        .select(case, "venue", "amount", "lookups")
    )

    work = _sum_column(candidates, "lookups + 1")
    tail_lookups = repartition_for_fanout(
        candidates.select(case, "venue"), case, work=work
    ).join(clues.dropna(subset="tail"), case)
    tail_scores = (
        repartition_for_fanout(tail_lookups, "clue", "venue", work=work)
        .join(votes.filter(col("position") >= depth), ["clue", "venue"])
        .select(case, "venue", _vote_contribution("vote"))
    )
    grouped_scores = repartition_for_fanout(
        candidates.drop("lookups").union(tail_scores), case, work=work
    ).groupBy(case, "venue")
    return top_n_per_group(
        grouped_scores.agg(F.sum("amount").alias("amount")),
        [case],
        [desc("amount"), "venue"],
        places,
    )


def _cast_votes(
    clues: DataFrame, heads: DataFrame, case: str, depth: int, work: int
) -> DataFrame:
    """Join ``clues`` to their top votes (``heads``), salting features shared by many queries to avoid skew."""
    n_salts = ceil(col("crowd") / max(VOTES_PER_STRIP // depth, 1))
    salted_features = clues.withColumn("strip", pmod(xxhash64(case), n_salts))
    replicated_votes = heads.select(
        "clue", "venue", "vote", explode(sequence(lit(0), n_salts - 1)).alias("strip")
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication and could trigger a broadcast.
    return repartition_for_fanout(salted_features, "clue", "strip", work=work).join(
        replicated_votes.hint("merge"), ["clue", "strip"]
    )


def _sum_column(df: DataFrame, expression: str) -> int:
    return df.selectExpr(f"sum({expression})").first()[0] or 0


def _vote_contribution(vote_col: str) -> Column:
    """Return a vote's fixed-point contribution to the score: at least one unit, or null if the vote is null."""
    return (
        F.round(col("weight") * col(vote_col) * _FIXED_POINT_SCALE).cast("bigint") + 1
    )

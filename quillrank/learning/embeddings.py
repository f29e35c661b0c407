"""Low-dimensional embeddings that place collaborating members close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit, sort_array, sqrt, xxhash64

from quillrank.operators.credits import explode_members, filter_with_venue
from quillrank.workspace import materialize

SMALL_TEAM = 8
_VENUE_WEIGHT = 0.25
_START_WEIGHT = 0.01


def embed_members(
    credits: DataFrame, dimensions: int = 32, rounds: int = 3
) -> DataFrame:
    """Return ``member, embedding`` with a unit-length vector for each member who has a co-author.

    Vectors are initialized randomly. Each round averages them over the member's teams and venues and
    L2-normalizes the result: a power iteration towards the graph's smoothest directions (Cleora,
    Rychalska et al. 2021). Aggregating large teams instead of expanding them into pairs keeps the cost
    linear. Each round subtracts the global mean so that hubs and very large venues cannot collapse the
    embeddings to a single point.
    """
    memberships = _build_memberships(filter_with_venue(credits))
    pooled = memberships.filter("pooled").select("member", "circle")
    dim_cols = [f"x{index}" for index in range(dimensions)]
    init_exprs = {
        dim: f"xxhash64(member, {index}) / 9.3E18" for index, dim in enumerate(dim_cols)
    }
    members = memberships.select("member").distinct()
    vectors = _l2_normalize(
        members.selectExpr(
            "member", *(f"{init_exprs[dim]} AS {dim}" for dim in dim_cols)
        ),
        dim_cols,
    )
    for _ in range(rounds):
        mean = vectors.agg(*_average_columns(dim_cols)).first()
        centroids = materialize(
            pooled.join(vectors, "member")
            .groupBy("circle")
            .agg(*_average_columns(dim_cols))
        )
        centroids = centroids.union(vectors.select(_self_group_id("member"), *dim_cols))
        # Add a small fraction of the initial vector so that a vector equal to the mean does not become zero.
        update_exprs = (
            f"sum(weight * {dim}) / sum(weight) - {mean[dim] or 0.0}D + {_START_WEIGHT} * {init_exprs[dim]} AS {dim}"
            for dim in dim_cols
        )
        vectors = _l2_normalize(
            memberships.join(centroids, "circle")
            .groupBy("member")
            .agg(*map(expr, update_exprs)),
            dim_cols,
        )
    return vectors.select("member", array(*dim_cols).alias("embedding"))


def _build_memberships(credits: DataFrame) -> DataFrame:
    """Return group memberships as ``member, circle, pooled, weight``.

    ``circle`` is the group ID, and a ``pooled`` group is a distinct large team or a venue.

    A large team gives a member more co-authors than a small one, but weaker ties. Square-root weighting
    is a compromise between counting the team once and counting every co-author.

    Small teams outnumber their members, so no centroid is computed for them. Instead, each team member
    forms a singleton group with an equal share of the team's weight, which is equivalent.
    """
    size = F.size("members")
    teams = materialize(
        credits.filter(size > 1)
        .select(sort_array("members").alias("members"))
        .distinct()
    )
    group_id = xxhash64("members").alias("circle")
    weight = sqrt(size - 1).alias("weight")
    team_memberships = explode_members(
        teams.filter(size > SMALL_TEAM).select("members", group_id, weight)
    )
    venue_memberships = explode_members(credits).selectExpr(
        "member", "xxhash64(venue) AS circle", f"{_VENUE_WEIGHT}D AS weight"
    )
    collaborators = materialize(explode_members(teams).distinct())
    pooled = team_memberships.unionByName(
        venue_memberships.join(collaborators, "member", "left_semi")
    )
    pairs = (
        teams.filter(size <= SMALL_TEAM)
        .withColumn("weight", weight / size)
        .withColumn("mate", explode("members"))
    )
    direct = (
        explode_members(pairs)
        .groupBy("member", _self_group_id("mate"))
        .agg(F.sum("weight").alias("weight"))
    )
    pooled = pooled.distinct().withColumn("pooled", lit(True))
    direct = direct.withColumn("pooled", lit(False))
    return materialize(direct.unionByName(pooled))


def _self_group_id(member_col: str) -> Column:
    return xxhash64(lit(0), member_col).alias("circle")


def _average_columns(dim_cols: list[str]) -> list[Column]:
    return [expr(f"avg({dim}) AS {dim}") for dim in dim_cols]


def _l2_normalize(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    with_norm = vectors.selectExpr(
        "*", f"sqrt({' + '.join(f'{dim} * {dim}' for dim in dim_cols)}) AS length"
    )
    return materialize(with_norm).selectExpr(
        "member", *(f"{dim} / length AS {dim}" for dim in dim_cols)
    )

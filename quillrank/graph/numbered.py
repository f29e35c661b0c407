"""Integer encoding of team members and venues, applied before edges are generated.

There are several times fewer mentions than edges, so looking up ids is cheaper at this stage. A node is represented
by its *code*: its id followed by two flag bits, which avoid further joins between edges and nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    posexplode,
    shiftleft,
    shiftright,
    size,
    when,
)

from quillrank.operators.numbering import with_dense_ids, with_ids
from quillrank.workspace import materialize

MAX_LISTED_LINKS = 100_000
_HAS_LINKS, _CROWDED, _FLAG_BITS = 1, 2, 2


def node_id(code: Column) -> Column:
    """Extract the node id from a code."""
    return shiftright(code, _FLAG_BITS)


def has_links(code: Column) -> Column:
    """Return whether the node has out-edges."""
    return code.bitwiseAND(_HAS_LINKS) != 0


def is_crowded(code: Column) -> Column:
    """Return whether the node is a member of a wide record or has too many links for one adjacency list."""
    return code.bitwiseAND(_CROWDED) != 0


def encode_teams(
    teams: DataFrame, scope: Sequence[str], wide_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return materialized nodes (``scope..., node, has_links, id``) and encoded teams (``members, venue``).

    Ids are dense, and contiguous within each scope.
    """
    key = [*scope, "node"]
    team_size = size("members")
    mentions = with_ids(teams.filter(team_size > 0)).select(
        *scope,
        col("id").alias("team"),
        team_size.alias("size"),
        posexplode(concat(array("venue"), "members")).alias("position", "node"),
    )
    mentions = mentions.withColumn("is_member", col("position") > 0)
    link_count = when(~col("is_member"), 0).when(
        col("size") > wide_threshold, MAX_LISTED_LINKS + 1
    )
    node_loads = mentions.groupBy(*key).agg(
        F.sum(link_count.otherwise(col("size"))).alias("load")
    )
    flags_expr = f"if(load > 0, {_HAS_LINKS}, 0) + if(load > {MAX_LISTED_LINKS}, {_CROWDED}, 0) AS flags"
    nodes = with_dense_ids(node_loads.selectExpr(*key, flags_expr), together=scope)
    codes = nodes.select(
        *key, (shiftleft("id", _FLAG_BITS) + col("flags")).alias("code")
    )
    # The outer join stops Spark from broadcasting the mentions, whose row count it underestimates as that of the teams.
    encoded_teams = mentions.join(codes, key, "left").groupBy("team")
    members_expr = "collect_list(code) FILTER (WHERE is_member)"
    venue_expr = "max(code) FILTER (WHERE NOT is_member)"
    encoded_teams = encoded_teams.agg(
        expr(members_expr).alias("members"), expr(venue_expr).alias("venue")
    )
    return nodes.select(
        *key, has_links(col("flags")).alias("has_links"), "id"
    ), materialize(encoded_teams.drop("team"))


def build_adjacency_lists(teams: DataFrame) -> DataFrame:
    """Build deduplicated ``src, targets`` lists from encoded teams, skipping sources flagged by :func:`is_crowded`."""
    memberships = teams.withColumn("src", explode("members")).filter(
        ~is_crowded(col("src"))
    )
    targets = concat(array_remove("members", col("src")), array("venue"))
    # Repartition first, because map-side aggregation would not shrink the lists.
    memberships = memberships.repartition("src").groupBy("src")
    return memberships.agg(
        array_distinct(flatten(collect_list(targets))).alias("targets")
    )

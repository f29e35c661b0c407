"""Build explicit edge lists from records, for outputs that need one row or array element per edge.

Code that only computes *over* the edges uses :class:`quillrank.graph.model.Graph` instead, which
avoids enumerating the pairs of records with many members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    array_union,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    sort_array,
    when,
)

from quillrank.operators.credits import filter_with_venue
from quillrank.operators.tiles import expand_in_place, expand_in_tiles


def build_coauthor_edges(credits: DataFrame, tiled: bool = True) -> DataFrame:
    """Return ``src, dst`` for each ordered pair of distinct members of a record, keeping its other columns.

    Tiling spreads records with many members across tasks. Pass ``tiled=False`` if there are no such records.
    """
    endpoints = credits.withColumns(
        {"src": col("members"), "dst": col("members")}
    ).drop("members")
    expand = expand_in_tiles if tiled else expand_in_place
    return expand(endpoints, "src", "dst").filter("src <> dst")


def build_venue_edges(credits: DataFrame) -> DataFrame:
    """Return member-to-venue ``src, dst`` edges. If the venue is a member, the others link to it as co-authors."""
    sources = when(array_contains("members", col("venue")), array("venue")).otherwise(
        col("members")
    )
    edges = filter_with_venue(credits).withColumn("src", explode(sources))
    return edges.withColumn("dst", col("venue")).drop("members", "venue")


def build_record_edges(credits: DataFrame) -> DataFrame:
    """Return each record's distinct co-author and venue edges as ``src, dst``, keeping its other columns."""
    return build_coauthor_edges(filter_with_venue(credits).drop("venue")).unionByName(
        build_venue_edges(credits)
    )


def build_edge_list(credits: DataFrame) -> DataFrame:
    """Return the whole graph as distinct ``src, dst`` edges."""
    return build_record_edges(credits.select("members", "venue")).distinct()


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Aggregate distinct edges into ``node, neighbors, out_degree``. High-degree nodes produce large rows."""
    node_neighbors = edges.selectExpr(
        "stack(2, src, dst, dst, CAST(NULL AS string)) AS (node, neighbor)"
    )
    return node_neighbors.groupBy("node").agg(
        sort_array(collect_list("neighbor")).alias("neighbors"),
        count("neighbor").alias("out_degree"),
    )


def build_record_adjacency(credits: DataFrame) -> DataFrame:
    """Return per-record adjacency lists as ``record_id, node, neighbors``."""
    records = filter_with_venue(credits).select(
        "record_id",
        "venue",
        array_contains("members", col("venue")).alias("venue_is_member"),
        sort_array(array_union("members", array("venue"))).alias("nodes"),
    )
    neighbors = (
        when(col("node") != col("venue"), array_remove("nodes", col("node")))
        .when(col("venue_is_member"), col("nodes"))
        .otherwise(array())
    )
    per_node = records.withColumn("node", explode_outer("nodes"))
    return per_node.select("record_id", "node", neighbors.alias("neighbors"))

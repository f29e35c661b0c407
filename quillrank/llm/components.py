"""Connected components for the shallow, star-like graphs that duplicates form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from quillrank.workspace import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, parent``, mapping each non-root node to its root, the smallest id in its component.

    ``edges`` has undirected ``node, parent`` rows with ``parent < node``. Each iteration redirects a node's
    edge to its smallest parent to the grandparent (pointer jumping) and moves its other edges up to merge
    the trees they connect, until only stars remain. Both sides of every join are materialized, so adaptive
    query execution can split the skewed partitions of high-degree nodes.
    """
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        ancestor = coalesce("grandparent", "parent")
        endpoint = when(col("parent") == col("lowest"), col("node")).otherwise(
            col("lowest")
        )
        edges = materialize(
            edges.join(min_parents, "node")
            .join(min_parents.toDF("parent", "grandparent"), "parent", "left")
            .filter(endpoint != ancestor)
            .select(
                greatest(endpoint, ancestor).alias("node"),
                least(endpoint, ancestor).alias("parent"),
                (ancestor != col("lowest")).alias("moved"),
            )
        )
        if edges.filter("moved").isEmpty():
            return min_parents.toDF("node", "parent")

"""Read and write a graph as node and edge CSV files with integer IDs, the format most graph tools import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quillrank.filesystem import replacement_for
from quillrank.operators.numbering import (
    distinct_nodes,
    with_position,
    with_endpoint_ids,
)
from quillrank.workspace import materialize

# Use RFC 4180 quoting and preserve leading and trailing whitespace in names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_graph(edges: DataFrame, output: str) -> None:
    """Replace ``<output>/nodes`` and ``<output>/edges`` once both are staged. Node IDs are 0-based, in name order."""
    edges = materialize(edges.select("src", "dst"))
    nodes = materialize(
        with_position(distinct_nodes(edges), ["node"]).toDF("node", "id")
    )
    spark = edges.sparkSession
    with (
        replacement_for(spark, f"{output}/nodes") as nodes_dir,
        replacement_for(spark, f"{output}/edges") as edges_dir,
    ):
        nodes.select("id", col("node").alias("name")).write.options(**_CSV_OPTIONS).csv(
            nodes_dir, quoteAll=True
        )
        with_endpoint_ids(edges, nodes).toDF("src_id", "dst_id").write.options(
            **_CSV_OPTIONS
        ).csv(edges_dir)


def read_graph(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported graph as ``src_id, dst_id, src, dst``."""
    edges = spark.read.options(**_CSV_OPTIONS).csv(
        f"{path}/edges", schema="src_id bigint, dst_id bigint"
    )
    nodes = spark.read.options(**_CSV_OPTIONS).csv(
        f"{path}/nodes", schema="id bigint, name string", multiLine=True
    )
    nodes = nodes.fillna({"name": ""})
    return (
        edges.join(nodes.toDF("src_id", "src"), "src_id")
        .join(nodes.toDF("dst_id", "dst"), "dst_id")
        .select("src_id", "dst_id", "src", "dst")
    )

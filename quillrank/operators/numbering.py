"""Assign ids and positions to rows, nodes and groups in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from quillrank.workspace import materialize

# Without an offset, ids from different partitions would share the same low bits and collide in hash tables.
_PARTITION_OFFSET = 648_055
_FIRST_TIER_ROWS = 16


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node``."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def with_ids(df: DataFrame, randomize: bool = False) -> DataFrame:
    """Add a unique, non-negative ``id``, materialized so that recomputation cannot change it.

    If ``randomize`` is set, ids are assigned in hash order, independent of the input row order.
    """
    if randomize:
        df = df.repartition(*df.columns).sortWithinPartitions(xxhash64(*df.columns))
    offset = spark_partition_id().cast("bigint") * _PARTITION_OFFSET
    return materialize(df.withColumn("id", monotonically_increasing_id() + offset))


def with_dense_ids(df: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Like :func:`with_ids`, but ids are contiguous from 0, so they can be used as array indices.

    Rows with equal values in the ``together`` columns get consecutive ids.
    """
    run_key = spark_partition_id()
    if together:
        df = df.sortWithinPartitions(*together)
        run_key = struct(*together, run_key.alias("partition"))
    return materialize(
        with_position_from_runs(df, run_key).withColumnRenamed("position", "id")
    )


def with_endpoint_ids(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace the node names in ``src`` and ``dst`` with ids from the ``node, id`` lookup table."""
    encoded = edges
    for endpoint in ("src", "dst"):
        ids = nodes.select(col("node").alias(endpoint), "id")
        encoded = (
            encoded.join(ids, endpoint).drop(endpoint).withColumnRenamed("id", endpoint)
        )
    return encoded.select(*edges.columns)


def with_names(df: DataFrame, nodes: DataFrame, **name_columns: str) -> DataFrame:
    """Replace id columns with node names, e.g. ``with_names(df, nodes, src="member")``."""
    for id_column, name_column in name_columns.items():
        names = nodes.select(col("id").alias(id_column), col("node").alias(name_column))
        df = df.join(names, id_column).drop(id_column)
    return df


def group_equal_sets(
    df: DataFrame, key_columns: Sequence[str], element_column: str
) -> DataFrame:
    """Group keys with identical element sets, returning ``key_columns..., group, group_size``. Rows must be distinct.

    Sets are compared by a 128-bit digest, which is computed without collecting them.
    """
    digest = array(*(bit_xor(xxhash64(lit(seed), element_column)) for seed in range(2)))
    digests = materialize(df.groupBy(*key_columns).agg(digest.alias("digest")))
    groups = with_dense_ids(
        digests.groupBy("digest").agg(count("*").alias("group_size"))
    )
    grouped = digests.join(groups.withColumnRenamed("id", "group"), "digest")
    return materialize(grouped.select(*key_columns, "group", "group_size"))


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number, ``position``, that restarts for each ``within`` group.

    This uses a range-partitioned sort, so unlike a window function it never forces a whole group into one task.
    """
    return with_position_from_runs(
        df.orderBy(*within, *order_by), spark_partition_id(), within
    )


def with_position_from_runs(
    df: DataFrame, run_key: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add a ``position``, assuming each ``run_key`` value identifies a contiguous, sorted run in one partition.

    Rows are numbered locally within each run. Only one row per run is shuffled to compute the run offsets.
    """
    runs = materialize(
        df.withColumns({"run": run_key, "position": monotonically_increasing_id()})
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy(*within).orderBy("run"))
    offsets = (
        runs.groupBy("run", *within)
        .agg(count("*").alias("rows"), F.max("position").alias("last"))
        .select("run", *within, (cumulative_rows - col("last") - 1).alias("shift"))
    )
    with_offsets = runs.join(materialize(offsets), ["run", *within])
    return with_offsets.select(*df.columns, expr("position + shift AS position"))


def join_top_n(
    requests: DataFrame, ranked: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each request to the rows of ``ranked`` whose ``position`` is less than the request's ``depth``.

    Positions are bucketed into tiers that double in size. This turns the range join into an equi-join whose
    cost is proportional to its output, regardless of list length or request depth.
    """

    def get_tier(position: Column) -> Column:
        return floor(log2(position / _FIRST_TIER_ROWS + 1))

    per_tier = requests.withColumn(
        "tier", explode(sequence(lit(0), get_tier(col("depth") - 1)))
    )
    joined = per_tier.join(
        ranked.withColumn("tier", get_tier(col("position"))), [*on, "tier"]
    )
    return joined.filter("position < depth").drop("tier")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a one-based row number in ``place``.

    Spark also applies the limit on the map side, so a skewed group shuffles only its top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)

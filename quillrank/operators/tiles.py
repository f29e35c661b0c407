"""Skew handling for high fan-out explodes and joins.

Adaptive query execution balances tasks by input bytes, so it cannot detect that one small row or one
key will expand to a million rows. These helpers first split such work into tiles of bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from quillrank.workspace import shuffle_partitions

TILE_SIZE = 128
ROWS_PER_SALT_BUCKET = 1024
ROWS_PER_TASK = 1_000_000


def expand_in_place(rows: DataFrame, left: str, right: str) -> DataFrame:
    """Explode the array columns ``left`` and ``right`` into their Cartesian product. For short arrays only."""
    return rows.withColumn(left, explode(left)).withColumn(right, explode(right))


def expand_in_tiles(rows: DataFrame, left: str, right: str) -> DataFrame:
    """Explode two array columns like :func:`expand_in_place`, but for arrays of any length.

    Rows whose product exceeds one tile are first split into tiles, which are shuffled across tasks.
    Use only when the output needs the full Cartesian product.
    """
    fits_in_tile = size(left).cast("bigint") * size(right) <= TILE_SIZE**2
    tiles = rows.filter(~fits_in_tile)
    for column in (left, right):
        tiles = tiles.withColumn(
            "start", explode(sequence(lit(1), size(column), lit(TILE_SIZE)))
        )
        tiles = tiles.withColumn(column, F.slice(column, col("start"), TILE_SIZE)).drop(
            "start"
        )
    return expand_in_place(
        rows.filter(fits_in_tile).unionByName(
            repartition_for_fanout(tiles, *rows.columns)
        ),
        left,
        right,
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Join ``left`` and ``right`` on a salted ``key``, suffixing their other columns with ``_a`` and ``_b``.

    The ``crowd`` column is the approximate row count per key and must be equal on both sides. Rows of a
    skewed key are hashed into salt buckets by ``id_column``, and each bucket pair forms a separate join key.
    """
    num_buckets = ceil(col("crowd") / ROWS_PER_SALT_BUCKET)
    join_keys = [key, "strip_a", "strip_b"]

    def add_salt(df: DataFrame, suffix: str, other_suffix: str) -> DataFrame:
        replicated = df.select(
            key,
            pmod(xxhash64(id_column), num_buckets).alias(f"strip_{suffix}"),
            explode(sequence(lit(0), num_buckets - 1)).alias(f"strip_{other_suffix}"),
            *(
                col(column).alias(f"{column}_{suffix}")
                for column in df.columns
                if column not in (key, "crowd")
            ),
        )
        return repartition_for_fanout(replicated, *join_keys)

    # Spark's size estimate ignores the replicated rows, so force a sort-merge join to prevent a broadcast.
    return (
        add_salt(left, "a", "b")
        .join(add_salt(right, "b", "a").hint("merge"), join_keys)
        .drop("strip_a", "strip_b")
    )


def salted_self_join(rows: DataFrame, key: str, id_column: str) -> DataFrame:
    """Self-join ``rows`` with :func:`salted_join`, keeping pairs where ``{id_column}_a <= {id_column}_b``."""
    return salted_join(rows, rows, key, id_column).filter(
        f"{id_column}_a <= {id_column}_b"
    )


def repartition_for_fanout(rows: DataFrame, *key: str, work: int = 0) -> DataFrame:
    """Repartition ``rows`` across all shuffle partitions before a fan-out step, regardless of input size.

    ``work`` is the number of rows that step will process, if known. The partition count is increased
    as needed to bound the rows per task.
    """
    return rows.repartition(
        max(shuffle_partitions(rows.sparkSession), math.ceil(work / ROWS_PER_TASK)),
        *key,
    )

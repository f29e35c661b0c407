"""Read text files in parallel while preserving line order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, struct, url_decode

from quillrank.operators.numbering import with_position_from_runs
from quillrank.sources.tables import read_table


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``file_name, split, line``. Lines are ordered within a split; splits sort by file and offset."""
    split = struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    return spark.read.text(path).select(
        "_metadata.file_name", split, col("value").alias("line")
    )


def number_lines(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Materialize ``lines`` and add a 1-based ``line_no`` that continues across files in name order."""
    numbered = with_position_from_runs(lines, col("split"), within)
    return numbered.withColumn("line_no", col("position") + 1).drop("split", "position")


def read_roster_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id, department, line_text`` from a ``.parquet`` table or from text files.

    Each text file holds one department's roster and is named after that department.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_table(spark, path, "roster_lines")
    file_name = url_decode(replace("file_name", lit("+"), lit("%2B")))
    return number_lines(read_lines(spark, path)).select(
        col("line_no").alias("line_id"),
        regexp_replace(file_name, r"\.[^.]*$", "").alias("department"),
        col("line").alias("line_text"),
    )

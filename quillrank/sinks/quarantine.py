"""Quarantine invalid rows for manual review instead of silently dropping them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quillrank.filesystem import replacement_for

log = logging.getLogger(__name__)


def write_quarantine(df: DataFrame, output: str, reason: str) -> int:
    """Overwrite ``<output>/quarantine/<reason>`` with ``df`` and return the row count, logging a warning if nonzero."""
    path = f"{output}/quarantine/{reason}"
    with replacement_for(df.sparkSession, path) as staging_dir:
        df.write.parquet(staging_dir)
    row_count = df.sparkSession.read.schema(df.schema).parquet(path).count()
    if row_count:
        log.warning("%d %s set aside in %s", row_count, reason.replace("_", " "), path)
    return row_count


def read_quarantine(spark: SparkSession, output: str, reason: str) -> DataFrame:
    """Read the rows most recently quarantined for ``reason``."""
    return spark.read.parquet(f"{output}/quarantine/{reason}")

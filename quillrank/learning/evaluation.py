"""Evaluation metrics on held-out data, logged and written alongside the model output."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from quillrank.filesystem import replacement_for

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HitRate:
    """The number of held-out cases and how many of them a model predicted correctly."""

    cases: int
    hits: int

    @classmethod
    def of_rows(cls, cases: DataFrame, is_hit: Column) -> HitRate:
        """Compute the hit rate, treating each row as one case."""
        return cls(*cases.agg(count("*"), count_if(is_hit)).first())

    @classmethod
    def of_members(cls, predicted: DataFrame, actual: DataFrame) -> HitRate:
        """Count each ``member`` in ``actual`` as one case, and as a hit if any of their rows was predicted."""
        matched = actual.join(
            predicted.select(*actual.columns, lit(True).alias("hit")),
            actual.columns,
            "left",
        )
        return cls.of_rows(
            matched.groupBy("member").agg(bool_or("hit").alias("hit")), col("hit")
        )


def report_hit_rates(spark: SparkSession, output: str, **results: HitRate) -> None:
    """Log the hit rates and overwrite ``<output>/evaluation`` with one JSON line per method."""
    rows = []
    for method, result in results.items():
        log.info("%s: %d hits in %d held-out cases", method, result.hits, result.cases)
        fields = {"method": method, "cases": result.cases, "hits": result.hits}
        rows.append(struct(*(lit(value).alias(name) for name, value in fields.items())))
    report = spark.range(1, numPartitions=1).select(inline(array(*rows)))
    with replacement_for(spark, f"{output}/evaluation") as staging_path:
        report.withColumn("rate", try_divide("hits", "cases")).write.json(staging_path)

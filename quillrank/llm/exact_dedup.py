"""Exact deduplication: group by a 128-bit content hash, then verify byte for byte."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, struct, unhex, when

from quillrank.llm.frames import broadcast_if_small, staged
from quillrank.workspace import materialize

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_bytes(text: Column) -> Column:
    return unhex(md5(text))


@staged
def exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    carry: Sequence[Column | str] = (),
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` for every row, followed by the pass-through ``carry`` columns.

    In each duplicate group, the row with the smallest (or largest) id is kept. Texts are compared as raw
    bytes, even if they are invalid UTF-8; null and empty texts are equal.
    Identical rows count towards ``group_size`` and are kept or dropped together. A row with a null id is
    kept only if every id in its group is null.

    Only texts that share a hash are compared. Groups are counted map-side and joined back from a
    materialized table, so adaptive query execution can split a skewed duplicate group across tasks.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(
            f"keep must be one of {sorted(_KEEP_AGGREGATES)}, not {keep!r}"
        )
    text = coalesce(col("text").cast("string"), lit(""))
    hashed_docs = docs.select(
        "doc_id",
        text.alias("text"),
        content_hash(text).alias("hash"),
        struct(lit(True), *carry).alias("carried"),
    )
    duplicate_hashes = broadcast_if_small(
        materialize(hashed_docs.groupBy("hash").count().filter("count > 1"))
    )
    docs_with_counts = materialize(
        hashed_docs.join(duplicate_hashes, "hash", "left").withColumn(
            "text", when(col("count") > 1, col("text"))
        )
    )

    candidates = docs_with_counts.filter("text IS NOT NULL")
    groups = candidates.groupBy("hash", "text").agg(
        _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    )
    verified_docs = candidates.join(materialize(groups), ["hash", "text"]).select(
        "doc_id", "keep_id", "group_size", "carried"
    )
    unique_docs = docs_with_counts.filter("count IS NULL").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "carried"
    )
    return verified_docs.unionByName(unique_docs).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        *(
            col("carried")[name].alias(name)
            for name in hashed_docs.schema["carried"].dataType.names[1:]
        ),
    )

"""Set similarity self-join that avoids generating every pair of sets sharing a frequent item.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik 2006). If two sets must share t items, each can
omit its t-1 most frequent items and they will still match on a rarer one. Candidate pairs are
generated from the remaining prefix items, then verified against the full sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    try_divide,
)

from quillrank.graph.sets import SetFamily
from quillrank.operators.tiles import expand_in_tiles, salted_self_join
from quillrank.workspace import materialize

_ROUNDING_TOLERANCE = 1e-9


def find_similar_pairs(
    family: SetFamily, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Return ``node_a, node_b, shared, similarity`` for set pairs with Jaccard similarity >= ``min_similarity``.

    Each pair appears once, in either order. Sets with fewer than ``min_size`` items are excluded.
    """
    threshold = min_similarity - _ROUNDING_TOLERANCE
    parts = family.parts().filter(col("size") >= min_size).select("part", "id", "size")
    prefix_matches = (
        salted_self_join(_select_prefix_items(family, parts, threshold), "item", "part")
        .filter(
            least("largest_a", "largest_b")
            >= threshold * greatest("smallest_a", "smallest_b")
        )
        .filter("part_a <> part_b OR part_a < 0")
        .select("part_a", "part_b")
    )
    prefix_matches = materialize(prefix_matches.distinct())
    if family.has_pools:
        candidates = materialize(
            family.part_pairs(_expand_to_owner_pairs(prefix_matches, parts))
        )
        part_pairs = materialize(candidates.select("part_a", "part_b").distinct())
        part_overlaps = candidates.join(
            materialize(_count_common_items(family, part_pairs)), ["part_a", "part_b"]
        )
        overlaps = part_overlaps.groupBy("id_a", "id_b").agg(
            F.sum("shared").alias("shared")
        )
    else:
        overlaps = _count_common_items(family, prefix_matches).toDF(
            "id_a", "id_b", "shared"
        )
    return (
        with_similarity(overlaps, family.owners)
        .filter(col("similarity") >= min_similarity)
        .drop("id_a", "id_b")
    )


def with_similarity(overlaps: DataFrame, owners: DataFrame) -> DataFrame:
    """Add the owner names ``node_a, node_b`` and the Jaccard ``similarity`` to ``id_a, id_b, shared``."""
    for side in "ab":
        side_owners = owners.selectExpr(
            *(f"{column} AS {column}_{side}" for column in ("id", "node", "size"))
        )
        overlaps = overlaps.join(side_owners, f"id_{side}")
    similarity = try_divide("shared", col("size_a") + col("size_b") - col("shared"))
    return overlaps.select(
        "id_a", "id_b", "shared", "node_a", "node_b", similarity.alias("similarity")
    )


def _select_prefix_items(
    family: SetFamily, parts: DataFrame, threshold: float
) -> DataFrame:
    """Return the prefix items of each part as ``part, item, crowd, smallest, largest``.

    ``crowd`` is the item frequency. ``smallest`` and ``largest`` are the minimum and maximum sizes of the
    sets whose prefix includes the item through that part. Using a frequency histogram avoids sorting a
    very large set in a single task.
    """
    part_items = family.items.filter("weight > 0").select("part", "item")
    item_frequencies = materialize(
        part_items.groupBy("item").agg(count("*").alias("crowd"))
    )
    part_items = materialize(part_items.join(item_frequencies, "item"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("id").orderBy(desc("crowd"))
    )
    prefix_buckets = (
        part_items.groupBy("part", "crowd")
        .count()
        .join(parts, "part")
        .withColumn("as_popular", cumulative_count)
        .filter(col("as_popular") >= threshold * col("size"))
        .groupBy("part", "crowd")
        .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    )
    return materialize(part_items.join(materialize(prefix_buckets), ["part", "crowd"]))


def _expand_to_owner_pairs(part_pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Return distinct ``id_a, id_b`` owner pairs. A pool's owners come from one record, so most are similar."""
    owners = materialize(parts.groupBy("part").agg(collect_list("id").alias("id")))
    for side in "ab":
        part_pairs = part_pairs.join(
            owners.toDF(f"part_{side}", f"id_{side}"), f"part_{side}"
        )
    pairs = expand_in_tiles(part_pairs.select("id_a", "id_b"), "id_a", "id_b").filter(
        "id_a <> id_b"
    )
    return pairs.selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b"
    ).distinct()


def _count_common_items(family: SetFamily, part_pairs: DataFrame) -> DataFrame:
    return (
        family.common_items(part_pairs)
        .groupBy("part_a", "part_b")
        .agg(F.sum("weight").alias("shared"))
    )

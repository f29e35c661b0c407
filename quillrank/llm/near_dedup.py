"""Detect near duplicates with SetSketch LSH banding, likelihood estimation and exact shingle-set verification.

Candidate pairs are never materialized. LSH buckets with the same minimum document id are merged into a
*candidate group* (``hood``), whose texts are compared in *cells* of bounded size; a task returns only a
spanning forest of each cell. Large groups are split into blocks. The cost is linear in group size both for
near duplicates, which are connected through the group's representatives (``leaders``), and for documents
that merely share a passage, which are pruned by their unique shingles. Only the remaining candidates are
compared across blocks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quillrank.llm.components import find_connected_components
from quillrank.llm.frames import (
    broadcast_if_small,
    select_keyed_texts,
    map_text_batches,
    staged,
)
from quillrank.llm.shingles import (
    Similarity,
    link_cells,
    list_holders,
    sketch_documents,
)
from quillrank.workspace import materialize

BLOCK_SHINGLES = 300_000
_SHINGLES_PER_ROW = 1_200
_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
_SHINGLE_POSTINGS_SCHEMA = (
    "shingle bigint, low bigint, high bigint, strays array<bigint>"
)
_ROUNDING_TOLERANCE = 1e-9


@staged
def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts
    without words match nothing. Rows that share an id count as one document, with the links of all
    their texts. Rows with a null id are never compared, have no component and are kept.

    ``block_shingles`` limits how much data a task holds in memory at once. It does not affect the result.
    """
    texts = select_keyed_texts(docs)
    sketches = materialize(
        map_text_batches(
            texts.drop("version"),
            partial(sketch_documents, similarity=similarity),
            _SKETCH_SCHEMA,
        )
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    canonical_docs = materialize(
        valid_sketches.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("parent")
        )
    )
    exact_duplicates = valid_sketches.join(
        canonical_docs, ["digest", "n_shingles"]
    ).filter("doc_id <> parent")

    members = _build_candidate_groups(
        valid_sketches, canonical_docs, similarity.banding().quorum, block_shingles
    )
    candidates = texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    candidates = materialize(candidates.dropDuplicates(["doc_id", "version"]))
    links = materialize(
        _verify_candidate_links(_assign_block_cells(members), candidates, similarity)
    )
    components = find_connected_components(
        links.union(materialize(exact_duplicates.select("doc_id", "parent")))
    )

    multi_block_members = members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        unresolved = _prune_unmatchable_outliers(
            _flag_outliers(multi_block_members, components), candidates, similarity
        )
        cross_block_links = materialize(
            _verify_candidate_links(
                _across_blocks(unresolved, block_shingles), candidates, similarity
            )
        )
        if not cross_block_links.isEmpty():
            components = find_connected_components(components.union(cross_block_links))

    return _with_component_labels(sketches, components).selectExpr(
        "doc_id", "n_shingles", "label AS component_id", "doc_id <=> label AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns."""
    duplicate_ids = broadcast_if_small(
        near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_candidate_groups(
    sketches: DataFrame, canonical_docs: DataFrame, min_bands: int, block_shingles: int
) -> DataFrame:
    """Group distinct shingle sets that share at least ``min_bands`` bands.

    Returns ``hood, doc_id, n_shingles, leaders, blocks``. Two such sets still share a bucket after each
    skips its ``min_bands - 1`` largest ones, which reduces the skew caused by common lines and passages.
    A group's representatives are the document with the smallest id and the shortest document, which has
    the least content beyond what all members share.
    """
    bands = sketches.select("doc_id", posexplode("bands")).select(
        "doc_id", xxhash64("pos", "col").alias("bucket")
    )
    buckets = bands.groupBy("bucket").agg(
        count("*").alias("crowd"), F.min("doc_id").alias("hood")
    )
    shared_buckets = (
        bands.join(materialize(buckets.filter("crowd > 1")), "bucket")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set(struct("crowd", "bucket", "hood")), asc=False).alias(
                "buckets"
            )
        )
    )
    group_ids = array_distinct(F.slice("buckets.hood", min_bands, size("buckets")))
    members = materialize(
        shared_buckets.join(
            canonical_docs.withColumnRenamed("parent", "doc_id"), "doc_id"
        ).select(explode(group_ids).alias("hood"), "doc_id", "n_shingles")
    )
    group_stats = members.groupBy("hood").agg(
        F.min("doc_id").alias("oldest"),
        F.max("doc_id").alias("newest"),
        F.min(struct("n_shingles", "doc_id"))["doc_id"].alias("shortest"),
        _count_blocks(lit(True), block_shingles).alias("blocks"),
    )
    members = members.join(materialize(group_stats.filter("oldest <> newest")), "hood")
    representatives = array("oldest", "shortest").alias("leaders")
    return materialize(
        members.select("hood", "doc_id", "n_shingles", representatives, "blocks")
    )


def _assign_block_cells(members: DataFrame) -> DataFrame:
    """Create one cell per block, replicating group representatives to each to connect duplicates across blocks."""
    cell_doc_ids = explode(array_append("leaders", col("doc_id"))).alias("seated")
    assignments = members.select(
        "hood", _assign_block(col("blocks")).alias("block"), cell_doc_ids
    ).distinct()
    return assignments.selectExpr(
        "seated AS doc_id",
        "seated AS label",
        "struct(hood, block) AS cell",
        "true AS is_target",
        "true AS is_seeker",
    )


def _flag_outliers(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component groups, flagging those outside the largest component as ``is_stray``."""
    members = materialize(_with_component_labels(members, components))
    sizes = members.groupBy("hood", "label").count().groupBy("hood")
    group_stats = sizes.agg(
        F.max(struct("count", "label"))["label"].alias("main"),
        count("*").alias("components"),
    )
    members = members.join(materialize(group_stats.filter("components > 1")), "hood")
    return members.selectExpr(
        "hood", "doc_id", "n_shingles", "label", "label <> main AS is_stray"
    )


def _prune_unmatchable_outliers(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop outliers that share too few shingles with other components to reach the similarity threshold."""
    member_texts = (
        members.groupBy("doc_id", "label")
        .agg(bool_or("is_stray").alias("is_stray"))
        .join(texts, "doc_id")
    )
    member_texts = member_texts.withColumn(
        "is_stray", expr("is_stray AND count(*) OVER (PARTITION BY doc_id) = 1")
    )
    postings = materialize(
        map_text_batches(
            member_texts,
            partial(list_holders, similarity=similarity),
            _SHINGLE_POSTINGS_SCHEMA,
        )
    )
    shingles = postings.groupBy("shingle").agg(
        (F.min("low") < F.max("high")).alias("is_shared")
    )
    unshared = postings.filter("size(strays) > 0").join(
        materialize(shingles.filter("is_shared")), "shingle", "left_anti"
    )
    unshared = (
        unshared.select(explode("strays").alias("doc_id")).groupBy("doc_id").count()
    )

    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    max_overlap = expr("n_shingles - coalesce(count, 0)")
    candidates = materialize(
        members.join(unshared, "doc_id", "left").filter(
            max_overlap >= threshold * col("n_shingles")
        )
    )
    min_sizes = materialize(
        candidates.groupBy("hood").agg(F.min("n_shingles").alias("smallest"))
    )
    min_union = col("n_shingles") + col("smallest") - max_overlap
    return candidates.join(min_sizes, "hood").filter(
        max_overlap >= threshold * min_union
    )


def _across_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build cells that pair each outlier block with every outlier and main-component block in its group."""
    is_outlier = col("is_stray")
    outlier_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    block_counts = members.groupBy("hood").agg(
        _count_blocks(is_outlier, block_shingles).alias("stray_blocks"),
        _count_blocks(~is_outlier, block_shingles).alias("main_blocks"),
    )
    block_id = when(is_outlier, _assign_block(outlier_blocks)).otherwise(
        outlier_blocks + _assign_block(main_blocks)
    )
    paired_block_ids = sequence(
        lit(0), outlier_blocks + when(is_outlier, main_blocks).otherwise(0) - 1
    )
    return (
        members.join(materialize(block_counts.filter("stray_blocks > 0")), "hood")
        .select(
            "hood",
            "doc_id",
            "label",
            block_id.alias("own"),
            explode(paired_block_ids).alias("other"),
        )
        .selectExpr(
            "doc_id",
            "label",
            "struct(hood, least(own, other) AS low, greatest(own, other) AS high) AS cell",
            "own <= other AS is_target",
            "own >= other AS is_seeker",
        )
    )


def _verify_candidate_links(
    assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    cells = (
        assignments.join(texts.hint("merge"), "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell", desc("is_target"), "doc_id")
        .select("cell", "label", "is_target", "is_seeker", "text")
    )
    return cells.mapInArrow(
        partial(link_cells, similarity=similarity), "node bigint, parent bigint"
    )


def _count_blocks(condition: Column, block_shingles: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by the members matching ``condition``."""
    total_size = F.sum(
        when(condition, col("n_shingles") + _SHINGLES_PER_ROW).otherwise(0)
    )
    return least(ceil(total_size / block_shingles), count_if(condition))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("hood", "doc_id"), n_blocks)


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "label"), "doc_id", "left")
    return joined.withColumn("label", coalesce("label", "doc_id"))

"""Detect benchmark passages in training documents, allowing for word substitutions.

A *spaced seed* hashes the words at a mask's ``#`` positions and ignores those at its ``-`` positions. Documents
and benchmark items are joined on these hashes, and each hit is verified by comparing the surrounding words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    when,
)

from quillrank.llm.arrays import to_lists
from quillrank.llm.frames import (
    broadcast_if_small,
    select_keyed_texts,
    map_text_batches,
    staged,
    text_or_empty,
    with_annotations,
    drop_flagged_documents,
)
from quillrank.llm.words import hash_skipgrams, split_terms
from quillrank.workspace import materialize

_PROBES = 6
_FILTER_WORDS_PER_SEED = 4
_MAX_FILTER_WORDS = 1 << 23
_SEED_SCHEMA = "seed bigint, position int, n_words int, around array<bigint>"


@dataclass(frozen=True)
class SpacedSeeds:
    """Match settings: two texts overlap if ``window`` consecutive words have at most ``substitutions`` mismatches.

    Case and punctuation are ignored, and positions past the end of a text count as mismatches. A benchmark item too
    short for that rule must match in full and have at least ``min_item_words`` words; shorter items never match.

    The masks must be lossless: for any placement of the substitutions, at least one mask fits in the window
    without hashing a substituted word. This is validated on construction.
    """

    masks: tuple[str, ...] = ("###-####", "####-#--##", "#--#--###-##")
    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 31:
            raise ValueError(
                "the window must hold more words than substitutions, and at most 31"
            )
        if not self.masks or any(mask[:1] + mask[-1:] != "##" for mask in self.masks):
            raise ValueError("every mask must begin and end with '#'")
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError("no mask fits into an item of min_item_words")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets()
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substituted}"
                )

    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    def lead(self) -> int:
        """Return the maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and the longest overlap as ``overlap_words``."""
    annotations = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("doc_id", "version")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max(col("stop") - col("start")).alias("overlap_words"),
        )
    )
    columns = {
        "contaminated": col("finding.overlap_words").isNotNull(),
        "item_ids": coalesce("finding.item_ids", array()),
        "overlap_words": coalesce("finding.overlap_words", lit(0)),
    }
    return with_annotations(docs, materialize(annotations), columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of ``docs`` that do not overlap any benchmark item."""
    return drop_flagged_documents(docs, _contaminated_texts(docs, benchmark, seeds))


@staged
def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id, version, item_id, start, stop, item_start`` for each alignment of a document with an item.

    ``benchmark`` has ``item_id, text``. ``start`` and ``stop`` (exclusive) are word positions in the document,
    spanning the matching words of the verified windows. Rows with a null id, on either side, are matched
    like any other; empty texts never match.

    Document seeds are prefiltered with a Bloom filter of the benchmark seeds, so the join size scales with the
    amount of contamination. The filter is capped at 64 MiB; saturating it only makes the join larger.
    """
    doc_seeds, benchmark_seeds = _build_seed_tables(docs, benchmark, seeds)
    return (
        _verify_hits(doc_seeds.join(broadcast_if_small(benchmark_seeds), "seed"), seeds)
        .groupBy(
            "doc_id",
            "version",
            "item_id",
            (col("position") - col("item_position")).alias("shift"),
        )
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .selectExpr(
            "doc_id",
            "version",
            "item_id",
            "start",
            "stop",
            "start - shift AS item_start",
        )
    )


@staged
def _contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return contaminated ``doc_id, version`` keys. Item ids are not needed, so benchmark contexts are deduplicated."""
    doc_seeds, benchmark_seeds = _build_seed_tables(docs, benchmark, seeds)
    contexts = benchmark_seeds.select(
        "seed",
        least("item_words", lit(seeds.window)).alias("item_words"),
        "item_around",
    )
    hits = doc_seeds.join(broadcast_if_small(materialize(contexts.distinct())), "seed")
    return _verify_hits(hits, seeds).select("doc_id", "version").distinct()


def _build_seed_tables(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Return the document seeds that pass the benchmark's Bloom filter, and all benchmark seeds."""
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    benchmark_seeds = materialize(
        map_text_batches(
            items,
            partial(_extract_seeds, seeds=seeds),
            f"item_id bigint, {_SEED_SCHEMA}",
        )
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds)
    )
    doc_seeds = map_text_batches(
        select_keyed_texts(docs),
        partial(_extract_seeds, seeds=seeds, screen=bloom_filter),
        f"doc_id bigint, version bigint, {_SEED_SCHEMA}",
    )
    return doc_seeds.drop("n_words"), benchmark_seeds.toDF(
        "item_id", "seed", "item_position", "item_words", "item_around"
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep hits inside a matching window, adding the ``start, stop`` span of matched words across all such windows."""
    lookbehind = seeds.lead()
    match_bits = (
        ((col("around")[i] == col("item_around")[i]) & (col("around")[i] != 0)).cast(
            "bigint"
        )
        * (1 << i)
        for i in range(lookbehind + seeds.window)
    )
    min_matches = least(
        lit(seeds.window - seeds.substitutions),
        greatest("item_words", lit(seeds.min_item_words)),
    )
    windows = (
        col("agreement").bitwiseAND(((1 << seeds.window) - 1) << i)
        for i in range(lookbehind + 1)
    )
    matching_windows = (
        when(bit_count(window) >= min_matches, window).otherwise(0)
        for window in windows
    )
    return (
        hits.withColumn("agreement", reduce(add, match_bits))
        .withColumn("bits", reduce(lambda a, b: a.bitwiseOR(b), matching_windows))
        # Use explode: a filter would be pushed into the join, duplicating the agreement expression for every window.
        .withColumn("bits", explode(when(col("bits") != 0, array("bits"))))
        .withColumn(
            "start", expr(f"position - {lookbehind} + bit_count((bits & -bits) - 1)")
        )
        .withColumn("stop", expr(f"position - {lookbehind} + length(bin(bits))"))
    )


def _extract_seeds(
    batch: pa.RecordBatch, seeds: SpacedSeeds, screen: Broadcast | None = None
) -> list:
    """Return the non-text columns, seed hash, position, text word count and context word hashes for each seed.

    The context is zero-padded outside the text. ``screen`` is an optional Bloom filter that seeds must pass.
    """
    words = split_terms(batch["text"])
    remaining_words = words.room()
    hashes = []
    positions = []
    for offsets in seeds.offsets():
        skipgram_hashes = hash_skipgrams(words.hashes, offsets)
        starts = (
            np.arange(len(skipgram_hashes))
            if screen is None
            else _probe_bloom_filter(screen.value, skipgram_hashes)
        )
        starts = starts[remaining_words[starts] > offsets[-1]]
        hashes.append(skipgram_hashes[starts].view(np.int64))
        positions.append(starts)
    starts = np.concatenate(positions)
    rows = words.text_of(starts)
    text_start = words.bounds[rows]
    text_end = words.bounds[rows + 1]
    context_indices = starts[:, None] + np.arange(-seeds.lead(), seeds.window)
    in_bounds = (context_indices >= text_start[:, None]) & (
        context_indices < text_end[:, None]
    )
    context_hashes = (
        words.hashes.view(np.int64).take(context_indices, mode="clip") * in_bounds
    )
    return [
        *batch.drop_columns("text").take(rows).columns,
        np.concatenate(hashes),
        starts - text_start,
        text_end - text_start,
        to_lists(
            context_hashes.reshape(-1),
            np.arange(len(starts) + 1) * context_hashes.shape[1],
        ),
    ]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets a few bits of one 64-bit word."""
    n_blocks = min(
        1 << (seeds.count() * _FILTER_WORDS_PER_SEED).bit_length(), _MAX_FILTER_WORDS
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _probe_shifts()
    )
    block_masks = (
        seeds.groupBy(expr(f"int(seed & {n_blocks - 1})"))
        .agg(bit_or(expr(bitmask_sql)))
        .toArrow()
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return blocks.view(np.uint64)


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` that the filter may contain."""
    blocks = bloom_filter[(hashes & np.uint64(len(bloom_filter) - 1)).view(np.int64)]
    indices = np.flatnonzero(blocks)
    for shift in _probe_shifts():
        bit = (hashes[indices] >> np.uint64(shift)) & np.uint64(63)
        indices = indices[(blocks[indices] >> bit) & np.uint64(1) == 1]
    return indices


def _probe_shifts() -> Iterator[int]:
    return (64 - 6 * probe for probe in range(1, _PROBES + 1))

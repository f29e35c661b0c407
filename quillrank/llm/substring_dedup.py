"""Remove long passages that already occur in an earlier document, using seed-and-extend matching.

Winnowing assigns every window of ``min_words`` words an *anchor*: its word n-gram with the smallest
hash. Identical windows have the same anchor at the same offset, so joining on anchors misses no duplicate.
Each occurrence of a shared anchor is paired only with the earliest one, avoiding an all-pairs join, and
extended word by word in both directions. Windows that the extension does not cover may still duplicate
another document, so they are deduplicated against each other by a 128-bit hash of their words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    sort_array,
    when,
)

from quillrank.llm.arrays import (
    from_binary,
    from_lists,
    bounds_to_row_indices,
    to_lists,
)
from quillrank.llm.frames import (
    broadcast_if_small,
    select_keyed_texts,
    map_text_batches,
    staged,
)
from quillrank.llm.words import TokenizedTexts, hash_skipgrams, split_words
from quillrank.workspace import materialize

MIN_WORDS = 50
ANCHOR_WORDS = 16

_DOCUMENT_KEY = ["doc_id", "version"]
_KEY_SCHEMA = "doc_id bigint, version bigint"
_CONTEXT_SCHEMA = f"{_KEY_SCHEMA}, anchor bigint, is_source boolean, lead int, text binary, starts array<int>"
_MATCH_SCHEMA = (
    f"{_KEY_SCHEMA}, starts array<int>, skip int, length int, open_window binary"
)
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, spans array<struct<start:int,stop:int>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove duplicate passages and return ``doc_id, text, n_words, n_removed, spans`` for every row.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in a document with a
    smaller id. Words are split on ASCII whitespace and compared verbatim. ``spans`` are the maximal removed
    word ranges, zero-based and half-open. ``text`` is the remaining text, with its whitespace preserved.

    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id pass through
    unchanged and are excluded from matching. ``anchor_words`` trades the number of anchors against spurious
    anchor matches and does not affect the result.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    texts = select_keyed_texts(docs)
    duplicate_spans = _find_repeats(
        texts.filter("doc_id IS NOT NULL"), min_words, anchor_words
    )
    return map_text_batches(
        texts.join(broadcast_if_small(duplicate_spans), _DOCUMENT_KEY, "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


@staged
def _find_repeats(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return ``doc_id, version, spans`` for documents that duplicate passages of earlier documents."""
    winnow_kwargs = {"min_words": min_words, "anchor_words": anchor_words}
    anchors = materialize(
        map_text_batches(
            texts,
            partial(_extract_anchors, **winnow_kwargs),
            f"{_KEY_SCHEMA}, anchors array<bigint>",
        )
    )
    seeds = (
        _with_first_document(
            anchors.select(*_DOCUMENT_KEY, explode("anchors").alias("anchor")), "anchor"
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            collect_set("anchor").alias("shared"),
            collect_set(when(col("doc_id") == col("first_id"), col("anchor"))).alias(
                "led"
            ),
        )
    )
    candidates = texts.join(
        broadcast_if_small(materialize(seeds)), _DOCUMENT_KEY
    ).dropDuplicates(_DOCUMENT_KEY)
    contexts = materialize(
        map_text_batches(
            candidates, partial(_extract_contexts, **winnow_kwargs), _CONTEXT_SCHEMA
        )
    )

    sources = contexts.filter("is_source").selectExpr(
        "anchor", "doc_id AS source_id", "lead AS source_lead", "text AS source_text"
    )
    pairs = contexts.filter("NOT is_source").join(sources.hint("merge"), "anchor")
    pairs = pairs.select(
        *_DOCUMENT_KEY,
        "starts",
        "lead",
        "text",
        "source_id",
        "source_lead",
        "source_text",
    )
    matches = materialize(
        map_text_batches(
            pairs, partial(_extend_matches, min_words=min_words), _MATCH_SCHEMA
        )
    )

    hash_matches = _with_first_document(
        matches.filter("open_window IS NOT NULL"), "open_window"
    ).filter("doc_id > first_id")
    duplicates = matches.filter("open_window IS NULL").unionByName(
        hash_matches.drop("first_id")
    )
    occurrences = duplicates.withColumn("start", explode("starts"))
    return _merge_spans(
        occurrences.selectExpr(
            *_DOCUMENT_KEY, "start + skip AS start", "start + skip + length AS stop"
        )
    )


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``start, stop`` ranges into sorted ``spans``.

    With starts and stops sorted independently, there is a gap wherever a start exceeds the previous stop.
    """
    endpoints = ranges.groupBy(*_DOCUMENT_KEY).agg(
        *(
            sort_array(collect_list(name)).alias(f"{name}s")
            for name in ("start", "stop")
        )
    )
    starts_expr = "filter(starts, (start, i) -> i = 0 OR start > get(stops, i - 1))"
    stops_expr = (
        "filter(stops, (stop, i) -> i + 1 = size(stops) OR stop < get(starts, i + 1))"
    )
    return endpoints.selectExpr(
        *_DOCUMENT_KEY,
        f"zip_with({starts_expr}, {stops_expr}, (a, b) -> struct(a AS start, b AS stop)) AS spans",
    )


def _with_first_document(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple documents, adding the smallest ``doc_id`` per key as ``first_id``."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return df.join(
        materialize(id_ranges.filter("first_id < last_id").drop("last_id")), key
    )


def winnow(
    words: TokenizedTexts, min_words: int, anchor_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return ``hash, position, start, stop`` per anchor. The windows that select it span words ``[start, stop)``."""
    hashes = hash_skipgrams(words.hashes, range(anchor_words))
    # Pack the position into the low bits so the sliding minimum also gives the argmin (leftmost on ties).
    position_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = min_words - anchor_words + 1
    while step := min(n_covered, n_candidates - n_covered):
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    window_starts = np.flatnonzero(words.room() >= min_words)
    argmins = (minima[window_starts] & position_mask).view(np.int64)
    run_bounds = np.flatnonzero(np.diff(argmins, prepend=-1, append=-1))
    positions = argmins[run_bounds[:-1]]
    return (
        hashes[positions].view(np.int64),
        positions,
        window_starts[run_bounds[:-1]],
        window_starts[run_bounds[1:] - 1] + min_words,
    )


def _extract_anchors(batch: pa.RecordBatch, min_words: int, anchor_words: int) -> list:
    words = split_words(batch["text"])
    hashes, positions, _, _ = winnow(words, min_words, anchor_words)
    rows = words.text_of(positions)
    order = np.lexsort((hashes, rows))
    hashes = hashes[order]
    is_first_occurrence = (np.diff(rows, prepend=-1) != 0) | (
        hashes != np.roll(hashes, 1)
    )
    bounds = np.searchsorted(rows[is_first_occurrence], np.arange(len(batch) + 1))
    return [
        batch["doc_id"],
        batch["version"],
        to_lists(hashes[is_first_occurrence], bounds),
    ]


def _extract_contexts(
    batch: pa.RecordBatch, min_words: int, anchor_words: int
) -> Iterable:
    """Extract each document's distinct contexts around shared anchors. ``lead`` counts the words before the anchor."""
    words = split_words(batch["text"])
    hashes, positions, starts, stops = winnow(words, min_words, anchor_words)
    shared_anchors = _row_value_pairs(batch["shared"])
    source_anchors = _row_value_pairs(batch["led"])
    rows = words.text_of(positions)
    byte_ranges = words.starts[starts], words.stops[stops - 1]
    columns = (
        rows,
        hashes,
        positions - starts,
        starts - words.bounds[rows],
        *byte_ranges,
    )
    starts_by_context = defaultdict(list)
    for row, anchor, anchor_offset, start, byte_start, byte_stop in zip(
        *(column.tolist() for column in columns)
    ):
        if (row, anchor) in shared_anchors:
            starts_by_context[
                row, anchor, anchor_offset, words.data[byte_start:byte_stop]
            ].append(start)
    doc_ids = batch["doc_id"].to_pylist()
    versions = batch["version"].to_pylist()
    contexts = []
    for (row, anchor, anchor_offset, text), context_starts in starts_by_context.items():
        contexts.append(
            (
                doc_ids[row],
                versions[row],
                anchor,
                (row, anchor) in source_anchors,
                anchor_offset,
                text,
                context_starts,
            )
        )
        source_anchors.discard((row, anchor))
    return zip(*contexts)


def _row_value_pairs(lists: pa.Array) -> set[tuple[int, int]]:
    values, bounds = from_lists(lists)
    return set(zip(bounds_to_row_indices(bounds).tolist(), values.tolist()))


def _extend_matches(batch: pa.RecordBatch, min_words: int) -> Iterable:
    """Extend each context pair from its anchor. Emit the match if long enough, and a hash of each uncovered window."""
    matches = []
    for (
        doc_id,
        version,
        starts,
        anchor_offset,
        text,
        source_id,
        source_offset,
        source_text,
    ) in zip(*batch.to_pydict().values()):
        words = text.split()
        source_words = source_text.split()
        match_start = anchor_offset - _common_prefix_length(
            words[:anchor_offset][::-1], source_words[:source_offset][::-1]
        )
        match_stop = anchor_offset + _common_prefix_length(
            words[anchor_offset:], source_words[source_offset:]
        )
        if match_stop - match_start >= min_words and source_id < doc_id:
            matches.append(
                (doc_id, version, starts, match_start, match_stop - match_start, None)
            )
        for window_start in range(len(words) - min_words + 1):
            if not match_start <= window_start <= match_stop - min_words:
                digest = xxhash.xxh3_128_digest(
                    b" ".join(words[window_start : window_start + min_words])
                )
                matches.append(
                    (doc_id, version, starts, window_start, min_words, digest)
                )
    return zip(*matches)


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    if left == right:
        return len(left)
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def _remove_spans(batch: pa.RecordBatch) -> list:
    words = split_words(batch["text"])
    text_offsets = from_binary(batch["text"])[1].tolist()
    texts, removed_counts, all_spans = [], [], []
    for row, span_structs in enumerate(batch["spans"].to_pylist()):
        spans = [(span["start"], span["stop"]) for span in span_structs or ()]
        first_word, end_word = words.bounds[row : row + 2]
        segments, cursor = [], text_offsets[row]
        for start, stop in spans:
            segments.append(words.data[cursor : words.starts[first_word + start]])
            cursor = (
                words.starts[first_word + stop]
                if first_word + stop < end_word
                else text_offsets[row + 1]
            )
        texts.append(b"".join([*segments, words.data[cursor : text_offsets[row + 1]]]))
        removed_counts.append(sum(stop - start for start, stop in spans))
        all_spans.append(spans)
    return [batch["doc_id"], texts, np.diff(words.bounds), removed_counts, all_spans]

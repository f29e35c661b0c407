"""Deduplicate line sequences across the corpus using content-defined chunking.

A rolling hash over the last few line hashes determines chunk boundaries. Boundaries therefore depend on
content, not position: inserting lines above a repeated block shifts it but leaves its inner chunks unchanged.
The edges of such a block, and blocks too short to contain a chunk, are split differently in each text. These
are detected by also comparing a sliding window of ``min_lines`` lines.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quillrank.llm.frames import (
    broadcast_if_small,
    select_keyed_texts,
    map_text_batches,
    staged,
    text_or_empty,
    with_annotations,
)
from quillrank.workspace import materialize

_DOCUMENT_KEY = ["doc_id", "version"]
_EXTENT_COLUMNS = ["start", "stop", "resume", "lines", "line", "is_chunk"]
_CHUNK_SCHEMA = "doc_id bigint, version bigint, hash bigint, start int, stop int, resume int, lines int, line int, is_chunk boolean"
_MODULUS = (1 << 61) - 1
_RADIX = 1_000_003


@dataclass(frozen=True)
class Chunking:
    """Parameters for content-defined chunking.

    Once a chunk has ``min_lines`` lines, it ends where the rolling hash of the last ``window`` lines is a
    multiple of ``divisor``. Chunks average about ``min_lines + divisor - 1`` lines. Blank lines are not
    counted, and a trailing chunk that is too short is merged into the previous one.
    """

    window: int = 2
    divisor: int = 2
    min_lines: int = 2

    def __post_init__(self) -> None:
        if min(self.window, self.divisor, self.min_lines) < 1:
            raise ValueError(f"invalid {self}")

    def chunks(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """Return ``start, stop, resume, lines`` per chunk: its byte range, next chunk's offset and line count."""
        return [span[:4] for span in self.spans(text) if span[-1]]

    def spans(self, text: bytes) -> list[tuple[int, int, int, int, int, bool]]:
        """Return ``start, stop, resume, lines, line, is_chunk`` per chunk and per window of ``min_lines`` lines.

        ``line`` is the index of the span's first line. A window that is also a chunk is listed once.
        """
        starts = []
        stops = []
        line_hashes = []
        boundaries = [0]
        offset = 0
        rolling_hash = 0
        outgoing_weight = pow(_RADIX, self.window, _MODULUS)
        for line in text.split(b"\n"):
            if line and not line.isspace():
                starts.append(offset)
                stops.append(offset + len(line))
                line_hashes.append(xxhash.xxh3_64_intdigest(line))
                outgoing_hash = (
                    line_hashes[-self.window - 1]
                    if len(line_hashes) > self.window
                    else 0
                )
                rolling_hash = (
                    rolling_hash * _RADIX
                    + line_hashes[-1]
                    - outgoing_hash * outgoing_weight
                ) % _MODULUS
                if (
                    rolling_hash % self.divisor == 0
                    and len(line_hashes) - boundaries[-1] >= self.min_lines
                ):
                    boundaries.append(len(line_hashes))
            offset += len(line) + 1
        if len(line_hashes) - boundaries[-1] < self.min_lines:
            boundaries.pop()
        starts.append(len(text))
        windows = enumerate(range(self.min_lines, len(line_hashes) + 1))
        spans = dict.fromkeys(pairwise([*boundaries, len(line_hashes)]), True)
        spans |= {window: False for window in windows if window not in spans}
        return [
            (starts[a], stops[b - 1], starts[b], b - a, a, is_chunk)
            for (a, b), is_chunk in spans.items()
        ]


def remove_repeated_lines(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Remove duplicate line sequences from ``text`` and add ``n_chunks_removed`` and ``n_lines_removed``.

    A sequence of at least ``min_lines`` lines is removed if the same bytes occur in a document with a smaller
    id, or earlier in the same document without overlap. ``n_lines_removed`` counts all removed lines, and
    ``n_chunks_removed`` counts chunks duplicated in full. Null texts and texts with fewer than ``min_lines``
    lines are unchanged. Duplicate rows count as one document and are not deduplicated against each other.
    Rows with a null id are unchanged.
    """
    chunks = coalesce("finding.chunks", array())
    line_numbers = transform(
        chunks, lambda span: sequence(span["line"], span["line"] + span["lines"] - 1)
    )
    columns = {
        "text": _remaining_text(),
        "n_chunks_removed": size(F.filter(chunks, lambda span: span["is_chunk"])).cast(
            "bigint"
        ),
        "n_lines_removed": size(array_distinct(flatten(line_numbers))).cast("bigint"),
    }
    return with_annotations(docs, repeated_chunks(docs, chunking), columns)


def drop_repeated_lines(docs: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Deduplicate like :func:`remove_repeated_lines`, but add no columns and drop documents that lose all lines."""
    duplicate_chunks = repeated_chunks(docs, chunking)
    dedup_result = struct(
        _remaining_text().alias("rest"),
        col("finding.chunks").isNotNull().alias("was_cut"),
    )
    annotated = with_annotations(docs, duplicate_chunks, {"text": dedup_result})
    return annotated.filter(
        ~col("text.was_cut") | col("text.rest").rlike(r"\S")
    ).withColumn("text", col("text.rest"))


@staged
def repeated_chunks(docs: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Return ``doc_id, version, chunks``, listing each document's chunks and line windows that also occur earlier.

    Spans may overlap. Hashes only identify candidates; duplicates are confirmed by comparing their bytes.
    """
    texts = (
        select_keyed_texts(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("text", col("text").cast("binary"))
    )
    chunks = materialize(
        map_text_batches(texts, partial(_hash_chunks, chunking=chunking), _CHUNK_SCHEMA)
    )
    duplicate_hashes = materialize(
        chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidate_chunks = (
        chunks.join(duplicate_hashes, "hash")
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set(struct("hash", *_EXTENT_COLUMNS)).alias("chunks"))
    )
    candidate_texts = texts.join(
        broadcast_if_small(materialize(candidate_chunks)), _DOCUMENT_KEY
    )
    contents = materialize(
        map_text_batches(
            candidate_texts, _fetch_chunks, f"{_CHUNK_SCHEMA}, content binary"
        )
    )

    start, stop = (
        struct(*_DOCUMENT_KEY, col(col_name).alias("offset"))
        for col_name in ("start", "stop")
    )
    first_occurrences = materialize(
        contents.groupBy("hash", "content").agg(F.min(stop).alias("first_stop"))
    )
    duplicates = contents.join(first_occurrences, ["hash", "content"]).filter(
        start > col("first_stop")
    )
    return duplicates.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_set(struct(*_EXTENT_COLUMNS))).alias("chunks")
    )


def _hash_chunks(batch: pa.RecordBatch, chunking: Chunking) -> Iterable:
    rows = [
        (
            doc_id,
            version,
            xxhash.xxh3_64_intdigest(text[start:stop]) >> 1,
            start,
            stop,
            *extent,
        )
        for doc_id, version, text in zip(*batch.to_pydict().values())
        for start, stop, *extent in chunking.spans(text)
    ]
    return zip(*rows)


def _fetch_chunks(batch: pa.RecordBatch) -> Iterable:
    rows = [
        (doc_id, version, *chunk.values(), text[chunk["start"] : chunk["stop"]])
        for doc_id, version, text, chunks in zip(*batch.to_pydict().values())
        for chunk in chunks
    ]
    return zip(*rows)


def _remaining_text() -> Column:
    """Build a column containing the text with duplicate chunks removed.

    Only texts with chunks to remove are sent to Python. The UDF is marked nondeterministic so that Spark
    does not copy it into a filter and evaluate it twice.
    """
    text = col("document.text")
    chunks = col("finding.chunks")
    remove_udf = arrow_udf(_remove_chunks, "string").asNondeterministic()
    return coalesce(
        remove_udf(
            when(chunks.isNotNull(), text_or_empty("document.text").cast("binary")),
            chunks,
        ),
        text,
    )


def _remove_chunks(texts: pa.Array, chunk_lists: pa.Array) -> pa.Array:
    cleaned_texts = []
    for text, chunks in zip(texts.to_pylist(), chunk_lists.to_pylist()):
        if chunks:
            resume_offsets = accumulate(
                (chunk["resume"] for chunk in chunks), max, initial=0
            )
            retained_ranges = zip(
                resume_offsets, [*(chunk["start"] for chunk in chunks), len(text)]
            )
            cleaned = b"".join(text[start:stop] for start, stop in retained_ranges)
            text = cleaned if text.endswith(b"\n") else cleaned.removesuffix(b"\n")
        cleaned_texts.append(text)
    return pa.array(cleaned_texts, pa.string())

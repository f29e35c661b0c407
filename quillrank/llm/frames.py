"""What the corpus operators share on the DataFrame side: stored steps, document keys and task wrappers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from quillrank.llm.arrays import iter_bounded_slices
from quillrank.workspace import leaves_only_result, get_session_from_args

MAX_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 48
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorates a job of several stored steps whose first argument is a DataFrame.

    The job runs at once. Each step's shuffle files are released when the step ends, and the steps'
    tables when the job ends; only the result stays in the shared folder.
    """

    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        with _shuffle_cleanup_enabled(get_session_from_args(job, args, kwargs)):
            return leaves_only_result(job)(*args, **kwargs)

    return run


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if its rows are measured to need at most ``MAX_BROADCAST_BYTES``.

    It is for the joins that would otherwise shuffle every text of the corpus. A larger table is joined by
    that shuffle, with the same result.
    """
    widths = (
        _estimate_size_bytes(col(field.name), field.dataType) for field in stored.schema
    )
    size = stored.agg(F.sum(sum(widths, lit(_ROW_OVERHEAD_BYTES)))).first()[0] or 0
    return broadcast(stored) if size <= MAX_BROADCAST_BYTES else stored.hint("merge")


def text_or_empty(column: str = "text") -> Column:
    """The text, empty for a null, and with U+FFFD for bytes that are not UTF-8."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, version, text``. The version, a hash of the text, tells apart rows that misuse one id."""
    text = text_or_empty()
    return docs.select(
        col("doc_id").cast("bigint"),
        xxhash64(text).alias("version"),
        text.alias("text"),
    )


def with_annotations(
    docs: DataFrame, findings: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """``docs`` with ``columns`` added or replaced, given at most one stored finding per ``doc_id, version``.

    The expressions name their inputs ``document.<column>`` and ``finding.<column>``; the latter are
    null for a document without a finding.
    """
    joined = _join_annotations(docs, findings, "left")
    passed_on = {
        name.lower() if name.lower() in columns else name: col(
            f"document.`{name.replace('`', '``')}`"
        )
        for name in docs.columns
    }
    return joined.select(
        *(value.alias(name) for name, value in (passed_on | columns).items())
    )


def drop_flagged_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id, version`` is not among ``findings``."""
    return _join_annotations(docs, findings.select("doc_id", "version"), "left_anti")


def map_text_batches(
    rows: DataFrame, task: Callable[[pa.RecordBatch], Iterable], schema: str
) -> DataFrame:
    """Apply ``task``, which returns the columns of ``schema``, to batches with a bounded amount of ``text``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_bounded_slices(batch["text"]):
                if columns := list(task(batch[part])):
                    yield pa.record_batch(columns, schema=arrow_schema)
            del batch
            _release_unused_memory()

    return rows.mapInArrow(run, schema)


def make_arrow_udf(
    function: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column | str], Column]:
    """``function`` as a Spark column function. It gets slices of bounded size, and each result leaves at once."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for part in iter_bounded_slices(column):
                yield function(column[part])
            del column
            _release_unused_memory()

    run.__name__ = getattr(function, "func", function).__name__.lstrip("_")
    return arrow_udf(run, returns)


def _release_unused_memory() -> None:
    """Python workers outlive their tasks, and their allocators would hold on to the most that any task has used."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _join_annotations(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """The version is computed below the join, so that texts are shuffled only if something above needs them."""
    version = f"version_{uuid.uuid4().hex}"
    keyed = docs.withColumn(version, xxhash64(text_or_empty())).alias("document")
    same_id = col("document.doc_id").cast("bigint").eqNullSafe(col("finding.doc_id"))
    same_text = col(version) == col("finding.version")
    return keyed.join(
        broadcast_if_small(findings).alias("finding"), same_id & same_text, how
    ).drop(version)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """About what a value takes in Spark's row format."""
    if isinstance(kind, ArrayType):
        header = lit(8).cast("bigint")
        inner = aggregate(
            value,
            header,
            lambda total, item: total + _estimate_size_bytes(item, kind.elementType),
        )
    elif isinstance(kind, StructType):
        inner = sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            lit(8),
        )
    else:
        inner = (
            octet_length(value) if isinstance(kind, StringType | BinaryType) else lit(0)
        )
    return 8 + coalesce(inner, lit(0))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)

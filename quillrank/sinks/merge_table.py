"""A merge-on-read Parquet table that accepts upserts in numbered batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quillrank.filesystem import FileSystemClient

BATCHES_PER_SNAPSHOT = 16


class MergeTable:
    """Merge-on-read table. An upsert writes only its own rows, so cost scales with batch size, not table size.

    ``merge_fn`` reduces rows to one per key and must be associative and commutative, e.g. sum, min/max
    or latest version. Upserts are idempotent: each batch number is committed only once, so micro-batches
    are safe to retry. Batches are periodically compacted into a snapshot, after which older directories
    are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._merge = merge_fn
        self._batches_per_snapshot = batches_per_snapshot
        self._files = FileSystemClient(spark, folder)

    def has_batch(self, batch_no: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch_no < self.next_batch_no()

    def next_batch_no(self) -> int:
        """Return the last committed batch number plus one, or 0 for a new table."""
        return max((batch_no + 1 for batch_no, _ in self._live_parts()), default=0)

    def upsert(self, batch_no: int, df: DataFrame) -> None:
        """Commit ``df`` as batch ``batch_no``. Batches must arrive in ascending order."""
        if self.has_batch(batch_no):
            return
        self._write(df, self._path(batch_no, "batch"))
        if len(parts := self._live_parts()) > self._batches_per_snapshot:
            self._write(self._unmerged(parts), self._path(batch_no, "snapshot"))

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, or its state ``before`` a given batch. ``matching`` filters by key before merging."""
        parts = self._live_parts(before)
        df = self._unmerged(parts)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        # Each part is merged on write, so a single part needs no further merging.
        return (self._merge(df) if len(parts) > 1 else df).select(*self._schema.names)

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read a single committed batch, merged to one row per key."""
        return self._unmerged([(batch_no, self._path(batch_no, "batch"))])

    def _path(self, batch_no: int, part_type: str) -> str:
        return f"{self._folder}/{batch_no:010d}-{part_type}"

    def _write(self, df: DataFrame, path: str) -> None:
        writer = self._merge(df).to(self._schema).write
        output_dir = self._files.vacate(path)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            output_dir
        )

    def _unmerged(self, parts: list[tuple[int, str]]) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(*(path for _, path in parts))
        # Spark optimizes away joins with empty relations, but needs limit(0) to treat a scan of no files as empty.
        return df if parts else df.limit(0)

    def _live_parts(self, before: int | None = None) -> list[tuple[int, str]]:
        """List committed parts as ``(batch_no, path)``, from the newest back to and including the latest snapshot."""
        parts = []
        for name in reversed(self._files.names_in(self._folder)):
            prefix, _, part_type = name.partition("-")
            path = f"{self._folder}/{name}"
            if (
                prefix.isdigit()
                and (before is None or int(prefix) < before)
                and self._files.is_committed(path)
            ):
                parts.append((int(prefix), path))
                if part_type == "snapshot":
                    break
        return parts

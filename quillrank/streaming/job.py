"""Base class for streaming jobs with an input directory, a state directory and a micro-batch handler."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from quillrank.sinks.merge_table import MergeTable
from quillrank.sources.tables import SCHEMAS
from quillrank.workspace import materialize, temporary_results

MAX_FILES_PER_BATCH = 10_000


class StreamJob(ABC):
    """A streaming job that processes the files arriving in ``inbox``.

    All state is stored in ``folder``, so a new instance on the same directory resumes where the previous
    one stopped. Spark replays an unfinished batch with the same number and the same rows, so every
    :meth:`process` implementation must be idempotent.
    """

    def __init__(self, spark: SparkSession, inbox: str, folder: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    @abstractmethod
    def source(self, reader: DataStreamReader) -> DataFrame:
        """Return the streaming DataFrame, projected to the columns that :meth:`process` needs."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch to the stored results. Batches start at 1; 0 is reserved for initial state."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored results as of the last completed batch."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the stream with a Spark trigger, such as ``processingTime="1 minute"``."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=MAX_FILES_PER_BATCH
        )
        writer = self.source(reader).writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(self._on_batch).trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def arriving(self, reader: DataStreamReader, table_name: str) -> DataFrame:
        """Read the inbox as a Parquet stream with the schema declared for ``table_name``."""
        return reader.schema(SCHEMAS[table_name]).parquet(self.inbox)

    def first_deliveries(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Deduplicate ``batch_df`` and drop records whose ``record_id`` was seen in an earlier batch.

        Duplicates are combined map-side before the shuffle, so a heavily duplicated record does not cause skew.
        """
        seen_ids = MergeTable(
            self.spark, f"{self.folder}/delivered", "record_id bigint", lambda ids: ids
        )
        duplicate_ids = seen_ids.read(
            before=batch_no, matching=batch_df.select("record_id").distinct()
        )
        new_records = materialize(
            batch_df.distinct().join(duplicate_ids, "record_id", "left_anti")
        )
        seen_ids.upsert(batch_no, new_records.select("record_id"))
        return new_records

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results(self.spark):
            # Materialize the batch so it can be read repeatedly without reparsing its records.
            self.process(materialize(batch_df, self.spark), batch_id + 1)

"""Incrementally ingest XML dump files into a records table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quillrank.filesystem import FileSystemClient
from quillrank.settings import PUBLICATION_TAGS, RecordTags
from quillrank.sources.dump_files import (
    RECORD_SCHEMA,
    dump_uri_if_first_volume,
    list_volumes,
    read_volumes,
)
from quillrank.streaming.job import StreamJob


class DumpIngest(StreamJob):
    """Appends the records of each new dump exactly once. Dumps must be complete when moved into the inbox.

    The stream carries only the paths of new files. Their contents are read by the byte-range reader, so a
    very large file is still split across many tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        tags: RecordTags = PUBLICATION_TAGS,
    ) -> None:
        super().__init__(spark, inbox, folder)
        self._tags = tags
        self._table = f"{folder}/records"
        self._files = FileSystemClient(spark, folder)

    def source(self, reader: DataStreamReader) -> DataFrame:
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return (
            reader.format("binaryFile").schema(schema).load(self.inbox).select("path")
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        partition_path = f"{self._table}/batch={batch_no}"
        if self._files.is_committed(partition_path):
            return
        # Safe to collect: a batch holds at most MAX_FILES_PER_BATCH paths.
        dump_uris = [
            uri
            for row in batch_df.collect()
            if (uri := dump_uri_if_first_volume(row.path))
        ]
        volumes = list_volumes(
            self.spark,
            dump_uris,
            below=FileSystemClient(self.spark, self.inbox).uri(self.inbox),
        )
        read_volumes(self.spark, volumes, self._tags).write.parquet(
            self._files.vacate(partition_path)
        )

    def result(self) -> DataFrame:
        """Return all committed records as ``file_name, start_offset, end_offset, tag, record_xml``."""
        partition_paths = (
            f"{self._table}/{name}" for name in self._files.names_in(self._table)
        )
        reader = self.spark.read.schema(RECORD_SCHEMA)
        return reader.parquet(*filter(self._files.is_committed, partition_paths))

"""Incrementally update member credits from a stream of roster lines that add or reassign aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, explode, lit, max_by
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from quillrank.filesystem import FileSystemClient
from quillrank.functions import records
from quillrank.operators.roster import latest_entries, malformed_lines, valid_lines
from quillrank.sinks.merge_table import MergeTable
from quillrank.sources.tables import SCHEMAS
from quillrank.streaming.job import StreamJob
from quillrank.workspace import materialize

_ROSTER_SCHEMA = "alias string, primary_name string, department string, line_id bigint"
_COUNT_SCHEMA = "member string, aliases bigint, records bigint, batch_no bigint"


class RosterCredits(StreamJob):
    """Maintains the roster and ``member, aliases, records`` against a static publications table.

    An alias-to-record index is built once from the publications. Each batch recomputes counts only
    for the members who gain or lose an alias in it.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        publications: DataFrame,
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._publications = publications
        self._index = f"{output_dir}/name_index"
        self.roster = MergeTable(
            spark, f"{output_dir}/roster", _ROSTER_SCHEMA, latest_entries
        )
        self.malformed = MergeTable(
            spark,
            f"{output_dir}/quarantine/malformed_roster_lines",
            SCHEMAS["roster_lines"],
            DataFrame.distinct,
        )
        self._counts = MergeTable(
            spark, f"{output_dir}/members", _COUNT_SCHEMA, _latest_counts
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Build the name index unless a previous run committed it, then start the query."""
        fs = FileSystemClient(self.spark, self._index)
        if not fs.is_committed(self._index):
            mentions = self._publications.select(
                explode(records.names()).alias("alias"), "record_id"
            ).distinct()
            mentions.sortWithinPartitions("alias").write.parquet(fs.vacate(self._index))
        return super().start(**trigger)

    def source(self, reader: DataStreamReader) -> DataFrame:
        return self.arriving(reader, "roster_lines")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = valid_lines(batch_df)
        self.malformed.upsert(batch_id, malformed_lines(batch_df))
        self.roster.upsert(batch_id, entries)
        previous_entries = self.roster.read(
            before=batch_id, matching=entries.select("alias").distinct()
        )
        affected_members = materialize(
            previous_entries.union(entries).select("primary_name").distinct()
        )
        candidate_aliases = self.roster.read(matching=affected_members).select("alias")
        aliases = affected_members.join(
            self.roster.read(matching=candidate_aliases), "primary_name", "left"
        )
        aliases = materialize(aliases.selectExpr("primary_name AS member", "alias"))

        index = self.spark.read.schema("alias string, record_id bigint").parquet(
            self._index
        )
        credits = (
            index.join(aliases, "alias")
            .groupBy("member")
            .agg(count_distinct("record_id").alias("records"))
        )
        counts = (
            aliases.groupBy("member")
            .agg(count("alias").alias("aliases"))
            .join(credits, "member", "left")
        )
        self._counts.upsert(
            batch_id, counts.fillna(0).withColumn("batch_no", lit(batch_id))
        )

    def result(self) -> DataFrame:
        return self._counts.read().filter("aliases > 0").drop("batch_no")


def _latest_counts(rows: DataFrame) -> DataFrame:
    latest = (
        max_by(column, "batch_no").alias(column)
        for column in ("aliases", "records", "batch_no")
    )
    return rows.groupBy("member").agg(*latest)

"""Streaming jobs that process publication records against a static roster.

None of them uses a watermark: late records are never dropped, and each record is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import sort_array
from pyspark.sql.streaming import DataStreamReader

from quillrank.functions import records
from quillrank.functions.calendar import utc_week_start
from quillrank.graph.model import build_graph
from quillrank.operators.credits import credit_members, flag_members, filter_with_venue
from quillrank.operators.edge_lists import build_record_edges
from quillrank.operators.roster import with_report
from quillrank.ranking.damped import rank_graph
from quillrank.settings import DEFAULT_SETTINGS, RankSettings
from quillrank.sinks.merge_table import MergeTable
from quillrank.sinks.reports import read_reports, write_reports
from quillrank.streaming.job import StreamJob
from quillrank.workspace import materialize


class EdgeTable(StreamJob):
    """Maintains ``src, dst, records, first_seen, last_seen`` for every edge of the graph."""

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str, roster: DataFrame
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._roster = roster
        schema = "src string, dst string, records bigint, first_seen timestamp, last_seen timestamp"
        self._edges = MergeTable(spark, f"{output_dir}/edges", schema, self._merge)

    def source(self, reader: DataStreamReader) -> DataFrame:
        fields = ("harvested_at", records.names(), records.venue())
        return self.arriving(reader, "publications").select("record_id", *fields)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        edges = build_record_edges(
            credit_members(self.first_deliveries(batch_df, batch_id), self._roster)
        )
        metric_exprs = (
            "1L AS records",
            "harvested_at AS first_seen",
            "harvested_at AS last_seen",
        )
        self._edges.upsert(batch_id, edges.selectExpr("src", "dst", *metric_exprs))

    def result(self) -> DataFrame:
        return self._edges.read()

    @staticmethod
    def _merge(edges: DataFrame) -> DataFrame:
        return edges.groupBy("src", "dst").agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )


class VenueActivity(StreamJob):
    """Maintains ``week_start, venue, records, member_records``, aggregated by each record's release week."""

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str, roster: DataFrame
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._roster = roster
        schema = "week_start date, venue string, records bigint, member_records bigint"
        self._weeks = MergeTable(spark, f"{output_dir}/weeks", schema, self._merge)

    def source(self, reader: DataStreamReader) -> DataFrame:
        week_start = utc_week_start("harvested_at").alias("week_start")
        return self.arriving(reader, "publications").select(
            "record_id", week_start, records.names(), records.venue()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_records = self.first_deliveries(
            batch_df.dropna(subset=["week_start", "venue"]), batch_id
        )
        flagged = flag_members(new_records, self._roster)
        count_exprs = ("1L AS records", "bigint(has_member) AS member_records")
        self._weeks.upsert(
            batch_id, flagged.selectExpr("week_start", "venue", *count_exprs)
        )

    def result(self) -> DataFrame:
        return self._weeks.read()

    @staticmethod
    def _merge(weekly_counts: DataFrame) -> DataFrame:
        sums = (F.sum(column).alias(column) for column in ("records", "member_records"))
        return weekly_counts.groupBy("week_start", "venue").agg(*sums)


class RankReports(StreamJob):
    """Overwrites both rank reports in ``output_dir`` after every micro-batch.

    The graph is stored as distinct (members, venue) rows, which are unaffected by duplicate records and
    far smaller than the edge list. Ranks are defined by a fixed number of iterations from an initial value
    of 1, so each batch recomputes them; a warm start would make the result depend on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        roster: DataFrame,
        settings: RankSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._roster = roster
        self._settings = settings
        self._teams = MergeTable(
            spark,
            f"{output_dir}/graph",
            "members array<string>, venue string",
            DataFrame.distinct,
        )

    def source(self, reader: DataStreamReader) -> DataFrame:
        return self.arriving(reader, "publications").select(
            "record_id", records.names(), records.venue()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        credits = filter_with_venue(credit_members(batch_df, self._roster))
        self._teams.upsert(
            batch_id, credits.select(sort_array("members").alias("members"), "venue")
        )
        graph = build_graph(self._teams.read(), numbered=True)
        ranks = rank_graph(graph, self._settings.rounds, self._settings.damping)
        write_reports(
            with_report(ranks, self._roster, self._settings.reports),
            self.folder,
            self._settings,
        )

    def result(self) -> DataFrame:
        """Return ``report, node, rank`` from the report files, or an empty DataFrame before the first batch."""
        if not self._teams.next_batch_no():
            return self.spark.createDataFrame(
                [], "report string, node string, rank double"
            )
        return read_reports(self.spark, self.folder, self._settings.reports).drop(
            "line_no"
        )

"""Incrementally maintain per-member publication and venue counts from a stream of updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from quillrank.functions import records
from quillrank.operators.credits import credit_members, explode_members
from quillrank.operators.versions import (
    as_baseline_changes,
    base_versions,
    latest_versions,
    compute_version_deltas,
    valid_changes,
)
from quillrank.sinks.merge_table import MergeTable
from quillrank.streaming.job import StreamJob

_VERSION_SCHEMA = "record_key string, changed_at timestamp, change_id bigint, deleted boolean, names array<string>, venue string"
_USAGE_SCHEMA = "member string, venue string, records bigint"
_TOTALS_SCHEMA = "member string, records bigint, venues bigint"


class MemberTotals(StreamJob):
    """Maintains ``member, records, venues`` aggregates over the latest version of every publication.

    Each batch retracts superseded versions and adds their replacements, so only the affected keys and
    members are shuffled. A record count per member and venue tracks when a member gains or loses a venue.
    Records without a venue are counted there under a null venue.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        publications: DataFrame,
        roster: DataFrame,
    ) -> None:
        super().__init__(spark, inbox, folder)
        self._publications = publications
        self._roster = roster
        self._versions = MergeTable(
            spark, f"{folder}/versions", _VERSION_SCHEMA, latest_versions
        )
        self._usage = MergeTable(spark, f"{folder}/usage", _USAGE_SCHEMA, _sum_usage)
        self._totals = MergeTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, _sum_totals
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Initialize the counts from the base versions if no earlier run has done so, then start the stream."""
        if not self._totals.has_batch(0):
            baseline = base_versions(
                self._publications, records.names(), records.venue()
            )
            self._versions.upsert(0, as_baseline_changes(baseline.drop("record_id")))
            self._count(self._versions.read().withColumn("sign", lit(1)), 0)
        return super().start(**trigger)

    def source(self, reader: DataStreamReader) -> DataFrame:
        return valid_changes(
            self.arriving(reader, "record_changes"), records.names(), records.venue()
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        self._versions.upsert(batch_no, batch_df)
        incoming = self._versions.read_batch(batch_no)
        existing = self._versions.read(
            before=batch_no, matching=incoming.select("record_key")
        )
        self._count(compute_version_deltas(existing, incoming), batch_no)

    def result(self) -> DataFrame:
        return self._totals.read()

    def _count(self, version_deltas: DataFrame, batch_no: int) -> None:
        active = version_deltas.filter("NOT deleted").select(
            "record_key", "sign", "venue", "names"
        )
        member_credits = explode_members(credit_members(active, self._roster))
        self._usage.upsert(
            batch_no, member_credits.selectExpr("member", "venue", "sign AS records")
        )
        deltas = self._usage.read_batch(batch_no)
        previous = self._usage.read(
            before=batch_no, matching=deltas.select("member", "venue")
        )
        joined = deltas.join(
            previous.withColumnRenamed("records", "had"), ["member", "venue"], "left"
        ).fillna(0, "had")
        venue_delta_expr = (
            "if(venue IS NULL, 0, int(had + records > 0) - int(had > 0)) AS venues"
        )
        self._totals.upsert(
            batch_no, joined.selectExpr("member", "records", venue_delta_expr)
        )


def _sum_usage(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("member", "venue")
        .agg(F.sum("records").alias("records"))
        .filter("records <> 0")
    )


def _sum_totals(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy("member").agg(
        F.sum("records").alias("records"), F.sum("venues").alias("venues")
    )
    return totals.filter("records <> 0 OR venues <> 0")

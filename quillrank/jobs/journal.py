"""Audit log for a ranking run: events are logged as it runs and written to a table at the end."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quillrank.filesystem import replacement_for
from quillrank.functions import records
from quillrank.settings import ReportNames

log = logging.getLogger(__name__)


class Journal:
    """Tracks the progress of a single run."""

    def __init__(self) -> None:
        self._rounds = 0
        self._report_sizes: DataFrame | None = None

    def begin(self, stage: str) -> None:
        log.info("%s", stage)

    def finish_rounds(self, completed_rounds: int) -> None:
        """Record all rounds up to ``completed_rounds``.

        Spark computes several rounds at a time, so they are reported in batches.
        """
        while self._rounds < completed_rounds:
            self._rounds += 1
            log.info("finished round %d", self._rounds)

    def finish_reports(self, ranks: DataFrame, reports: ReportNames) -> None:
        """Record that the stored ``report, node, rank`` rows have been published."""
        log.info("published %s and %s", *reports.both)
        report_names = ranks.sparkSession.tvf.explode(lit(list(reports.both))).toDF(
            "report"
        )
        self._report_sizes = report_names.join(
            ranks.groupBy("report").count(), "report", "left"
        ).fillna(0)

    def store(self, records_without_venue: DataFrame, output: str) -> DataFrame:
        """Overwrite ``<output>/journal`` and read it back as ``event, subject, number, record_xml``.

        The table has a ``no_venue`` entry with the file, byte offset and XML of each dump record in
        ``records_without_venue``, a ``round`` entry for each completed round, and a ``report`` entry
        with each report's row count.
        """
        spark = records_without_venue.sparkSession
        null_xml = "string(NULL)"
        location_exprs = ("file_name AS subject", "start_offset AS number")
        entries = records_without_venue.selectExpr(
            "'no_venue' AS event", *location_exprs, records.XML_COLUMN
        )
        entries = entries.union(
            spark.range(1, self._rounds + 1, 1, 1).selectExpr(
                "'round'", "'ranks'", "id", null_xml
            )
        )
        if self._report_sizes is not None:
            entries = entries.union(
                self._report_sizes.selectExpr("'report'", "report", "count", null_xml)
            )
        with replacement_for(spark, f"{output}/journal") as staging_path:
            entries.write.parquet(staging_path)
        return spark.read.parquet(f"{output}/journal")

"""A persisted table of current publications, maintained from a change feed of upserts and deletes."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros

from quillrank.operators.versions import (
    as_baseline_changes,
    base_versions,
    change_validation_error,
    latest_versions,
    valid_changes,
)
from quillrank.sinks.merge_table import MergeTable
from quillrank.sources.tables import SCHEMAS

_VERSION_SCHEMA = "record_key string, record_id bigint, change_id bigint, record_xml string, changed_at timestamp, deleted boolean"
_INVALID_SCHEMA = f"{SCHEMAS['record_changes']}, problem string"


class CurrentPublications:
    """The latest version of each publication.

    Deletes are kept as tombstones so that an older, late-arriving upsert cannot restore a deleted key.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._versions = MergeTable(
            spark, f"{base_dir}/publications", _VERSION_SCHEMA, latest_versions
        )
        self._invalid = MergeTable(
            spark,
            f"{base_dir}/quarantine/invalid_changes",
            _INVALID_SCHEMA,
            DataFrame.distinct,
        )

    def load_base(self, publications: DataFrame) -> None:
        """Load the latest delivered version of each key, unless the table is already initialized."""
        self._versions.upsert(
            0, as_baseline_changes(base_versions(publications, "record_xml"))
        )

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of changes. The merge is idempotent, and batches may arrive in any order."""
        batch_no = max(self._versions.next_batch_no(), 1)
        invalid = changes.withColumn("problem", change_validation_error()).dropna(
            subset="problem"
        )
        self._invalid.upsert(self._invalid.next_batch_no(), invalid)
        self._versions.upsert(
            batch_no,
            valid_changes(changes, "record_xml", expr("bigint(NULL) AS record_id")),
        )

    def read(self) -> DataFrame:
        """Return the current rows as ``record_key, record_id, change_id, record_xml``.

        Exactly one of the two IDs is set, identifying the source of the row.
        """
        return self._versions.read().filter("NOT deleted").drop("changed_at", "deleted")

    def invalid_changes(self) -> DataFrame:
        """Return the quarantined changes, with the validation error in ``problem``."""
        return self._invalid.read()


def split_by_arrival_time(changes: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split the change feed into batches covering equal intervals of ``received_at``."""
    arrival_micros = unix_micros("received_at")
    earliest, latest = (
        micros or 0
        for micros in changes.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    )
    interval = (latest - earliest) // num_batches + 1
    for start in range(earliest, latest + 1, interval):
        start_ts, end_ts = (
            timestamp_micros(lit(micros)) for micros in (start, start + interval - 1)
        )
        yield changes.filter(col("received_at").between(start_ts, end_ts))

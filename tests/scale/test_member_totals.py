"""Tests for scans and recomputation in the member totals stream. All records are synthetic."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrame

from quillrank.sinks.merge_table import MergeTable
from quillrank.sources.tables import SCHEMAS
from quillrank.streaming.member_totals import MemberTotals
from quillrank.workspace import materialize
from tests.support.awkward import make_article_xml
from tests.support.compare import assert_rows
from tests.support.reads import track_planned_scans
from tests.support.shuffles import measure_shuffle_bytes, shuffle_retaining_session

EARLY, LATE = (datetime(2024, 1, day, tzinfo=timezone.utc) for day in (1, 2))


@pytest.fixture
def totals_of(spark, tmp_path):
    def make_job(records):
        (tmp_path / "inbox").mkdir()
        roster_df = materialize(
            spark.sql("VALUES ('A', 'A'), ('B', 'B') AS roster (alias, primary_name)")
        )
        base_df = spark.createDataFrame(
            [(record_id, None, None, xml) for record_id, xml in records],
            SCHEMAS["publications"],
        )
        return MemberTotals(
            spark,
            f"{tmp_path}/inbox",
            f"{tmp_path}/state",
            materialize(base_df),
            roster_df,
        )

    return make_job


def ingest_changes(job, *changes):
    rows = [
        (change_id, key, kind, changed_at, LATE, xml)
        for change_id, key, kind, changed_at, xml in changes
    ]
    job.spark.createDataFrame(rows, SCHEMAS["record_changes"]).write.mode(
        "append"
    ).parquet(job.inbox)
    job.catch_up()


def test_base_totals_scan_each_intermediate_table_once(totals_of, monkeypatch):
    job = totals_of(
        [(i, make_article_xml(["A"], f"V{i % 2}", key=f"k{i}")) for i in range(3)]
    )
    scan_counts = track_planned_scans(monkeypatch)
    job.catch_up()
    assert set(scan_counts.values()) == {1}
    assert_rows(job.result(), [("A", 3, 2)])


def test_stale_and_duplicate_changes_are_not_credited(totals_of, stored_steps):
    job = totals_of([])
    latest_change = (2, "k", "upsert", LATE, make_article_xml(["A"]))
    ingest_changes(
        job, latest_change, (3, "j", "upsert", LATE, make_article_xml(["A"]))
    )
    stored_steps.clear()
    ingest_changes(
        job,
        latest_change,
        (1, "j", "upsert", LATE, make_article_xml(["B"])),
        (9, "j", "delete", EARLY, None),
    )
    assert_rows(job.result(), [("A", 2, 1)])
    assert [
        row_count for columns, row_count in stored_steps if "members" in columns
    ] == [0]


def test_totals_handle_null_empty_and_duplicate_rows(totals_of):
    records = [
        (1, make_article_xml(["A", "A"], None, key="k")),
        (2, make_article_xml(["A", "B"], "", key="j")),
        (3, None),
        (4, ""),
    ]
    job = totals_of(records * 2)
    invalid_changes = [
        (1, None, "delete", LATE, None),
        (2, "k", "upsert", LATE, None),
        (3, "k", "delete", None, None),
    ]
    ingest_changes(job, *invalid_changes)
    assert_rows(job.result(), [("A", 2, 1), ("B", 1, 1)])
    ingest_changes(
        job, *[(4, "j", "upsert", EARLY, ""), (5, "unknown", "delete", LATE, None)] * 2
    )
    assert_rows(job.result(), [("A", 1, 0)])


def test_committed_batch_is_read_without_merging_again(spark, tmp_path):
    session = shuffle_retaining_session(spark)
    table = MergeTable(
        session, str(tmp_path), "id bigint", DataFrame.distinct, batches_per_snapshot=1
    )
    table.upsert(0, session.range(2).union(session.range(2)))
    assert (
        measure_shuffle_bytes(spark, lambda: assert_rows(table.read(), [(0,), (1,)]))
        == 0
    )
    table.upsert(1, session.range(1, 3))
    assert list(tmp_path.glob("*1-snapshot/_SUCCESS"))
    assert_rows(table.read_batch(1), [(1,), (2,)])
    assert_rows(table.read(), [(0,), (1,), (2,)])

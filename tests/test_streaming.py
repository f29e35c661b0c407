"""Tests for streaming job recovery from mid-batch failures, using synthetic records."""

from contextlib import contextmanager
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from quillrank.settings import RankSettings
from quillrank.sinks.merge_table import MergeTable
from quillrank.sources.tables import SCHEMAS
from quillrank.streaming.dumps import DumpIngest
from quillrank.streaming.member_totals import MemberTotals
from quillrank.streaming.publications import RankReports, VenueActivity
from quillrank.streaming.roster_updates import RosterCredits
from quillrank.workspace import materialize
from tests.support.awkward import make_article_xml
from tests.support.compare import assert_rows

MOMENT = datetime(2024, 1, 3, tzinfo=timezone.utc)
MONDAY = date(2024, 1, 1)


@pytest.fixture(scope="module")
def roster(spark):
    return materialize(
        spark.createDataFrame(
            [(name, name) for name in "AB"], ["alias", "primary_name"]
        ).coalesce(1)
    )


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "inbox").mkdir()
    return f"{tmp_path}/inbox", f"{tmp_path}/state"


@pytest.fixture
def deliver(spark, folders):
    def append_to_source(table, *rows):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode(
            "append"
        ).parquet(folders[0])

    return append_to_source


@contextmanager
def crash_after(owner, method):
    """Inject a failure after the first call to ``method`` completes and assert that the streaming query fails."""
    original_method = getattr(owner, method)

    def call_then_raise(*args):
        original_method(*args)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(owner, method, call_then_raise)
        yield


def test_replayed_batches_and_duplicate_records_are_counted_once(
    spark, roster, folders, deliver
):
    first = (1, None, MOMENT, make_article_xml(["A"]))
    second = (2, None, MOMENT, make_article_xml(["Guest"]))
    deliver("publications", first, first)
    with crash_after(MergeTable, "upsert"):
        VenueActivity(spark, *folders, roster).catch_up()
    deliver("publications", first, second)
    restarted_job = VenueActivity(spark, *folders, roster)
    restarted_job.catch_up()
    assert_rows(restarted_job.result(), [(MONDAY, "Annals", 2, 1)])


def test_member_totals_recover_from_failure_between_table_upserts(
    spark, roster, folders, deliver
):
    base_df = spark.createDataFrame(
        [(1, None, None, make_article_xml(["A"], key="k"))], SCHEMAS["publications"]
    )
    job = MemberTotals(spark, *folders, base_df, roster)
    job.catch_up()
    assert_rows(job.result(), [("A", 1, 1)])
    deliver(
        "record_changes",
        (1, "k", "upsert", MOMENT, MOMENT, make_article_xml(["B"], None)),
    )
    with crash_after(MergeTable, "upsert"):
        job.catch_up()
    MemberTotals(spark, *folders, base_df, roster).catch_up()
    assert_rows(job.result(), [("B", 1, 0)])


def test_reassigning_alias_credits_its_records_to_new_member(spark, folders, deliver):
    publications_df = spark.createDataFrame(
        [(1, None, None, make_article_xml(["X"]))], SCHEMAS["publications"]
    )
    job = RosterCredits(spark, *folders, publications_df)
    deliver("roster_lines", (5, "cs", "X = A"))
    job.catch_up()
    assert_rows(job.result(), [("A", 1, 1)])
    deliver("roster_lines", (9, "cs", "X = B"), (1, "cs", "X = C"), (2, "cs", "oops"))
    with crash_after(RosterCredits, "process"):
        job.catch_up()
    job.catch_up()
    assert_rows(job.result(), [("B", 1, 1)])
    assert_rows(job.malformed.read(), [(2, "cs", "oops")])


def test_dump_files_are_ingested_exactly_once(spark, tmp_path, folders):
    (tmp_path / "inbox/first one.xml").write_text(make_article_xml(["A"]) * 2)
    with crash_after(DumpIngest, "process"):
        DumpIngest(spark, *folders).catch_up()
    (tmp_path / "inbox/later").mkdir()
    (tmp_path / "inbox/later/first one.xml").write_text(make_article_xml(["B"]))
    restarted_job = DumpIngest(spark, *folders)
    restarted_job.catch_up()
    record_counts_df = restarted_job.result().groupBy("file_name").count()
    assert_rows(record_counts_df, [("first one.xml", 2), ("later/first one.xml", 1)])


def test_reports_cover_all_records_after_every_batch(spark, roster, folders, deliver):
    job = RankReports(spark, *folders, roster, RankSettings(rounds=1))
    assert_rows(job.result(), [])
    deliver("publications", (1, None, None, make_article_xml(["A"], "V")))
    job.catch_up()
    assert_rows(job.result(), [("ranks_venues", "V", 1.0)])
    deliver("publications", (2, None, None, make_article_xml(["A"], "W")))
    job.catch_up()
    assert_rows(
        job.result(), [("ranks_venues", "V", 0.575), ("ranks_venues", "W", 0.575)]
    )

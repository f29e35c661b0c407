"""Tests for the intermediate tables materialized by a micro-batch of the rank report stream."""

from quillrank.plans.bibliography import Bibliography
from quillrank.settings import RankSettings
from quillrank.streaming.backfill import backfill_rows
from quillrank.streaming.publications import RankReports
from tests.support.shuffles import track_stored_types


def test_batch_materializes_edges_with_numeric_ids_only(
    spark, awkward, tmp_path, monkeypatch
):
    tables = Bibliography(spark, awkward.folder)
    stored_types = track_stored_types(monkeypatch)
    job = RankReports(
        spark, f"{tmp_path}/inbox", str(tmp_path), tables.roster, RankSettings(rounds=1)
    )
    assert not backfill_rows(job, tables.publications, deliveries=1).isEmpty()
    assert {dtype for column, dtype in stored_types if column == "dst"} == {"bigint"}

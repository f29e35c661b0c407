"""Tests for crediting records to members while retaining the XML payload. All records are synthetic."""

import random

from quillrank.jobs.rank_reports import build_validated_credits
from quillrank.workspace import materialize
from tests.support.shuffles import (
    track_broadcast_columns,
    measure_shuffle_bytes,
    shuffle_retaining_session,
)

SCHEMA = "record_id bigint, record_xml string"


def make_record_xml(names, suffix=""):
    return "\n".join([*(f"<author>{name}</author>" for name in names), suffix])


def make_roster(session, size):
    return materialize(
        session.range(size).selectExpr(
            "concat('p', id) AS alias", "concat('P', id) AS primary_name"
        )
    )


def test_records_are_not_broadcast_even_if_estimated_smaller_than_roster(
    spark, tmp_path, monkeypatch
):
    rows = [
        (1, make_record_xml(["guest", "p1"])),
        (1, make_record_xml(["p2"])),
        (None, make_record_xml(["p3"])),
        (4, make_record_xml(["guest"])),
    ]
    publications_df = materialize(spark.createDataFrame(rows * 2, SCHEMA).coalesce(1))
    roster_df = make_roster(spark, 20_000)
    broadcast_columns = track_broadcast_columns(monkeypatch)
    credits_df = build_validated_credits(publications_df, roster_df, str(tmp_path))
    assert "record_xml" not in broadcast_columns
    actual = sorted(
        (row.members, row.record_id, row.record_xml) for row in credits_df.collect()
    )
    assert actual == [(["P1"], *rows[0]), (["P2"], *rows[1]), (["P3"], *rows[2])]


def test_record_xml_is_not_replicated_per_author(spark, tmp_path):
    session = shuffle_retaining_session(spark)
    record_xml = make_record_xml(
        [f"p{i}" for i in range(200)], random.Random(1).randbytes(50_000).hex()
    )
    publications_df = session.createDataFrame([(1, record_xml)], SCHEMA)
    roster_df = make_roster(session, 200)
    assert measure_shuffle_bytes(
        spark,
        lambda: build_validated_credits(publications_df, roster_df, str(tmp_path)),
    ) < 4 * len(record_xml)

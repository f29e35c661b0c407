"""Tests for the report, quarantine, graph export and merge table sinks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, raise_error

from quillrank.settings import RankSettings, ReportNames
from quillrank.sinks import reports
from quillrank.sinks.graph_files import read_graph, write_graph
from quillrank.sinks.merge_table import MergeTable
from quillrank.sinks.quarantine import read_quarantine, write_quarantine
from quillrank.sinks.reports import (
    read_reports,
    write_reports,
    write_partitioned_reports,
)
from quillrank.workspace import derive_session
from tests.support.compare import assert_rows, read_report_lines


@pytest.fixture
def many_ranks(spark):
    """Return ranks with partition coalescing disabled, so that multiple tasks sort and write them."""
    session = derive_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    return session.range(500).selectExpr(
        "'ranks_faculty' AS report", "concat('n', id) AS node", "id / 7 AS rank"
    )


UNSORTED_ROWS = [(f"n{i}", i / 7) for i in reversed(range(500))]


def test_merges_sorted_part_files_and_writes_empty_report(
    many_ranks, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "_LINES_PER_BLOCK", 7)
    write_reports(many_ranks, str(tmp_path))
    assert read_report_lines(tmp_path / "ranks_faculty") == UNSORTED_ROWS
    assert read_report_lines(tmp_path / "ranks_venues") == []
    assert (tmp_path / "ranks_faculty/_SUCCESS").exists()


def test_unmerged_part_files_are_read_in_order(spark, many_ranks, tmp_path):
    write_reports(many_ranks, str(tmp_path), RankSettings(single_file=False))
    assert len(list(tmp_path.glob("ranks_faculty/part-*"))) > 1
    expected = [
        ("ranks_faculty", line_no, *line)
        for line_no, line in enumerate(UNSORTED_ROWS, 1)
    ]
    assert_rows(read_reports(spark, str(tmp_path)), expected)


def test_overwrites_reports_and_preserves_unrelated_files(spark, many_ranks, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    write_reports(many_ranks, str(tmp_path))
    lines = [("tab\tinside", 1e8), (" padded ", 0.1 + 0.2), ("", 1e-5)]
    write_reports(
        spark.createDataFrame(
            [("ranks_venues", *line) for line in lines], many_ranks.columns
        ),
        str(tmp_path),
    )
    assert [
        (row.node, row.rank)
        for row in read_reports(spark, str(tmp_path)).orderBy("line_no").collect()
    ] == lines
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_failed_write_preserves_existing_reports(many_ranks, tmp_path):
    write_reports(many_ranks, str(tmp_path))
    with pytest.raises(Exception, match="out of luck"):
        write_reports(
            many_ranks.withColumn("rank", raise_error("out of luck").cast("double")),
            str(tmp_path),
        )
    assert read_report_lines(tmp_path / "ranks_faculty") == UNSORTED_ROWS


def test_failure_in_second_report_preserves_both_existing_reports(
    many_ranks, tmp_path, monkeypatch
):
    write_reports(many_ranks, str(tmp_path))
    fail_on_venues_expr = expr("if(report = 1, node, raise_error('disk full')) AS line")
    monkeypatch.setattr(reports, "_report_line", lambda: fail_on_venues_expr)
    both_reports_df = many_ranks.withColumn(
        "report", expr("if(rank < 9, 'ranks_venues', report)")
    )
    with pytest.raises(Exception, match="disk full"):
        write_reports(both_reports_df, str(tmp_path))
    assert (
        read_report_lines(tmp_path / "ranks_faculty"),
        read_report_lines(tmp_path / "ranks_venues"),
    ) == (UNSORTED_ROWS, [])


def test_single_file_write_replaces_existing_part_files(spark, many_ranks, tmp_path):
    write_reports(many_ranks, str(tmp_path), RankSettings(single_file=False))
    write_reports(many_ranks, str(tmp_path))
    assert read_report_lines(tmp_path / "ranks_faculty") == UNSORTED_ROWS
    assert read_reports(spark, str(tmp_path)).count() == len(UNSORTED_ROWS)


def test_writes_both_reports_per_department_and_removes_stale_partitions(
    many_ranks, tmp_path
):
    for department in ("former " * 50, "large"):
        departments_df = many_ranks.sparkSession.createDataFrame(
            [(department,), ("idle",)], ["department"]
        )
        write_partitioned_reports(
            departments_df,
            many_ranks.withColumn("department", lit(department)),
            str(tmp_path),
        )
    actual = {
        "/".join(folder.parts[-2:]): read_report_lines(folder)
        for folder in tmp_path.glob("reports/*/report=*")
    }
    assert actual == {
        "department=large/report=ranks_faculty": UNSORTED_ROWS,
        "department=large/report=ranks_venues": [],
        "department=idle/report=ranks_faculty": [],
        "department=idle/report=ranks_venues": [],
    }


def test_failed_partitioned_write_preserves_existing_reports(
    many_ranks, tmp_path, monkeypatch
):
    ranks_df = many_ranks.withColumn("department", lit("large"))
    write_partitioned_reports(ranks_df.select("department"), ranks_df, str(tmp_path))
    monkeypatch.setattr(
        reports,
        "_report_line",
        lambda: expr("if(rank < 9, raise_error('disk full'), node) AS line"),
    )
    with pytest.raises(Exception, match="disk full"):
        write_partitioned_reports(
            ranks_df.select("department"), ranks_df, str(tmp_path)
        )
    assert (
        read_report_lines(tmp_path / "reports/department=large/report=ranks_faculty")
        == UNSORTED_ROWS
    )
    assert (
        read_report_lines(tmp_path / "reports/department=large/report=ranks_venues")
        == []
    )


def test_quarantine_overwrite_preserves_table_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    write_quarantine(spark.range(1), str(tmp_path), "odd")
    with pytest.raises(Exception, match="disk full"):
        write_quarantine(
            spark.range(1).selectExpr("bigint(raise_error('disk full')) AS id"),
            str(tmp_path),
            "odd",
        )
    write_quarantine(
        read_quarantine(spark, str(tmp_path), "odd").selectExpr("id + 7 AS id"),
        str(tmp_path),
        "odd",
    )
    assert_rows(read_quarantine(spark, str(tmp_path), "odd"), [(7,)])
    (archived_path,) = tmp_path.glob("quarantine/_superseded/*/odd")
    assert_rows(spark.read.parquet(str(archived_path)), [(0,)])


@pytest.mark.parametrize(
    "names", [("same", "same"), ("", "venues"), ("..", "venues"), ("faculty", "a/b")]
)
def test_rejects_duplicate_or_unsafe_report_names(names):
    with pytest.raises(ValueError):
        ReportNames(*names)


def test_graph_export_overwrites_previous_output_and_round_trips_special_characters(
    spark, tmp_path
):
    names = sorted(
        [
            "",
            " ",
            '"',
            '""',
            "a,b",
            "back\\",
            '\\"',
            "two\nlines",
            "null",
            "name",
            "#",
            "é",
        ]
    )
    write_graph(spark.createDataFrame([("old", "edge")], ["src", "dst"]), str(tmp_path))
    write_graph(
        spark.createDataFrame([(name, "") for name in names], ["src", "dst"]),
        str(tmp_path),
    )
    assert_rows(
        read_graph(spark, str(tmp_path)),
        [(node_id, 0, name, "") for node_id, name in enumerate(names)],
    )
    assert {
        file.read_text().split("\n")[0] for file in tmp_path.glob("edges/part-*")
    } == {"src_id,dst_id"}


def test_merge_table_upsert_is_idempotent_across_snapshots(spark, tmp_path):
    def open_table():
        schema = "key bigint, total bigint"
        return MergeTable(
            spark,
            str(tmp_path),
            schema,
            lambda df: df.groupBy("key").agg(total_expr),
            2,
        )

    total_expr = F.sum("total").alias("total")
    assert_rows(open_table().read(), [])
    for batch_id in (0, 1, 1, 2, 0, 3):
        open_table().upsert(
            batch_id,
            spark.range(2).selectExpr("id AS key", f"{10**batch_id}L AS total"),
        )
    assert_rows(open_table().read(), [(0, 1111), (1, 1111)])
    assert_rows(
        open_table().read(before=2, matching=spark.range(1).toDF("key")), [(0, 11)]
    )

    (success_marker,) = tmp_path.glob("*3-batch/_SUCCESS")
    success_marker.unlink()
    assert open_table().next_batch_no() == 3
    assert_rows(open_table().read(), [(0, 111), (1, 111)])

"""Tests for the CLI, resumable runs and the current publications table, using synthetic records."""

import logging
import os
import subprocess
import sys
from datetime import datetime, timezone
from pathlib import Path

import pytest

import quillrank
from quillrank import cli
from quillrank.jobs.current_publications import CurrentPublications
from quillrank.jobs.resumable import CheckpointMismatchError, ResumableRanking
from quillrank.operators.roster import MalformedRosterError
from quillrank.plans.bibliography import Bibliography
from quillrank.settings import RankSettings
from quillrank.sources.tables import SCHEMAS
from quillrank.workspace import derive_session
from tests.support.awkward import make_article_xml
from tests.support.compare import assert_rows, assert_same, read_report_lines
from tests.support.plain import rank


@pytest.fixture
def command(tmp_path):
    """Write a roster and two records, one without a venue, and return the input, output and roster CLI arguments."""
    (tmp_path / "dump.xml").write_text(
        make_article_xml(["I. Arvo", "Joss Belk", "Guest"])
        + make_article_xml(["Ina Arvo"], None)
    )
    (tmp_path / "cs.txt").write_text(
        "Ina Arvo = Ina Arvo\nI. Arvo = Ina Arvo\noops\nJoss Belk = Joss Belk\n"
    )
    return [f"{tmp_path}/dump.xml", f"{tmp_path}/out", "--roster", f"{tmp_path}/cs.txt"]


def launch(arguments):
    argv = [sys.executable, "-m", "quillrank", *arguments]
    submit_args = "--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    project_root = Path(quillrank.__file__).parents[1]
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args}
    return subprocess.run(
        argv, cwd=project_root, env=env, capture_output=True, text=True, timeout=600
    )


@pytest.mark.parametrize("arguments", [[], ["input"]])
def test_missing_arguments_exit_with_usage_error(arguments):
    result = launch(arguments)
    assert result.returncode == 2 and "required" in result.stderr


def test_cli_creates_session_and_logs_progress(spark, tmp_path, command):
    result = launch([*command[:2], "2", "local", *command[2:], "--journal"])
    assert result.returncode == 0, result.stderr
    assert_same(
        read_report_lines(tmp_path / "out/ranks_faculty"),
        [("Ina Arvo", 0.394375), ("Joss Belk", 0.394375)],
    )
    stages = [
        "loading the roster",
        "building the graph",
        "finished round 1",
        "finished round 2",
        "published",
    ]
    assert sorted(stages, key=result.stderr.index) == stages
    assert spark.read.parquet(f"{tmp_path}/out/journal").count() == 1 + 2 + 2


def test_job_reads_input_and_overwrites_output_through_viewfs(spark, tmp_path, command):
    viewfs_session = derive_session(
        spark, {"fs.viewfs.mounttable.library.link./data": f"file://{tmp_path}"}
    )
    for rounds in ("0", "1"):
        cli.main(
            [
                *(
                    arg.replace(str(tmp_path), "viewfs://library/data")
                    for arg in command
                ),
                rounds,
            ],
            viewfs_session,
        )
    assert_same(
        read_report_lines(tmp_path / "out/ranks_faculty"),
        [("Ina Arvo", 0.575), ("Joss Belk", 0.575)],
    )
    assert spark.read.text(f"{tmp_path}/out/ranks_faculty").count() == 2


@pytest.mark.parametrize(
    "option",
    [["--damping", "1.5"], ["--start-tag", "<a "], ["--venue-report", "ranks_faculty"]],
)
def test_invalid_settings_are_rejected_before_spark_starts(option):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["input", "output", *option])


@pytest.mark.parametrize(
    ("given", "rounds", "warns"),
    [
        ([], 100, False),
        (["7"], 7, False),
        (["-3"], -3, False),
        (["--keep-parts"], 100, False),
    ]
    + [([arg], 100, True) for arg in ("many", "2.5", "-x", "@many")],
)
def test_rounds_argument(caplog, given, rounds, warns):
    with caplog.at_level(logging.WARNING):
        assert (
            cli.build_settings(
                cli.parse_arguments(cli.build_parser(), ["input", "output", *given])
            ).rounds
            == rounds
        )
    assert ("not an integer" in caplog.text) == warns


@pytest.mark.parametrize(
    ("mode", "master"),
    [("local", "local[*]"), ("LoCaL", "local[*]"), ("cluster", None)],
)
def test_only_local_mode_sets_spark_master(mode, master):
    arguments = cli.build_parser().parse_args(["input", "output", "1", mode])
    assert cli.get_session_options(arguments).get("spark.master") == master


def test_cli_reads_settings_from_argument_file(spark, tmp_path, command):
    options = [
        "--damping",
        "0.5",
        "--faculty-report",
        "people",
        "--start-tag",
        "<article ",
        "--end-tag",
        "</article>",
    ]
    (tmp_path / "options").write_text("\n".join(options))
    cli.main([*command, "1", f"@{tmp_path}/options"], spark)
    assert read_report_lines(tmp_path / "out/people") == [
        ("Ina Arvo", 0.75),
        ("Joss Belk", 0.75),
    ]
    assert read_report_lines(tmp_path / "out/ranks_venues") == [("Annals", 1.0)]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine/malformed_roster_lines"),
        [(3, "cs", "oops")],
    )
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/out/quarantine/records_without_venue"
    )
    expected = [("dump.xml", ["Ina Arvo"], make_article_xml(["Ina Arvo"], None))]
    assert_rows(quarantined_df.select("file_name", "members", "record_xml"), expected)


def test_strict_mode_fails_on_malformed_roster(spark, tmp_path, command):
    with pytest.raises(MalformedRosterError, match="oops"):
        cli.main([*command, "--strict-roster"], spark)
    assert not (tmp_path / "out/ranks_faculty").exists()


def test_resume_rejects_changed_settings_or_input(spark, tmp_path, command):
    command += ["--work-folder", f"{tmp_path}/work"]
    cli.main([*command, "1"], spark)
    assert_same(
        read_report_lines(tmp_path / "out/ranks_faculty"),
        [("Ina Arvo", 0.575), ("Joss Belk", 0.575)],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/quarantine/records_without_venue").count()
        == 1
    )
    for changed_args in (["2"], ["1", "--damping", "0.5"]):
        with pytest.raises(CheckpointMismatchError):
            cli.main([*command, *changed_args], spark)
    (tmp_path / "dump.xml").write_text(make_article_xml(["Ina Arvo"]))
    with pytest.raises(CheckpointMismatchError):
        cli.main([*command, "1"], spark)


def test_run_resumes_from_last_complete_checkpoint_without_input(
    spark, awkward, tmp_path
):
    def make_job():
        return ResumableRanking(
            spark, f"{tmp_path}/work", RankSettings(rounds=6), save_every=2
        )

    tables = Bibliography(spark, awkward.folder)
    output_dir = tmp_path / "out"
    partial_run = make_job().run(
        tables.texts(), str(output_dir), tables.roster_lines, stop_after=4
    )
    assert (
        partial_run.reports is None
        and not output_dir.exists()
        and make_job().last_round() == 4
    )

    (tmp_path / "work/rounds/4/_SUCCESS").unlink()
    resumed_run = make_job().run(
        tables.texts().limit(0), str(output_dir), tables.roster_lines.limit(0)
    )
    assert resumed_run.resumed_after == 2
    assert_rows(resumed_run.reports, awkward.reported(rank(awkward.edges, 6)))


def test_apply_handles_out_of_order_and_duplicate_changes(spark, tmp_path):
    def make_change(change_id, key, kind, day, record_xml=None):
        timestamp = datetime(2025, 1, day, tzinfo=timezone.utc)
        return change_id, key, kind, timestamp, timestamp, record_xml

    base_rows = [
        (record_id, None, None, make_article_xml([], key=key))
        for record_id, key in enumerate("abc")
    ]
    newer = [
        make_change(1, "a", "delete", 9),
        make_change(5, "b", "upsert", 9, "wins the tie"),
        make_change(6, "x", "delete", 9),
    ]
    older = [
        make_change(7, "a", "upsert", 2, "too late"),
        make_change(4, "b", "upsert", 9, "loses"),
        make_change(8, "c", "drop", 3),
    ]
    CurrentPublications(spark, str(tmp_path)).load_base(
        spark.createDataFrame(base_rows, SCHEMAS["publications"])
    )
    for batch in (newer, older, newer, older):
        CurrentPublications(spark, str(tmp_path)).apply(
            spark.createDataFrame(batch, SCHEMAS["record_changes"])
        )
    current = CurrentPublications(spark, str(tmp_path))
    assert_rows(
        current.read(),
        [("b", None, 5, "wins the tie"), ("c", 2, None, base_rows[2][3])],
    )
    assert_rows(
        current.invalid_changes().select("change_id", "problem"), [(8, "unknown_kind")]
    )

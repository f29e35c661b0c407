"""Command-line interface for the ranking job: ``input output [rounds] [local]``."""

from __future__ import annotations

import argparse
import logging
import re
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from quillrank.jobs.journal import Journal
from quillrank.jobs.rank_reports import rank_dumps, read_records_without_venue
from quillrank.jobs.resumable import ResumableRanking
from quillrank.settings import (
    DEFAULT_ROUNDS,
    DEFAULT_SETTINGS,
    RankSettings,
    RecordTags,
    ReportNames,
)
from quillrank.sources.dump_files import read_dump_records
from quillrank.sources.text_lines import read_roster_lines
from quillrank.workspace import temporary_results

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with defaults from :mod:`quillrank.settings`."""
    parser = argparse.ArgumentParser(
        prog="quillrank",
        description="Rank the people on a roster, and the venues they publish at, from XML bibliography dumps.",
        epilog="Options can be kept in a file, one argument per line, and passed as @FILE.",
        fromfile_prefix_chars="@",
    )
    defaults = DEFAULT_SETTINGS
    parser.add_argument("input", help="an XML file, a folder or a glob")
    parser.add_argument("output", help="the folder that receives both reports")
    parser.add_argument(
        "rounds", nargs="?", help=f"number of rounds (default: {defaults.rounds})"
    )
    parser.add_argument(
        "mode",
        nargs="?",
        default="",
        metavar="local",
        help="'local' to run on this machine only",
    )
    parser.add_argument(
        "--roster",
        default="roster.txt",
        help="text files or a .parquet table (default: %(default)s)",
    )
    parser.add_argument(
        "--strict-roster", action="store_true", help="fail on a malformed roster line"
    )
    parser.add_argument(
        "--damping", type=float, default=defaults.damping, help="default: %(default)s"
    )
    parser.add_argument(
        "--start-tag",
        action="append",
        help="text that starts a record; may be repeated",
    )
    parser.add_argument(
        "--end-tag", action="append", help="text that ends it, paired by position"
    )
    parser.add_argument(
        "--faculty-report",
        default=defaults.reports.faculty,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--venue-report", default=defaults.reports.venues, help="default: %(default)s"
    )
    parser.add_argument(
        "--keep-parts",
        action="store_true",
        help="leave each report as sorted part files",
    )
    run_mode_group = parser.add_mutually_exclusive_group()
    run_mode_group.add_argument(
        "--work-folder", help="save progress here, and continue from what is saved"
    )
    run_mode_group.add_argument(
        "--journal",
        action="store_true",
        help="store a journal of the run beside the reports",
    )
    parser.add_argument(
        "--app-name", default="quillrank", help="the name of the Spark application"
    )
    return parser


def parse_arguments(
    parser: argparse.ArgumentParser, argv: Sequence[str]
) -> argparse.Namespace:
    """Parse ``argv``, treating an unknown option or nonexistent ``@FILE`` in third position as ``rounds``."""
    third_arg = (
        argv[2]
        if len(argv) > 2 and not any(arg.startswith(("-", "@")) for arg in argv[:2])
        else ""
    )
    is_missing_file = third_arg.startswith("@") and not Path(third_arg[1:]).is_file()
    known_options = re.findall(r"-[\w-]+", parser.format_help())
    is_unknown_option = (
        third_arg.startswith("-") and third_arg.partition("=")[0] not in known_options
    )
    if not (is_missing_file or is_unknown_option):
        return parser.parse_intermixed_args(argv)
    args = parser.parse_intermixed_args([*argv[:2], "0", *argv[3:]])
    args.rounds = third_arg
    return args


def parse_rounds(text: str | None) -> int:
    """Parse the number of rounds, logging a warning and using the default if it is not an integer."""
    if text is None:
        return DEFAULT_ROUNDS
    if re.fullmatch("[+-]?[0-9]+", text):
        return int(text)
    log.warning("%r is not an integer; running %d rounds", text, DEFAULT_ROUNDS)
    return DEFAULT_ROUNDS


def build_settings(args: argparse.Namespace) -> RankSettings:
    """Build settings from the parsed arguments, raising ValueError if they are invalid."""
    tags = DEFAULT_SETTINGS.tags
    if args.start_tag or args.end_tag:
        tags = RecordTags(tuple(args.start_tag or ()), tuple(args.end_tag or ()))
    return RankSettings(
        rounds=parse_rounds(args.rounds),
        damping=args.damping,
        tags=tags,
        reports=ReportNames(args.faculty_report, args.venue_report),
        single_file=not args.keep_parts,
        strict_roster=args.strict_roster,
    )


def get_session_options(args: argparse.Namespace) -> dict[str, str]:
    """Return the Spark config to use when the CLI creates its own session."""
    options = {
        "spark.app.name": args.app_name,
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if args.mode.lower() == "local":
        options["spark.master"] = "local[*]"
    return options


def run(spark: SparkSession, args: argparse.Namespace, settings: RankSettings) -> None:
    """Run the ranking job and clean up intermediate tables."""
    with temporary_results(spark):
        roster_lines = read_roster_lines(spark, args.roster)
        if args.work_folder:
            ranking = ResumableRanking(
                spark, args.work_folder, settings, [args.input, args.roster]
            )
            ranking.run(
                read_dump_records(spark, args.input, settings.tags),
                args.output,
                roster_lines,
            )
        else:
            journal = Journal()
            rank_dumps(spark, args.input, args.output, roster_lines, settings, journal)
            if args.journal:
                journal.store(
                    read_records_without_venue(spark, args.output), args.output
                )
    log.info("wrote %s and %s in %s", *settings.reports.both, args.output)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job, reusing ``spark`` if provided. Exit with status 2 on invalid arguments."""
    if spark is None:
        logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
        logging.getLogger("quillrank").setLevel(logging.INFO)
    parser = build_parser()
    args = parse_arguments(parser, sys.argv[1:] if argv is None else argv)
    try:
        settings = build_settings(args)
    except ValueError as error:
        parser.error(str(error))
    if spark is None:
        with SparkSession.builder.config(
            map=get_session_options(args)
        ).getOrCreate() as session:
            run(session, args, settings)
    else:
        run(spark, args, settings)

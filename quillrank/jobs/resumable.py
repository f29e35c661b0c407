"""A ranking job that checkpoints its progress so that a later run can resume it."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quillrank.filesystem import FileSystemClient
from quillrank.graph.model import build_graph
from quillrank.jobs.rank_reports import (
    MALFORMED_ROSTER_LINES,
    RECORDS_WITHOUT_VENUE,
    build_validated_credits,
    validate_roster,
)
from quillrank.operators.roster import with_report
from quillrank.ranking.damped import IterativeRanker
from quillrank.ranking.flow import TransitionGraph
from quillrank.settings import DEFAULT_SETTINGS, RankSettings
from quillrank.sinks.quarantine import read_quarantine, write_quarantine
from quillrank.sinks.reports import write_reports

log = logging.getLogger(__name__)


class CheckpointMismatchError(RuntimeError):
    """Raised when the existing checkpoint was created with different settings or inputs."""


@dataclass(frozen=True)
class RunResult:
    """The result of a run. ``reports`` contains ``report, node, rank``, or is None if the run stopped early."""

    resumed_after: int
    reports: DataFrame | None


class ResumableRanking:
    """A ranking job that checkpoints its graph and latest rounds to ``work_folder``.

    A manifest records the settings and the size and modification time of the files under ``sources``.
    Reusing the directory with different settings or inputs raises :class:`CheckpointMismatchError`.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_folder: str,
        settings: RankSettings = DEFAULT_SETTINGS,
        sources: Sequence[str] = (),
        save_every: int = 20,
    ) -> None:
        self._spark = spark
        self._folder = work_folder
        self._settings = settings
        self._save_every = save_every
        self._files = FileSystemClient(spark, work_folder)
        fingerprints = [
            FileSystemClient(spark, path).fingerprint(path) for path in sources
        ]
        self._claim({**asdict(settings), "sources": fingerprints, "node_ids": "dense"})

    def run(
        self,
        publications: DataFrame,
        output: str,
        roster_lines: DataFrame,
        stop_after: int | None = None,
    ) -> RunResult:
        """Resume from the last committed checkpoint and write the reports once all rounds are complete.

        The input is read only if no graph has been saved yet. ``stop_after`` ends the run after that round,
        for example to fit a maintenance window. A killed run loses at most ``save_every`` rounds.
        """
        if not self._files.is_committed(f"{self._folder}/graph/nodes"):
            self._save_graph(publications, roster_lines)
        graph = self._load_graph()
        rounds = self._settings.rounds
        resumed_after = self.last_round()
        if rounds <= 0:
            ranks = graph.nodes.withColumn("rank", lit(1.0))
        else:
            with IterativeRanker(graph, {"rank": self._settings.damping}) as ranker:
                if stop_after is not None and stop_after < rounds:
                    self._advance(ranker, resumed_after, stop_after)
                    return RunResult(resumed_after, None)
                ranks = ranker.finish(self._advance(ranker, resumed_after, rounds - 1))
        for reason in (MALFORMED_ROSTER_LINES, RECORDS_WITHOUT_VENUE):
            write_quarantine(
                read_quarantine(self._spark, self._folder, reason), output, reason
            )
        return RunResult(
            resumed_after,
            write_reports(
                ranks.select("report", "node", "rank"), output, self._settings
            ),
        )

    def last_round(self) -> int:
        """Return the latest round with a committed checkpoint, or 0 if there is none."""
        rounds_dir = f"{self._folder}/rounds"
        saved = (
            int(name) for name in self._files.names_in(rounds_dir) if name.isdigit()
        )
        return max(
            (
                round_no
                for round_no in saved
                if self._files.is_committed(f"{rounds_dir}/{round_no}")
            ),
            default=0,
        )

    def _claim(self, manifest: dict[str, object]) -> None:
        manifest_path = f"{self._folder}/manifest.json"
        expected = json.dumps(manifest, sort_keys=True)
        if not self._files.exists(manifest_path):
            self._files.write_text(manifest_path, expected)
        if (saved := self._files.read_text(manifest_path)) != expected:
            raise CheckpointMismatchError(
                f"{self._folder} holds progress for {saved}, not for {expected}"
            )

    def _advance(
        self, ranker: IterativeRanker, current_round: int, target_round: int
    ) -> DataFrame:
        state = (
            self._spark.read.parquet(f"{self._folder}/rounds/{current_round}")
            if current_round
            else ranker.start()
        )
        while current_round < target_round:
            rounds = min(self._save_every, target_round - current_round)
            state = ranker.advance(state, rounds)
            current_round = current_round + rounds
            state.write.parquet(
                self._files.vacate(f"{self._folder}/rounds/{current_round}")
            )
            log.info("saved round %d of %d", current_round, self._settings.rounds)
        return state

    def _save_graph(self, publications: DataFrame, roster_lines: DataFrame) -> None:
        """Build and save the graph. The nodes table is written last as a commit marker for the other tables."""
        roster = validate_roster(
            roster_lines, self._folder, self._settings.strict_roster
        )
        graph = TransitionGraph.of(
            build_graph(build_validated_credits(publications, roster, self._folder))
        )
        graph = replace(
            graph, nodes=with_report(graph.nodes, roster, self._settings.reports)
        )
        for name, table in {
            "shares": graph.shares,
            "payouts": graph.payouts,
            "nodes": graph.nodes,
        }.items():
            if table is not None:
                table.write.parquet(self._files.vacate(f"{self._folder}/graph/{name}"))

    def _load_graph(self) -> TransitionGraph:
        paths = (
            f"{self._folder}/graph/{name}" for name in ("nodes", "shares", "payouts")
        )
        return TransitionGraph(
            *(
                self._spark.read.parquet(path)
                for path in paths
                if self._files.is_committed(path)
            )
        )

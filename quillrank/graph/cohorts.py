"""Implicit representation of co-author edges for wide records (those with many members).

A record with m members implies m(m-1) edges. People who appear on exactly the same wide records
form a *cohort*, and two cohorts are adjacent if they share a record. A thousand-author paper then
takes a thousand rows instead of a million, and all results remain exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, struct

from quillrank.operators.numbering import group_equal_sets
from quillrank.operators.tiles import expand_in_tiles
from quillrank.workspace import materialize


def pool_id(cohort_col: str) -> Column:
    """Return the id of a cohort's pool (virtual node). It is negative and even to avoid collisions with node ids."""
    return -2 - 2 * col(cohort_col)


@dataclass(frozen=True)
class Cohorts:
    """Implicit edges from each node in a cohort to every other node in each adjacent cohort.

    ``seats`` maps nodes to cohorts: ``scope..., node, cohort``. ``meetings`` is the cohort edge list:
    ``cohort, other, other_size, weight``. It is symmetric and includes a self-loop for every cohort.
    """

    seats: DataFrame
    meetings: DataFrame

    @classmethod
    def of(
        cls, memberships: DataFrame, scope: Sequence[str] = (), weighted: bool = False
    ) -> Cohorts:
        """Build cohorts from distinct ``scope..., record_id, node`` rows.

        If ``weighted``, each cohort edge is weighted by the number of shared records.
        """
        key_cols = [*scope, "node"]
        assignments = group_equal_sets(
            memberships, key_cols, "record_id"
        ).withColumnRenamed("group", "cohort")
        cohort_set = collect_set(struct("cohort", "group_size")).alias("other")
        records = (
            memberships.join(assignments, key_cols).groupBy("record_id").agg(cohort_set)
        )
        pairs = expand_in_tiles(
            records.select("record_id", "other.cohort", "other"), "cohort", "other"
        )
        pairs = pairs.selectExpr(
            "cohort", "other.cohort AS other", "other.group_size AS other_size"
        )
        return cls(
            assignments.drop("group_size"),
            materialize(deduplicate_links(pairs, weighted)),
        )

    def degrees(self) -> DataFrame:
        """Return ``scope..., node, cohort, weight`` with each node's weighted degree (in or out) on implicit edges."""
        neighbor_count = col("other_size") - (col("cohort") == col("other")).cast("int")
        per_cohort = self.meetings.groupBy("cohort").agg(
            F.sum(neighbor_count * col("weight")).alias("weight")
        )
        return self.seats.join(materialize(per_cohort), "cohort")

    def without_implied(self, edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Materialize ``edges`` and drop those already implied by a wide record to avoid double counting."""
        src_nodes = self.seats.withColumnRenamed("node", "src")
        dst_nodes = self.seats.withColumnsRenamed({"node": "dst", "cohort": "other"})
        joined = materialize(
            edges.join(src_nodes, [*scope, "src"], "left").join(
                dst_nodes, [*scope, "dst"], "left"
            )
        )
        may_be_implied = expr("src <> dst AND cohort IS NOT NULL AND other IS NOT NULL")
        unmatched_edges = joined.filter(may_be_implied).join(
            self.meetings, ["cohort", "other"], "left_anti"
        )
        return (
            joined.filter(~may_be_implied)
            .unionByName(unmatched_edges)
            .select(*edges.columns)
        )


def deduplicate_links(edges: DataFrame, weighted: bool) -> DataFrame:
    """Deduplicate ``edges``, setting ``weight`` to the occurrence count if ``weighted`` and to 1 otherwise."""
    weight = count("*") if weighted else lit(1).cast("bigint")
    return edges.groupBy(*edges.columns).agg(weight.alias("weight"))

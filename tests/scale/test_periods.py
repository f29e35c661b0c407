"""Tests that periods are ranked together but partitioned into separate blocks."""

from pyspark.sql.functions import expr

from quillrank.plans import rankings
from quillrank.ranking.flow import TransitionGraph


def test_node_ids_are_consecutive_within_each_period(spark, awkward, monkeypatch):
    monkeypatch.setattr(
        rankings,
        "rank_graph",
        lambda graph: TransitionGraph.of(graph).nodes.withColumnRenamed("id", "rank"),
    )
    ids_by_period = rankings.rank_by_period(spark, awkward.folder).groupBy(
        "period_start"
    )
    gaps = [
        row.gaps
        for row in ids_by_period.agg(
            expr("max(rank) - min(rank) + 1 - count(*) AS gaps")
        ).collect()
    ]
    assert len(gaps) > 1 and not any(gaps)

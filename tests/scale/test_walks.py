"""Tests for shuffling the state of random walks that are absorbed at venues."""

from quillrank.graph.model import build_graph
from quillrank.ranking import walks
from quillrank.workspace import materialize
from tests.support.compare import assert_rows, collect_rows
from tests.support.shuffles import shuffle_retaining_session


def test_state_is_not_shuffled_by_sink_below_broadcast_threshold(
    spark, monkeypatch, capsys
):
    papers = [(["a", "b"], f"Venue {i}") for i in range(8)] + [(["b", "c"], "Venue 0")]
    graph = build_graph(
        shuffle_retaining_session(spark).createDataFrame(
            papers, "members array<string>, venue string"
        )
    )

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(walks, "materialize", explain_and_materialize)
    broadcast_result = collect_rows(walks.estimate_absorption(graph))
    assert "SortMergeJoin [sink#" not in capsys.readouterr().out
    monkeypatch.setattr(walks, "MAX_BROADCAST_SINKS", 0)
    assert_rows(walks.estimate_absorption(graph), broadcast_result)
    assert "SortMergeJoin [sink#" in capsys.readouterr().out

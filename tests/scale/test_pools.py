"""Tests for the outgoing edges of pools, the virtual nodes that distribute rank for their members."""

import pytest

from quillrank.graph import model
from quillrank.ranking import flow
from quillrank.workspace import materialize
from tests.support.shuffles import track_broadcast_columns
from tests.test_skew import PUBLICATIONS


@pytest.mark.parametrize("most_payouts", [0, 1000])
def test_graph_edges_are_never_broadcast(spark, monkeypatch, most_payouts):
    monkeypatch.setattr(model, "WIDE_ABOVE", 5)
    monkeypatch.setattr(model, "FEW_WIDE_EDGES", 0)
    monkeypatch.setattr(flow, "MAX_BROADCAST_PAYOUTS", most_payouts, raising=False)
    credits_df = materialize(
        spark.createDataFrame(PUBLICATIONS, "members array<string>, venue string")
    )
    pooled_graph = flow.TransitionGraph.of(model.build_graph(credits_df))
    broadcast_columns = track_broadcast_columns(monkeypatch)
    assert not pooled_graph.links().filter("src < 0").isEmpty()
    assert "share" not in broadcast_columns

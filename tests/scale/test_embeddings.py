"""Tests for member embeddings with many small coauthor teams."""

from itertools import combinations

import pytest

from quillrank.learning import embeddings
from quillrank.workspace import materialize


def test_small_team_vectors_are_skipped_without_changing_embeddings(
    spark, stored_steps, monkeypatch
):
    teams = [list(team) for team in combinations("abcdefghijkl", 3)][::2] + [
        list("abcdefghij"),
        ["a", "z"],
        ["y"],
    ]
    rows = [(team, f"Venue {i % 3}") for i, team in enumerate(teams + teams[:5])]
    credits_df = materialize(
        spark.createDataFrame(rows, "members array<string>, venue string")
    )

    def compute_embeddings():
        vectors = embeddings.embed_members(credits_df, dimensions=4, rounds=2).collect()
        return {
            (member, dim): value
            for member, vector in vectors
            for dim, value in enumerate(vector)
        }

    optimized_embeddings = compute_embeddings()
    assert (
        max(row_count for columns, row_count in stored_steps if "x0" in columns) == 13
    )
    monkeypatch.setattr(embeddings, "SMALL_TEAM", 0)
    assert optimized_embeddings == pytest.approx(compute_embeddings(), abs=1e-9)

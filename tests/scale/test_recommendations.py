"""Tests for venue recommendations on data skewed by a member who publishes in every venue."""

import pytest

from quillrank.learning import venue_recommendations
from quillrank.workspace import materialize
from tests.support.compare import collect_rows


def test_prolific_member_is_not_replicated_per_team_and_venue(
    spark, stored_steps, monkeypatch
):
    monkeypatch.setattr(venue_recommendations, "PROLIFIC_ABOVE", 10)
    monkeypatch.setattr(venue_recommendations, "FIRST_DEPTH", 5)
    papers = [(["Hub", f"Mate {i % 15}"], f"Venue {i}", 2020 - i) for i in range(30)]
    papers += [([f"Mate {i}"], f"Venue {i * i % 7}", 2019 - i % 4) for i in range(15)]
    credits_df = materialize(
        spark.createDataFrame(
            papers, "members array<string>, venue string, pub_year int"
        )
    )

    def compute_scores():
        return {
            row[:2]: row[3]
            for row in collect_rows(
                venue_recommendations.recommend_venues(credits_df, 2020).venues
            )
        }

    scores_with_skew_handling = compute_scores()
    assert (
        max(row_count for columns, row_count in stored_steps if "vote" in columns)
        < 30 * 30 / 2
    )
    monkeypatch.setattr(venue_recommendations, "PROLIFIC_ABOVE", 10**6)
    assert scores_with_skew_handling == pytest.approx(compute_scores(), abs=2e-8)

"""Tests for venue voting on data skewed by a feature that every paper has."""

from pyspark.sql.functions import spark_partition_id

from quillrank.learning import votes
from quillrank.operators import tiles
from quillrank.workspace import materialize
from tests.support.compare import assert_rows
from tests.support.shuffles import shuffle_retaining_session


def test_votes_from_common_feature_are_balanced_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(votes, "VOTES_PER_STRIP", 320)
    monkeypatch.setattr(tiles, "ROWS_PER_TASK", 2000)
    session = shuffle_retaining_session(spark)
    original_cast_votes = votes._cast_votes
    partition_sizes = []

    def spy_cast_votes(*args):
        votes_df = original_cast_votes(*args)
        partition_sizes.extend(
            row["count"]
            for row in votes_df.groupBy(spark_partition_id()).count().collect()
        )
        return votes_df

    monkeypatch.setattr(votes, "_cast_votes", spy_cast_votes)
    model_df = session.range(100).selectExpr(
        "0L AS clue", "string(id) AS venue", "1 / (id + 2) AS vote", "id position"
    )
    features_df = session.range(1000).selectExpr(
        "id AS paper", "0L AS clue", "1D AS weight"
    )
    top_venues_df = votes.leading_venues(features_df, materialize(model_df), "paper", 2)
    assert_rows(
        top_venues_df.groupBy("place", "venue").count(),
        [(1, "0", 1000), (2, "1", 1000)],
    )
    assert (
        sum(partition_sizes) == 32_000
        and len(partition_sizes) > 8
        and max(partition_sizes) < 6000
    )

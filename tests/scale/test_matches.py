"""Tests for materialization and recomputation in the top-k match search. All people are fictional."""

from itertools import permutations

import pytest

from quillrank.graph import matches, model
from quillrank.operators.credits import credit_members, filter_with_venue
from quillrank.operators.similarity import suggest_collaborators
from quillrank.workspace import materialize
from tests.support.compare import assert_rows
from tests.support.plain import group_by_key, leaders

PUPILS = [f"pupil {i}" for i in range(25)]
FANS = [f"fan {i}" for i in range(32)]
CONSORTIUM = [f"partner {i}" for i in range(6)]


@pytest.fixture(autouse=True)
def low_thresholds(monkeypatch):
    monkeypatch.setattr(model, "WIDE_ABOVE", 5)
    monkeypatch.setattr(model, "FEW_WIDE_EDGES", 0)
    monkeypatch.setattr(matches, "HUB_ABOVE", 30)


def actual_suggestions(spark, teams):
    credits_df = materialize(
        spark.createDataFrame(
            [(team,) for team in teams], "members array<string>"
        ).coalesce(1)
    )
    return suggest_collaborators(model.coauthor_graph(credits_df))


def expected_suggestions(teams):
    coauthors = dict(
        group_by_key(pair for team in teams for pair in permutations(team, 2))
    )
    rows = []
    for member, neighbors in coauthors.items():
        common_counts = {
            other: len(neighbors & coauthors[other])
            for other in coauthors.keys() - neighbors - {member}
        }
        rows += [(member, *row) for row in leaders(common_counts, 5) if row[2] >= 2]
    return rows


def test_pairs_with_too_few_common_coauthors_are_not_materialized(spark, stored_steps):
    teams = [
        CONSORTIUM,
        *(["mentor", pupil] for pupil in PUPILS),
        *(["tutor", pupil] for pupil in PUPILS[:3]),
    ]
    teams += [[PUPILS[0], partner] for partner in CONSORTIUM[:2]]
    assert_rows(actual_suggestions(spark, teams), expected_suggestions(teams))
    assert (
        max(row_count for _, row_count in stored_steps)
        < len(PUPILS) * (len(PUPILS) - 1) / 2
    )


def test_hub_search_does_not_rescore_pairs(spark, monkeypatch):
    teams = [[hub, fan] for hub in ("star", "idol") for fan in FANS + CONSORTIUM[:2]]
    teams += [
        CONSORTIUM,
        FANS[:2],
        [FANS[0], "mentor"],
        [FANS[9], "mentor"],
        [FANS[3], *CONSORTIUM[2:4]],
    ]
    calls, original_score = [], matches._score_parties

    def spy_score(*args):
        calls.append(args)
        return original_score(*args)

    monkeypatch.setattr(matches, "_score_parties", spy_score)
    assert_rows(actual_suggestions(spark, teams), expected_suggestions(teams))
    assert len(calls) == 1


def test_null_empty_and_duplicate_records_do_not_affect_suggestions(spark):
    teams = [CONSORTIUM, ["mentor", *CONSORTIUM[:2]], ["tutor", *CONSORTIUM[:2]]]
    rows = [
        (record_id, team + team[:1] + [None, ""], "V")
        for record_id, team in zip([None, 1, 2], teams)
    ]
    rows += [
        (3, None, "V"),
        (4, [], "V"),
        (5, ["mentor", "tutor"], None),
        (6, ["mentor"], ""),
    ]
    parsed_df = spark.createDataFrame(
        rows * 2, "record_id bigint, names array<string>, venue string"
    )
    roster_rows = [(name, name) for name in ["mentor", "tutor", *CONSORTIUM]]
    credits_df = filter_with_venue(
        credit_members(
            parsed_df, spark.createDataFrame(roster_rows, ["alias", "primary_name"])
        )
    )
    assert_rows(
        suggest_collaborators(model.coauthor_graph(credits_df)),
        expected_suggestions(teams),
    )
    assert_rows(actual_suggestions(spark, []), [])

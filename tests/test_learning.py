"""Tests for which inputs should and should not affect model predictions. All names are synthetic."""

import os
import random
from collections import Counter

import pytest

from quillrank.functions import records
from quillrank.graph import model
from quillrank.learning import votes
from quillrank.learning.future_coauthors import predict_coauthors
from quillrank.learning.name_matching import fit_name_matcher, score_name_pairs
from quillrank.learning.paper_venues import VenueClassifier
from quillrank.learning.venue_recommendations import recommend_venues
from quillrank.plans.bibliography import Bibliography
from quillrank.workspace import materialize
from tests.support.compare import assert_rows, assert_same, collect_rows
from tests.support.plain import leaders


def test_name_match_score_is_symmetric(spark, awkward):
    labels_df = Bibliography(spark, awkward.folder).table("name_verdicts")
    matcher = fit_name_matcher(labels_df.dropna())
    swapped_df = labels_df.selectExpr(
        "verdict_id", "name_b AS name_a", "name_a AS name_b"
    )
    forward_df, reverse_df = (
        score_name_pairs(df, matcher).select("verdict_id", "score")
        for df in (labels_df, swapped_df)
    )
    assert sorted(collect_rows(forward_df)) == sorted(collect_rows(reverse_df))


@pytest.mark.parametrize("forecast", [predict_coauthors, recommend_venues])
def test_data_after_cutoff_year_does_not_leak_into_forecast(spark, awkward, forecast):
    credits_df = (
        Bibliography(spark, awkward.folder)
        .credits(records.year())
        .filter("size(members) < 10")
    )
    full_data_predictions = collect_rows(forecast(credits_df, 2020)[0])
    assert full_data_predictions
    assert_rows(
        forecast(credits_df.filter("pub_year <= 2020"), 2020)[0], full_data_predictions
    )


def test_forecast_is_independent_of_wide_record_representation(spark, monkeypatch):
    credits_df = Bibliography(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01").credits(
        records.year()
    )
    members = sorted(
        {
            member
            for (authors,) in collect_rows(credits_df.select("members"))
            for member in authors
        }
    )
    wide_rows = [(-1, "Colliders", 2019, random.Random(0).sample(members, 223))]
    wide_df = spark.createDataFrame(
        wide_rows, "record_id bigint, venue string, pub_year int, members array<string>"
    )
    credits_df, forecasts = materialize(credits_df.unionByName(wide_df)), []
    for edge_threshold in (0, 10**9):
        monkeypatch.setattr(model, "FEW_WIDE_EDGES", edge_threshold)
        predictions_df, hit_rate = predict_coauthors(credits_df, 2020)
        assert hit_rate.hits >= 0.35 * hit_rate.cases > 0
        forecasts.append(collect_rows(predictions_df))
    assert_same(*forecasts)


def test_top_venues_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(votes, "FIRST_DEPTH", 3)
    rng = random.Random(2)
    samples = [
        (feature, int(rng.paretovariate(0.4)))
        for feature in range(12)
        for _ in range(4 * feature)
    ]
    observations = [
        (feature, f"v{value * feature % 23}", 1) for feature, value in samples
    ]
    features = [
        (paper, feature, 1.0)
        for paper in range(60)
        for feature in rng.sample(range(14), rng.randint(1, 5))
    ]
    excluded = {
        (paper, f"v{rng.randrange(23)}") for paper in range(60) for _ in range(4)
    }
    votes_df = votes.learn_votes(
        spark.createDataFrame(observations, ["clue", "venue", "weight"])
    )
    all_votes = collect_rows(votes_df)
    totals = {paper: Counter() for paper in range(60)}
    for paper, feature, _ in features:
        venue_votes = {
            venue: vote
            for key, venue, vote, _ in all_votes
            if key == feature and (paper, venue) not in excluded
        }
        totals[paper].update(
            {venue: int(vote * 1e9 + 0.5) + 1 for venue, vote in venue_votes.items()}
        )
    expected = [
        (paper, position, venue)
        for paper, scores in totals.items()
        for position, venue, _ in leaders(scores, 3)
    ]
    features_df = spark.createDataFrame(features, ["paper", "clue", "weight"])
    actual_df = votes.leading_venues(
        features_df,
        votes_df,
        "paper",
        3,
        spark.createDataFrame(list(excluded), ["paper", "venue"]),
    )
    assert_rows(actual_df.drop("score"), expected)


def test_classifier_uses_author_feature_spanning_300_venues(spark):
    papers = [("", ["Ina Arvo"], f"Niche {i:03d}") for i in [*range(300), 299]]
    papers += [("", ["Joss Belk"], f"Popular {i % 5}") for i in range(400)]
    classifier = VenueClassifier.fit(
        spark.createDataFrame(papers, ["title", "names", "venue"])
    )
    unlabeled_df = spark.createDataFrame(
        [(1, "", ["Ina Arvo"]), (2, "", ["Newcomer"])], ["record_id", "title", "names"]
    )
    expected = [
        (1, ["Niche 299", "Niche 000", "Niche 001"]),
        (2, ["Popular 0", "Popular 1", "Popular 2"]),
    ]
    assert_rows(classifier.predict(unlabeled_df), expected)


def recommended_venues(spark, member, papers):
    """Return the member's recommended venues in rank order, after adding six popular distractor venues to ``papers``."""
    distractors = [([f"Loner {i}"], f"Popular {i % 6}") for i in range(24)]
    rows = [
        (record_id, venue, 2020, authors)
        for record_id, (authors, venue) in enumerate(papers + distractors)
    ]
    credits_df = spark.createDataFrame(
        rows, "record_id bigint, venue string, pub_year int, members array<string>"
    )
    return [
        venue
        for name, _, venue, _ in sorted(
            collect_rows(recommend_venues(credits_df, 2020).venues)
        )
        if name == member
    ]


def test_all_coauthors_contribute_to_recommendations_when_one_is_a_hub(spark):
    papers = [
        (["Ina", "Hub", "Joss", "Kai", "Lou"], "Shared"),
        *[(["Hub"], "Journal of Hub")] * 20,
    ]
    papers += [([name], f"Journal of {name}") for name in ("Joss", "Kai", "Lou")] * 3
    # Dilute the shared venue's signal so that only co-author votes can rank the co-authors' journals at the top.
    papers += [(["Regular"], "Shared")] * 200
    expected = {f"Journal of {name}" for name in ("Hub", "Joss", "Kai", "Lou")}
    assert set(recommended_venues(spark, "Ina", papers)[:4]) == expected


def test_recommends_primary_venue_of_author_who_shares_a_venue(spark):
    papers = [
        (["Ina"], "Workshop"),
        (["Joss"], "Workshop"),
        *[(["Joss"], "Journal of Joss")] * 3,
    ]
    assert recommended_venues(spark, "Ina", papers)[0] == "Journal of Joss"


def lab_papers(lab, author, count):
    """Generate papers by ``author`` with two or three co-authors from ``lab``; every third paper is a preprint."""
    rng = random.Random(f"{lab} {author}")
    lab_members = [f"{lab} {i}" for i in range(4)]
    venues = [f"Journal of {lab}", f"Letters of {lab}", "Preprints"]
    return [
        ([author, *rng.sample(lab_members, rng.randint(2, 3))], venues[i % 3])
        for i in range(count)
    ]


PHYSICIST = lab_papers("Optics", "Ina", 9)
BOTANIST = lab_papers("Ferns", "I. Arvo", 6)
UNRELATED_PAPERS = [(["Ina", "Passer-by"], "Elsewhere")]
CROSS_LAB_PAPERS = [
    paper for lab in range(8) for paper in lab_papers(f"Lab {lab}", "Joss", 5)
]
NAME_COLLISION_PAPERS = [(["Ina Arvo #2", "Joss"], "Annals")]
BACKGROUND_PUBLICATIONS = [([f"Solo {i}"], "Preprints") for i in range(300)]
AUTHOR_ALIASES = [("Ina", "Ina Arvo"), ("I. Arvo", "Ina Arvo")]
AUTHOR_ALIASES += [
    (name, name) for name in ("Joss", "Ina Arvo #2", "Optics 0", "Ferns 0")
]

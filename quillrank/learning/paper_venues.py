"""Predict a paper's venue from its title tokens and contributor names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from quillrank.functions.text import tokenize_title
from quillrank.learning.votes import leading_venues, learn_votes

# A feature shared by all papers acts as a prior, padding short prediction lists with frequent venues.
_PRIOR_FEATURE = 0
_PRIOR_FEATURE_WEIGHT = 0.01
# Authors publish at many venues while a topic is specific to a few, so title words outweigh names.
_WORD_WEIGHT = 2.0


@dataclass(frozen=True)
class VenueClassifier:
    """A weighted-vote classifier. ``votes`` contains the venue scores for each word and name feature."""

    votes: DataFrame

    @classmethod
    def fit(cls, papers: DataFrame, smoothing: float = 2) -> VenueClassifier:
        """Fit the classifier on one ``title, names, venue`` row per paper."""
        return cls(
            learn_votes(
                _extract_features(papers, "venue").withColumn("weight", lit(1)),
                smoothing,
            )
        )

    def most_frequent(self, top_n: int = 3) -> list[str]:
        """Return the ``top_n`` venues by paper count."""
        top_venues = self.votes.filter(
            (col("clue") == _PRIOR_FEATURE) & (col("position") < top_n)
        )
        return [row.venue for row in top_venues.orderBy("position").collect()]

    def predict(self, papers: DataFrame, top_n: int = 3) -> DataFrame:
        """Return ``record_id, venues``, most likely venue first, for distinct ``record_id, title, names`` rows."""
        top_venues = leading_venues(
            _extract_features(papers, "record_id"), self.votes, "record_id", top_n
        )
        sorted_venues = sort_array(collect_list(struct("place", "venue")))["venue"]
        predictions = top_venues.groupBy("record_id").agg(sorted_venues.alias("voted"))
        venues = coalesce("voted", array()).alias("venues")
        return papers.join(predictions, "record_id", "left").select("record_id", venues)


def _extract_features(papers: DataFrame, passthrough_col: str) -> DataFrame:
    """Return ``clue, weight`` for each word and name, where ``clue`` is a 64-bit feature hash.

    Names are hashed with a prefix to distinguish them from identical title words.
    """

    def build_feature(key: Column, weight: float) -> Column:
        return struct(key.cast("bigint").alias("clue"), lit(weight).alias("weight"))

    words = transform(
        tokenize_title("title"),
        lambda word: build_feature(xxhash64(word), _WORD_WEIGHT),
    )
    names = transform(
        "names", lambda name: build_feature(xxhash64(lit("name"), name), 1.0)
    )
    return papers.select(
        passthrough_col,
        inline(
            concat(
                words,
                names,
                array(build_feature(lit(_PRIOR_FEATURE), _PRIOR_FEATURE_WEIGHT)),
            )
        ),
    )

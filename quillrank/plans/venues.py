"""Queries about venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillrank.filesystem import replacement_for
from quillrank.functions import records
from quillrank.operators import similarity, spelling, venues
from quillrank.plans.bibliography import Bibliography
from quillrank.ranking.walks import estimate_absorption
from quillrank.workspace import new_folder


def name_venue_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find venues that match a roster name and so merge with that person or appear in the wrong report."""
    tables = Bibliography(spark, sf_dir)
    return venues.find_venue_name_collisions(tables.credits(), tables.roster)


def venue_spelling_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find venues whose rank is split across spelling variants, and pick a canonical spelling for each."""
    return spelling.venue_variants(Bibliography(spark, sf_dir).parsed())


def venue_year_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count member publications, active members and first-time members per venue and year."""
    return venues.yearly_trends(Bibliography(spark, sf_dir).credits(records.year()))


def similar_venues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each venue's five most similar venues by member overlap."""
    return similarity.find_similar_venues(
        venues.member_venues(Bibliography(spark, sf_dir).credits())
    )


def approx_venue_authors(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each venue's distinct author count, per year and overall, from persisted mergeable sketches."""
    sketches = venues.build_author_sketches(
        Bibliography(spark, sf_dir).parsed(records.year())
    )
    sketch_dir = f"{output or new_folder(spark, 'sketches')}/author_sketches"
    with replacement_for(spark, sketch_dir) as staging_dir:
        sketches.write.parquet(staging_dir)
    return venues.estimate_author_counts(
        spark.read.schema(sketches.schema).parquet(sketch_dir)
    )


def approx_dominant_venues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter venues, which account for a large share of all records."""
    return venues.dominant_venues(Bibliography(spark, sf_dir).parsed())


def approx_venue_affinity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which venues absorb most of each member's rank."""
    return estimate_absorption(Bibliography(spark, sf_dir).graph()).toDF(
        "member", "venue", "affinity"
    )

"""Statistics about venues."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
)

from quillrank.operators.credits import explode_members, filter_with_venue
from quillrank.operators.roster import distinct_members

_COUNTERS_PER_REPORTED_VENUE = 16


def member_venues(credits: DataFrame) -> DataFrame:
    """Return distinct ``member, venue`` pairs for the venues each member has published in."""
    return (
        explode_members(filter_with_venue(credits)).select("member", "venue").distinct()
    )


def leading_venues(ranks: DataFrame, roster: DataFrame, top_n: int = 100) -> DataFrame:
    """Return ``place, venue, rank`` for the top-ranked nodes that are not roster aliases.

    Ranks are compared to six decimal places so that floating-point summation order cannot affect the ordering.
    """
    sort_keys = [F.round("rank", 6).desc(), col("node")]
    top_venues = (
        ranks.join(roster.selectExpr("alias AS node"), "node", "left_anti")
        .orderBy(*sort_keys)
        .limit(top_n)
    )
    return top_venues.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("place"),
        col("node").alias("venue"),
        "rank",
    )


def yearly_trends(credits: DataFrame) -> DataFrame:
    """Compute records, active members, first-time members and share of the year's records per venue and year."""
    valid_credits = credits.dropna(subset=["venue", "pub_year"])
    record_counts = valid_credits.groupBy("venue", "pub_year").agg(
        count("*").alias("records")
    )
    # Years have four digits, which bounds the size of both each member's year set and the broadcast totals.
    yearly_totals = valid_credits.groupBy("pub_year").agg(count("*").alias("total"))
    active_years = (
        explode_members(valid_credits)
        .groupBy("venue", "member")
        .agg(collect_set("pub_year").alias("years"))
    )
    member_counts = (
        active_years.select(
            "venue",
            array_min("years").alias("debut"),
            explode("years").alias("pub_year"),
        )
        .groupBy("venue", "pub_year")
        .agg(
            count("*").alias("members"),
            count_if(col("pub_year") == col("debut")).alias("newcomers"),
        )
    )
    return (
        record_counts.join(member_counts, ["venue", "pub_year"])
        .join(broadcast(yearly_totals), "pub_year")
        .selectExpr(
            "venue",
            "pub_year",
            "records",
            "members",
            "newcomers",
            "records / total AS share",
        )
    )


def find_venue_name_collisions(credits: DataFrame, roster: DataFrame) -> DataFrame:
    """Find venues whose name matches an alias or member, counting their records and those that cause a self-loop."""
    venue_counts = (
        filter_with_venue(credits)
        .groupBy("venue")
        .agg(
            count("*").alias("records"),
            expr("count_if(array_contains(members, venue)) AS self_link_records"),
        )
    )
    roster_names = roster.selectExpr("alias AS venue", "true AS is_alias").join(
        distinct_members(roster).selectExpr("member AS venue", "true AS is_member"),
        "venue",
        "full",
    )
    return roster_names.fillna(False).join(venue_counts, "venue")


def build_author_sketches(parsed: DataFrame, precision: int = 14) -> DataFrame:
    """Return ``venue, pub_year, sketch`` with a HyperLogLog of the non-empty ``names``. Duplicates have no effect."""
    mentions = parsed.select(
        "venue", "pub_year", explode_outer("names").alias("name")
    ).filter("name <> ''")
    return (
        mentions.dropna()
        .groupBy("venue", "pub_year")
        .agg(hll_sketch_agg("name", precision).alias("sketch"))
    )


def estimate_author_counts(sketches: DataFrame) -> DataFrame:
    """Return ``venue, period, authors`` estimates for each year and, by merging the sketches, for period ``all``."""
    yearly = sketches.select(
        "venue", format_string("%04d", "pub_year").alias("period"), "sketch"
    )
    overall = sketches.groupBy("venue").agg(
        lit("all").alias("period"), hll_union_agg("sketch").alias("sketch")
    )
    return yearly.union(overall).select(
        "venue", "period", hll_sketch_estimate("sketch").alias("authors")
    )


def dominant_venues(parsed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return ``venue, records`` for the heavy-hitter venues, with approximate counts.

    Includes every venue with at least ``min_share`` of the records and none with less than half that.
    One frequent-items sketch per task avoids a shuffle by venue. It has enough counters to keep the
    error below a quarter of ``min_share``, regardless of row order.
    """
    threshold = 0.75 * min_share
    max_venues = math.ceil(2 / min_share)
    sketch = expr(
        f"approx_top_k(venue, {max_venues}, {max_venues * _COUNTERS_PER_REPORTED_VENUE}) AS leaders"
    )
    summary = (
        parsed.select("record_id", "venue")
        .dropna()
        .distinct()
        .agg(sketch, count("*").alias("total"))
    )
    heavy_hitters = summary.select("total", inline("leaders")).filter(
        col("count") >= threshold * col("total")
    )
    return heavy_hitters.selectExpr("item AS venue", "count AS records")

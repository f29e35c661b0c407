"""Exact top-N set overlap search that tolerates skewed item frequencies.

A self-join on item is quadratic for a *hub*, an item with a very large number of owners. Hubs are
therefore moved into pools, one per distinct combination of hubs, and overlaps are computed between
parts instead of owners. Owners with the same pools form an equivalence *class*. They have identical
pool overlaps, so the search runs once per class, and only the first few owners of a class in
tie-break order are candidates for other owners.

Even so, hubs are searched last. Matches are first found through non-hub items and fully scored, which
gives each owner a score threshold. Only pools whose hubs alone could reach a threshold are searched further.
Pools with few hubs are compared only with the top-ranked pools that contain each subset of those hubs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from quillrank.graph.overlaps import with_similarity
from quillrank.graph.sets import SetFamily
from quillrank.operators.numbering import (
    top_n_per_group,
    group_equal_sets,
    join_top_n,
    with_position,
    with_ids,
)
from quillrank.operators.tiles import salted_join, salted_self_join
from quillrank.workspace import materialize

HUB_ABOVE = 1024
SMALL_HUB_COUNT = 8
_ROUNDING_TOLERANCE = 1e-9

# Part pairs that can contribute to two parties' overlap, besides (own_a, own_b). Hubs occur only in hub pools.
_POOL_TERMS = (
    "own_a, pool_b",
    "pool_a, own_b",
    "pool_a, pool_b",
    "hub_pool_a, hub_pool_b",
)
_HAS_POOL_TERM = "pool_a IS NOT NULL OR pool_b IS NOT NULL OR (hub_pool_a IS NOT NULL AND hub_pool_b IS NOT NULL)"
_OVERLAP_COLUMNS = ("part_a", "part_b", "shared", "linked")


@dataclass(frozen=True)
class MatchRule:
    """Filtering and ranking criteria for matches.

    Matches are ranked by shared items, or by Jaccard similarity if ``by_similarity``, and then by name.
    ``skip_linked`` applies to neighbour sets of a symmetric graph, and excludes an owner's existing neighbours.
    """

    places: int
    min_shared: int = 1
    by_similarity: bool = False
    skip_linked: bool = False

    @property
    def tie_order(self) -> list[str]:
        """Tie-break columns for matches with equal overlap."""
        return ["size", "node"] if self.by_similarity else ["node"]

    def depth(self, links: Column) -> Column:
        """Return the number of candidates needed to fill the top N after excluding self-matches and linked nodes."""
        return ((links if self.skip_linked else lit(0)) + self.places + 1).alias(
            "depth"
        )

    def choose(self, overlaps: DataFrame, owners: DataFrame) -> DataFrame:
        """Select each owner's top matches from rows of two owner ids, their overlap and a linked flag."""
        eligible = overlaps.toDF("id_a", "id_b", "shared", "linked").filter(
            "id_a <> id_b AND NOT linked"
        )
        scored = with_similarity(
            eligible.filter(col("shared") >= self.min_shared), owners
        )
        order = [desc("similarity" if self.by_similarity else "shared"), "node_b"]
        return top_n_per_group(scored, ["id_a"], order, self.places)

    def least_to_place(self) -> Column:
        """Return the minimum overlap needed to enter an owner's top N.

        Reads the owner's ``size`` and the ``shared, similarity`` of its Nth match, which are null if it has none.
        """
        threshold = (
            col("similarity") * col("size") * (1 - _ROUNDING_TOLERANCE)
            if self.by_similarity
            else col("shared")
        )
        return greatest(threshold, lit(self.min_shared))


@dataclass(frozen=True)
class _PartialScores:
    """Intermediate results that are computed before the hub search and remain valid after it.

    ``leaders`` holds each owner's top direct matches, and ``linked`` the pairs to exclude from class-level
    matches. ``with_classes`` holds the scores where the seeker or the target is a class.
    ``queues`` ranks the ``enrolled`` owners of each of the ``classes`` in tie-break order.
    """

    leaders: DataFrame
    linked: DataFrame
    with_classes: DataFrame
    classes: DataFrame
    enrolled: DataFrame
    queues: DataFrame


def find_top_matches(
    family: SetFamily, rule: MatchRule, item_weights: DataFrame | None = None
) -> DataFrame:
    """Return the top matches of each set as ``node_a, place, node_b, shared, similarity``.

    Each item adds 1 to ``shared``, unless ``item_weights`` (``item, worth``) gives every item a positive
    integer weight.
    """

    def with_item_weights(items: DataFrame) -> DataFrame:
        return (
            items.withColumn("worth", lit(1))
            if item_weights is None
            else items.join(item_weights, "item")
        )

    hubs = materialize(
        family.items.groupBy("item").count().filter(col("count") > HUB_ABOVE)
    )
    non_hub_items = family.items.join(hubs, "item", "left_anti").withColumn(
        "crowd", lit(1)
    )
    overlaps = _compute_part_overlaps(
        with_item_weights(non_hub_items), family.items if rule.skip_linked else None
    )
    if not hubs.isEmpty():
        top_matches = _find_top_matches_with_hubs(
            family, hubs, overlaps, rule, with_item_weights
        )
    elif family.has_pools:
        owners = family.owners.withColumn("hub_pool", lit(None).cast("bigint"))
        top_matches = rule.choose(
            _compute_owner_overlaps(
                owners, _score_overlaps(owners, overlaps, rule), rule
            ),
            owners,
        )
    else:
        top_matches = rule.choose(_symmetrize_overlaps(overlaps), family.owners)
    return top_matches.select("node_a", "place", "node_b", "shared", "similarity")


def _find_top_matches_with_hubs(
    family: SetFamily,
    hubs: DataFrame,
    overlaps: DataFrame,
    rule: MatchRule,
    with_item_weights: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the top matches, given the ``overlaps`` on non-hub items."""
    hub_pools, hub_items = _build_hub_pools(family, hubs)
    owners = materialize(family.owners.join(hub_pools, "id", "left"))

    def look_up_hubs(pool_pairs: DataFrame) -> DataFrame:
        common_items = with_item_weights(
            SetFamily(owners, hub_items).common_items(pool_pairs)
        )
        return common_items.groupBy("part_a", "part_b").agg(F.sum("worth"), lit(False))

    scores = _score_overlaps(owners, overlaps, rule, look_up_hubs)
    top_matches = materialize(
        rule.choose(_compute_owner_overlaps(owners, scores, rule), owners)
    )
    thresholds = top_matches.filter(col("place") == rule.places).selectExpr(
        "id_a AS id", "shared", "similarity"
    )
    pool_thresholds = owners.join(thresholds, "id", "left").groupBy(
        col("hub_pool").alias("part")
    )
    pool_thresholds = pool_thresholds.agg(
        F.min(rule.least_to_place()).alias("bar"),
        F.min(struct(*rule.tie_order)).alias("first_owner"),
        rule.depth(F.max("size")),
    )
    upper_bounds = (
        with_item_weights(hub_items)
        .groupBy("part")
        .agg(F.sum("worth").alias("offer"), count("*").alias("hubs"))
    )
    pools = materialize(pool_thresholds.join(upper_bounds, "part"))
    if pools.filter("offer >= bar").isEmpty():
        return top_matches
    hub_overlaps = _search_hubs(
        materialize(with_item_weights(hub_items).join(pools, "part"))
    )
    class_scores = scores.with_classes.unionByName(
        _score_hub_classes(scores.classes, hub_overlaps, rule)
    )
    return rule.choose(
        _compute_owner_overlaps(
            owners, replace(scores, with_classes=class_scores), rule
        ),
        owners,
    )


def _search_hubs(items: DataFrame) -> DataFrame:
    """Return candidate ``part_a, part_b, shared, linked`` rows for hub pools that can reach their threshold."""
    items = items.join(
        materialize(items.groupBy("item").agg(count("*").alias("crowd"))), "item"
    )
    is_small = col("hubs") <= SMALL_HUB_COUNT
    can_qualify = expr("offer >= bar")

    def join_on_item(seeker_filter: Column, target_filter: Column) -> DataFrame:
        sides = (
            items.filter(condition).select("item", "part", "worth", "crowd")
            for condition in (seeker_filter, target_filter)
        )
        return salted_join(*sides, "item", "part")

    pairs = join_on_item(can_qualify & ~is_small, lit(True)).union(
        join_on_item(can_qualify & is_small, ~is_small)
    )
    large_pool_overlaps = pairs.groupBy("part_a", "part_b").agg(
        F.sum("worth_a").alias("shared")
    )
    return materialize(
        large_pool_overlaps.union(
            _find_small_pool_overlaps(items.filter(is_small))
        ).withColumn("linked", lit(False))
    )


def _find_small_pool_overlaps(items: DataFrame) -> DataFrame:
    """Return ``part_a, part_b, shared`` without a full self-join of the pools that contain each hub.

    For each combination of hubs, the pools that contain it are ranked by their first owner. A pool that shares
    only this combination with a seeker cannot beat higher-ranked pools, so the top of each ranking is enough.
    """
    pools = items.groupBy("part", "bar", "first_owner", "depth")
    pools = pools.agg(sort_array(collect_list(struct("item", "worth"))).alias("held"))
    combinations = materialize(
        pools.withColumn(
            "mask", expr("explode(sequence(1, shiftleft(1, size(held)) - 1))")
        )
        .withColumn(
            "combination", expr("filter(held, (hub, i) -> getbit(mask, i) = 1)")
        )
        .withColumn(
            "shared",
            expr("aggregate(combination, 0L, (total, hub) -> total + hub.worth)"),
        )
        .select(
            "part",
            "bar",
            "first_owner",
            "depth",
            "shared",
            col("combination.item").alias("combination"),
        )
    )
    candidates = combinations.select(
        "combination", "first_owner", col("part").alias("part_b")
    )
    ranked_candidates = with_position(candidates, ["first_owner"], ["combination"])
    matches = join_top_n(
        combinations.filter("shared >= bar").drop("first_owner"),
        ranked_candidates,
        ["combination"],
    )
    # A pool that ranks near the top for one combination also does so for its full intersection with the seeker.
    return matches.groupBy("part", "part_b").agg(F.max("shared"))


def _build_hub_pools(family: SetFamily, hubs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``id, hub_pool`` for the owners of hubs, and the items of those pools. Pool ids are negative and odd."""
    owner_hubs = (
        family.items.join(hubs, "item", "left_semi")
        .join(family.parts(), "part")
        .groupBy("id", "item")
    )
    owner_hubs = materialize(
        owner_hubs.agg(F.sum("weight").alias("weight")).filter("weight > 0")
    )
    pools = group_equal_sets(owner_hubs, ["id"], "item").select(
        "id", (-3 - 2 * col("group")).alias("hub_pool")
    )
    return pools, materialize(
        owner_hubs.join(pools, "id")
        .selectExpr("hub_pool AS part", "item", "weight")
        .distinct()
    )


def _compute_part_overlaps(items: DataFrame, links: DataFrame | None) -> DataFrame:
    """Return ``part_a, part_b, shared, linked`` with ``part_a <= part_b``, for parts that share an item or a link."""
    terms = salted_self_join(items, "item", "part").selectExpr(
        "part_a", "part_b", "weight_a * weight_b * worth_a AS shared", "false AS linked"
    )
    if links is not None:
        terms = terms.union(
            links.filter("part <= item").selectExpr("part", "item", "0", "true")
        )
    return terms.groupBy("part_a", "part_b").agg(
        F.sum("shared").alias("shared"), bool_or("linked").alias("linked")
    )


def _symmetrize_overlaps(overlaps: DataFrame) -> DataFrame:
    """Return ``part_a, part_b, shared, linked`` with each pair in both directions."""
    exploded = overlaps.withColumn(
        "one", explode(array_distinct(array("part_a", "part_b")))
    )
    return exploded.selectExpr("one", "part_a + part_b - one", "shared", "linked").toDF(
        *_OVERLAP_COLUMNS
    )


def _score_overlaps(
    owners: DataFrame,
    overlaps: DataFrame,
    rule: MatchRule,
    look_up_hubs: Callable | None = None,
) -> _PartialScores:
    """Score the candidate pairs in ``overlaps``. ``look_up_hubs`` returns the overlaps of given hub pool pairs."""
    pooled_owners = materialize(owners.dropna("all", subset=["hub_pool", "pool"]))
    classes, class_members = _build_owner_classes(pooled_owners, rule)
    overlaps = _filter_relevant_overlaps(overlaps, pooled_owners, rule)
    scored = _score_parties(owners, classes, overlaps, rule, look_up_hubs)
    is_owner_pair = expr("seeker >= 0 AND target >= 0")
    complete_overlaps = overlaps.filter(
        f"part_a >= 0 AND NOT ({_HAS_POOL_TERM})"
    ).select(*_OVERLAP_COLUMNS)
    direct_overlaps = _symmetrize_overlaps(
        complete_overlaps.union(scored.filter(is_owner_pair).drop("depth"))
    )
    top_matches = rule.choose(direct_overlaps, owners).selectExpr(
        "id_a AS seeker", "id_b AS target", "shared", "false AS linked"
    )
    ranked_members = with_position(
        class_members.selectExpr("party AS target", "id", "size", "node"),
        rule.tie_order,
        ["target"],
    )
    return _PartialScores(
        materialize(top_matches),
        direct_overlaps.filter("linked"),
        scored.filter(~is_owner_pair),
        classes,
        class_members,
        ranked_members,
    )


def _filter_relevant_overlaps(
    overlaps: DataFrame, pooled_owners: DataFrame, rule: MatchRule
) -> DataFrame:
    """Materialize the ``overlaps`` that can affect a match, with the ``hub_pool`` and ``pool`` of each side's owner.

    Two owners without a pool term overlap only in their own parts, usually by less than ``min_shared``. A link
    between them matters only if one belongs to a class, through which they could still be matched.
    """
    overlaps = overlaps.filter("part_a < 0 OR part_a <> part_b")
    for side in "ab":
        pools = pooled_owners.selectExpr(
            f"id AS part_{side}", f"hub_pool AS hub_pool_{side}", f"pool AS pool_{side}"
        )
        overlaps = overlaps.join(pools, f"part_{side}", "left")
    direct_condition = f"if(linked, coalesce(hub_pool_a, hub_pool_b) IS NOT NULL, shared >= {rule.min_shared})"
    return materialize(
        overlaps.filter(f"part_a < 0 OR {_HAS_POOL_TERM} OR {direct_condition}")
    )


def _compute_owner_overlaps(
    owners: DataFrame, scores: _PartialScores, rule: MatchRule
) -> DataFrame:
    """Return ``seeker, target, shared, linked`` for a superset of the top matches.

    Only pairs outside the top matches can be undercounted.
    """
    direct_matches = scores.leaders
    target_classes = scores.with_classes.filter("target < 0 AND NOT linked")
    if not rule.by_similarity:
        thresholds = direct_matches.groupBy("seeker").agg(
            when(count("*") == rule.places, F.min("shared")).alias("bar")
        )
        target_classes = target_classes.join(thresholds, "seeker", "left").filter(
            "shared >= coalesce(bar, 0)"
        )
    member_matches = join_top_n(target_classes, scores.queues, ["target"])
    member_matches = materialize(
        member_matches.selectExpr("seeker", "id AS target", "shared", "linked")
    )

    class_matches = (
        scores.with_classes.filter("target >= 0")
        .drop("depth")
        .union(member_matches.filter("seeker < 0"))
    )
    expanded_matches = _expand_class_matches(
        _merge_matches(class_matches).filter("NOT linked"),
        owners,
        scores.enrolled,
        rule,
    )
    return _merge_matches(
        direct_matches.union(scores.linked)
        .union(member_matches.filter("seeker >= 0"))
        .union(expanded_matches)
    )


def _build_owner_classes(
    owners: DataFrame, rule: MatchRule
) -> tuple[DataFrame, DataFrame]:
    """Return ``party, hub_pool, pool, depth`` for each class, and the owners with their class id in ``party``.

    An owner with both kinds of pool is also a secondary member (``is_guest``) of the class for its hub pool
    alone, so that owners sharing only hubs with it can match it.
    """
    secondary_members = owners.dropna(subset=["hub_pool", "pool"]).withColumns(
        {"pool": lit(None), "is_guest": lit(True)}
    )
    class_members = (
        owners.dropna("all", subset=["hub_pool", "pool"])
        .withColumn("is_guest", lit(False))
        .union(secondary_members)
    )
    class_members = class_members.withColumn("pools", struct("hub_pool", "pool"))
    classes = with_ids(class_members.groupBy("pools").agg(rule.depth(F.max("size"))))
    classes = classes.selectExpr("-1 - id AS party", "pools", "depth")
    return classes.select("party", "pools.*", "depth"), class_members.join(
        classes.drop("depth"), "pools"
    )


def _score_parties(
    owners: DataFrame,
    classes: DataFrame,
    overlaps: DataFrame,
    rule: MatchRule,
    look_up_hubs: Callable | None,
) -> DataFrame:
    """Return ``seeker, target, shared, linked`` and the seeker's ``depth`` for all candidate pairs of *parties*.

    A party is either an owner, matched through its own part, or a class, which has a negative id and is
    matched through its pools. The overlap of two parties is summed over all their parts.

    Each pair of owners appears once, lower id first and with a null ``depth``, and only if it has a pool term.
    """
    party_col, own_col, part_col = (
        col("id").alias(name) for name in ("party", "own", "part")
    )
    owner_parties = owners.select(
        party_col, "hub_pool", "pool", rule.depth(col("own_size")), own_col, part_col
    )
    seeker_classes = classes.selectExpr(
        "*", "NULL", "explode(array_compact(array(hub_pool, pool)))"
    )
    target_classes = classes.selectExpr("*", "NULL", "coalesce(pool, hub_pool)")
    pool_overlaps = materialize(_symmetrize_overlaps(overlaps.filter("part_a < 0")))
    candidates = pool_overlaps.union(_find_cross_pool_pairs(owners, pool_overlaps))
    for side, parties in {
        "a": owner_parties.union(seeker_classes),
        "b": owner_parties.union(target_classes),
    }.items():
        candidates = candidates.join(
            parties.toDF(*(f"{column}_{side}" for column in parties.columns)),
            f"part_{side}",
        )
    pair_exprs = (
        "party_a AS seeker",
        "party_b AS target",
        "if(party_b < 0, depth_a, NULL) AS depth",
    )
    pool_columns = ("hub_pool_a", "hub_pool_b", "pool_a", "pool_b")
    pool_pairs = candidates.selectExpr(
        *pair_exprs,
        "own_a",
        "own_b",
        *pool_columns,
        "0L AS own_shared",
        "false AS own_linked",
    )
    own_part_pairs = overlaps.filter(f"part_a >= 0 AND ({_HAS_POOL_TERM})")
    own_part_pairs = own_part_pairs.selectExpr(
        "part_a",
        "part_b",
        "NULL",
        "part_a",
        "part_b",
        *pool_columns,
        "shared",
        "linked",
    )
    candidates = (materialize(pool_pairs) if look_up_hubs else pool_pairs).union(
        own_part_pairs
    )
    if look_up_hubs:
        hub_pool_pairs = materialize(
            candidates.selectExpr("hub_pool_a AS part_a", "hub_pool_b AS part_b")
            .dropna()
            .distinct()
        )
        pool_overlaps = pool_overlaps.union(materialize(look_up_hubs(hub_pool_pairs)))
    scored = _add_pool_terms(candidates, pool_overlaps)
    return materialize(
        scored.filter(col("linked") | (col("shared") >= rule.min_shared))
    )


def _add_pool_terms(candidates: DataFrame, pool_overlaps: DataFrame) -> DataFrame:
    """Add pool overlaps to each pair's ``own_shared, own_linked``, giving ``seeker, target, depth, shared, linked``."""
    pair_key = ("seeker", "target", "depth")
    stack_args = ", ".join(f"{term}, {parts}" for term, parts in enumerate(_POOL_TERMS))
    stack_expr = f"stack({len(_POOL_TERMS)}, {stack_args}) AS (term, part_a, part_b)"
    terms = candidates.selectExpr(
        *pair_key, "own_shared", "own_linked", stack_expr
    ).dropna(subset=["part_a", "part_b"])
    terms = terms.join(pool_overlaps, ["part_a", "part_b"], "left").fillna(
        {"shared": 0, "linked": False}
    )
    # A pair can be generated more than once, but each term must be counted only once.
    pool_shared = sum(
        expr(f"max(if(term = {term}, shared, 0))") for term in range(len(_POOL_TERMS))
    )
    shared = F.max("own_shared") + pool_shared
    linked = expr("bool_or(own_linked OR linked)")
    return terms.groupBy(*pair_key).agg(shared.alias("shared"), linked.alias("linked"))


def _score_hub_classes(
    classes: DataFrame, hub_overlaps: DataFrame, rule: MatchRule
) -> DataFrame:
    """Score class pairs from hub pool overlaps, like :func:`_score_parties`.

    A target class matched through its hubs has no other part to add.
    """
    seekers = classes.selectExpr("hub_pool AS part_a", "party AS seeker", "depth")
    targets = classes.filter("pool IS NULL").selectExpr(
        "hub_pool AS part_b", "party AS target"
    )
    pairs = (
        hub_overlaps.filter(col("shared") >= rule.min_shared)
        .join(targets, "part_b")
        .join(seekers, "part_a")
    )
    return materialize(pairs.drop("part_a", "part_b"))


def _find_cross_pool_pairs(owners: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return zero-overlap candidate rows for owners whose own parts overlap each other's pools.

    No class-level score includes both of these terms.
    """
    pools = owners.selectExpr("id AS part_a", "pool").dropna()
    pool_overlaps = (
        overlaps.filter("part_b < 0 AND NOT linked")
        .join(pools, "part_a")
        .select("part_a", "pool", "part_b")
    )
    pool_overlaps = materialize(
        pool_overlaps.withColumn("between", sort_array(array("pool", "part_b")))
    )
    key_counts = materialize(
        pool_overlaps.groupBy("between").agg(count("*").alias("crowd"))
    )
    forward, reverse = (
        pool_overlaps.join(key_counts, "between").select(
            array(*key_columns).alias("way"), col("part_a").alias("id"), "crowd"
        )
        for key_columns in (("pool", "part_b"), ("part_b", "pool"))
    )
    pairs = salted_join(forward, reverse, "way", "id").filter("id_a < id_b")
    return materialize(
        pairs.selectExpr("id_a", "id_b", "0 AS shared", "false AS linked")
    )


def _expand_class_matches(
    class_matches: DataFrame,
    owners: DataFrame,
    class_members: DataFrame,
    rule: MatchRule,
) -> DataFrame:
    """Assign the top matches of each class to every owner in it."""
    candidates = class_matches.join(
        owners.selectExpr("id AS target", "size", "node"), "target"
    )
    # Similarity also depends on the seeker's own size, so rank separately for each number of shared items.
    partition_key = ["seeker", "shared"] if rule.by_similarity else ["seeker"]
    ranked_candidates = with_position(
        candidates, [desc("shared"), *rule.tie_order], within=partition_key
    )
    primary_members = class_members.filter("NOT is_guest").select(
        "id", col("party").alias("seeker"), rule.depth(col("own_size"))
    )
    return join_top_n(primary_members, ranked_candidates, ["seeker"]).select(
        "id", "target", "shared", "linked"
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("seeker", "target").agg(
        F.max("shared").alias("shared"), bool_or("linked").alias("linked")
    )

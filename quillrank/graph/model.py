"""The directed graph of members and venues.

A record links each of its members to its other members and to its venue. Nodes are identified by
name, so a venue and a member with the same name are the same node. Edges among the members of *wide*
records are represented implicitly; see :mod:`quillrank.graph.cohorts`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, exists, explode, size

from quillrank.graph.cohorts import Cohorts, deduplicate_links
from quillrank.graph.numbered import is_crowded, encode_teams, build_adjacency_lists
from quillrank.operators.credits import filter_with_venue
from quillrank.operators.edge_lists import build_coauthor_edges, build_venue_edges
from quillrank.operators.numbering import with_ids
from quillrank.workspace import materialize

WIDE_ABOVE = 32
# Up to this many edges across all wide records, explicit edges are cheaper than building cohorts.
FEW_WIDE_EDGES = 50_000


@dataclass(frozen=True)
class Graph:
    """A graph of explicit ``scope..., src, dst, weight`` edges plus the edges implied by ``cohorts``.

    Each value of the ``scope`` columns identifies an independent graph. ``extra_nodes`` optionally lists
    nodes to include even if they have no edges.
    """

    edges: DataFrame
    scope: tuple[str, ...] = ()
    cohorts: Cohorts | None = None
    extra_nodes: DataFrame | None = None

    @property
    def sparkSession(self) -> SparkSession:
        """The graph's session. Mirrors ``DataFrame.sparkSession`` so that helpers accept either type."""
        return self.edges.sparkSession

    def degrees(self) -> DataFrame:
        """Return the weighted degrees of every node as ``scope..., node, out_degree, in_degree``."""
        endpoints = self.edges.selectExpr(
            *self.scope,
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, outgoing, incoming)",
        )
        if self.cohorts:
            endpoints = endpoints.union(
                self.cohorts.degrees().selectExpr(
                    *self.scope, "node", "weight", "weight"
                )
            )
        if self.extra_nodes is not None:
            endpoints = endpoints.union(
                self.extra_nodes.selectExpr(*self.scope, "node", "0L", "0L")
            )
        return endpoints.groupBy(*self.scope, "node").agg(
            F.sum("outgoing").alias("out_degree"), F.sum("incoming").alias("in_degree")
        )

    def gather(self, state: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate each node's row of the materialized ``state`` with the rows of its in-neighbours.

        The ``aggregates`` must output the columns they read and be insensitive to duplicate rows,
        like a minimum or a union of sketches.
        """
        key = [*self.scope, "node"]
        messages = self.edges.selectExpr(*self.scope, "src AS node", "dst").join(
            state, key
        )
        rows = state.unionByName(messages.drop("node").withColumnRenamed("dst", "node"))
        if self.cohorts:
            cohort_state = (
                self.cohorts.seats.join(state, key)
                .groupBy(col("cohort").alias("other"))
                .agg(*aggregates)
            )
            cohort_messages = self.cohorts.meetings.select("cohort", "other").join(
                materialize(cohort_state), "other"
            )
            cohort_messages = materialize(
                cohort_messages.groupBy("cohort").agg(*aggregates)
            )
            rows = rows.unionByName(
                self.cohorts.seats.join(cohort_messages, "cohort").drop("cohort")
            )
        return rows.groupBy(*key).agg(*aggregates)


@dataclass(frozen=True)
class NumberedGraph:
    """An unweighted, integer-encoded graph optimized for ranking; see :mod:`quillrank.graph.numbered`.

    ``nodes`` is ``scope..., node, has_links, id``. ``lists`` holds the ``src, targets`` adjacency lists of most
    nodes. ``crowded`` holds the out-edges of hubs and of the members of wide records. Both use node codes.
    """

    nodes: DataFrame
    lists: DataFrame
    crowded: Graph


def build_graph(
    credits: DataFrame,
    scope: Sequence[str] = (),
    weighted: bool = False,
    numbered: bool = False,
) -> Graph | NumberedGraph:
    """Build the graph of members and venues. If ``weighted``, edges are weighted by their record count.

    Prefer ``numbered`` for an unweighted graph that is used only for ranking.
    """
    if weighted and numbered:
        raise ValueError("a numbered graph has no weights")
    teams = filter_with_venue(credits).select(*scope, "members", "venue")
    if numbered:
        return _build_numbered_graph(teams, scope)
    links, cohorts = _link_members(teams.drop("venue"), scope, weighted)
    return _assemble_graph(
        links.unionByName(build_venue_edges(teams)), cohorts, scope, weighted
    )


def coauthor_graph(credits: DataFrame, scope: Sequence[str] = ()) -> Graph:
    """Build the symmetric graph that links every pair of members who share a record."""
    return _assemble_graph(
        *_link_members(credits.select(*scope, "members"), scope), scope
    )


def graph_from_tables(memberships: DataFrame, venues: DataFrame) -> Graph:
    """Build the member and venue graph from ``record_id, member`` rows and one ``record_id, venue`` row per record.

    Memberships may contain duplicates and be heavily skewed: only narrow records are collected into arrays.
    """
    venues = filter_with_venue(venues)
    narrow, wide = memberships, None
    if not _find_wide_records(memberships).isEmpty():
        deduplicated = materialize(memberships.distinct())
        flagged = materialize(
            deduplicated.join(
                materialize(_find_wide_records(deduplicated)), "record_id", "left"
            )
        )
        narrow = flagged.filter(col("count").isNull())
        wide = materialize(flagged.dropna(subset="count").join(venues, "record_id"))
    member_lists = narrow.groupBy("record_id").agg(
        collect_set("member").alias("members")
    )
    credits = materialize(
        member_lists.join(venues, "record_id").select("members", "venue")
    )
    links = build_coauthor_edges(credits.drop("venue"), tiled=False).unionByName(
        build_venue_edges(credits)
    )
    if wide is None:
        return _assemble_graph(links, None)
    cohorts = Cohorts.of(wide.selectExpr("record_id", "member AS node"))
    return _assemble_graph(
        links.unionByName(wide.selectExpr("member AS src", "venue AS dst")), cohorts
    )


def graph_from_link_lists(link_lists: DataFrame) -> Graph:
    """Build a graph from ``node_name, neighbors`` adjacency lists, which may contain duplicates and nulls."""
    links = link_lists.select(
        col("node_name").alias("src"), explode("neighbors").alias("dst")
    ).dropna()
    edges = materialize(deduplicate_links(links, weighted=False))
    return Graph(edges, extra_nodes=link_lists.select(col("node_name").alias("node")))


def _build_numbered_graph(credits: DataFrame, scope: Sequence[str]) -> NumberedGraph:
    nodes, teams = encode_teams(credits, scope, WIDE_ABOVE)
    crowded_teams = materialize(teams.filter(exists("members", is_crowded)))
    links, cohorts = _link_members(crowded_teams.drop("venue"), ())
    links = links.unionByName(build_venue_edges(crowded_teams)).filter(
        is_crowded(col("src"))
    )
    return NumberedGraph(
        nodes, build_adjacency_lists(teams), _assemble_graph(links, cohorts)
    )


def _split_wide_records(
    records: DataFrame, column: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split records into narrow and wide by the size of the array ``column``.

    Return ``(records, None)`` if the wide records produce few enough edges to list explicitly.
    """
    is_wide = size(column) > WIDE_ABOVE
    wide_edge_count = (
        records.filter(is_wide).agg(F.sum(F.pow(size(column), 2))).first()[0] or 0
    )
    if wide_edge_count <= FEW_WIDE_EDGES:
        return records, None
    return records.filter(~is_wide), records.filter(is_wide)


def _find_wide_records(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("record_id").count().filter(col("count") > WIDE_ABOVE)


def _link_members(
    teams: DataFrame, scope: Sequence[str], weighted: bool = False
) -> tuple[DataFrame, Cohorts | None]:
    narrow, wide = _split_wide_records(teams, "members")
    links = build_coauthor_edges(narrow, tiled=False)
    if wide is None:
        return links, None
    memberships = with_ids(wide).select(
        *scope, col("id").alias("record_id"), explode("members").alias("node")
    )
    return links, Cohorts.of(memberships, scope, weighted)


def _assemble_graph(
    links: DataFrame,
    cohorts: Cohorts | None,
    scope: Sequence[str] = (),
    weighted: bool = False,
) -> Graph:
    edges = deduplicate_links(links, weighted)
    explicit_edges = (
        cohorts.without_implied(edges, scope)
        if cohorts and not weighted
        else materialize(edges)
    )
    return Graph(explicit_edges, tuple(scope), cohorts)

from collections import Counter
from itertools import pairwise
from urllib.parse import unquote

import numpy as np

from quillrank.plans import rankings
from tests.support.compare import assert_same, read_report_lines
from tests.support.plain import (
    ReferenceGraph,
    all_edges,
    edges_of,
    group_by_key,
    leaders,
    rank,
)

REPORTS = ("ranks_faculty", "ranks_venues")


def test_records_to_rank_reports(tables):
    rows = tables.result_of(
        rankings.records_to_rank_reports,
        "report string, line_no bigint, node string, rank double",
    )
    output_dir = tables.output_of(rankings.records_to_rank_reports)
    written_rows = [
        (name, line_no, *line)
        for name in REPORTS
        for line_no, line in enumerate(read_report_lines(output_dir / name), 1)
    ]
    assert_same(rows, written_rows)
    assert_same(
        [(name, node, value) for name, _, node, value in written_rows],
        tables.reported(tables.ranks),
    )


def test_rank_job_resume(tables):
    expected = [(*row, 40) for row in tables.reported(tables.ranks)]
    schema = "report string, node string, rank double, resumed_after int"
    tables.check(rankings.rank_job_resume, schema, expected)


def test_rank_by_department(tables):
    records_by_name = group_by_key(
        (name, record) for record in tables.records for name in record.names
    )
    expected = []
    for department in {line[1] for line in tables.lines}:
        roster = {
            alias: primary
            for _, alias_department, alias, primary in tables.lines
            if alias and alias_department == department
        }
        edges = set()
        for record in {record for alias in roster for record in records_by_name[alias]}:
            edges |= edges_of(
                {roster[name] for name in record.names if name in roster}, record.venue
            )
        expected += [
            (department, REPORTS[node not in roster], node, value)
            for node, value in rank(edges).items()
        ]
    tables.check(
        rankings.rank_by_department,
        "department string, report string, node string, rank double",
        expected,
    )
    output_dir = tables.output_of(rankings.rank_by_department)
    reports = {
        tuple(
            unquote(part.partition("=")[2]) for part in partition_dir.parts[-2:]
        ): read_report_lines(partition_dir)
        for partition_dir in output_dir.glob("reports/department=*/report=*")
    }
    assert reports.keys() == {
        (line[1], name) for line in tables.lines for name in REPORTS
    }
    assert_same(
        [
            (*partition_values, *line)
            for partition_values, lines in reports.items()
            for line in lines
        ],
        expected,
    )


def test_top_venues(tables):
    rounded_ranks = {
        node: round(value, 6)
        for node, value in tables.ranks.items()
        if node not in tables.roster
    }
    expected = [
        (place, venue, tables.ranks[venue])
        for place, venue, _ in leaders(rounded_ranks, 100)
    ]
    tables.check(rankings.top_venues, "place int, venue string, rank double", expected)


def test_department_league(tables):
    members_by_department = group_by_key(
        (department, member)
        for member in tables.members
        for department in tables.departments[member]
    )
    expected = []
    for department, members in members_by_department.items():
        ranks = {
            member: tables.ranks[member] for member in members if member in tables.ranks
        }
        top_member = min(
            ranks, key=lambda member: (-round(ranks[member], 6), member), default=None
        )
        expected.append(
            (department, len(members), len(ranks), sum(ranks.values(), 0.0), top_member)
        )
    schema = "department string, members bigint, ranked_members bigint, total_rank double, top_member string"
    tables.check(rankings.department_league, schema, expected)


def test_rank_contributions(tables):
    ranks = rank(tables.edges, 99)
    neighbors = group_by_key(tables.edges)
    contributions = [
        (dst, src, ranks[src] / len(neighbors[src]))
        for src, dst in tables.edges
        if src in ranks
    ]
    totals = Counter()
    for receiver, _, amount in contributions:
        totals[receiver] += amount
    expected = [
        (receiver, sender, amount, amount / totals[receiver])
        for receiver, sender, amount in contributions
    ]
    schema = "receiver string, sender string, amount double, share double"
    tables.check(rankings.rank_contributions, schema, expected)


def test_rank_convergence_trace(tables):
    src_nodes = {src for src, _ in tables.edges}
    expected = [
        (
            iteration,
            len(after),
            len(before) - len(after),
            sum(abs(value - before[node]) > 1e-6 for node, value in after.items()),
            sum(after.values(), 0.0),
            sum((value for node, value in after.items() if node not in src_nodes), 0.0),
        )
        for iteration, (before, after) in enumerate(
            pairwise(ReferenceGraph(tables.edges).history()), 1
        )
    ]
    schema = "round_no int, nodes bigint, vanished bigint, moving bigint, total_rank double, sink_rank double"
    tables.check(rankings.rank_convergence_trace, schema, expected)


def test_rank_weighted(tables):
    expected = tables.reported(
        rank(edge for record in tables.kept for edge in record.edges)
    )
    tables.check(
        rankings.rank_weighted, "report string, node string, rank double", expected
    )


def test_rank_personalized(tables):
    members_by_department = group_by_key(
        (department, src)
        for src, _ in tables.edges
        for department in tables.departments[src]
    )
    seeds = members_by_department[
        min(
            members_by_department,
            key=lambda department: (
                -len(members_by_department[department]),
                department,
            ),
            default=None,
        )
    ]
    graph = ReferenceGraph(tables.edges)
    scores = personalization = np.array(
        [1 / len(seeds) if node in seeds else 0.0 for node in graph.nodes]
    )
    for _ in range(100):
        scores = 0.85 * graph.received(scores)
        scores = scores + (1 - scores.sum()) * personalization
    expected = [
        (node, node in seeds, score)
        for node, score in zip(graph.nodes, scores.tolist())
        if score > 0
    ]
    schema = "node string, is_seed boolean, score double"
    tables.check(rankings.rank_personalized, schema, expected)


def test_rank_damping_sweep(tables):
    expected = [
        (percent, *row)
        for percent in (50, 70, 85, 95)
        for row in tables.reported(rank(tables.edges, damping=percent / 100))
    ]
    schema = "damping_percent int, report string, node string, rank double"
    tables.check(rankings.rank_damping_sweep, schema, expected)


def test_rank_by_period(tables):
    records_by_period = group_by_key(
        (record.year // 5 * 5, record)
        for record in tables.kept
        if record.year is not None
    )
    ranks = {
        start: rank(all_edges(records)) for start, records in records_by_period.items()
    }
    expected = [
        (start, node, value, ranks.get(start - 5, {}).get(node))
        for start in ranks
        for node, value in ranks[start].items()
    ]
    schema = "period_start int, node string, rank double, previous_rank double"
    tables.check(rankings.rank_by_period, schema, expected)


def test_rank_after_changes(tables):
    before, after = (
        rank(all_edges(snapshot.values())) for snapshot in (tables.base, tables.current)
    )
    expected = [(node, before.get(node), after.get(node)) for node in before | after]
    schema = "node string, rank_before double, rank_after double"
    tables.check(rankings.rank_after_changes, schema, expected)


def test_rank_after_repairs(tables):
    edges = set()
    for record in tables.records:
        members = {
            tables.roster[name]
            for name in record.names + record.tolerant_names
            if name in tables.roster
        }
        venue = (
            record.venue
            if record.venue is not None
            else tables.volumes.get(record.crossref, (None, None))[1]
        )
        edges |= edges_of(members, tables.preferred.get(venue, venue))
    repaired_ranks = rank(edges)
    expected = [
        (node, tables.ranks.get(node), repaired_ranks.get(node))
        for node in tables.ranks | repaired_ranks
    ]
    tables.check(
        rankings.rank_after_repairs,
        "node string, rank_before double, rank_after double",
        expected,
    )


def test_rank_all_authors(tables):
    edges = {
        edge
        for record in tables.records
        for edge in edges_of(record.people, record.venue)
    }
    authors = {src for src, _ in edges}
    expected = [
        (node, "author" if node in authors else "venue", value)
        for node, value in rank(edges).items()
    ]
    tables.check(
        rankings.rank_all_authors, "node string, kind string, rank double", expected
    )


def test_rank_relational_records(tables):
    valid_part_keys = {part_key for (part_key,) in tables.rows("part", "p_partkey")}
    line_items = tables.rows("lineitem", "l_orderkey", "l_partkey")
    parts_by_order = group_by_key(
        (order_key, f"part:{part_key}")
        for order_key, part_key in line_items
        if part_key in valid_part_keys
    )
    edges = {
        edge
        for order_key, customer_key in tables.rows("orders", "o_orderkey", "o_custkey")
        if customer_key is not None
        for edge in edges_of(parts_by_order[order_key], f"customer:{customer_key}")
    }
    expected = [
        (node, node.partition(":")[0], value) for node, value in rank(edges).items()
    ]
    schema = "node string, kind string, rank double"
    tables.check(rankings.rank_relational_records, schema, expected)


def test_hubs_and_authorities(tables):
    def propagate_and_normalize(neighbors, scores):
        sums = {
            node: sum(scores[neighbor] for neighbor in neighbors[node])
            for node in neighbors
        }
        total = sum(sums.values())
        return {node: value / total for node, value in sums.items()}

    edges = [
        (member, record.venue) for record in tables.kept for member in record.members
    ]
    venues_by_member = group_by_key(edges)
    members_by_venue = group_by_key(edge[::-1] for edge in edges)
    hub_scores = dict.fromkeys(venues_by_member, 1.0)
    for _ in range(20):
        authority_scores = propagate_and_normalize(members_by_venue, hub_scores)
        hub_scores = propagate_and_normalize(venues_by_member, authority_scores)
    expected = [("member", *entry) for entry in hub_scores.items()] + [
        ("venue", *entry) for entry in authority_scores.items()
    ]
    tables.check(
        rankings.hubs_and_authorities,
        "kind string, node string, score double",
        expected,
    )


def test_rank_link_lists(tables):
    expected = rank(tables.link_edges).items()
    tables.check(rankings.rank_link_lists, "node string, rank double", expected)


def test_rank_until_converged(tables):
    for iteration, (before, after) in enumerate(
        pairwise(tables.link_walk.history()), 1
    ):
        converged = all(
            node in after and abs(after[node] - value) <= 1e-4 * value
            for node, value in before.items()
        )
        expected = [
            (node, value, iteration, converged) for node, value in after.items()
        ]
        if converged:
            break
    schema = "node string, rank double, rounds int, converged boolean"
    tables.check(rankings.rank_until_converged, schema, expected)


def test_rank_normalized(tables):
    graph = tables.link_walk
    ranks = uniform = np.ones(len(graph.nodes)) / len(graph.nodes)
    for _ in range(100):
        ranks = 0.15 * uniform + 0.85 * (
            graph.received(ranks) + ranks[graph.out_degree == 0].sum() * uniform
        )
    tables.check(
        rankings.rank_normalized,
        "node string, rank double",
        zip(graph.nodes, ranks.tolist()),
    )

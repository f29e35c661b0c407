from collections import Counter

from quillrank.plans import graphs
from tests.support.compare import assert_rows
from tests.support.plain import distances, group_by_key


def adjacency(edges):
    neighbors = group_by_key(edges)
    return {
        node: sorted(neighbors[node])
        for node in {node for edge in edges for node in edge}
    }


def test_records_to_graph(spark, tables):
    expected = [
        (node, neighbors, len(neighbors))
        for node, neighbors in adjacency(tables.edges).items()
    ]
    schema = "node string, neighbors array<string>, out_degree bigint"
    tables.check(graphs.records_to_graph, schema, expected)
    output_dir = tables.output_of(graphs.records_to_graph)
    quarantined_df = spark.read.parquet(
        f"{output_dir}/quarantine/records_without_venue"
    ).select("record_id")
    assert_rows(
        quarantined_df,
        [
            (record.id,)
            for record in tables.records
            if record.members and record.venue is None
        ],
    )


def test_record_neighbor_sets(tables):
    expected = [
        (record.id, *entry)
        for record in tables.kept
        for entry in adjacency(record.edges).items()
    ]
    schema = "record_id bigint, node string, neighbors array<string>"
    tables.check(graphs.record_neighbor_sets, schema, expected)


def test_node_degrees(tables):
    out_degrees, in_degrees = (
        Counter(edge[endpoint] for edge in tables.edges) for endpoint in (0, 1)
    )
    expected = [
        (node, tables.report_of(node), out_degrees[node], in_degrees[node])
        for node in out_degrees + in_degrees
    ]
    schema = "node string, report string, out_degree bigint, in_degree bigint"
    tables.check(graphs.node_degrees, schema, expected)


def test_graph_export(tables):
    node_ids = {
        node: index for index, node in enumerate(sorted(adjacency(tables.edges)))
    }
    expected = [(node_ids[src], node_ids[dst], src, dst) for src, dst in tables.edges]
    schema = "src_id bigint, dst_id bigint, src string, dst string"
    tables.check(graphs.graph_export, schema, expected)


def test_graph_edge_changes(tables):
    before, after = (
        Counter(edge for record in snapshot.values() for edge in record.edges)
        for snapshot in (tables.base, tables.current)
    )
    expected = [
        (
            *edge,
            before[edge],
            after[edge],
            "added" if not before[edge] else "recounted" if after[edge] else "removed",
        )
        for edge in before + after
        if before[edge] != after[edge]
    ]
    schema = "src string, dst string, records_before bigint, records_after bigint, status string"
    tables.check(graphs.graph_edge_changes, schema, expected)


def test_link_rank_traps(tables):
    successors = group_by_key(tables.link_edges)
    predecessors = group_by_key(edge[::-1] for edge in tables.link_edges)
    expected = {}
    for node in tables.link_walk.nodes:
        if node not in expected:
            component = {node}
            if successors[node] and predecessors[node]:
                component = (
                    distances(successors, node).keys()
                    & distances(predecessors, node).keys()
                )
            targets = {target for source in component for target in successors[source]}
            expected |= dict.fromkeys(
                component, (min(component), len(component), targets == component)
            )
    schema = "node string, component string, component_size bigint, is_trap boolean"
    tables.check(
        graphs.link_rank_traps, schema, [(node, *row) for node, row in expected.items()]
    )

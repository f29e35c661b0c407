from collections import Counter
from datetime import timedelta

from quillrank.plans import streams
from tests.support.plain import group_by_key


def test_stream_dump_files(tables):
    expected = [
        (
            *key,
            len(records),
            sum(
                bool(record.members) and record.venue is not None for record in records
            ),
        )
        for key, records in group_by_key(
            ((name, tag), record) for name, tag, record in tables.dump_records
        ).items()
    ]
    schema = "file_name string, tag string, records bigint, kept bigint"
    tables.check(streams.stream_dump_files, schema, expected)


def test_stream_graph_edges(tables):
    expected = []
    for edge, records in group_by_key(
        (edge, record) for record in tables.kept for edge in record.edges
    ).items():
        timestamps = {record.harvested_at for record in records} - {None}
        expected.append(
            (
                *edge,
                len(records),
                min(timestamps, default=None),
                max(timestamps, default=None),
            )
        )
    schema = "src string, dst string, records bigint, first_seen timestamp, last_seen timestamp"
    tables.check(streams.stream_graph_edges, schema, expected)


def test_stream_venue_activity(tables):
    weekly_records = group_by_key(
        (
            (
                record.harvested_at.date() - timedelta(record.harvested_at.weekday()),
                record.venue,
            ),
            record,
        )
        for record in tables.records
        if record.harvested_at and record.venue is not None
    )
    expected = [
        (*key, len(records), sum(bool(record.members) for record in records))
        for key, records in weekly_records.items()
    ]
    schema = "week_start date, venue string, records bigint, member_records bigint"
    tables.check(streams.stream_venue_activity, schema, expected)


def test_stream_rank_reports(tables):
    schema = "report string, node string, rank double"
    tables.check(streams.stream_rank_reports, schema, tables.reported(tables.ranks))


def test_stream_member_totals(tables):
    versions_by_member = group_by_key(
        (member, version)
        for version in tables.current.values()
        for member in version.members
    )
    expected = [
        (member, len(versions), len({version.venue for version in versions} - {None}))
        for member, versions in versions_by_member.items()
    ]
    schema = "member string, records bigint, venues bigint"
    tables.check(streams.stream_member_totals, schema, expected)


def test_stream_roster_updates(tables):
    record_counts = Counter(
        member for record in tables.records for member in record.members
    )
    expected = [
        (member, alias_count, record_counts[member])
        for member, alias_count in Counter(tables.roster.values()).items()
    ]
    schema = "member string, aliases bigint, records bigint"
    tables.check(streams.stream_roster_updates, schema, expected)

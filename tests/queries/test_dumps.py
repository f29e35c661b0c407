from quillrank.plans import dumps
from tests.support.compare import assert_rows, assert_same, read_report_lines
from tests.support.plain import (
    TAGS,
    all_edges,
    split_records,
    group_by_key,
    parse_record,
    rank,
)


def dump_ranks(tables, iterations):
    return tables.reported(
        rank(all_edges(record for _, _, record in tables.dump_records), iterations)
    )


def test_cut_dump_records(tables):
    expected = [
        (file_name, start, end, tag, record.decode(errors="replace"))
        for file_name, data in tables.dumps.items()
        for start, end, tag, record in split_records(data)
    ]
    schema = "file_name string, start_offset bigint, end_offset bigint, tag string, record_xml string"
    tables.check(dumps.cut_dump_records, schema, expected)


def test_dump_integrity_audit(tables):
    expected = []
    for file_name, data in tables.dumps.items():
        records_by_end = {end: record for _, end, _, record in split_records(data)}
        trailing_bytes = data[max(records_by_end, default=0) :]
        n_invalid_utf8 = sum(
            record.decode(errors="ignore").encode() != record
            for record in records_by_end.values()
        )
        n_bare_elements = sum(data.count(f"<{tag}>".encode()) for tag in TAGS)
        is_truncated = any(f"<{tag} ".encode() in trailing_bytes for tag in TAGS)
        expected.append(
            (
                file_name,
                len(data),
                len(records_by_end),
                sum(map(len, records_by_end.values())),
                n_invalid_utf8,
                n_bare_elements,
                is_truncated,
            )
        )
    schema = (
        "file_name string, file_bytes bigint, records bigint, record_bytes bigint, bad_utf8_records bigint, "
        "bare_elements bigint, broken_off boolean"
    )
    tables.check(dumps.dump_integrity_audit, schema, expected)


def test_roster_from_person_pages(spark, tables):
    pages = (
        page.decode(errors="replace")
        for data in tables.dumps.values()
        for *_, page in split_records(data, ["www"])
    )
    names_per_page = [
        list(filter(None, parse_record(page, {}).names)) for page in pages
    ]
    candidates_by_alias = group_by_key(
        (alias, names[0]) for names in names_per_page for alias in names
    )
    expected = [
        (alias, alias if alias in candidates else min(candidates), len(candidates))
        for alias, candidates in candidates_by_alias.items()
    ]
    tables.check(
        dumps.roster_from_person_pages,
        "alias string, primary_name string, primaries int",
        expected,
    )
    output_dir = tables.output_of(dumps.roster_from_person_pages)
    expected_lines = [(f"{alias} = {primary}",) for alias, primary, _ in expected]
    assert_rows(spark.read.text(f"{output_dir}/roster_draft"), expected_lines)


def test_dump_to_rank_reports(tables):
    expected = dump_ranks(tables, 100)
    tables.check(
        dumps.dump_to_rank_reports, "report string, node string, rank double", expected
    )
    output_dir = tables.output_of(dumps.dump_to_rank_reports)
    written_rows = [
        (name, *line)
        for name in ("ranks_faculty", "ranks_venues")
        for line in read_report_lines(output_dir / name)
    ]
    assert_same(written_rows, expected)


def test_rank_job_journal(spark, tables):
    ranks = dump_ranks(tables, 100)
    reports = ("ranks_faculty", "ranks_venues")
    expected = [("round", "ranks", iteration, None) for iteration in range(1, 101)]
    expected += [
        ("report", name, sum(row[0] == name for row in ranks), None) for name in reports
    ]
    for file_name, data in tables.dumps.items():
        parsed_records = (
            (start, parse_record(raw_xml.decode(errors="replace"), tables.roster))
            for start, *_, raw_xml in split_records(data)
        )
        expected += [
            ("no_venue", file_name, offset, record.text)
            for offset, record in parsed_records
            if record.members and record.venue is None
        ]
    tables.check(
        dumps.rank_job_journal,
        "event string, subject string, number bigint, record_xml string",
        expected,
    )
    output_dir = tables.output_of(dumps.rank_job_journal)
    assert_rows(spark.read.parquet(f"{output_dir}/journal"), expected)
    assert_same(
        [
            (name, *line)
            for name in reports
            for line in read_report_lines(output_dir / name)
        ],
        ranks,
    )


def test_rank_job_command_line(tables):
    iterations_by_arg = {"0": 0, "2": 2, "many": 100}
    expected = [
        (arg, *row)
        for arg, iterations in iterations_by_arg.items()
        for row in dump_ranks(tables, iterations)
    ]
    schema = "rounds_arg string, report string, node string, rank double"
    tables.check(dumps.rank_job_command_line, schema, expected)

import re
from collections import Counter

from quillrank.plans import records
from tests.support.compare import assert_rows
from tests.support.plain import TAGS, split_records, group_by_key


def test_cut_text_records(tables):
    expected = [
        (record.id, record_no, element.decode())
        for record in tables.records
        for record_no, (*_, element) in enumerate(
            split_records((record.text or "").encode()), 1
        )
    ]
    tables.check(
        records.cut_text_records,
        "record_id bigint, record_no int, record_xml string",
        expected,
    )


def test_extract_names(tables):
    expected = [
        (record.id, name_no, name)
        for record in tables.records
        for name_no, name in enumerate(record.names, 1)
    ]
    tables.check(
        records.extract_names, "record_id bigint, name_no int, name string", expected
    )


def test_extract_venue(tables):
    expected = [
        (record.id, record.venue_tag, record.venue) for record in tables.records
    ]
    schema = "record_id bigint, venue_tag string, venue string"
    tables.check(records.extract_venue, schema, expected)


def test_record_members(tables):
    expected = []
    for record in tables.records:
        resolved_names = [tables.roster.get(name) for name in record.names]
        for member in record.members:
            first_idx = resolved_names.index(member)
            expected.append(
                (
                    record.id,
                    member,
                    resolved_names.count(member),
                    first_idx + 1,
                    record.names[first_idx],
                )
            )
    schema = "record_id bigint, member string, mentions int, first_name_no int, spelling string"
    tables.check(records.record_members, schema, expected)


def test_record_gate_report(spark, tables):
    def get_outcome(record):
        return (
            "no_member"
            if not record.members
            else "no_venue" if record.venue is None else "kept"
        )

    counts = Counter((record.series, get_outcome(record)) for record in tables.records)
    schema = "series_key string, outcome string, records bigint"
    tables.check(
        records.record_gate_report,
        schema,
        [(*key, count) for key, count in counts.items()],
    )
    output_dir = tables.output_of(records.record_gate_report)
    quarantined_df = spark.read.parquet(
        f"{output_dir}/quarantine/records_without_venue"
    ).select("record_id", "record_xml")
    missing_venue_rows = [
        (record.id, record.text)
        for record in tables.records
        if get_outcome(record) == "no_venue"
    ]
    assert_rows(quarantined_df, missing_venue_rows)


def test_extraction_loss_audit(tables):
    expected = []
    for record in tables.records:
        members = {
            tables.roster[name]
            for name in record.tolerant_names
            if name in tables.roster
        }
        expected += [
            (record.id, member, record.venue is not None)
            for member in members - record.members
        ]
    schema = "record_id bigint, member string, has_venue boolean"
    tables.check(records.extraction_loss_audit, schema, expected)


def test_decode_entities(tables):
    code_points = dict(tables.rows("entity_codes", "entity_name", "code_point"))

    def decode_entity(match):
        decimal, hexadecimal, name = match.groups()
        code_point = (
            int(decimal)
            if decimal
            else int(hexadecimal, 16) if hexadecimal else code_points.get(name, 0)
        )
        return (
            chr(code_point)
            if 0 < code_point <= 0x10FFFF and not 0xD800 <= code_point <= 0xDFFF
            else match[0]
        )

    counts = Counter(
        ("name", name) for record in tables.records for name in record.people
    )
    counts.update(("venue", record.venue) for record in tables.records if record.venue)
    expected = [
        (
            kind,
            raw,
            re.sub("&(?:#([0-9]+)|#x([0-9a-fA-F]+)|([^&;]+));", decode_entity, raw),
            count,
        )
        for (kind, raw), count in counts.items()
        if "&" in raw
    ]
    schema = "kind string, raw string, decoded string, records bigint"
    tables.check(records.decode_entities, schema, expected)


def test_crossref_venue_fill(tables):
    expected = [
        (record.id, record.crossref, *tables.volumes.get(record.crossref, (None, None)))
        for record in tables.records
        if record.crossref is not None and record.venue is None
    ]
    schema = "record_id bigint, crossref string, parent_record_id bigint, venue string"
    tables.check(records.crossref_venue_fill, schema, expected)


def test_publication_catalog(spark, tables):
    def get_root_tag(text):
        return next(
            (
                tag
                for tag in TAGS
                if text.startswith(f"<{tag} ") and text.endswith(f"</{tag}>")
            ),
            None,
        )

    valid_records = {
        record
        for record in tables.records
        if record.key is not None and get_root_tag(record.text)
    }
    expected = []
    for key, versions in group_by_key(
        (record.key, record) for record in valid_records
    ).items():
        latest = max(versions, key=lambda record: record.recency)
        fields = (latest.mdate, latest.year, latest.title, latest.venue, latest.names)
        expected.append(
            (key, latest.id, get_root_tag(latest.text), *fields, len(versions))
        )
    schema = (
        "record_key string, record_id bigint, tag string, mdate date, pub_year int, title string, venue string, "
        "names array<string>, versions bigint"
    )
    tables.check(records.publication_catalog, schema, expected)
    output_dir = tables.output_of(records.publication_catalog)
    rejected_df = spark.read.parquet(
        f"{output_dir}/quarantine/rejected_records"
    ).filter("reason IS NOT NULL")
    assert_rows(
        rejected_df.select("record_id"),
        [(record.id,) for record in set(tables.records) - valid_records],
    )


def test_merge_record_changes(spark, tables):
    expected = [
        (
            key,
            *(
                (version.id, None)
                if version is tables.base.get(key)
                else (None, version.id)
            ),
            version.text,
        )
        for key, version in tables.current.items()
    ]
    schema = "record_key string, record_id bigint, change_id bigint, record_xml string"
    tables.check(records.merge_record_changes, schema, expected)
    output_dir = tables.output_of(records.merge_record_changes)
    invalid_ids = set(tables.rows("record_changes", "change_id")) - {
        (change[1],) for change in tables.valid_changes
    }
    quarantined_df = spark.read.parquet(
        f"{output_dir}/quarantine/invalid_changes", recursiveFileLookup=True
    )
    assert_rows(quarantined_df.select("change_id"), invalid_ids)

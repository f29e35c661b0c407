"""Small test tables covering edge cases and malformed rows.

All people, venues and records here, including the corrupted ones, are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
COLUMNS = {
    "publications": {
        "record_id": _LONG,
        "series_key": _TEXT,
        "harvested_at": _TIME,
        "record_xml": _TEXT,
    },
    "dump_blocks": {
        "block_id": _LONG,
        "file_name": _TEXT,
        "block_no": pa.int32(),
        "block_bytes": pa.binary(),
    },
    "roster_lines": {"line_id": _LONG, "department": _TEXT, "line_text": _TEXT},
    "record_changes": {
        "change_id": _LONG,
        "record_key": _TEXT,
        "change_kind": _TEXT,
        "changed_at": _TIME,
        "received_at": _TIME,
        "record_xml": _TEXT,
    },
    "link_lists": {"node_name": _TEXT, "neighbors": pa.list_(_TEXT)},
    "name_verdicts": {
        "verdict_id": _LONG,
        "name_a": _TEXT,
        "name_b": _TEXT,
        "same_person": pa.bool_(),
    },
    "entity_codes": {"entity_name": _TEXT, "code_point": pa.int32()},
    "lineitem": {"l_orderkey": _LONG, "l_partkey": _LONG},
    "orders": {"o_orderkey": _LONG, "o_custkey": _LONG},
    "part": {"p_partkey": _LONG},
}

_FIRST_ID = 10_000_000_000
_NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)
_PEOPLE = [
    f"{first} {last}"
    for last in ("Arvo", "Belk", "Cusk", "Dorn")
    for first in ("Ina", "Joss", "Kael", "Lume")
]
# The last two names sort differently by code point than by UTF-16 code unit.
_PEOPLE += ["J&uuml;rg M&ouml;ss", "Zoë René", "Ａni Wide", "\U0001d400ni Bold"]
_CONSORTIUM = [f"Pell{i} Quist{i * 37 % 150}" for i in range(150)]
_UNLISTED_NAMES = [
    "Ina Arvoo",
    "ina  ARVO",
    "Joss X. Belk 0001",
    "Kael\xa0Cusk",
    "Lume Dor",
    "Out Sider",
    "Guest",
    "",
]
_VENUES = [
    "Annals",
    "Annals",
    "Annals",
    "ANNALS.",
    "Bulletin",
    "Bull&eacute;etin",
    "Circuits &amp; Co",
    "Digest",
    "",
]
_VENUES += [
    ' padded, "quoted" \\',
    "tab\tinside",
    "NULL",
    "#hash",
    "Ina Arvo",
    "J. Belk",
]


def make_article_xml(
    names: list[str],
    venue: str | None = "Annals",
    key: str = "k/0",
    extra_xml: str = "",
    year: int = 2020,
) -> str:
    """Build a well-formed article record with one child element per line."""
    children = [f"<author>{name}</author>" for name in names] + [
        f"<year>{year:04d}</year>",
        extra_xml,
    ]
    children += [f"<journal>{venue}</journal>"] if venue is not None else []
    return "\n".join(
        [
            f'<article mdate="2024-0{year % 3 + 1}-15" key="{key}">',
            *filter(None, children),
            "</article>",
        ]
    )


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for table, columns in COLUMNS.items():
        row_dicts = [dict(zip(columns, row)) for row in rows_by_table.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, pa.schema(columns)),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    xml_records = _random_records(rng, 140) + _edge_case_records()
    write_tables(
        output_dir,
        publications=_publications(rng, [*xml_records, None]),
        dump_blocks=_dump_blocks(
            rng, [xml for xml in xml_records if xml.endswith(">")]
        ),
        roster_lines=_roster_lines(rng),
        record_changes=_record_changes(rng),
        link_lists=_link_lists(rng),
        name_verdicts=_name_verdicts(rng),
        entity_codes=[
            ("amp", 38),
            ("uuml", 252),
            ("Uuml", 220),
            ("ouml", 246),
            ("eacute", 233),
            ("void", 0),
        ],
        lineitem=[
            (rng.randrange(30), rng.choice([None, *range(14)])) for _ in range(80)
        ],
        orders=[
            (order_key, rng.choice([None, -1, 0, 1, 2, 3])) for order_key in range(26)
        ],
        part=[(part_key,) for part_key in range(12)],
    )


def _random_records(rng: random.Random, count: int) -> list[str]:
    records = []
    for _ in range(count):
        start = rng.randrange(len(_PEOPLE))
        candidate_names = [
            *_PEOPLE[start : start + 4],
            rng.choice([*_UNLISTED_NAMES, "J. Belk", "I. Arvo"]),
        ]
        names = rng.choices(candidate_names, k=rng.randrange(5))
        venue = rng.choice([*_VENUES, None])
        title = f"<title>On {rng.choice(['sets', 'maps', 'trees'])} of <i>{venue}</i></title>"
        crossref = f"\n<crossref>k/{rng.randrange(120)}</crossref>" * rng.randrange(2)
        key = f"k/{rng.randrange(100)}"
        records.append(
            make_article_xml(
                names, venue, key, title + crossref, rng.randint(2008, 2024)
            )
        )
    return records


def _edge_case_records() -> list[str]:
    return [
        "",
        "not XML at all",
        make_article_xml(["Ina Arvo", "Joss Arvo"], "Digest", "k/cut")[:-4],
        make_article_xml(["Ina Arvo", "I. Arvo", "Ina Arvo"], "Lonely", "k/1").replace(
            "\n", "\r\n"
        ),
        make_article_xml(
            ["Ina Belk", "Joss Belk", "Kael Belk"], "One Line", "k/2"
        ).replace("\n", ""),
        make_article_xml(
            [" Ina Cusk ", "\nJoss Cusk\n", "Kael <i>Cusk</i>", "Lume Cusk"],
            "Digest",
            "k/3",
        ),
        make_article_xml(
            ["Ina Dorn"],
            None,
            "k/4",
            "<AUTHOR>Joss Dorn</AUTHOR>\n<crossref>k/2</crossref>",
        ),
        make_article_xml(
            [],
            None,
            "k/5",
            '<editor id="1">Kael Dorn</editor>\n<publisher id="x">P</publisher>\n<title></title>',
        ),
        make_article_xml(
            ["Solo Writer"],
            "Only Solo",
            "k/6",
            "<school>First</school><publisher>Second</publisher>",
            0,
        ),
        make_article_xml(["Echo Self"], "Echo Self", ""),
        make_article_xml(["Far Left", "Far Right"], "Tail One", "k/7").replace(
            "2024-02-15", "2024-02-30"
        ),
        make_article_xml(["Tail One"], "Tail Two", "k/7").replace(
            "<year>2020", "<year>20"
        ),
        make_article_xml(["Tail Two"], "Tail End", "k/8").replace(' key="k/8"', ""),
        make_article_xml(["No Venue"], None, "k/9", "<crossref></crossref>"),
        make_article_xml(
            [
                "A &#233;&#xE9;&#x1F600; &#0;&#xD800;&#1114112;&#X41;",
                "&amp;uuml; &UUML; & &void;&#00065;",
            ],
            "&&;",
        ),
        make_article_xml(_CONSORTIUM[:140], "Colliders", "k/w1", year=2015),
        make_article_xml(_CONSORTIUM[:140], "Annals", "k/w2", year=2016),
        make_article_xml(
            [*_CONSORTIUM[10:], "Ina Arvo", "Joss Arvo"],
            _CONSORTIUM[20],
            "k/w3",
            year=2022,
        ),
        make_article_xml(
            [_CONSORTIUM[0], _CONSORTIUM[1], _CONSORTIUM[-1], "Lume Dorn"],
            _CONSORTIUM[2],
            "k/w4",
        ),
        '<book mdate="2024-01-01" key="k/b">\n<editor>Ina Arvo</editor>\n<booktitle>Handbook</booktitle>\n</book>',
        "<article>\n<author>Lume Arvo</author>\n<journal>Bare</journal>\n</article>",
    ]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows in random order with a few duplicates, skewed so that one row is about a third of the table."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[3]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _publications(rng: random.Random, xml_records: list[str | None]) -> list[tuple]:
    timestamps = [
        None,
        _NEW_YEAR - timedelta(microseconds=1),
        *(_NEW_YEAR + timedelta(day) for day in range(0, 30, 3)),
    ]
    series_keys = ["s/a", "s/b", "", None]
    records_with_ids = enumerate(xml_records, _FIRST_ID)
    rows = [
        (record_id, rng.choice(series_keys), rng.choice(timestamps), xml)
        for record_id, xml in records_with_ids
    ]
    return _with_duplicates(rng, rows)


def _dump_blocks(rng: random.Random, xml_records: list[str]) -> list[tuple]:
    def make_homepage(*names: str) -> str:
        return "\n".join(
            ['<www key="h">', *(f"<author>{name}</author>" for name in names), "</www>"]
        )

    homepages = [
        make_homepage("Ina Arvo", "I. Arvo", "I. A."),
        make_homepage("", "Ida Arvo", "I. A."),
        make_homepage("I. Arvo"),
        make_homepage(""),
        make_homepage(),
    ]
    separators = ["\n", "\n<!-- note -->\n", "<", "<data/>", *homepages]
    files = {
        "main.xml": "".join(
            xml + rng.choice(separators) for xml in xml_records
        ).encode(),
        "_odd name+%[1].xml": (make_article_xml(["Ina Arvo", "Bad ?"]) * 2)
        .encode()
        .replace(b"?", b"\xff\xe2\x82 \xed\xa0\x80"),
        "broken.xml": f'{xml_records[0]}<book key="open">{make_article_xml(["Lost One"])[9:]}'.encode(),
        "sub/none.xml": b"<bibliography><book></book></bibliography>",
    }
    blocks = []
    for file_name, data in files.items():
        offsets = sorted(
            {
                0,
                1,
                len(data),
                *(rng.randrange(len(data)) for _ in range(len(data) // 150)),
            }
        )
        blocks += [
            (file_name, 2 * i, data[start:stop])
            for i, (start, stop) in enumerate(pairwise(offsets))
        ]
    return [
        (block_id, *block)
        for block_id, block in enumerate(rng.sample(blocks, len(blocks)))
    ]


def _roster_lines(rng: random.Random) -> list[tuple]:
    departments = ["cs", "math", "a/b = c%"]
    extra_names = [
        "Solo Writer",
        "Echo Self",
        "Far Left",
        "Far Right",
        "Tail One",
        "Tail Two",
        "No Venue",
        "Never Named",
    ]
    lines = [
        f"{name} = {name}"
        for name in [*_PEOPLE, *_PEOPLE[:8], *_CONSORTIUM, *extra_names]
    ]
    lines += [
        "I. Arvo = Joss Arvo",
        " - I. Arvo\t=Ina Arvo ; ",
        "J. Belk=Joss Belk",
        "a = b = c",
        "x = y = ...",
    ]
    lines += [
        "",
        "   ",
        "# comment",
        "= nobody",
        "nobody =",
        "Guest = Unlisted Primary",
        "nbsp\xa0=\xa0nbsp",
    ]
    lines += [f"step {step} = step {step + 1}" for step in range(11)]
    lines += [
        "ring 1 = ring 2",
        "ring 2 = ring 3",
        "ring 3 = ring 1",
        "ramp = ring 1",
        "ping = pong",
        "pong = ping",
    ]
    rows = [
        (line_id, rng.choice(departments), line)
        for line_id, line in enumerate(lines, _FIRST_ID)
    ]
    rows += [
        (1, "idle", "Never Named = Never Named"),
        (2, "idle", "Never Named = Never Named"),
        (3, "blank", ""),
    ]
    return rng.sample(rows, len(rows))


def _record_changes(rng: random.Random) -> list[tuple]:
    rows = []
    for change_id, xml in enumerate(_random_records(rng, 90), _FIRST_ID):
        key = rng.choice(
            ["k/1", "k/1", None, *(f"k/{rng.randrange(130)}" for _ in range(12))]
        )
        kind = rng.choices(["upsert", "delete", "UPSERT", None], [12, 5, 1, 1])[0]
        changed_at = rng.choice(
            [None, *(_NEW_YEAR + timedelta(days=366 + day % 4) for day in range(16))]
        )
        received_at = _NEW_YEAR + timedelta(days=370, hours=rng.randrange(900))
        rows.append(
            (
                change_id,
                key,
                kind,
                changed_at,
                received_at,
                None if change_id % 13 == 0 else xml,
            )
        )
    rows.append((1, "k/w2", "delete", _NEW_YEAR, _NEW_YEAR + timedelta(days=380), None))
    return _with_duplicates(rng, rows)


def _link_lists(rng: random.Random) -> list[tuple]:
    people = [f"p{i}" for i in range(30)]
    rows = [
        (rng.choice(people), rng.choices([*people, "venue", "", None], k=3))
        for _ in range(35)
    ]
    rows += [
        ("no list", None),
        ("empty list", []),
        ("only null", [None]),
        ("self", ["self"]),
        ("hub", people * 2),
    ]
    rows += [(f"ring{step}", [f"ring{(step + 1) % 25}"]) for step in range(25)] + [
        ("p1", ["ring3", "leaky"])
    ]
    rows += [(f"chain{step}", [f"chain{step + 1}"]) for step in range(14)] + [
        ("leaky", ["leaky", "venue"])
    ]
    return _with_duplicates(rng, rows)


def _name_verdicts(rng: random.Random) -> list[tuple]:
    pairs = [("", "", None), ("", "x", False), ("0001", "&amp;", None)]
    for name in _PEOPLE * 3:
        pairs.append(
            (name, name.replace(" ", " Q. "), rng.choice([True, True, True, None]))
        )
        pairs.append(
            (name, rng.choice(_CONSORTIUM), rng.choice([False, False, False, None]))
        )
    return [(verdict_id, *pair) for verdict_id, pair in enumerate(pairs, -2)]

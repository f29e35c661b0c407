"""Naive plain-Python reference implementation used to compute expected test results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq
import regex

TAGS = (
    "article",
    "inproceedings",
    "proceedings",
    "book",
    "incollection",
    "phdthesis",
    "mastersthesis",
)
_DOT = r"[^\n\r\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}]"
_VENUE_TAGS = "(journal|publisher|school|booktitle)"
_ROSTER_LINE = regex.compile(rf"(\b{_DOT}+\b)[ \t-\r]*=[ \t-\r]*(\b{_DOT}+\b)")


@dataclass(eq=False)
class Record:
    text: str | None
    names: list[str]
    members: set[str]
    venue: str | None
    venue_tag: str | None
    key: str | None
    mdate: date | None
    year: int | None
    title: str | None
    crossref: str | None
    id: int | None = None
    series: str | None = None
    harvested_at: datetime | None = None

    @property
    def recency(self) -> tuple[date, int]:
        return self.mdate or date.min, self.id

    @property
    def people(self) -> set[str]:
        return set(self.names) - {""}

    @property
    def tolerant_names(self) -> list[str]:
        raw_names = re.findall(
            "<(?:author|editor)(?: [^>]*)?>([^<]*)",
            self.text or "",
            re.ASCII | re.IGNORECASE,
        )
        return [name.strip(" \t\r\n") for name in raw_names]

    @property
    def edges(self) -> set[tuple[str, str]]:
        return edges_of(self.members, self.venue)


def parse_record(text: str | None, roster: dict[str, str], **metadata) -> Record:
    def extract_first(pattern: str, group: int = 1) -> str | None:
        match = re.search(pattern, text or "", re.ASCII)
        return match[group] if match else None

    names = [
        match[2]
        for match in re.finditer(
            f"<(author|editor){_DOT}*>({_DOT}*)</(author|editor)>", text or ""
        )
    ]
    venue_pattern = f"<{_VENUE_TAGS}>({_DOT}*)</{_VENUE_TAGS}>"
    year = extract_first("<year>([0-9]{4})</year>")
    try:
        mdate = date.fromisoformat(
            extract_first(r'\smdate="([0-9]{4}-[0-9]{2}-[0-9]{2})"') or ""
        )
    except ValueError:
        mdate = None
    return Record(
        text=text,
        names=names,
        members={roster[name] for name in names if name in roster},
        venue=extract_first(venue_pattern, 2),
        venue_tag=extract_first(venue_pattern),
        key=extract_first(r'\skey="([^"]*)"'),
        mdate=mdate,
        year=int(year) if year else None,
        title=extract_first(f"<title>({_DOT}*)</title>"),
        crossref=extract_first(f"<crossref>({_DOT}*)</crossref>"),
        **metadata,
    )


def parse_line(text: str) -> tuple[str, str] | tuple[None, None]:
    match = _ROSTER_LINE.search(text)
    return match.groups() if match else (None, None)


def split_records(
    data: bytes, tags: Iterable[str] = TAGS
) -> Iterator[tuple[int, int, str, bytes]]:
    """Yield ``(start, end, tag, bytes)`` for each record in a single sequential scan."""
    start_tag_pattern = re.compile(f"<({'|'.join(tags)}) ".encode())
    end = 0
    while match := start_tag_pattern.search(data, end):
        end_tag = b"</" + match[1] + b">"
        if (end_tag_offset := data.find(end_tag, match.end())) < 0:
            return
        end = end_tag_offset + len(end_tag)
        yield match.start(), end, match[1].decode(), data[match.start() : end]


def edges_of(members: set[str], venue: str | None) -> set[tuple[str, str]]:
    if venue is None:
        return set()
    return {
        (member, target)
        for member in members
        for target in members - {member} | {venue}
    }


def all_edges(records: Iterable[Record]) -> set[tuple[str, str]]:
    return {edge for record in records for edge in record.edges}


def group_by_key(pairs: Iterable[tuple]) -> defaultdict:
    """Group ``(key, value)`` pairs into a set of distinct values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def leaders(scores: dict, top_n: int) -> list[tuple]:
    """Return the top N ``(position, name, score)`` rows, ordered by score descending, then by name."""
    top_names = sorted(scores, key=lambda name: (-scores[name], name))[:top_n]
    return [
        (position, name, scores[name]) for position, name in enumerate(top_names, 1)
    ]


def distances(
    neighbors: dict[str, set[str]], source: str, max_hops: float = np.inf
) -> dict[str, int]:
    """Return the hop count from ``source`` to each node within ``max_hops``, in breadth-first order."""
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in neighbors.get(node, ()) if hops[node] < max_hops else ():
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops


class ReferenceGraph:
    """A graph stored as an explicit edge list; duplicate edges add weight."""

    def __init__(
        self, edges: Iterable[tuple[str, str]], extra_nodes: Iterable[str] = ()
    ) -> None:
        edges = list(edges)
        self.nodes = sorted(
            {node for edge in edges for node in edge} | set(extra_nodes)
        )
        node_index = {node: position for position, node in enumerate(self.nodes)}
        self.src, self.dst = (
            np.array([node_index[edge[end]] for edge in edges], dtype=int)
            for end in (0, 1)
        )
        self.out_degree = np.bincount(self.src, minlength=len(self.nodes))

    def received(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.dst, values[self.src] / self.out_degree[self.src], len(self.nodes)
        )

    def history(
        self, rounds: int = 100, damping: float = 0.85
    ) -> Iterator[dict[str, float]]:
        """Yield the initial ranks, then the nonzero ranks after each round."""
        ranks = np.ones(len(self.nodes))
        for _ in range(rounds + 1):
            yield {node: rank for node, rank in zip(self.nodes, ranks.tolist()) if rank}
            contributions = self.received(ranks)
            ranks = np.where(
                contributions > 0, 1 - damping + damping * contributions, 0
            )


def rank(
    edges: Iterable[tuple[str, str]], rounds: int = 100, damping: float = 0.85
) -> dict[str, float]:
    *_, final_ranks = ReferenceGraph(edges).history(rounds, damping)
    return final_ranks


def exact_betweenness(neighbors: dict[str, set[str]]) -> dict[str, float]:
    """Compute normalized betweenness centrality by running Brandes' algorithm from every node."""
    graph = ReferenceGraph(
        (node, neighbor) for node in neighbors for neighbor in neighbors[node]
    )
    num_nodes = len(graph.nodes)
    totals = np.zeros(num_nodes)
    for source in range(num_nodes):
        path_counts = np.zeros(num_nodes)
        dependency = np.zeros(num_nodes)
        levels = []
        path_counts[source] = 1
        while len(
            frontier_edges := np.flatnonzero(
                (path_counts > 0)[graph.src] & (path_counts == 0)[graph.dst]
            )
        ):
            levels.append((graph.src[frontier_edges], graph.dst[frontier_edges]))
            path_counts += np.bincount(
                graph.dst[frontier_edges],
                path_counts[graph.src[frontier_edges]],
                num_nodes,
            )
        for src, dst in reversed(levels[1:]):
            dependency += np.bincount(
                src,
                path_counts[src] / path_counts[dst] * (1 + dependency[dst]),
                num_nodes,
            )
        totals += dependency
    return dict(
        zip(graph.nodes, (totals / max((num_nodes - 1) * (num_nodes - 2), 1)).tolist())
    )


class Tables:
    """Reads a folder of Parquet tables and caches derived results shared across tests."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def rows(self, table: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(
            f"{self.folder}/{table}.parquet", columns=list(columns)
        )
        return list(zip(*(arrow_table[column].to_pylist() for column in columns)))

    @cached_property
    def lines(self) -> list[tuple]:
        """Parsed roster lines as ``(line_id, department, alias, primary)``, ordered by line ID."""
        raw_rows = self.rows("roster_lines", "line_id", "department", "line_text")
        return [
            (line_id, department, *parse_line(text))
            for line_id, department, text in sorted(raw_rows)
        ]

    @cached_property
    def roster(self) -> dict[str, str]:
        return {alias: primary for _, _, alias, primary in self.lines if alias}

    @cached_property
    def members(self) -> set[str]:
        return set(self.roster.values())

    @cached_property
    def departments(self) -> dict[str, set[str]]:
        return group_by_key(
            (primary, department)
            for _, department, _, primary in self.lines
            if primary in self.members
        )

    @cached_property
    def records(self) -> list[Record]:
        return [
            parse_record(
                text,
                self.roster,
                id=record_id,
                series=series,
                harvested_at=harvested_at,
            )
            for record_id, series, harvested_at, text in set(
                self.rows(
                    "publications",
                    "record_id",
                    "series_key",
                    "harvested_at",
                    "record_xml",
                )
            )
        ]

    @cached_property
    def kept(self) -> list[Record]:
        return [
            record
            for record in self.records
            if record.members and record.venue is not None
        ]

    @cached_property
    def edges(self) -> set[tuple[str, str]]:
        return all_edges(self.kept)

    @cached_property
    def ranks(self) -> dict[str, float]:
        return rank(self.edges)

    @cached_property
    def coauthors(self) -> dict[str, set[str]]:
        return dict(
            group_by_key(
                (a, b)
                for record in self.kept
                for a in record.members
                for b in record.members - {a}
            )
        )

    @cached_property
    def venue_sizes(self) -> Counter:
        return Counter(
            record.venue for record in self.records if record.venue is not None
        )

    @cached_property
    def preferred(self) -> dict[str, str]:
        """The canonical (most frequent) spelling for each variant of a venue with multiple spellings."""
        counts = self.venue_sizes
        normalized = (
            (
                re.sub(
                    "[^A-Za-z0-9]", "", re.sub("&#?[A-Za-z0-9]+;", "", name)
                ).lower(),
                name,
            )
            for name in counts
        )
        groups = (
            group
            for key, group in group_by_key(normalized).items()
            if key and len(group) > 1
        )
        return {
            venue: min(group, key=lambda name: (-counts[name], name))
            for group in groups
            for venue in group
        }

    @cached_property
    def volumes(self) -> dict[str, tuple[int, str]]:
        """The ``(record_id, venue)`` with the highest record ID per key, ignoring records without a venue."""
        keyed_venues = (
            (record.key, (record.id, record.venue))
            for record in self.records
            if record.venue is not None
        )
        return {
            key: max(versions)
            for key, versions in group_by_key(keyed_venues).items()
            if key is not None
        }

    @cached_property
    def dumps(self) -> dict[str, bytes]:
        blocks = defaultdict(list)
        for file_name, _, block in sorted(
            self.rows("dump_blocks", "file_name", "block_no", "block_bytes")
        ):
            blocks[file_name].append(block)
        return {file_name: b"".join(parts) for file_name, parts in blocks.items()}

    @cached_property
    def dump_records(self) -> list[tuple[str, str, Record]]:
        """Records parsed from the dump files, as ``(file_name, tag, record)``."""
        return [
            (file_name, tag, parse_record(record.decode(errors="replace"), self.roster))
            for file_name, data in self.dumps.items()
            for _, _, tag, record in split_records(data)
        ]

    @cached_property
    def link_edges(self) -> set[tuple[str, str]]:
        adjacency_lists = self.rows("link_lists", "node_name", "neighbors")
        return {
            (node, target)
            for node, targets in adjacency_lists
            for target in targets or ()
            if target is not None
        }

    @cached_property
    def link_walk(self) -> ReferenceGraph:
        return ReferenceGraph(
            self.link_edges, (node for (node,) in self.rows("link_lists", "node_name"))
        )

    @cached_property
    def base(self) -> dict[str, Record]:
        keyed_records = (record for record in self.records if record.key is not None)
        return {
            record.key: record
            for record in sorted(keyed_records, key=lambda record: record.recency)
        }

    @cached_property
    def valid_changes(self) -> list[tuple]:
        """Distinct valid ``(changed_at, change_id, record_key, change_kind, record_xml)`` rows in event-time order."""
        raw_rows = self.rows(
            "record_changes",
            "changed_at",
            "change_id",
            "record_key",
            "change_kind",
            "record_xml",
        )
        return sorted(
            (changed_at, change_id, key, kind, text)
            for changed_at, change_id, key, kind, text in set(raw_rows)
            if changed_at
            and key is not None
            and (kind == "delete" or (kind == "upsert" and text is not None))
        )

    @cached_property
    def current(self) -> dict[str, Record]:
        """The latest record per key after applying all changes; upserted records use the change ID as ``id``."""
        versions = dict(self.base)
        for _, change_id, key, kind, text in self.valid_changes:
            versions.pop(key, None)
            if kind == "upsert":
                versions[key] = parse_record(text, self.roster, id=change_id)
        return versions

    def report_of(self, node: str) -> str:
        return "ranks_faculty" if node in self.roster else "ranks_venues"

    def reported(self, ranks: dict[str, float]) -> list[tuple[str, str, float]]:
        return [(self.report_of(node), node, value) for node, value in ranks.items()]

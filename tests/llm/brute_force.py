"""Pure-Python reference implementations of the corpus operators. Documents are a dict from id to text."""

from __future__ import annotations

import hashlib
import html
import re
import string
from collections import Counter, defaultdict


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def exact_groups(docs: dict, keep=min) -> dict:
    """Group exact duplicates and return ``keep_id, group_size, kept`` by document id."""
    groups = defaultdict(list)
    for doc_id, text in docs.items():
        groups[text or ""].append(doc_id)
    return {
        doc_id: (keep(ids), len(ids), doc_id == keep(ids))
        for ids in groups.values()
        for doc_id in ids
    }


def shingle_set(text: str | None, width: int = 5) -> set:
    words = [word.lower() for word in words_of(text)]
    return set(zip(*(words[i:] for i in range(min(width, len(words))))))


def near_groups(docs: dict, percent: int = 75, width: int = 5) -> dict:
    """Return ``n_shingles, component_id, kept`` by id, using the Jaccard similarity of every overlapping pair."""
    shingles_by_id = {doc_id: shingle_set(text, width) for doc_id, text in docs.items()}
    postings = defaultdict(list)
    neighbours = defaultdict(set)
    for doc_id, shingles in shingles_by_id.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in postings[shingle]
        ).items():
            if 100 * overlap >= percent * (
                len(shingles) + len(shingles_by_id[other_id]) - overlap
            ):
                neighbours[doc_id].add(other_id)
                neighbours[other_id].add(doc_id)
        for shingle in shingles:
            postings[shingle].append(doc_id)
    components = {}
    for min_id in sorted(shingles_by_id):
        frontier = [min_id]
        while frontier:
            if (doc_id := frontier.pop()) not in components:
                components[doc_id] = min_id
                frontier += neighbours[doc_id]
    return {
        doc_id: (len(shingles_by_id[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    }


def duplicate_word_positions(docs: dict, width: int = 50) -> dict:
    """Map each id to the word positions covered by windows that also occur in an earlier document."""
    seen, removed = set(), {}
    for doc_id in sorted(docs):
        words = words_of(docs[doc_id])
        hashes = [
            hashlib.md5(b" ".join(words[i : i + width])).digest()
            for i in range(len(words) - width + 1)
        ]
        removed[doc_id] = {
            i + offset
            for i, digest in enumerate(hashes)
            if digest in seen
            for offset in range(width)
        }
        seen.update(hashes)
    return removed


def deduplicated_lines(docs: dict, chunker) -> dict:
    """Return non-blank lines by id, excluding duplicate chunks and line pairs. ``chunker`` yields byte ranges."""
    seen = set()
    first_pair_ends = {}
    remaining_lines = {}
    for doc_id in sorted(docs):
        text = (docs[doc_id] or "").encode()
        masked = bytearray(text)
        for start, stop, *_ in chunker(text):
            if text[start:stop] in seen:
                masked[start:stop] = b" " * (stop - start)
            seen.add(text[start:stop])
        line_spans = [
            line.span() for line in re.finditer(rb"[^\n]+", text) if line[0].strip()
        ]
        for (start, _), (_, stop) in zip(line_spans, line_spans[1:]):
            if first_pair_ends.setdefault(text[start:stop], (doc_id, stop)) < (
                doc_id,
                start,
            ):
                masked[start:stop] = b" " * (stop - start)
        remaining_lines[doc_id] = filled_lines(masked.decode())
    return remaining_lines


def filled_lines(text: str | None) -> list[str]:
    return [line for line in (text or "").split("\n") if line.strip(string.whitespace)]


def split_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def overlapping_items(
    docs: dict,
    items: dict,
    window: int = 13,
    substitutions: int = 2,
    min_length: int = 8,
) -> dict:
    """Map each document id to the sorted ids of items that match it at enough positions within a window.

    With two substitutions in 13 words, at least one trigram still matches, so only those alignments are checked.
    """
    items = {item_id: split_terms(text) for item_id, text in items.items()}
    postings = defaultdict(list)
    for item_id, item in items.items():
        for i in range(len(item)):
            postings[tuple(item[i : i + 3])].append((item_id, i))
    overlaps = {}
    for doc_id, text in docs.items():
        terms, overlaps[doc_id] = split_terms(text), set()
        trigrams = enumerate(zip(terms, terms[1:], terms[2:]))
        for item_id, offset in {
            (item_id, i - pos)
            for i, key in trigrams
            for item_id, pos in postings.get(key, ())
        }:
            item = items[item_id]
            matches = [
                0 <= i + offset < len(terms) and terms[i + offset] == term
                for i, term in enumerate(item)
            ]
            min_matches = min(window - substitutions, max(len(item), min_length))
            if any(
                sum(matches[i : i + window]) >= min_matches for i in range(len(item))
            ):
                overlaps[doc_id].add(item_id)
    return {doc_id: sorted(item_ids) for doc_id, item_ids in overlaps.items()}


def article_text(markup: str | None) -> str:
    """Extract a page's main text, assuming it is exactly the content of the ``article`` element."""
    article = re.search("<article>(.*?)(</article>|$)", markup or "", re.DOTALL)
    blocks = (
        re.split("</?(?:h1|p|br)>", article[1].replace("<b>", "")) if article else []
    )
    lines = (b" ".join(words_of(html.unescape(block))).decode() for block in blocks)
    return "\n".join(filter(None, lines))


def site_verdict(url: str | None, rules: list) -> tuple:
    """Return ``host, path, rule, verdict``; the last two are None if no ``host, path, verdict`` rule matches."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (site + prefix, verdict)
        for site, prefix, verdict in rules
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(
            matching_rules,
            key=lambda rule: (len(rule[0]), rule[1], rule[0]),
            default=(None, None),
        ),
    )

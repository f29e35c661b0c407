"""Executor-side functions that extract records from dump splits, audit splits and write volumes.

This module and :mod:`quillrank.sources.stores` are pickled by value, so the library does not have to be
installed on executors. ``settings`` is the session's Hadoop file system configuration.
"""

import re
import sys
import uuid
from itertools import count, groupby, islice

import pyarrow as pa
from pyspark import cloudpickle

from quillrank.sources.stores import open_store

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOLUME_NAME = "%08d"
_LOOKAHEAD_BYTES = 1 << 18
_RECORDS_PER_BATCH = 8192
# Magic bytes of compressed formats, keyed by file extension.
_COMPRESSION_MAGIC_BYTES = {
    ".gz": b"\x1f\x8b",
    ".bz2": b"BZh",
    ".xz": b"\xfd7zXZ",
    ".zst": b"\x28\xb5\x2f\xfd",
    ".lz4": b"\x04\x22\x4d\x18",
    ".zip": b"PK\x03\x04",
}


def _volume_paths(filesystem, path, first_volume_no):
    if first_volume_no is None:
        yield path
        return
    for volume_no in count(first_volume_no):
        volume_path = f"{path}/{VOLUME_NAME % volume_no}"
        if not filesystem.get_file_info(volume_path).is_file:
            return
        yield volume_path


def _read_range(split, start, stop):
    """Read the dump's bytes from ``start`` to ``stop``, continuing from the split's volume into later ones."""
    filesystem, path = split["store"]
    volume_offset, chunks = split["origin"], []
    for volume_path in _volume_paths(filesystem, path, split["volume"]):
        with filesystem.open_input_file(volume_path) as file:
            local_start, local_stop = max(start - volume_offset, 0), min(
                stop - volume_offset, file.size()
            )
            if local_start < local_stop:
                chunks.append(file.read_at(local_stop - local_start, local_start))
            volume_offset += file.size()
        if volume_offset >= stop:
            break
    return b"".join(chunks)


def _read_through_end_tag(split, start, search_from, end_tag):
    """Return the bytes from ``start`` through the next ``end_tag``, or None. A failed search accumulates no data."""
    while window := _read_range(
        split, search_from, search_from + _LOOKAHEAD_BYTES + len(end_tag)
    ):
        if (tag_index := window.find(end_tag)) >= 0:
            return _read_range(split, start, search_from + tag_index + len(end_tag))
        search_from += _LOOKAHEAD_BYTES
    return None


def iter_records(split, end_tags):
    """Yield ``(offset, start tag, bytes)`` for each record whose start tag begins inside the split.

    ``end_tags`` maps start tags to end tags. An unterminated record is yielded last, with None as its bytes.
    """
    start_tag_pattern = re.compile(b"|".join(map(re.escape, end_tags)))
    split_start = split["start"]
    split_size = split["stop"] - split["start"]
    data = _read_range(split, split_start, split["stop"] + max(map(len, end_tags)))
    position = 0
    while (match := start_tag_pattern.search(data, position)) and (
        record_start := match.start()
    ) < split_size:
        tag = match.group()
        end_tag = end_tags[tag]
        if (end_tag_index := data.find(end_tag, match.end())) >= 0:
            record = data[record_start : end_tag_index + len(end_tag)]
        else:
            record = _read_through_end_tag(
                split, split_start + record_start, split_start + match.end(), end_tag
            )
        yield split_start + record_start, tag, record
        if record is None:
            return
        position = record_start + len(record)


def _iter_rows(batches):
    for batch in batches:
        yield from batch.to_pylist()


def _open_splits(batches, settings):
    """Yield each split with ``store`` set to its ``(filesystem, path)``. Compressed files are rejected."""
    for split in _iter_rows(batches):
        split["store"] = open_store(split["uri"], settings)
        magic = _COMPRESSION_MAGIC_BYTES.get(
            "." + split["file_name"].lower().rpartition(".")[2]
        )
        if magic and not split["start"] and _read_range(split, 0, len(magic)) == magic:
            raise ValueError(
                f"{split['uri']} is compressed; unpack it, so that many tasks can read it"
            )
        yield split


def _element_name(start_tag):
    return start_tag.strip(b"<> ")


def cut_splits(batches, end_tags, schema, settings):
    """Extract each split's records as Arrow batches of ``file_name, start_offset, end_offset, tag, record_xml``."""
    element_names = {tag: _element_name(tag).decode() for tag in end_tags}
    for split in _open_splits(batches, settings):
        rows = (
            (
                split["file_name"],
                offset,
                offset + len(record),
                element_names[tag],
                record.decode(errors="replace"),
            )
            for offset, tag, record in iter_records(split, end_tags)
            if record is not None
        )
        while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)


def audit_splits(batches, end_tags, schema, settings):
    """Yield one row of metrics per split, in the column order of the audit schema."""
    bare_tags = [b"<" + _element_name(tag) + b">" for tag in end_tags]
    for split in _open_splits(batches, settings):
        split_size = split["stop"] - split["start"]
        data = _read_range(
            split, split["start"], split["stop"] + max(map(len, bare_tags))
        )
        records = [record for _, _, record in iter_records(split, end_tags)]
        complete = [record for record in records if record is not None]
        metrics = [
            split["file_name"],
            split_size,
            len(complete),
            sum(map(len, complete)),
            sum(
                not record.isascii()
                and record.decode(errors="ignore").encode() != record
                for record in complete
            ),
            sum(data.count(tag, 0, split_size + len(tag) - 1) for tag in bare_tags),
            len(complete) < len(records),
        ]
        yield pa.record_batch([[value] for value in metrics], schema=schema)


def write_volumes(batches, settings):
    """Write consecutive blocks with the same ``uri`` to that file. Idempotent across task retries."""
    for uri, blocks in groupby(_iter_rows(batches), key=lambda block: block["uri"]):
        filesystem, path = open_store(uri, settings)
        parent_dir = path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.pending-{uuid.uuid4().hex}"
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for block in blocks:
                file.write(block["block_bytes"])
        filesystem.move(temp_path, path)
        yield pa.record_batch({"uri": [uri]})

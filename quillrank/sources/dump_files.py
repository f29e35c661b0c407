"""Read large XML dumps as one row per record.

Files are split into byte ranges. A task emits the records whose start tag begins in its split and
reads past the end of the split to finish the last one, so every record is read exactly once, with no
shuffle. Records must not be nested, and only the last record in a file may be missing its end tag.

A dump that is too large for a single file may be stored as a directory ``<name>.volumes`` whose files
``00000000``, ``00000001``, ... hold its bytes in order, split at arbitrary offsets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from os.path import commonprefix
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillrank.filesystem import FileSystemClient, get_filesystem_conf
from quillrank.settings import PUBLICATION_TAGS, RecordTags
from quillrank.sources import dump_tasks
from quillrank.sources.stores import open_store

VOLUMES_SUFFIX = ".volumes"
RECORD_SCHEMA = "file_name string, start_offset bigint, end_offset bigint, tag string, record_xml string"

_AUDIT_COUNTS = (
    "file_bytes",
    "records",
    "record_bytes",
    "bad_utf8_records",
    "bare_elements",
)
_AUDIT_SCHEMA = (
    f"file_name string, {' bigint, '.join(_AUDIT_COUNTS)} bigint, broken_off boolean"
)
_SPLIT_SCHEMA = "file_name string, uri string, volume int, origin bigint, size bigint, start bigint, stop bigint"
_VOLUME_URI = re.compile(
    rf"(?P<folder>.*{re.escape(VOLUMES_SUFFIX)})/(?P<number>[0-9]{{8}})"
)
_MIN_SPLIT_BYTES = 1 << 20
_MAX_SPLIT_BYTES = 64 << 20


class Volume(NamedTuple):
    """One physical file of a dump; ``origin`` is its starting byte offset within the dump."""

    file_name: str
    uri: str
    volume: int | None
    origin: int
    size: int


def read_dump_records(
    spark: SparkSession,
    path: str,
    tags: RecordTags = PUBLICATION_TAGS,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read the records of an XML file, directory or glob as ``file_name, start_offset, end_offset, tag, record_xml``.

    ``file_name`` is relative to the searched directory. Text between records and an unterminated
    final record are skipped; invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return read_volumes(spark, find_volumes(spark, path), tags, split_bytes)


def read_volumes(
    spark: SparkSession,
    volumes: list[Volume],
    tags: RecordTags = PUBLICATION_TAGS,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read records like :func:`read_dump_records`, from an existing list of volumes."""
    return _scan(
        _plan_splits(spark, volumes, split_bytes),
        tags,
        dump_tasks.cut_splits,
        RECORD_SCHEMA,
    )


def audit_dumps(
    spark: SparkSession,
    path: str,
    tags: RecordTags = PUBLICATION_TAGS,
    split_bytes: int | None = None,
) -> DataFrame:
    """Return per-file metrics on parsed records, content the reader silently skips, and truncation."""
    splits = _plan_splits(spark, find_volumes(spark, path), split_bytes)
    per_file = _scan(splits, tags, dump_tasks.audit_splits, _AUDIT_SCHEMA).groupBy(
        "file_name"
    )
    sum_exprs = (F.sum(name).alias(name) for name in _AUDIT_COUNTS)
    return per_file.agg(*sum_exprs, bool_or("broken_off").alias("broken_off"))


def dump_uri_if_first_volume(uri: str) -> str | None:
    """Return the dump's URI if ``uri`` is its first or only file, or None for a later volume."""
    match = _VOLUME_URI.fullmatch(uri)
    if not match:
        return uri
    return match["folder"] if int(match["number"]) == 0 else None


def find_volumes(spark: SparkSession, path: str) -> list[Volume]:
    """Resolve a file, directory or glob to a list of volumes."""
    fs_client = FileSystemClient(spark, path)
    matches = fs_client.glob(path)
    if not matches:
        raise FileNotFoundError(f"no dump matches {path}")
    common_prefix = commonprefix([f"{uri}/" for uri in (fs_client.uri(path), *matches)])
    return list_volumes(spark, matches, below=common_prefix.rpartition("/")[0])


def list_volumes(spark: SparkSession, uris: Iterable[str], below: str) -> list[Volume]:
    """List the files at or under ``uris`` with their dump offsets, named relative to the base directory ``below``.

    Following Spark's convention, names starting with a dot or an underscore are skipped as hidden.
    """
    volumes: list[Volume] = []
    fs_client = FileSystemClient(spark, f"{below}/")
    settings = get_filesystem_conf(spark)
    files = {
        file
        for root in uris
        for file in _list_files(root, fs_client.physical_uri(root), settings)
    }
    for uri, physical_uri, size in sorted(files):
        if re.search("/[._]", uri.removeprefix(below)):
            continue
        match = _VOLUME_URI.fullmatch(uri)
        dump_uri = match["folder"] if match else uri
        name = dump_uri[len(below) + 1 :] or dump_uri.rpartition("/")[2]
        if not match:
            volumes.append(Volume(name, physical_uri, None, 0, size))
            continue
        dump_uri = physical_uri.rpartition("/")[0]
        volume_no = int(match["number"])
        volume_offset = 0
        if volume_no:
            if not volumes or (volumes[-1].uri, volumes[-1].volume) != (
                dump_uri,
                volume_no - 1,
            ):
                raise FileNotFoundError(f"the volume before {uri} is missing")
            volume_offset = volumes[-1].origin + volumes[-1].size
        volumes.append(
            Volume(
                name.removesuffix(VOLUMES_SUFFIX),
                dump_uri,
                volume_no,
                volume_offset,
                size,
            )
        )
    return volumes


def _list_files(
    root: str, physical_root: str, settings: dict[str, str]
) -> Iterator[tuple[str, str, int]]:
    """Yield each file's logical URI, physical URI (resolved through any mount table) and size."""
    filesystem, path = open_store(physical_root, settings)
    info = filesystem.get_file_info(path)
    for file in (
        [info]
        if info.is_file
        else filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    ):
        if file.is_file:
            yield root + file.path[len(path) :], physical_root + file.path[
                len(path) :
            ], file.size


def _scan(
    splits: DataFrame, tags: RecordTags, task_fn: Callable, schema: str
) -> DataFrame:
    end_tags = {
        start.encode(): end.encode() for start, end in zip(tags.start, tags.end)
    }
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    settings = get_filesystem_conf(splits.sparkSession)
    return splits.mapInArrow(
        partial(task_fn, end_tags=end_tags, schema=arrow_schema, settings=settings),
        schema,
    )


def _plan_splits(
    spark: SparkSession, volumes: list[Volume], split_bytes: int | None
) -> DataFrame:
    """Plan ``start, stop`` byte ranges, sized to use every core and balanced across tasks."""
    total_bytes = sum(volume.size for volume in volumes)
    bytes_per_core = math.ceil(total_bytes / spark.sparkContext.defaultParallelism)
    bytes_per_task = min(max(bytes_per_core, _MIN_SPLIT_BYTES), _MAX_SPLIT_BYTES)
    split_size = split_bytes or bytes_per_task
    num_tasks = max(math.ceil(total_bytes / bytes_per_task), 1)
    splits = [
        (
            *volume,
            volume.origin + offset,
            volume.origin + min(offset + split_size, volume.size),
        )
        for volume in volumes
        for offset in range(0, max(volume.size, 1), split_size)
    ]
    splits.sort(key=lambda split: split[-1] - split[-2], reverse=True)
    # Use an RDD because Spark estimates the size of the records from this split list. With a local relation or
    # shuffle output, Spark would know the list is tiny and broadcast the whole dump in a join.
    splits_rdd = spark.sparkContext.parallelize(
        [splits[i::num_tasks] for i in range(num_tasks)], num_tasks
    )
    return spark.createDataFrame(splits_rdd.flatMap(iter), _SPLIT_SCHEMA)

"""Restore dump files from an archive table that stores them as numbered blocks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    format_string,
    lit,
    regexp_replace,
    row_number,
    url_decode,
    url_encode,
    when,
)

from quillrank.filesystem import FileSystemClient, get_filesystem_conf
from quillrank.sources import dump_tasks
from quillrank.sources.dump_files import VOLUMES_SUFFIX
from quillrank.workspace import materialize

BLOCKS_PER_VOLUME = 65_536
# Names too long for the file system are split across subdirectories. Encoded names never contain a literal tilde.
_MAX_NAME_LENGTH = 200
_CONTINUATION_MARKER = "~/~"


def restore_dumps(
    blocks: DataFrame, output_dir: str, blocks_per_volume: int = BLOCKS_PER_VOLUME
) -> None:
    """Reassemble dumps from ``file_name, block_no, block_bytes`` rows and write them to ``output_dir``.

    Each task handles at most one volume of a dump at a time: larger dumps become a directory of
    volumes, written in parallel. File names are percent-encoded to prevent path traversal and to keep
    files from being treated as hidden; :func:`with_archived_names` decodes them.
    """
    fs_client = FileSystemClient(blocks.sparkSession, output_dir)
    fs_client.make_folder(output_dir)
    blocks_with_span = blocks.withColumn(
        "span", floor(col("block_no") / blocks_per_volume)
    )
    uris = _with_volume_uris(
        blocks_with_span.select("file_name", "span").distinct(),
        fs_client.physical_uri(output_dir),
    )
    (
        blocks_with_span.join(materialize(uris), ["file_name", "span"])
        .repartition("file_name", "span")
        .sortWithinPartitions("file_name", "block_no")
        .select("uri", "block_bytes")
        .mapInArrow(
            partial(
                dump_tasks.write_volumes,
                settings=get_filesystem_conf(blocks.sparkSession),
            ),
            "uri string",
        )
        .write.format("noop")
        .mode("append")
        .save()
    )


def with_archived_names(df: DataFrame) -> DataFrame:
    """Decode ``file_name`` back to its original archive name for rows read from restored dumps."""
    return df.withColumn(
        "file_name",
        url_decode(regexp_replace("file_name", f"^%$|{_CONTINUATION_MARKER}", "")),
    )


def _stored_name() -> Column:
    name = url_encode("file_name")
    for pattern, replacement in (
        ("^$", "%"),
        ("^_", "%5F"),
        (r"^\.|\.(?=volumes$)", "%2E"),
        (r"\*", "%2A"),
    ):
        name = regexp_replace(name, pattern, replacement)
    return regexp_replace(
        name, f".{{{_MAX_NAME_LENGTH}}}(?=.)", f"$0{_CONTINUATION_MARKER}"
    )


def _with_volume_uris(spans: DataFrame, base_uri: str) -> DataFrame:
    file_window = Window.partitionBy("file_name")
    volume_no = row_number().over(file_window.orderBy("span")) - 1
    volume_suffix = format_string(
        f"{VOLUMES_SUFFIX}/{dump_tasks.VOLUME_NAME}", volume_no
    )
    suffix = when(count("*").over(file_window) > 1, volume_suffix).otherwise("")
    return spans.withColumn("uri", concat(lit(f"{base_uri}/"), _stored_name(), suffix))

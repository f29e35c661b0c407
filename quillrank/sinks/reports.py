"""Read and write rank reports: text files of ``node<TAB>rank`` lines, sorted by rank descending."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    left,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
)

from quillrank.filesystem import (
    SUCCESS_MARKER,
    SUPERSEDED_DIR,
    FileSystemClient,
    replacement_for,
)
from quillrank.settings import (
    DEFAULT_REPORTS,
    DEFAULT_SETTINGS,
    RankSettings,
    ReportNames,
)
from quillrank.sources.text_lines import number_lines, read_lines
from quillrank.workspace import materialize

# Escaping can triple a value's length, and most file systems limit names to 255 bytes.
_MAX_PARTITION_VALUE_BYTES = 80
_LINES_PER_BLOCK = 4096
_PART_NAME = "part-{:05d}.txt"


def write_reports(
    ranks: DataFrame, output: str, settings: RankSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite both report directories in ``output`` from ``report, node, rank`` rows and return those rows.

    Both reports are fully written to a staging directory first, so a failed run leaves the previous reports
    intact. Each file is then published by renaming it over its previous version.
    """
    ranks = materialize(ranks)
    fs_client = FileSystemClient(ranks.sparkSession, output)
    with fs_client.temporary_folder(output) as staging_dir:
        indexed = ranks.withColumn(
            "report", array_position(lit(list(settings.reports.both)), col("report"))
        )
        _sorted_text_writer(indexed, ["report"], settings.single_file).text(
            f"{staging_dir}/reports"
        )
        for index, name in enumerate(settings.reports.both, 1):
            _publish(
                fs_client, f"{staging_dir}/reports/report={index}", f"{output}/{name}"
            )
    return ranks


def write_partitioned_reports(
    scopes: DataFrame,
    ranks: DataFrame,
    output: str,
    settings: RankSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite ``<output>/reports/<scope>=.../report=...`` for every value in the single-column ``scopes``.

    Every value gets both reports, even if empty. Long values are truncated and suffixed with their hash.
    All reports are staged first and published together, so a failed run leaves the previous reports intact.
    """
    spark, ranks, (scope,) = ranks.sparkSession, materialize(ranks), scopes.columns
    key = [scope, "report"]
    partition_value = _partition_value(col(scope).cast("string"))
    all_keys = scopes.distinct().withColumn(
        "report", explode(lit(list(settings.reports.both)))
    )
    missing_keys = all_keys.join(
        ranks.select(key).distinct(), key, "left_anti"
    ).withColumn(scope, partition_value)
    with replacement_for(spark, f"{output}/reports") as staging_dir:
        _sorted_text_writer(
            ranks.withColumn(scope, partition_value), key, settings.single_file
        ).text(staging_dir)
        _write_empty_partitions(missing_keys, staging_dir)
    return ranks


def read_reports(
    spark: SparkSession, output: str, reports: ReportNames = DEFAULT_REPORTS
) -> DataFrame:
    """Return a snapshot of both reports as ``report, line_no, node, rank``, unaffected by later runs."""
    faculty, venues = (
        read_lines(spark, f"{output}/{name}").withColumn("report", lit(name))
        for name in reports.both
    )
    rank_text = substring_index("line", "\t", -1)
    return number_lines(faculty.union(venues), within=["report"]).select(
        "report",
        "line_no",
        left("line", length("line") - length(rank_text) - 1).alias("node"),
        rank_text.cast("double").alias("rank"),
    )


def _sorted_text_writer(
    ranks: DataFrame, key: Sequence[str], single_file: bool
) -> DataFrameWriter:
    """Return a writer for sorted report lines, partitioned by ``key``.

    Sorting and formatting are range-partitioned across the cluster. With ``single_file``, the lines are then
    grouped into numbered blocks, which one task per report writes in order.
    """
    lines = ranks.orderBy(*key, desc("rank"), "node").select(*key, _report_line())
    if single_file:
        sorted_lines = sort_array(collect_list(struct("position", "line")))["line"]
        lines = (
            lines.withColumn("position", monotonically_increasing_id())
            .groupBy(*key, expr(f"position div {_LINES_PER_BLOCK} AS block"))
            .agg(array_join(sorted_lines, "\n").alias("line"))
            .repartition(*key)
            .sortWithinPartitions(*key, "block")
            .drop("block")
        )
    return lines.write.option("maxRecordsPerFile", 0).partitionBy(*key)


def _write_empty_partitions(keys: DataFrame, output_dir: str) -> None:
    """Write an empty part file for each row of ``keys``, since Spark writes nothing for empty partitions."""
    fs_client = FileSystemClient(keys.sparkSession, output_dir)
    catalog_utils = (
        keys.sparkSession.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    for row in keys.toLocalIterator():
        partition_path = "/".join(
            map(catalog_utils.getPartitionPathString, keys.columns, row)
        )
        fs_client.write_text(
            f"{output_dir}/{partition_path}/{_PART_NAME.format(0)}", ""
        )


def _publish(fs_client: FileSystemClient, staging_dir: str, report: str) -> None:
    """Move staged part files into the report directory and hide stale part files from a previous, longer report."""
    if not fs_client.exists(staging_dir):
        fs_client.write_text(f"{staging_dir}/{_PART_NAME.format(0)}", "")
    staged_parts = sorted(
        _list_part_files(fs_client, staging_dir), key=lambda name: (len(name), name)
    )
    target_names = [_PART_NAME.format(index) for index in range(len(staged_parts))]
    fs_client.make_folder(report)
    for part, name in zip(staged_parts, target_names):
        fs_client.replace(f"{staging_dir}/{part}", f"{report}/{name}")
    for name in set(_list_part_files(fs_client, report)).difference(target_names):
        fs_client.replace(f"{report}/{name}", f"{report}/{SUPERSEDED_DIR}-{name}")
    fs_client.write_text(f"{report}/{SUCCESS_MARKER}", "")


def _list_part_files(fs_client: FileSystemClient, directory: str) -> list[str]:
    return [name for name in fs_client.names_in(directory) if name.startswith("part-")]


def _partition_value(value: Column) -> Column:
    truncated = concat(
        substring(value, 1, _MAX_PARTITION_VALUE_BYTES // 2), lit("~"), md5(value)
    )
    return when(octet_length(value) <= _MAX_PARTITION_VALUE_BYTES, value).otherwise(
        truncated
    )


def _report_line() -> Column:
    return concat("node", lit("\t"), col("rank").cast("string")).alias("line")

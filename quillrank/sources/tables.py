"""Read stored tables with explicit schemas to avoid schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "publications": "record_id bigint, series_key string, harvested_at timestamp, record_xml string",
    "dump_blocks": "block_id bigint, file_name string, block_no int, block_bytes binary",
    "roster_lines": "line_id bigint, department string, line_text string",
    "record_changes": (
        "change_id bigint, record_key string, change_kind string, "
        "changed_at timestamp, received_at timestamp, record_xml string"
    ),
    "link_lists": "node_name string, neighbors array<string>",
    "name_verdicts": "verdict_id bigint, name_a string, name_b string, same_person boolean",
    "credit_verdicts": (
        "verdict_id bigint, record_a bigint, name_a string, record_b bigint, name_b string, same_person boolean"
    ),
    "entity_codes": "entity_name string, code_point int",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "part": "p_partkey bigint",
}


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the schema declared for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)

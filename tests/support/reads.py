"""Track a job's table scans by inspecting the query plans of its Parquet writes."""

import re
from collections import Counter

from pyspark.sql import DataFrameWriter


def track_planned_scans(monkeypatch):
    """Return a counter of the scans planned in subsequent Parquet writes, keyed by the scanned table's columns."""
    scan_counts = Counter()
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().optimizedPlan().toString()
        for column_list in re.findall(r"Relation \[(.*)\] parquet", plan):
            scan_counts[", ".join(re.findall(r"(\w+)#", column_list))] += 1
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return scan_counts

"""Backfill historical data through a streaming job as a scheduler would: add input files, run the job, stop."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand

from quillrank.filesystem import FileSystemClient
from quillrank.sources.dump_archive import restore_dumps
from quillrank.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def backfill_rows(
    job: StreamJob, df: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay all rows of ``df`` unchanged, in batches of roughly equal size, and return the job's result."""
    staging_dir = _staging_folder(job)
    df.withColumn("delivery", floor(rand(0) * deliveries)).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    return _run_batches(
        job, staging_dir, f"{job.inbox}/backfill-{uuid.uuid4().hex}", deliveries
    )


def backfill_dumps(
    job: StreamJob, blocks: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay all archived dumps, never splitting one across batches, and return the job's result."""
    staging_dir = _staging_folder(job)
    restore_dumps(blocks, staging_dir)
    return _run_batches(job, staging_dir, job.inbox, deliveries)


def _staging_folder(job: StreamJob) -> str:
    """Return a staging path next to the inbox, so files can be moved in by a rename on the same file system."""
    return f"{job.inbox.rstrip('/')}-staging-{uuid.uuid4().hex}"


def _run_batches(
    job: StreamJob, staging_dir: str, landing_dir: str, deliveries: int
) -> DataFrame:
    fs_client = FileSystemClient(job.spark, staging_dir)
    names = [
        name
        for name in fs_client.names_in(staging_dir)
        if not name.startswith(("_", "."))
    ]
    fs_client.make_folder(landing_dir)
    for batch_index in range(deliveries):
        for name in names[batch_index::deliveries]:
            fs_client.move(f"{staging_dir}/{name}", f"{landing_dir}/{name}")
        job.catch_up()
    return job.result()

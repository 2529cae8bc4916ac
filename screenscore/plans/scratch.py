"""Shared scratch folders for jobs that write tables, checkpoints or replay files, and rows stored there.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage every executor can reach), one fresh sub-folder per run.
Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows that one task of a large step groups or sorts, about.
TASK_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="screenscore-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of ``name`` (created by whoever writes it)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold only within a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stored_rows(rows: DataFrame, name: str, size: int | None = None) -> DataFrame:
    """Rows written once to shared storage, for jobs that use them several times.

    ``size`` is the number of rows in the largest step that makes them.  Larger steps then have more tasks,
    where the session's fixed number of partitions would make each task hold more.
    """
    spark, path, values = rows.sparkSession, run_dir(rows.sparkSession, name), {}
    if size is not None:
        tasks = max(spark.sparkContext.defaultParallelism, -(-size // TASK_ROWS))
        values = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, values):
        rows.write.parquet(path)
    return spark.read.parquet(path)

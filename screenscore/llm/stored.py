"""Intermediate tables in shared storage, which outlive lost executors and cut long plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.scratch import run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as a new Parquet table of this run and read them back."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Store rows with a number of their own each; the number's column gets a name that is free, which is returned."""
    column = "row_id"
    while column in map(str.lower, rows.columns):
        column += "_"
    return stored(rows.withColumn(column, F.monotonically_increasing_id()), name), column

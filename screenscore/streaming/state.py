"""Look into the saved state of a stopped scoring job, with Spark's own state reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def open_groups(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Window and film of every total that the job still holds, with its ratings and their sum.

    In final mode these are the windows that aren't published yet.  The job must not be running.
    """
    state = spark.read.format("statestore").load(checkpoint)
    start, film = (F.col("key").getField(f.name) for f in state.schema["key"].dataType.fields)
    count, total = (F.col("value").getField(f.name) for f in state.schema["value"].dataType.fields[:2])
    return state.select(F.unix_seconds(start["start"]).alias("window_start"), film.alias("film_id"),
                        count.alias("scores_count"), total.alias("scores_sum"))

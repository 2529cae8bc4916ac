"""The micro-batch changelog of running results: compaction, replay detection, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constraints import reject_reason
from ..sources.keyed_table import latest_per_key

CHANGELOG_COLUMNS = ("batch_id", "window_start", "film_id", "title", "scores_sum", "scores_count",
                     "unique_scores_count")


def compact(changelog: DataFrame) -> DataFrame:
    """Latest revision of each (window_start, film_id); revisions replace, never add."""
    cols = ("window_start", "film_id", "title", "scores_sum", "scores_count", "unique_scores_count",
            "batch_id")
    latest = latest_per_key(changelog, ("window_start", "film_id"), cols)
    return latest.select(F.col("batch_id").alias("last_batch_id"), *cols[:-1])


def replays(changelog: DataFrame) -> DataFrame:
    """Batches in which some key occurs more than once: a batch delivered again."""
    per_key = changelog.groupBy("batch_id", "window_start", "film_id").agg(F.count(F.lit(1)).alias("n"))
    per_batch = (per_key.groupBy("batch_id")
                 .agg(F.max("n").alias("copies"), F.sum("n").cast("bigint").alias("rows")))
    distinct_rows = (changelog.select(*CHANGELOG_COLUMNS).distinct()
                     .groupBy("batch_id").agg(F.count(F.lit(1)).alias("distinct_rows")))
    return (per_batch.where(F.col("copies") > 1).join(distinct_rows, "batch_id", "inner")
            .select("batch_id", "copies", "rows", "distinct_rows"))


def write_checked(changelog: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write distinct changelog rows apart by outcome, and read back those that the table accepts and those it refuses, with the ``reason``.

    Either may be empty: the folder is read with its schema, so it needs no file of that outcome.
    """
    rows = changelog.select(*CHANGELOG_COLUMNS).distinct().withColumn("reason", reject_reason())
    tagged = rows.withColumn("status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("reject")))
    tagged.write.partitionBy("status").parquet(path)
    written = changelog.sparkSession.read.schema(tagged.schema).parquet(path)
    return tuple(written.where(F.col("status") == status).drop("status") for status in ("valid", "reject"))

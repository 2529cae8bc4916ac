"""Repair of published window scores that lack ratings which came after their window had closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constraints import MEASURES, reject_reason
from ..plans.scratch import run_dir
from ..sources.keyed_table import KeyedTable, stored_types
from .microbatch import late_ratings
from .scores import window_scores

KEY = ["window_start", "film_id"]


def repair_late(table: KeyedTable, batched: DataFrame, marks: DataFrame, titles: DataFrame, days: int = 30) -> DataFrame:
    """Replace the totals of every key that lost ratings, and return the repaired rows.

    ``batched`` and ``marks`` are the ratings by micro-batch and the watermarks of the job that published ``table``.  Only ratings of
    damaged keys are added up again.  Keys never published are added.  Rows that the table refuses go to its rejects.  A row that the table
    already holds isn't written, so a second repair changes nothing.
    """
    lost = late_ratings(batched, marks, days).groupBy(*KEY).agg(F.count(F.lit(1)).alias("late_ratings"))
    start = F.unix_seconds("date") - F.pmod(F.unix_seconds("date"), F.lit(days * 86400))
    damaged = batched.withColumn("window_start", start).join(lost.select(*KEY), KEY, "left_semi")
    held = table.current().withColumn("film_id", F.col("film_id").cast("int"))
    before = held.select(*KEY, F.col("title").alias("old_title"), *[F.col(m).alias(f"old_{m}") for m in MEASURES])
    path = run_dir(table.spark, "repaired")
    window_scores(damaged, titles, days).join(lost, KEY).join(before, KEY, "left").write.parquet(path)
    repaired = table.spark.read.parquet(path)
    same = F.col("title").eqNullSafe(F.col("old_title"))
    for m in MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"old_{m}"))
    changed = repaired.where(~same)
    if not changed.isEmpty():
        table.write_revisions(changed, 0)
    good = repaired.where(reject_reason().isNull())
    return stored_types(good).join(good.select("window_start", F.col("film_id").cast("string").alias("film_id"),
                                               F.col("old_scores_count").alias("published_count"), "late_ratings"), KEY)

"""Every revision of the result rows, stored by window, so the table can be read as it stood after any batch."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.files import exists
from .changelog import CHANGELOG_COLUMNS
from .store import latest_rows

KEY = ("window_start", "film_id")
REVISIONS_DDL = ("film_id INT, batch_id BIGINT, title STRING, scores_sum BIGINT, scores_count BIGINT, unique_scores_count BIGINT, "
                 "load STRING, window_start BIGINT")


def add_batches(path: str, changelog: DataFrame, load: str) -> None:
    """Add the rows of new batches to the history at ``path``.

    ``load`` names them, in letters, digits, dots and dashes; a name that the history has already changes nothing.  Batches that were loaded
    under another name add no revision either, since equal rows count once.  Earlier files stay as they are: a revision ends where the next one of its key begins.
    """
    if not re.fullmatch(r"[A-Za-z0-9.-]+", load):
        raise ValueError(f"not a name for a load: {load!r}")
    part = f"{path.rstrip('/')}/load={load}"
    if not exists(changelog.sparkSession, f"{part}/_SUCCESS"):
        rows = changelog.select(*CHANGELOG_COLUMNS).distinct().hint("rebalance", "window_start")
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").partitionBy("window_start").parquet(part)


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Stored revisions; a filter on ``window_start`` reads only the files of those windows."""
    return spark.read.schema(REVISIONS_DDL).parquet(path).select(*CHANGELOG_COLUMNS)


def history(revisions: DataFrame) -> DataFrame:
    """Each revision with the batch that brought it and the batch that replaced it, null for the newest of its key."""
    following = F.lead("batch_id").over(Window.partitionBy(*KEY).orderBy("batch_id"))
    return revisions.distinct().select(*KEY, F.col("batch_id").alias("from_batch"), following.alias("to_batch"),
                                       "title", "scores_sum", "scores_count", "unique_scores_count")


def as_of(revisions: DataFrame, batch_id: int) -> DataFrame:
    """The result rows as they stood after a batch."""
    valid = (F.col("from_batch") <= batch_id) & (F.col("to_batch").isNull() | (F.col("to_batch") > batch_id))
    return history(revisions).where(valid).drop("from_batch", "to_batch")


def newest_rows(spark: SparkSession, path: str, batch_id: int, count: int = 60) -> DataFrame:
    """The ``count`` rows of the newest windows as of a batch, ties by film id.

    Windows are opened from the newest on, twice as many each time, until they hold enough rows; older ones stay unread.
    """
    revisions = read_revisions(spark, path)
    starts = sorted((r[0] for r in revisions.select("window_start").distinct().collect()), reverse=True)
    opened = 1
    while True:
        rows = as_of(revisions.where(F.col("window_start").isin(starts[:opened])), batch_id)
        if opened >= len(starts) or rows.limit(count).count() == count:
            return latest_rows(rows, count, F.col("film_id"))
        opened *= 2

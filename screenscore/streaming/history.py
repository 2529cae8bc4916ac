"""Streams that carry on from earlier totals: the rating archive first, then the live topic.

The archive is summed once into a small table with one row for each window, film and rate.  The
scoring job reads that table as one more stream beside the topic, so its own state starts
from the archive: rates found in both sources count once, and each key's total goes on from where the archive left it.
Offsets, state and replays stay with Spark's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timewin import window_start
from ..operators.scores import add_titles
from ..sources.files import exists
from ..sources.keyed_table import KeyedTable
from ..sources.topic import usable
from . import scoring

# Ratings of one window, film and rate: the window's start, how many there are, and the sum of their rates.
HISTORY_DDL = "date TIMESTAMP, film_id INT, rate INT, ratings BIGINT, rate_sum BIGINT"


def summarise(ratings: DataFrame, days: int = 30) -> DataFrame:
    """Usable ratings as one row for each window, film and rate; null rates have a row of their own."""
    placed = usable(ratings).select(window_start("date", days).alias("start"), "film_id", "rate")
    return (placed.groupBy("start", "film_id", "rate").agg(F.count(F.lit(1)).alias("ratings"), F.sum("rate").alias("rate_sum"))
            .select(F.timestamp_seconds("start").alias("date"), "film_id", "rate", "ratings", "rate_sum"))


def scores(history: DataFrame, titles: DataFrame) -> DataFrame:
    """Window scores of summarised ratings."""
    totals = (history.groupBy(F.unix_seconds("date").alias("window_start"), "film_id")
              .agg(F.sum("rate_sum").alias("scores_sum"), F.sum("ratings").alias("scores_count"), F.count("rate").alias("unique_scores_count")))
    return add_titles(totals, titles)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Summarised ratings as a stream, all of them in its first batch."""
    return spark.readStream.schema(HISTORY_DDL).parquet(path)


def start_after_archive(archive: DataFrame, ratings: DataFrame, titles: DataFrame, checkpoint: str,
                        table: KeyedTable | Callable[[DataFrame, int], None], history_path: str, days: int = 30,
                        **options) -> StreamingQuery:
    """Score the archive into the result table, then keep its totals current with a stream of ratings.

    ``history_path`` is a new folder for the archive's totals.  Call this again with the same paths to restart a stopped job: the archive
    isn't read or written again, and the stream goes on from its checkpoint.  ``options`` go to :func:`screenscore.streaming.scoring.start_scoring`.
    """
    spark = ratings.sparkSession
    if not exists(spark, f"{history_path}/_SUCCESS"):
        (summarise(archive, days).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(history_path))
    # Spark writes this file when the query first starts; from then on the stored rows may be newer than the archive.
    if not exists(spark, f"{checkpoint}/metadata"):
        rows = scores(spark.read.schema(HISTORY_DDL).parquet(history_path), titles)
        if isinstance(table, KeyedTable):
            table.write_revisions(rows, 0, writer="archive")
        else:
            table(rows, -1)
    return scoring.start_scoring(ratings, titles, scoring.RUNNING, checkpoint, table, days,
                                 history=read_history(spark, history_path), **options)

"""How film titles change over the title files of successive runs, and which stored rows carry an old one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.titles import decode_title_lines, keep_one_per_film, split_title_lines


def titles_by_run(lines: DataFrame) -> DataFrame:
    """``run_id``, ``film_id`` and the one title that a run gives the film."""
    parsed = split_title_lines(decode_title_lines(lines, keep=("run_id",)), keep=("run_id",))
    return keep_one_per_film(parsed, ("run_id",)).select("run_id", "film_id", "title")


def spells(titles: DataFrame) -> DataFrame:
    """Longest unbroken series of runs that list a film with the same title.

    Runs follow each other by number, whatever the gaps.  A film has one row for each run, so its rows fit one task.
    """
    runs = titles.select("run_id").distinct()
    numbered = runs.withColumn("run", F.row_number().over(Window.orderBy("run_id")))
    newest = numbered.agg(F.max("run_id")).scalar()
    by_film = Window.partitionBy("film_id").orderBy("run")
    goes_on = (F.lag("run").over(by_film) == F.col("run") - 1) & F.lag("title").over(by_film).eqNullSafe(F.col("title"))
    marked = (titles.join(F.broadcast(numbered), "run_id").withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
              .withColumn("spell", F.sum("starts").over(by_film)))
    found = (marked.groupBy("film_id", "spell", "title").agg(F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run")))
    return found.select("film_id", "first_run", "last_run", "title", (F.col("last_run") == newest).alias("is_current"))


def stored_title_counts(stored: DataFrame) -> DataFrame:
    """Stored rows for each film and title."""
    return (stored.groupBy(F.col("film_id").try_cast("int").alias("film_id"), "title")
            .agg(F.count(F.lit(1)).alias("stored_rows")))


def with_stored_rows(history: DataFrame, stored: DataFrame) -> DataFrame:
    """Spells with the stored rows that carry their title, and how many of these are stale: the newest run titles the film differently."""
    joined = history.join(stored_title_counts(stored), ["film_id", "title"], "left").withColumn("stored_rows", F.coalesce("stored_rows", F.lit(0)))
    still = F.max("is_current").over(Window.partitionBy("film_id", "title"))
    return joined.select("film_id", "first_run", "last_run", "title", "is_current", "stored_rows",
                         F.when(still, F.lit(0)).otherwise(F.col("stored_rows")).cast("bigint").alias("stale_rows"))


def outdated_rows(history: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows whose title isn't the film's newest one, with ``newest_title`` beside it; films that the newest run lacks are left out."""
    newest = history.where("is_current").select("film_id", F.col("title").alias("newest_title"))
    rows = stored.withColumn("film_id", F.col("film_id").try_cast("int"))
    return rows.join(newest, "film_id").where(~F.col("title").eqNullSafe(F.col("newest_title")))

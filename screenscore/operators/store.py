"""Stored results: merge into the keyed table, read back, reconcile and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.constraints import MEASURES
from ..functions.report import end_label, report_line, start_label

STORED_COLUMNS = ("window_start", "film_id", "title", *MEASURES)


def scan(stored: DataFrame, from_start: int | None = None) -> DataFrame:
    """Stored rows read back with film_id as int and measures widened to bigint."""
    if from_start is not None:
        stored = stored.where(F.col("window_start") >= F.lit(int(from_start)))
    return stored.select("window_start", F.col("film_id").try_cast("int").alias("film_id"), "title",
                         *[F.col(m).cast("bigint").alias(m) for m in MEASURES])


def numeric_film(film_id: str = "film_id") -> F.Column:
    return F.col(film_id).try_cast("bigint")


def history(stored: DataFrame) -> DataFrame:
    """Every stored row, oldest window first then film id as a number, with its position.

    The position is the number of rows in earlier windows (a running sum over
    the small per-window count table) plus the rank within the window, so no
    single task ever sorts the whole table.
    """
    per_window = stored.groupBy("window_start").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_window.select("window_start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("window_start").orderBy(numeric_film(), "film_id")
    ranked = stored.withColumn("_pos", F.row_number().over(within))
    return (ranked.join(F.broadcast(offsets), "window_start", "inner")
            .select((F.col("base") + F.col("_pos")).cast("bigint").alias("seq"), *STORED_COLUMNS).orderBy("seq"))


def latest_rows(df: DataFrame, n: int, film_order: F.Column) -> DataFrame:
    """The first ``n`` rows by newest window then film order, with a 1-based rank."""
    top = df.orderBy(F.desc("window_start"), film_order).limit(n)
    w = Window.orderBy(F.desc("window_start"), film_order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def latest_report(stored: DataFrame, n: int = 60, days: int = 30) -> DataFrame:
    """The n newest stored rows as formatted report lines."""
    top = latest_rows(stored.withColumn("_fid", numeric_film()), n, F.col("_fid"))
    return top.select("rank", "window_start", "film_id", report_line(days=days).alias("line"))


def report_lines(stored: DataFrame, days: int = 30) -> DataFrame:
    """Every stored row as a report line with its window labels."""
    return stored.select("window_start", "film_id", start_label("window_start").alias("start_label"),
                         end_label("window_start", days).alias("end_label"),
                         report_line(days=days).alias("line"))


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keys where the stored table and a recomputation disagree, with both sides' values."""
    s = stored.select("window_start", F.col("film_id").try_cast("int").alias("film_id"),
                      F.col("title").alias("stored_title"),
                      F.col("scores_sum").cast("bigint").alias("stored_sum"),
                      F.col("scores_count").cast("bigint").alias("stored_count"),
                      F.col("unique_scores_count").cast("bigint").alias("stored_unique"),
                      F.lit(True).alias("_s"))
    r = recomputed.select("window_start", "film_id", F.col("title").alias("new_title"),
                          F.col("scores_sum").alias("new_sum"), F.col("scores_count").alias("new_count"),
                          F.col("unique_scores_count").alias("new_unique"), F.lit(True).alias("_r"))
    j = s.join(r, ["window_start", "film_id"], "full_outer")
    same = (F.col("stored_title").eqNullSafe(F.col("new_title")) & F.col("stored_sum").eqNullSafe(F.col("new_sum"))
            & F.col("stored_count").eqNullSafe(F.col("new_count"))
            & F.col("stored_unique").eqNullSafe(F.col("new_unique")))
    status = (F.when(F.col("_r").isNull(), F.lit("only_stored"))
              .when(F.col("_s").isNull(), F.lit("only_recomputed"))
              .when(~same, F.lit("different")))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
            .select("window_start", "film_id", "status", "stored_count", "new_count", "stored_sum", "new_sum",
                    "stored_title", "new_title"))

"""Event-time behaviour of the streaming job, computed in batch from broker time.

Messages are grouped into micro-batches by broker time: batch k holds the
messages stamped in the k-th slice (default one hour) counted from the
earliest stamp.  ``W(j)``, the watermark after batch j, is the latest parsed
event date in batches 0..j minus the delay (epoch 0 before any date).
Batch k emits every window-film group whose end is at most ``W(k-1)`` and
drops a usable rating whose window end is at most ``W(k-2)``.

These views let an operator trace the watermark, the rows it drops and the
state it holds without running the stream.  The per-batch table has one row
per slice of broker time, so its size is bounded by the time span, not by
the data volume; it is joined by broadcast or read as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import computed_once, parse_payload
from ..functions.timewin import window_seconds, window_start

HOUR_MICROS = 3600 * 1_000_000
DELAY_SECONDS = 3 * 86400


def batch_index(origin_micros: Column, slice_micros: int = HOUR_MICROS) -> Column:
    return F.floor((F.unix_micros("timestamp") - origin_micros) / F.lit(slice_micros)).cast("int")


def batched_ratings(messages: DataFrame, slice_micros: int = HOUR_MICROS) -> DataFrame:
    """Parsed ratings with their micro-batch index ``batch`` (from the earliest broker stamp)."""
    origin = messages.agg(F.min(F.unix_micros("timestamp"))).scalar()
    return computed_once(messages.select("partition", "offset", "timestamp", batch_index(origin, slice_micros).alias("batch"),
                                         *parse_payload("value")))


def watermarks(batched: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """One row per batch 0..last: rows_in, max_event and the watermark W after it."""
    per_batch = batched.groupBy("batch").agg(F.count(F.lit(1)).alias("rows_in"),
                                             F.max("date").alias("batch_max"))
    last = batched.agg(F.max("batch")).scalar()
    every = batched.sparkSession.range(1).select(F.explode(F.sequence(F.lit(0), last)).alias("batch"))
    running = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    full = every.join(F.broadcast(per_batch), "batch", "left")
    max_event = F.max("batch_max").over(running)
    wm = F.when(F.col("max_event").isNull(), F.timestamp_seconds(F.lit(0))).otherwise(
        F.timestamp_seconds(F.unix_seconds("max_event") - F.lit(delay_seconds)))
    return (full.select("batch", F.coalesce("rows_in", F.lit(0)).alias("rows_in"), max_event.alias("max_event"))
            .withColumn("watermark", wm))


def _lagged(wm: DataFrame, by: int) -> DataFrame:
    """W(batch - by) per batch; epoch 0 before the first batch."""
    shifted = wm.select((F.col("batch") + F.lit(by)).alias("batch"), F.unix_seconds("watermark").alias("w"))
    return shifted


def late_ratings(batched: DataFrame, wm: DataFrame, days: int = 30) -> DataFrame:
    """Usable ratings the final-mode job drops, their window end being at most W(k-2), with ``window_start`` and that watermark as ``w``."""
    length = window_seconds(days)
    u = (batched.where(F.col("date").isNotNull() & F.col("film_id").isNotNull())
         .withColumn("window_start", window_start("date", days)))
    j = u.join(F.broadcast(_lagged(wm, 2)), "batch", "left").withColumn("w", F.coalesce("w", F.lit(0)))
    return j.where(F.col("window_start") + F.lit(length) <= F.col("w"))


def drops(batched: DataFrame, wm: DataFrame, days: int = 30) -> DataFrame:
    """Where each dropped rating came from, and how late it was."""
    return (late_ratings(batched, wm, days)
            .select("partition", "offset", "batch", "window_start", F.timestamp_seconds("w").alias("watermark"),
                    (F.col("w") - F.unix_seconds("date")).alias("lateness_seconds")))


def accepted(batched: DataFrame, wm: DataFrame, days: int = 30) -> DataFrame:
    """Usable ratings the final-mode job keeps, with window_start and batch."""
    length = window_seconds(days)
    u = (batched.where(F.col("date").isNotNull() & F.col("film_id").isNotNull())
         .withColumn("window_start", window_start("date", days)))
    j = u.join(F.broadcast(_lagged(wm, 2)), "batch", "left").withColumn("w", F.coalesce("w", F.lit(0)))
    return j.where(F.col("window_start") + F.lit(length) > F.col("w")).drop("w")


def close_batches(wm: DataFrame, window_ends: DataFrame) -> DataFrame:
    """(window_end, closes): the first batch k whose W(k-1) reaches the end; null if never.

    W never decreases, so the answer is one more than the smallest batch
    index among watermarks at or above the end.  Window ends and watermarks
    are merged into one small sorted list (its size is bounded by the number
    of batches and windows) and scanned with a forward running minimum.
    """
    ends = window_ends.select(F.col("window_end").alias("v"), F.lit(0).alias("kind"),
                              F.lit(None).cast("int").alias("b"))
    marks = wm.select(F.unix_seconds("watermark").alias("v"), F.lit(1).alias("kind"), F.col("batch").alias("b"))
    ahead = Window.orderBy("v", "kind", "b").rowsBetween(1, Window.unboundedFollowing)
    merged = ends.unionByName(marks).withColumn("next_b", F.min("b").over(ahead))
    return merged.where(F.col("kind") == 0).select(F.col("v").alias("window_end"),
                                                   (F.col("next_b") + F.lit(1)).alias("closes"))


def open_state(batched: DataFrame, wm: DataFrame, days: int = 30) -> DataFrame:
    """Per batch: groups with accepted ratings so far, split into open and already closed."""
    length = window_seconds(days)
    groups = (accepted(batched, wm, days).groupBy("window_start", "film_id")
              .agg(F.min("batch").alias("first")))
    groups = groups.withColumn("window_end", F.col("window_start") + F.lit(length))
    closes = close_batches(wm, groups.select("window_end").distinct())
    groups = groups.join(F.broadcast(closes), "window_end", "left")
    arrive = groups.groupBy(F.col("first").alias("batch")).agg(F.count(F.lit(1)).alias("a"))
    leave = (groups.where(F.col("closes").isNotNull())
             .groupBy(F.greatest("first", "closes").alias("batch")).agg(F.count(F.lit(1)).alias("c")))
    running = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    t = (wm.select("batch").join(F.broadcast(arrive), "batch", "left").join(F.broadcast(leave), "batch", "left")
         .select("batch", F.sum(F.coalesce("a", F.lit(0))).over(running).alias("active"),
                 F.sum(F.coalesce("c", F.lit(0))).over(running).alias("closed")))
    return t.select(F.col("batch").cast("int"), (F.col("active") - F.col("closed")).cast("bigint").alias("open_groups"),
                    F.col("closed").cast("bigint").alias("closed_groups"))


def delay_costs(cells: DataFrame, marks: DataFrame, delays: Sequence[int], days: int = 30) -> DataFrame:
    """For each watermark delay in days, the ratings that the final-mode job would lose and the groups it would hold.

    ``cells`` has one row for each ``batch``, ``film_id`` and window (its start as ``date``) with the number of ``ratings``; ``marks`` are the watermarks of
    any delay.  Both are small beside the ratings, which aren't read again for each delay.
    """
    length = window_seconds(days)
    rows = []
    for delay in delays:
        late = F.timestamp_seconds(F.unix_seconds("max_event") - F.lit(delay * 86400))
        moved = marks.withColumn("watermark", F.coalesce(late, F.timestamp_seconds(F.lit(0))))
        last = moved.agg(F.max(F.unix_seconds("watermark"))).scalar()
        lost = late_ratings(cells, moved, days).agg(F.coalesce(F.sum("ratings"), F.lit(0))).scalar()
        peak = open_state(cells, moved, days).agg(F.coalesce(F.max("open_groups"), F.lit(0))).scalar()
        groups = accepted(cells, moved, days).select("window_start", "film_id").distinct()
        rows.append(groups.agg(F.count_if(F.col("window_start") + F.lit(length) <= last).alias("published_groups"))
                    .select(F.lit(delay).alias("delay_days"), lost.alias("dropped_ratings"), "published_groups", peak.alias("peak_open_groups")))
    usable = cells.agg(F.sum("ratings")).scalar()
    return reduce(DataFrame.unionByName, rows).select(
        "delay_days", "dropped_ratings", (F.col("dropped_ratings") / usable).alias("dropped_share"), "published_groups", "peak_open_groups")


def cells_by_batch(batched: DataFrame, days: int = 30) -> DataFrame:
    """Usable ratings counted by micro-batch, window and film; the window's start stands for their ``date``."""
    placed = batched.where(F.col("date").isNotNull() & F.col("film_id").isNotNull())
    start = F.timestamp_seconds(window_start("date", days))
    return placed.groupBy("batch", start.alias("date"), "film_id").agg(F.count(F.lit(1)).alias("ratings"))

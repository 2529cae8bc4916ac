"""Per-partition offset order of topic messages: the previous present offset.

A topic partition can hold a large share of all messages, so ordering a
whole partition in one task does not scale.  Offsets are cut into fixed
blocks: within a block a running frame finds the previous offset, and the
first row of a block takes the last row of the nearest earlier non-empty
block from a small per-block table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFSET_BLOCK = 1 << 16
PARTITION_COLS = ("topic", "partition")


def with_previous(messages: DataFrame, carry: Sequence[str] = (), block: int = OFFSET_BLOCK,
                  part_cols: Sequence[str] = PARTITION_COLS) -> DataFrame:
    """Add struct ``prev`` (offset and ``carry`` columns) of the next lower offset present.

    ``prev`` is null for the smallest offset of a partition.  Repeated copies
    of one offset never count as each other's predecessor.
    """
    fields = ["offset", *carry]
    m = messages.withColumn("_blk", F.floor(F.col("offset") / F.lit(block)).cast("bigint"))
    snap = F.struct(*[F.col(c) for c in fields])
    w = (Window.partitionBy(*part_cols, "_blk").orderBy("offset")
         .rangeBetween(Window.unboundedPreceding, -1))
    within = m.withColumn("_in", F.max(snap).over(w))
    last = m.groupBy(*part_cols, "_blk").agg(F.max(snap).alias("_last"))
    wb = Window.partitionBy(*part_cols).orderBy("_blk")
    before = last.select(*part_cols, "_blk", F.lag("_last").over(wb).alias("_before"))
    joined = within.join(before, [*part_cols, "_blk"], "left")
    return joined.withColumn("prev", F.coalesce("_in", "_before")).drop("_blk", "_in", "_before")


def retry_condition() -> F.Column:
    """Never null: a predecessor exists, the value is non-null, key and value equal its own."""
    return (F.col("prev").isNotNull() & F.col("value").isNotNull()
            & F.col("key").eqNullSafe(F.col("prev.key")) & F.col("value").eqNullSafe(F.col("prev.value")))


def retries(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose key and non-null value equal those of the previous present offset.

    Two null keys are equal.  Adds ``original_offset`` and ``delay_ms``.
    """
    p = with_previous(messages, ("key", "value", "timestamp"), block)
    is_retry = retry_condition()
    delay = F.floor((F.unix_micros("timestamp") - F.unix_micros(F.col("prev.timestamp"))) / F.lit(1000))
    return (p.where(is_retry)
            .withColumn("original_offset", F.col("prev.offset"))
            .withColumn("delay_ms", delay.cast("bigint"))
            .drop("prev"))


def without_retries(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """All messages except producer retries (repeats further apart stay)."""
    p = with_previous(messages, ("key", "value"), block)
    return p.where(~retry_condition()).drop("prev")


def offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Holes between consecutive present offsets of each (topic, partition)."""
    p = with_previous(messages.select("topic", "partition", "offset").distinct(), (), block)
    gap = F.col("offset") - F.col("prev.offset")
    return (p.where(F.col("prev").isNotNull() & (gap > 1))
            .select("topic", "partition",
                    (F.col("prev.offset") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (gap - 1).alias("missing")))

"""Streaming deduplication of rating tuples within an event-time watermark.

Each distinct (date, film_id, user_id, rate) passes once, the first time it
is seen; the state holding seen tuples lives in the checkpoint and is
evicted once the watermark passes the tuple's date, after which a late copy
is dropped as late data instead of being compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.parse import computed_once, parse_payload
from .common import after_watermark, start

TUPLE = ("date", "film_id", "user_id", "rate")


def distinct_ratings(messages: DataFrame, watermark_delay: str = "3 days") -> DataFrame:
    """First copy of each usable rating tuple, with the partition and offset it came from."""
    parsed = computed_once(messages.select("partition", "offset", *parse_payload("value")))
    return (parsed.withWatermark("date", watermark_delay)
            .where(after_watermark("film_id"))
            .dropDuplicates(list(TUPLE)))


def start_distinct(messages: DataFrame, checkpoint: str, path: str, available_now: bool = False,
                   trigger_interval: str = "30 seconds", state_partitions: int | None = None) -> StreamingQuery:
    """Append passed tuples to a Parquet folder, one partition per micro-batch (idempotent)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    w = (distinct_ratings(messages).writeStream.outputMode("append")
         .option("checkpointLocation", checkpoint).foreachBatch(write))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)
    return start(w, messages.sparkSession, state_partitions)

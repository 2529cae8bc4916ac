"""Raw payload tap: a second, independent query exposing every payload unparsed.

It reads the topic with its own checkpoint and writes decoded payloads to a
text-like sink; it shares nothing with the scoring query, so it can neither
delay nor change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import decode_utf8

# File sinks keep broker timestamps to the microsecond.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TAP_DDL = "partition INT, offset BIGINT, timestamp TIMESTAMP, text STRING"


def tap_rows(messages: DataFrame) -> DataFrame:
    """(partition, offset, timestamp, text) of every message, nulls and retries included."""
    return messages.select("partition", "offset", "timestamp", decode_utf8("value").alias("text"))


def start_tap(messages: DataFrame, checkpoint: str, path: str | None = None, fmt: str = "json",
              available_now: bool = False, trigger_interval: str = "6 seconds") -> StreamingQuery:
    """Start the tap; ``path`` None writes to the console, else a file sink (``json`` keeps nulls)."""
    w = tap_rows(messages).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if path is None:
        w = w.format("console").option("truncate", "false")
    else:
        w = w.format(fmt).option("path", path).option("timestampFormat", TIMESTAMP_FORMAT)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)
    return w.start()


def read_tap(spark, path: str, fmt: str = "json"):
    """Read a tap's file output back with its declared schema."""
    return spark.read.schema(TAP_DDL).option("timestampFormat", TIMESTAMP_FORMAT).format(fmt).load(path)

"""The rating topic: record schema, live subscription, recorded records, decode and parse.

Each record is one message of the topic with the Kafka source's schema.  The
scoring jobs use only ``value``; ``partition``, ``offset`` and ``timestamp``
identify a message and drive the data-quality reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import computed_once, parse_payload
from ..functions.text import decode_utf8, is_valid_utf8

# Schema of one topic record, as the Kafka source delivers it.
TOPIC_RECORD_DDL = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                    "timestamp TIMESTAMP, timestampType INT")


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str,
              starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
              min_partitions: int | None = None, **options: str) -> DataFrame:
    """Streaming DataFrame of the live topic (needs the Kafka connector on the classpath).

    With no committed checkpoint a new query starts at the latest offsets, as
    a plain subscription does.  ``maxOffsetsPerTrigger`` and ``minPartitions``
    bound the micro-batch size and spread a hot partition over several tasks.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def recorded_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1, file_names: str = "*") -> DataFrame:
    """Streaming DataFrame over a folder of recorded topic records (Parquet).

    Files are taken oldest modification time first, ``max_files_per_trigger``
    per micro-batch, with the declared record schema (no inference).  ``file_names`` is a glob pattern that limits them.
    """
    return (spark.readStream.schema(TOPIC_RECORD_DDL)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", file_names)
            .parquet(folder))


def decode_messages(messages: DataFrame) -> DataFrame:
    """partition, offset, text (UTF-8 with U+FFFD for bad bytes), valid_utf8."""
    return messages.select(
        "partition", "offset",
        decode_utf8("value").alias("text"),
        is_valid_utf8("value").alias("valid_utf8"),
    )


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed ratings of topic records: the kept columns plus date, film_id, user_id, rate."""
    return messages.select(*keep, *parse_payload("value"))


def usable(ratings: DataFrame) -> DataFrame:
    """Ratings that scoring can place: non-null date and film_id."""
    return computed_once(ratings).where(F.col("date").isNotNull() & F.col("film_id").isNotNull())


def publish(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``key``/``value`` messages to the topic (needs the Kafka connector)."""
    (messages.write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())

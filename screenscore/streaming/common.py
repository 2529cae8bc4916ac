"""Parts shared by the streaming queries."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..plans.scratch import settings


# Spark can store a second checksum beside each checkpoint file.  HDFS, object stores and Spark's local files have their own, and
# writing twice as many small files takes up to a third of a small micro-batch.
CHECKSUM_FILES = "spark.sql.streaming.checkpoint.fileChecksum.enabled"


def start(writer: DataStreamWriter, spark, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer``; with ``state_partitions`` the query's shuffle and state use that many.

    A streaming query copies the session configuration when it starts and
    its checkpoint fixes the state partition count at the first run, so the
    setting is applied only around ``start`` and later runs on the same
    checkpoint keep the original count.  Extra checksum files are left out unless the session asks for them.
    """
    values = {} if spark.conf.get(CHECKSUM_FILES, None) else {CHECKSUM_FILES: "false"}
    if state_partitions is not None:
        values["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    with settings(spark, values):
        return writer.start()


def after_watermark(field: str, date: str = "date") -> Column:
    """Whether a dated row has ``field``, as a filter that stays above the watermark.

    The optimizer moves filters that don't use the event time below the watermark, where they
    would hide the dates of the rows they drop.  This one needs both columns at once.
    """
    return F.when(F.col(date).isNotNull(), F.col(field).isNotNull()).otherwise(F.lit(False))

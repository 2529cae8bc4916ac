"""Archive lines that a replay failed to bring to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_lines(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Publishable lines (``file_name``, ``line_no``, ``value``) that no message of their own has delivered.

    A message delivers one line of exactly its bytes.  Where a payload has more lines than messages, the first lines by file name and number count
    as delivered.  Only such payloads are put in order; those that arrived in full or not at all, nearly always all of them, are settled by their counts.
    """
    arrived = messages.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("arrived"))
    wanted = lines.groupBy("value").agg(F.count(F.lit(1)).alias("wanted"))
    short = (wanted.join(arrived, "value", "left").withColumn("arrived", F.coalesce("arrived", F.lit(0)))
             .where(F.col("arrived") < F.col("wanted")).select("value", "arrived"))
    left = lines.join(short, "value")
    place = F.row_number().over(Window.partitionBy("value").orderBy("file_name", "line_no"))
    partly = left.where(F.col("arrived") > 0).withColumn("place", place).where(F.col("place") > F.col("arrived"))
    columns = ["file_name", "line_no", "value"]
    return left.where(F.col("arrived") == 0).select(*columns).unionByName(partly.select(*columns))

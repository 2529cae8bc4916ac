"""Typed inputs of the jobs, read from a folder of Parquet tables.

``rating_messages`` holds recorded topic records, ``rating_lines`` the
archive files line by line, ``title_lines`` the raw title file and
``stored_scores`` / ``score_changelog`` the result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import decode_utf8
from ..operators.joins import dimension
from ..sources import archive, titles, topic
from ..sources.tables import read_table, table_path


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded topic records, read with the declared record schema."""
    return spark.read.schema(topic.TOPIC_RECORD_DDL).parquet(table_path(data_dir, "rating_messages"))


def ratings(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Parsed topic ratings: the kept record columns plus date, film_id, user_id, rate."""
    return topic.parse_messages(messages(spark, data_dir), keep)


def ratings_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    m = messages(spark, data_dir)
    return topic.parse_messages(m.withColumn("raw", decode_utf8("value")), ("partition", "offset", "raw"))


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def archive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.parse_lines(archive_lines(spark, data_dir))


def title_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded titles, one row per film, marked for broadcast when small enough."""
    return dimension(titles.load_titles(read_table(spark, data_dir, "title_lines")))


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_scores")


def changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_changelog")

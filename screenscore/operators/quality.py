"""Data-quality views of topic messages: quarantine reasons, key checks, throughput, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import truncate_seconds
from ..functions.parse import clean_payload_line, computed_once, rating_line_fields
from ..functions.text import RATING_HEADER, decode_utf8, is_valid_utf8, strip_one_cr

CLEAN = "clean"
# Quarantine checks, in the order they are applied; the first failure wins.
QUARANTINE_REASONS = ("null_value", "bad_utf8", "multi_line", "header", "field_count",
                      "bad_date", "bad_film", "bad_user", "bad_rate", "rate_range")


def checked(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Columns ``keep``, the payload's text as ``raw``, and ``reason``: its first failing check, or null for one clean rating line.

    Text and fields are computed once, since every check uses them.
    """
    text = decode_utf8("value")
    texts = computed_once(messages.select(*keep, F.col("value").isNull().alias("_null"), is_valid_utf8("value").alias("_valid"),
                                          text.alias("raw"), strip_one_cr(text).alias("_line")))
    parsed = computed_once(texts.select(*texts.columns, *rating_line_fields(clean_payload_line("raw"))))
    reason = (F.when(F.col("_null"), F.lit("null_value"))
              .when(~F.col("_valid"), F.lit("bad_utf8"))
              .when(F.instr("_line", "\n") > 0, F.lit("multi_line"))
              .when(F.col("_line") == F.lit(RATING_HEADER), F.lit("header"))
              .when(F.size(F.split("_line", ",")) != 4, F.lit("field_count"))
              .when(F.col("date").isNull(), F.lit("bad_date"))
              .when(F.col("film_id").isNull(), F.lit("bad_film"))
              .when(F.col("user_id").isNull(), F.lit("bad_user"))
              .when(F.col("rate").isNull(), F.lit("bad_rate"))
              .when(~F.col("rate").between(1, 5), F.lit("rate_range")))
    return parsed.select(*keep, reason.alias("reason"), "raw")


def quarantine(messages: DataFrame) -> DataFrame:
    """(partition, offset, reason, raw) of every message that is not one clean rating line."""
    return checked(messages).where(F.col("reason").isNotNull())


def error_summary(messages: DataFrame) -> DataFrame:
    """Messages per (partition, broker hour, reason), with 'clean' for passing messages."""
    return (checked(messages, ("partition", "timestamp"))
            .groupBy("partition", truncate_seconds("timestamp", 3600).alias("hour"), F.coalesce("reason", F.lit(CLEAN)).alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages")))


def key_mismatch(messages: DataFrame) -> DataFrame:
    """Keyed messages whose key text differs from the payload's parsed film id."""
    film = rating_line_fields(clean_payload_line(decode_utf8("value")))[1]
    m = messages.where(F.col("key").isNotNull()).select(
        "partition", "offset", decode_utf8("key").alias("key_text"), film.alias("film_id"))
    differs = F.col("film_id").isNull() | (F.col("key_text") != F.col("film_id").cast("string"))
    return m.where(differs)


def throughput(messages: DataFrame) -> DataFrame:
    """Messages, payload bytes, null values and offset range per partition and broker minute."""
    return (messages.select("partition", "offset", "value", truncate_seconds("timestamp", 60).alias("minute"))
            .groupBy("partition", "minute")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("payload_bytes"),
                 F.count_if(F.col("value").isNull()).alias("null_values"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))


def unusable(ratings_with_raw: DataFrame) -> DataFrame:
    """Parsed messages that scoring ignores, with why: no date, no film, or neither."""
    no_date, no_film = F.col("date").isNull(), F.col("film_id").isNull()
    reason = (F.when(no_date & no_film, F.lit("no_date_no_film"))
              .when(no_date, F.lit("no_date")).when(no_film, F.lit("no_film")))
    return (ratings_with_raw.where(no_date | no_film)
            .select("partition", "offset", reason.alias("reason"), "raw"))


def lateness_profile(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quantiles of broker time minus event time (seconds) per partition.

    ``percentile_approx`` keeps a mergeable sketch per task, so a hot
    partition never gathers its values in one place; ``accuracy`` 10000
    bounds the rank error at 0.01% of the count.
    """
    lateness = (F.unix_seconds("timestamp") - F.unix_seconds("date")).alias("lateness")
    q = F.percentile_approx("lateness", [0.5, 0.9, 0.99], accuracy)
    return (ratings.where(F.col("date").isNotNull()).select("partition", lateness)
            .groupBy("partition")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"), F.max("lateness").alias("max_lateness"))
            .select("partition", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "max_lateness"))



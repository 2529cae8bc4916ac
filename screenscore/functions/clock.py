"""Broker-time and event-time buckets computed in UTC from epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def truncate_seconds(ts: Column | str, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since the epoch (UTC, zone-free)."""
    s = F.unix_seconds(col_of(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))

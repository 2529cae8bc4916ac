"""Epoch-aligned tumbling and sliding windows over event time.

A window of D whole days covers ``[k*L, (k+1)*L)`` seconds since the Unix
epoch, with ``L = D * 86400``.  Nothing depends on calendar months or on the
session time zone; dates before 1970 give negative starts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

DAY_SECONDS = 86400


def window_seconds(days: int) -> int:
    if int(days) != days or days <= 0:
        raise ValueError(f"window length must be a positive whole number of days, got {days!r}")
    return int(days) * DAY_SECONDS


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a timestamp (floor for sub-seconds)."""
    return F.unix_seconds(col_of(ts))


def window_start(ts: Column | str, days: int = 30) -> Column:
    """Start, in epoch seconds, of the tumbling window holding ``ts``."""
    length = window_seconds(days)
    s = epoch_seconds(ts)
    return s - F.pmod(s, F.lit(length))

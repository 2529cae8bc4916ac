"""Constraints of the keyed result table, as reason expressions.

The stored table declares every column NOT NULL, the title as at most 128
characters and the three measures as 32-bit integers.  A row that breaks a
constraint would fail the whole write, so it is routed to a reject output
with the first failing reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TITLE_MAX_CHARS = 128
INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1
MEASURES = ("scores_sum", "scores_count", "unique_scores_count")

# Reject reasons, checked in this order; the first failure wins.
REASON_TITLE_MISSING = "title_missing"
REASON_TITLE_TOO_LONG = "title_too_long"
REASON_MEASURE_MISSING = "measure_missing"
REASON_MEASURE_RANGE = "measure_range"


def reject_reason(title: str = "title", measures: tuple[str, ...] = MEASURES) -> Column:
    """Null for a row the table accepts, else the first failing reason."""
    t = F.col(title)
    any_null = None
    out_of_range = None
    for m in measures:
        c = F.col(m)
        n = c.isNull()
        r = ~c.between(INT32_MIN, INT32_MAX)
        any_null = n if any_null is None else (any_null | n)
        out_of_range = r if out_of_range is None else (out_of_range | r)
    return (F.when(t.isNull(), F.lit(REASON_TITLE_MISSING))
            .when(F.char_length(t) > TITLE_MAX_CHARS, F.lit(REASON_TITLE_TOO_LONG))
            .when(any_null, F.lit(REASON_MEASURE_MISSING))
            .when(out_of_range, F.lit(REASON_MEASURE_RANGE)))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows the table accepts, rejected rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", reject_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected

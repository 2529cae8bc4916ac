"""Joins against small dimensions with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Largest dimension shipped whole to every task.  The title file has one row
# per film (about 20,000 at full size) and does not grow with the ratings; a
# larger table falls back to a shuffle join chosen by the planner.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_size(df: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) from one aggregate: text bytes plus 8 per other field."""
    parts = []
    fixed = 0
    for f in df.schema.fields:
        if isinstance(f.dataType, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            fixed += 8
    text = sum(parts[1:], parts[0]) if parts else F.lit(0)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(text + F.lit(fixed)).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def dimension(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its measured rows and bytes are within the bounds.

    The measurement runs once on the small side; above either bound the join
    is left to the planner (sort-merge, or AQE's runtime choice).
    """
    rows, size = estimated_size(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df

"""Text report lines of stored results, as the monitoring report prints them.

Layout: ``<start> - <end> \\t <title>(<film_id>) \\t <sum> \\t <count> \\t <distinct>``
with dates as yyyy-MM-dd in UTC and the end date ``start + D days``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Separator between report fields: space, tab, space.
FIELD_SEP = " \t "


def utc_date(epoch_secs: Column | str) -> Column:
    """Epoch seconds as a UTC calendar date, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col_of(epoch_secs) / F.lit(86400)).cast("int"))


def start_label(window_start: Column | str) -> Column:
    return F.date_format(utc_date(window_start), "yyyy-MM-dd")


def end_label(window_start: Column | str, days: int = 30) -> Column:
    return F.date_format(F.date_add(utc_date(window_start), int(days)), "yyyy-MM-dd")


def report_line(window_start: str = "window_start", film_id: str = "film_id", title: str = "title",
                scores_sum: str = "scores_sum", scores_count: str = "scores_count",
                unique_scores_count: str = "unique_scores_count", days: int = 30) -> Column:
    """One formatted report line per result row."""
    return F.concat(
        start_label(window_start), F.lit(" - "), end_label(window_start, days),
        F.lit(FIELD_SEP), F.col(title), F.lit("("), F.col(film_id).cast("string"), F.lit(")"),
        F.lit(FIELD_SEP), F.col(scores_sum).cast("string"),
        F.lit(FIELD_SEP), F.col(scores_count).cast("string"),
        F.lit(FIELD_SEP), F.col(unique_scores_count).cast("string"),
    )

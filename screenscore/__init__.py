"""screenscore: film-rating scores over event-time windows, on Spark.

Ratings arrive as CSV text (``date,film_id,user_id,rate``) on a message
topic or in archive files.  The library parses them, groups them into
epoch-aligned N-day windows per film, counts ratings, sums rates, counts
distinct rate values, labels each row with the film's title and keeps the
results in a table keyed by ``(window_start, film_id)``.  The same
DataFrame functions serve batch backfills and Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

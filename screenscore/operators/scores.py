"""Window scores: per film and event-time window, rating count, rate sum and distinct rates.

This is the job's one question.  Aggregation runs before the title join so
that only one row per (window, film) meets the dimension, and the hash
aggregate combines rows map-side, so a film holding a large share of all
ratings still ships one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timewin import DAY_SECONDS, window_seconds, window_start
from ..sources.topic import usable

RESULT_COLUMNS = ("window_start", "film_id", "title", "scores_sum", "scores_count", "unique_scores_count")
AGG_COLUMNS = ("window_start", "film_id", "scores_sum", "scores_count", "unique_scores_count")


def assign_windows(ratings: DataFrame, days: int = 30) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (epoch seconds) for ratings with a date."""
    length = window_seconds(days)
    return (ratings.where(F.col("date").isNotNull())
            .withColumn("window_start", window_start("date", days))
            .withColumn("window_end", F.col("window_start") + F.lit(length)))


def score_measures(rate: str = "rate", exact: bool = True, rsd: float = 0.05) -> list[F.Column]:
    """scores_sum, scores_count and unique_scores_count aggregate expressions.

    The distinct count is of rate values, not users.  ``exact`` counts them
    exactly (Spark plans one extra map-side-combined aggregate); otherwise a
    HyperLogLog++ sketch at ``rsd`` relative error is merged across tasks.
    """
    distinct = F.count_distinct(rate) if exact else F.approx_count_distinct(rate, rsd)
    return [
        F.sum(rate).cast("bigint").alias("scores_sum"),
        F.count(F.lit(1)).alias("scores_count"),
        distinct.cast("bigint").alias("unique_scores_count"),
    ]


def usable_flag() -> F.Column:
    return F.col("date").isNotNull() & F.col("film_id").isNotNull()


def window_film_aggregates(ratings: DataFrame, days: int = 30, exact: bool = True) -> DataFrame:
    """One row per (window_start, film_id) with at least one usable rating; no title join.

    Usability is tested per group, not per row: a rating without a date or
    film id lands in a group with a null key, and those groups are dropped
    after aggregation.  Written as a row filter, the optimizer would copy the
    whole parse into a scan-side predicate and evaluate it twice per row.
    """
    placed = ratings.select(window_start("date", days).alias("window_start"), "film_id", "rate",
                            usable_flag().alias("_usable"))
    return (placed.groupBy("window_start", "film_id")
            .agg(*score_measures(exact=exact), F.max("_usable").alias("_usable"))
            .where(F.col("_usable")).select(*AGG_COLUMNS))


def add_titles(aggregates: DataFrame, titles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inner join to titles on film_id; films the title file lacks vanish.  Columns ``keep`` come first.

    The key comparison is null-safe so the optimizer derives no not-null
    predicate on the parsed film id below the aggregation; aggregates never
    carry a null film id and titles never do, so the rows are those of a
    plain equi-join.
    """
    dim = titles.select(F.col("film_id").alias("_title_film"), "title")
    joined = aggregates.join(dim, aggregates["film_id"].eqNullSafe(dim["_title_film"]), "inner")
    return joined.select(*keep, *RESULT_COLUMNS)


def partition_scores(ratings: DataFrame, titles: DataFrame, days: int = 30) -> DataFrame:
    """Window scores of each topic partition alone, and its share of the ratings of that film and window."""
    placed = usable(ratings).select("partition", window_start("date", days).alias("window_start"), "film_id", "rate")
    scored = add_titles(placed.groupBy("partition", "window_start", "film_id").agg(*score_measures()), titles, ("partition",))
    total = F.sum("scores_count").over(Window.partitionBy("window_start", "film_id"))
    return scored.withColumn("partition_share", F.col("scores_count") / total)


def window_scores(ratings: DataFrame, titles: DataFrame, days: int = 30, exact: bool = True) -> DataFrame:
    """The scored result: aggregates per window and film, labelled with the film's title."""
    return add_titles(window_film_aggregates(ratings, days, exact), titles)


def orphan_aggregates(aggregates: DataFrame, titles: DataFrame) -> DataFrame:
    """Aggregates of films with no title row: what the inner join drops."""
    return aggregates.join(titles.select("film_id"), "film_id", "left_anti").select(*AGG_COLUMNS)


def sliding_window_scores(ratings: DataFrame, titles: DataFrame, length_days: int = 30,
                          slide_days: int = 7) -> DataFrame:
    """Scores over windows of ``length_days`` starting every ``slide_days`` (epoch-aligned).

    Each rating is expanded into the ceil(L/S) or floor(L/S) windows that
    hold it with a bounded ``sequence``; no join against a window table.
    """
    length, slide = length_days * DAY_SECONDS, slide_days * DAY_SECONDS
    s = F.unix_seconds("date")
    last_start = s - F.pmod(s, F.lit(slide))
    # Window starts k*S with t - L < k*S <= t.
    first_start = last_start - F.lit((length // slide) * slide)
    starts = F.filter(F.sequence(first_start, last_start, F.lit(slide).cast("bigint")),
                      lambda w: w > s - F.lit(length))
    placed = (usable(ratings).select(F.explode(starts).alias("window_start"), "film_id", "rate"))
    aggs = placed.groupBy("window_start", "film_id").agg(*score_measures()).select(*AGG_COLUMNS)
    return add_titles(aggs, titles)

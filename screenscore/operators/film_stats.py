"""Film-level views over scored windows and usable ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import utc_day
from ..functions.timewin import window_seconds, window_start
from ..sources.topic import usable



def in_scale() -> F.Column:
    """Rates on the 1 to 5 scale."""
    return F.col("rate").between(1, 5)


def mean_rating(ratings: DataFrame, titles: DataFrame, days: int = 30) -> DataFrame:
    """Mean of in-scale rates per titled film and window (null and out-of-range rates ignored)."""
    r = (usable(ratings).where(in_scale())
         .select(window_start("date", days).alias("window_start"), "film_id", "rate"))
    agg = r.groupBy("window_start", "film_id").agg(F.count(F.lit(1)).alias("rated"),
                                                   F.avg("rate").alias("mean_rate"))
    return agg.join(titles.select("film_id"), "film_id", "left_semi").select(
        "window_start", "film_id", "rated", "mean_rate")


def rate_histogram(ratings: DataFrame, days: int = 30) -> DataFrame:
    """Ratings per (window, film, rate value); a null rate is its own bucket."""
    return (usable(ratings).select(window_start("date", days).alias("window_start"), "film_id", "rate")
            .groupBy("window_start", "film_id", "rate").agg(F.count(F.lit(1)).alias("ratings")))


def distinct_users(ratings: DataFrame, titles: DataFrame, days: int = 30, exact: bool = True,
                   rsd: float = 0.02) -> DataFrame:
    """Different non-null users and all ratings per titled (window, film), in one pass.

    ``exact`` counts users exactly; otherwise a HyperLogLog++ sketch at
    ``rsd`` is merged across tasks (about 3 KB of registers per group).
    """
    users = F.count_distinct("user_id") if exact else F.approx_count_distinct("user_id", rsd)
    name = "users" if exact else "users_estimate"
    agg = (usable(ratings).select(window_start("date", days).alias("window_start"), "film_id", "user_id")
           .groupBy("window_start", "film_id")
           .agg(users.cast("bigint").alias(name), F.count(F.lit(1)).alias("ratings")))
    return agg.join(titles.select("film_id"), "film_id", "left_semi").select("window_start", "film_id", name, "ratings")


def top_per_window(scores: DataFrame, k: int = 10) -> DataFrame:
    """The k most-rated films of each window (ties by film id).

    The window holds one row per film, so each window's sort is bounded by
    the film catalogue, not by rating volume.
    """
    w = Window.partitionBy("window_start").orderBy(F.desc("scores_count"), "film_id")
    return (scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("window_start", F.col("rank").cast("int"), "film_id", "title", "scores_count"))


def trending(scores: DataFrame, days: int = 30, min_count: int = 20) -> DataFrame:
    """Windows where a film's count grew against the window exactly one length earlier."""
    length = window_seconds(days)
    prev = scores.select((F.col("window_start") + F.lit(length)).alias("window_start"), "film_id",
                         F.col("scores_count").alias("prev_count"))
    j = scores.select("window_start", "film_id", "scores_count").join(prev, ["window_start", "film_id"], "left")
    j = j.withColumn("prev_count", F.coalesce("prev_count", F.lit(0)).cast("bigint"))
    j = j.withColumn("growth", F.col("scores_count") - F.col("prev_count"))
    return j.where((F.col("growth") > 0) & (F.col("scores_count") >= min_count)).select(
        "window_start", "film_id", "scores_count", "prev_count", "growth")


def cumulative(scores: DataFrame) -> DataFrame:
    """Running count and rate sum per film across its windows, up to each window."""
    w = (Window.partitionBy("film_id").orderBy("window_start")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return scores.select("window_start", "film_id",
                         F.sum("scores_count").over(w).cast("bigint").alias("cum_count"),
                         F.sum("scores_sum").over(w).cast("bigint").alias("cum_sum"))


def by_release_year(ratings: DataFrame, titles: DataFrame, days: int = 30) -> DataFrame:
    """Ratings per (window, release year) of titled films; a null year is its own group.

    Aggregates per (window, film) first, so the join meets one row per film
    and window and a hot film never reaches the year grouping as raw rows.
    """
    per_film = (usable(ratings).select(window_start("date", days).alias("window_start"), "film_id", "rate")
                .groupBy("window_start", "film_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rate").alias("s")))
    j = per_film.join(titles.select("film_id", "release_year"), "film_id", "inner")
    return (j.groupBy("window_start", "release_year")
            .agg(F.sum("n").cast("bigint").alias("ratings"), F.sum("s").cast("bigint").alias("rate_sum"),
                 F.count(F.lit(1)).alias("films")))


def daily_counts(ratings: DataFrame) -> DataFrame:
    """Usable ratings per UTC event day with distinct film and user counts."""
    return (usable(ratings).select(utc_day("date").alias("day"), "film_id", "user_id")
            .groupBy("day").agg(F.count(F.lit(1)).alias("ratings"),
                                F.count_distinct("film_id").alias("films"),
                                F.count_distinct("user_id").alias("users")))


def burst_alerts(scores: DataFrame, min_rows: int = 5, factor: float = 3.0, min_count: int = 30) -> DataFrame:
    """Film windows whose count is at least ``factor`` times the film's lower-median count."""
    w = Window.partitionBy("film_id")
    ordered = Window.partitionBy("film_id").orderBy("scores_count")
    s = (scores.select("window_start", "film_id", "scores_count")
         .withColumn("n", F.count(F.lit(1)).over(w))
         .withColumn("pos", F.row_number().over(ordered)))
    base = (s.where(F.col("pos") == F.ceil(F.col("n") / 2))
            .select("film_id", F.col("scores_count").alias("baseline")))
    j = s.where(F.col("n") >= min_rows).join(base, "film_id", "inner")
    return (j.where((F.col("scores_count") >= F.col("baseline") * F.lit(factor))
                    & (F.col("scores_count") >= min_count))
            .select("window_start", "film_id", "scores_count", F.col("baseline").cast("bigint"),
                    (F.col("scores_count") / F.col("baseline")).alias("ratio")))


def rating_span(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """First and last rating date, rating count and rate sum of each titled film."""
    agg = (usable(ratings).groupBy("film_id")
           .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                F.count(F.lit(1)).alias("ratings"), F.sum("rate").cast("bigint").alias("rate_sum")))
    return agg.join(titles.select("film_id", "title"), "film_id", "inner").select(
        "film_id", "title", "first_date", "last_date", "ratings", "rate_sum")


def rate_quantiles(ratings: DataFrame, titles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each titled film's in-scale rates, from a mergeable sketch."""
    q = F.percentile_approx("rate", [0.25, 0.5, 0.75], accuracy)
    agg = (usable(ratings).where(in_scale()).select("film_id", "rate")
           .groupBy("film_id").agg(F.count(F.lit(1)).alias("rated"), q.alias("q")))
    return (agg.join(titles.select("film_id"), "film_id", "left_semi")
            .select("film_id", "rated", F.col("q")[0].cast("int").alias("q25"),
                    F.col("q")[1].cast("int").alias("q50"), F.col("q")[2].cast("int").alias("q75")))


def rating_trend(means: DataFrame, days: int = 30, min_points: int = 3) -> DataFrame:
    """OLS slope of mean rate against window index, per film with enough windows."""
    length = window_seconds(days)
    x = (F.col("window_start") / F.lit(length)).cast("double")
    y = F.col("mean_rate")
    agg = (means.select("film_id", x.alias("x"), y.alias("y"))
           .groupBy("film_id")
           .agg(F.count(F.lit(1)).alias("points"), F.avg("x").alias("mx"), F.avg("y").alias("mean"),
                F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx")))
    return agg.where(F.col("points") >= min_points).select(
        "film_id", "points", (F.col("cxy") / F.col("vx")).alias("slope"), "mean")


def window_totals(scores: DataFrame) -> DataFrame:
    """Per window: films rated, ratings, rate sum and the largest film count."""
    return (scores.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("films"), F.sum("scores_count").cast("bigint").alias("ratings"),
                 F.sum("scores_sum").cast("bigint").alias("rate_sum"),
                 F.max("scores_count").alias("max_film_count")))


def rating_share(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The k films with the most usable ratings and their share of all usable ratings.

    The top k is a bounded per-task heap (``TakeOrderedAndProject``) and the
    total is a scalar subquery, so no step gathers all films in one place.
    """
    u = usable(ratings)
    per_film = u.groupBy("film_id").agg(F.count(F.lit(1)).alias("ratings"))
    total = per_film.agg(F.sum("ratings"))
    top = per_film.orderBy(F.desc("ratings"), "film_id").limit(k)
    w = Window.orderBy(F.desc("ratings"), "film_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "film_id", "ratings",
                      (F.col("ratings") / total.scalar()).alias("share"))


def orphan_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Usable ratings of films the title file lacks, per film, with their date range."""
    agg = (usable(ratings).groupBy("film_id")
           .agg(F.count(F.lit(1)).alias("ratings"), F.min("date").alias("first_date"),
                F.max("date").alias("last_date")))
    return agg.join(titles.select("film_id"), "film_id", "left_anti")


def unrated(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Titled films with no usable rating at all."""
    rated = usable(ratings).select("film_id").distinct()
    return titles.join(rated, "film_id", "left_anti").select("film_id", "release_year", "title")


def out_of_range(ratings: DataFrame) -> DataFrame:
    """Messages per (film, rate) whose integer rate lies outside 1 to 5."""
    return (ratings.where(F.col("film_id").isNotNull() & F.col("rate").isNotNull() & ~in_scale())
            .groupBy("film_id", "rate").agg(F.count(F.lit(1)).alias("ratings")))


def null_rate_share(ratings: DataFrame, days: int = 30) -> DataFrame:
    """Per window, usable ratings and the share whose rate is null."""
    return (usable(ratings).select(window_start("date", days).alias("window_start"), "rate")
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("ratings"), F.count_if(F.col("rate").isNull()).alias("null_rates"))
            .withColumn("share", F.col("null_rates") / F.col("ratings")))

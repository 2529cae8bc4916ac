"""User and film factors learned from ratings, to predict a user's rate for an unseen film.

Alternating least squares (Spark ML) factorises the user-by-film matrix of
in-scale rates.  Ratings are split into training and held-out parts so the
predictions for held-out pairs measure how well unseen films are predicted.
ALS partitions users and films into blocks, so a heavy user's ratings are
spread over the item blocks rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.scratch import run_dir
from ..sources.topic import usable


def training_rows(ratings: DataFrame) -> DataFrame:
    """(user_id, film_id, rate) of usable, in-scale ratings: each user's latest rate of each film."""
    return (usable(ratings).where(F.col("user_id").isNotNull() & F.col("rate").between(1, 5))
            .groupBy("user_id", "film_id").agg(F.max(F.struct("date", "rate"))["rate"].cast("float").alias("rate")))


def fit(rows: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.5, seed: int = 7) -> ALSModel:
    """ALS on ``residual`` (rate minus the training mean); unseen pairs are dropped at prediction."""
    als = ALS(userCol="user_id", itemCol="film_id", ratingCol="residual", rank=rank, maxIter=max_iter,
              regParam=reg, coldStartStrategy="drop", nonnegative=False, seed=seed)
    return als.fit(rows)


def held_out_predictions(ratings: DataFrame, test_fraction: float = 0.1, seed: int = 7, **params) -> DataFrame:
    """Fit on most (user, film) pairs and predict the others, picked by hash, so no pair is in both parts.

    The model is the training mean rate plus user and film factors fitted to
    the residuals, so a user or film with little evidence falls back towards
    the mean.  Returns (user_id, film_id, rate, prediction, baseline) for
    held-out pairs whose user and film were both seen in training;
    ``baseline`` is the training mean, the trivial predictor to beat.
    """
    # Stored once: the mean, the fit and the predictions would each parse and group all ratings again.
    path = run_dir(ratings.sparkSession, "training-rows")
    training_rows(ratings).write.parquet(path)
    rows = ratings.sparkSession.read.parquet(path)
    held_out = F.pmod(F.xxhash64("user_id", "film_id", F.lit(seed)), F.lit(10_000)) < int(10_000 * test_fraction)
    train, test = rows.where(~held_out), rows.where(held_out)
    mean = train.agg(F.avg("rate")).first()[0]
    if mean is None:
        return test.select("user_id", "film_id", F.col("rate").cast("int").alias("rate"),
                           F.lit(None).cast("double").alias("prediction"), F.lit(None).cast("double").alias("baseline"))
    model = fit(train.withColumn("residual", F.col("rate") - F.lit(mean)), seed=seed, **params)
    predicted = F.lit(mean) + F.col("prediction")
    return (model.transform(test)
            .select("user_id", "film_id", F.col("rate").cast("int").alias("rate"),
                    F.least(F.greatest(predicted, F.lit(1.0)), F.lit(5.0)).cast("double").alias("prediction"),
                    F.lit(mean).cast("double").alias("baseline")))

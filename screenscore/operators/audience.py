"""Daily audience summaries of films, from which any longer period can be answered.

A summary holds a film's ratings of one day and a mergeable sketch of the users who gave them.  Merged
sketches count a user once, however many days they were active, which stored user counts could not do.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import utc_day
from ..sources.files import exists
from ..sources.topic import usable

DAILY_DDL = "film_id INT, day DATE, ratings BIGINT, users BINARY"
# 4096 registers: a standard error of about 1.6%; sets of a few hundred users are all but exact.
SKETCH_SIZE = 12
PERIODS = ("month", "quarter", "year")


def daily(ratings: DataFrame) -> DataFrame:
    """One summary for each film and UTC day; ratings without a user count as ratings only."""
    return (usable(ratings).select("film_id", utc_day("date").alias("day"), "user_id").groupBy("film_id", "day")
            .agg(F.count(F.lit(1)).alias("ratings"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users")))


def add_ratings(path: str, ratings: DataFrame, load: str) -> None:
    """Add the summaries of new ratings to the table at ``path``, without reading earlier ones.

    ``load`` names these ratings, in letters, digits, dots and dashes; a name that the table has already changes nothing.
    """
    if not re.fullmatch(r"[A-Za-z0-9.-]+", load):
        raise ValueError(f"not a name for a load: {load!r}")
    part = f"{path.rstrip('/')}/load={load}"
    if not exists(ratings.sparkSession, f"{part}/_SUCCESS"):
        daily(ratings).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(part)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """All stored summaries; a film has one for each day and load."""
    return spark.read.schema(DAILY_DDL).parquet(path)


def by_period(summaries: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Ratings and estimated different users of each film in each calendar period, from the summaries alone."""
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in periods])).alias("p")
    return (summaries.select("film_id", starts, "ratings", "users").groupBy("film_id", "p.period", "p.period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"), F.sum("ratings").alias("ratings")))

"""Audience by period against exact user sets, loaded at once and in several runs."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from screenscore.operators import audience
from screenscore.plans import inputs


def _exact(rows):
    users, ratings = defaultdict(set), defaultdict(int)
    for date, film, user in rows:
        if date is None or film is None:
            continue
        for period, start in (("month", dt.date(date.year, date.month, 1)), ("quarter", dt.date(date.year, date.month - (date.month - 1) % 3, 1)),
                              ("year", dt.date(date.year, 1, 1))):
            ratings[film, period, start] += 1
            users[film, period, start] |= {user} - {None}
    return users, ratings


@pytest.mark.parametrize("loads", [1, 3])
def test_periods_from_stored_summaries(spark, medium_dir, tmp_path, loads):
    ratings = inputs.ratings(spark, medium_dir)
    path = str(tmp_path / "daily")
    for k in range(loads):
        audience.add_ratings(path, ratings.where(F.pmod("offset", F.lit(loads)) == k), f"part-{k}")
    audience.add_ratings(path, ratings, "part-0")  # A load that the table has already.
    users, counts = _exact((r[0] and r[0].astimezone(dt.timezone.utc), r[1], r[2]) for r in ratings.select("date", "film_id", "user_id").collect())
    found = {(r.film_id, r.period, r.period_start): r for r in audience.by_period(audience.read_daily(spark, path)).collect()}
    assert {k: r.ratings for k, r in found.items()} == counts
    large = [abs(r.users_estimate / len(users[k]) - 1) for k, r in found.items() if len(users[k]) >= 100]
    assert large and max(large) <= 0.25 and sum(e <= 0.1 for e in large) >= 0.95 * len(large)
    assert all(abs(r.users_estimate - len(users[k])) <= max(1, 0.1 * len(users[k])) for k, r in found.items() if len(users[k]) < 100)


def test_load_names_stay_inside_the_table(spark, tmp_path):
    with pytest.raises(ValueError):
        audience.add_ratings(str(tmp_path), spark.range(1), "../other")

"""Similar films against all pairs of films, with heavy users split into blocks."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from screenscore.plans import jobs, scratch

from . import model


def _plain(liked, titles, count=10):
    """Ten best films of each film from the sets of users who like them."""
    users = defaultdict(set)
    for user, film in liked:
        if film in titles:
            users[film].add(user)
    found = defaultdict(list)
    for a, b in combinations(sorted(users), 2):
        both = len(users[a] & users[b])
        if both:
            share = both / len(users[a] | users[b])
            found[a].append((-share, b, both))
            found[b].append((-share, a, both))
    return sorted((film, rank, other, titles[other], both, -share) for film, rows in found.items()
                  for rank, (share, other, both) in enumerate(sorted(rows)[:count], 1))


def test_job_equals_all_pairs(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        liked = [(r.user_id, r.film_id) for r in jobs.latest_user_film_rating(spark, folder).collect() if r.rate in (4, 5)]
        titles = {f: t for f, (_, t) in model.titles(model.table(folder, "title_lines")).items()}
        got = sorted((tuple(r) for r in jobs.similar_films(spark, folder).collect()), key=lambda r: r[:2])
        assert got == sorted(_plain(liked, titles), key=lambda r: r[:2])


def test_recommendations_equal_plain_votes(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        latest = jobs.latest_user_film_rating(spark, folder).collect()
        titles = {f: t for f, (_, t) in model.titles(model.table(folder, "title_lines")).items()}
        liked = [(r.user_id, r.film_id) for r in latest if r.rate in (4, 5) and r.film_id in titles]
        rated = {(r.user_id, r.film_id) for r in latest}
        lists, votes = defaultdict(list), defaultdict(lambda: [0, 0])
        for film, _, other, _, both, _ in _plain(liked, titles):
            lists[film].append((other, both))
        for user, film in liked:
            for other, both in lists[film]:
                if (user, other) not in rated:
                    votes[user, other][0] += 1
                    votes[user, other][1] += both
        by_user = defaultdict(list)
        for (user, film), (n, support) in votes.items():
            by_user[user].append((-n, -support, film))
        expected = {(user, rank): (film, titles[film], -n, -support) for user, rows in by_user.items()
                    for rank, (n, support, film) in enumerate(sorted(rows)[:10], 1)}
        got = jobs.film_recommendations(spark, folder).collect()
        assert len(got) == len(expected) and {(r[0], r[1]): tuple(r[2:]) for r in got} == expected


def test_larger_steps_have_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(scratch, "TASK_ROWS", 10)
    counts = spark.range(900).groupBy((F.col("id") % 300).alias("k")).count()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stored = scratch.stored_rows(counts, "counts", 300)
    assert len(stored.inputFiles()) == 30 and stored.count() == 300
    assert spark.conf.get("spark.sql.shuffle.partitions") == before

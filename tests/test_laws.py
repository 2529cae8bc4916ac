"""Invariants the jobs must keep, checked on whole tables."""

from collections import Counter

from pyspark.sql import functions as F
from screenscore.operators import scores
from screenscore.plans import inputs, jobs


def _keyed(df, cols):
    return {(r.window_start, r.film_id): tuple(r[c] for c in cols) for r in df.collect()}


def test_split_and_add_gives_the_same_counts_and_sums(spark, small_dir):
    r = inputs.ratings(spark, small_dir)
    whole = _keyed(scores.window_film_aggregates(r), ("scores_count", "scores_sum"))
    half = F.xxhash64("partition", "offset") % 2 == 0
    parts = [_keyed(scores.window_film_aggregates(r.where(cond)), ("scores_count", "scores_sum"))
             for cond in (half, ~half)]
    added = {}
    for p in parts:
        for k, (n, s) in p.items():
            n0, s0 = added.get(k, (0, None))
            added[k] = (n0 + n, s if s0 is None else (s0 if s is None else s0 + s))
    assert added == whole


def test_histogram_and_summary_totals(spark, small_dir):
    aggs = _keyed(jobs.window_film_aggregates(spark, small_dir), ("scores_count",))
    hist = Counter()
    for row in jobs.rate_histogram(spark, small_dir).collect():
        hist[(row.window_start, row.film_id)] += row.ratings
    assert {k: (v,) for k, v in hist.items()} == aggs
    per_hour = Counter()
    for row in jobs.parse_error_summary(spark, small_dir).collect():
        per_hour[(row.partition, row.hour)] += row.messages
    msgs = inputs.messages(spark, small_dir).groupBy(
        "partition", F.timestamp_seconds(F.unix_seconds("timestamp") - F.unix_seconds("timestamp") % 3600).alias("h")
    ).count().collect()
    assert per_hour == Counter({(m.partition, m.h): m["count"] for m in msgs})


def test_window_lengths_cover_each_rating_once(spark, small_dir):
    total30 = jobs.window_scores(spark, small_dir).agg(F.sum("scores_count")).first()[0]
    total7 = jobs.window_scores_days(spark, small_dir).agg(F.sum("scores_count")).first()[0]
    sliding = jobs.sliding_window_scores(spark, small_dir).agg(F.sum("scores_count")).first()[0]
    assert total30 == total7
    assert 4 * total30 <= sliding <= 5 * total30


def test_dedup_and_late_start_never_add_ratings(spark, small_dir):
    full = _keyed(jobs.window_scores(spark, small_dir), ("scores_count",))
    for name in ("dedup_window_scores", "scores_since_start"):
        part = _keyed(getattr(jobs, name)(spark, small_dir), ("scores_count",))
        assert all(k in full and v[0] <= full[k][0] for k, v in part.items()), name


def test_scan_lower_bound_keeps_later_windows(spark, small_dir):
    rows = jobs.stored_scores_scan(spark, small_dir).collect()
    starts = sorted({r.window_start for r in rows})
    cut = starts[len(starts) // 2]
    part = jobs.stored_scores_scan(spark, small_dir, from_start=cut).collect()
    assert sorted(map(tuple, part)) == sorted(tuple(r) for r in rows if r.window_start >= cut)

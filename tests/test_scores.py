from screenscore.operators import scores
from screenscore.plans import inputs, jobs
from tests import model


def _ratings(folder):
    return [model.parse_payload(r["value"]) for r in model.table(folder, "rating_messages")]


def _as_map(df):
    return {(r.window_start, r.film_id): (r.title, r.scores_sum, r.scores_count, r.unique_scores_count)
            for r in df.collect()}


def test_titles_match_the_rules(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        got = {r.film_id: (r.release_year, r.title) for r in jobs.load_titles(spark, folder).collect()}
        assert got == model.titles(model.table(folder, "title_lines"))


def test_window_scores_match_brute_force(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        t = model.titles(model.table(folder, "title_lines"))
        want = model.window_scores(_ratings(folder), t)
        df = jobs.window_scores(spark, folder)
        assert df.count() == len(want)
        assert _as_map(df) == want


def test_seven_day_windows(spark, small_dir):
    t = model.titles(model.table(small_dir, "title_lines"))
    want = model.window_scores(_ratings(small_dir), t, days=7)
    assert _as_map(jobs.window_scores_days(spark, small_dir)) == want


def test_approximate_distinct_is_close(spark, small_dir):
    exact = _as_map(jobs.window_scores(spark, small_dir))
    approx = _as_map(jobs.approx_unique_scores(spark, small_dir))
    assert exact.keys() == approx.keys()
    same = 0
    for k, v in exact.items():
        a = approx[k]
        assert a[:3] == v[:3]
        assert abs(a[3] - v[3]) <= 1
        same += a[3] == v[3]
    assert same >= 0.95 * len(exact)


def test_aggregates_split_into_scores_and_orphans(spark, small_dir):
    aggs = {(r.window_start, r.film_id) for r in jobs.window_film_aggregates(spark, small_dir).collect()}
    titled = set(_as_map(jobs.window_scores(spark, small_dir)))
    orphans = {(r.window_start, r.film_id) for r in jobs.orphan_film_scores(spark, small_dir).collect()}
    assert titled | orphans == aggs and not (titled & orphans)


def test_combined_sources_add_up(spark, small_dir):
    comb = _as_map(jobs.combined_source_scores(spark, small_dir))
    topic = _as_map(jobs.window_scores(spark, small_dir))
    arch = _as_map(scores.window_scores(inputs.archive_ratings(spark, small_dir), inputs.title_table(spark, small_dir)))
    assert set(comb) == set(topic) | set(arch)
    for k, v in comb.items():
        parts = [x for x in (topic.get(k), arch.get(k)) if x]
        assert v[2] == sum(p[2] for p in parts)
        assert v[1] == (sum(p[1] or 0 for p in parts) if any(p[1] is not None for p in parts) else None)


def test_results_do_not_depend_on_the_session_zone(spark, small_dir):
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    def snapshot(name):
        df = getattr(jobs, name)(spark, small_dir)
        cols = [F.unix_micros(c.name).alias(c.name) if isinstance(c.dataType, TimestampType) else F.col(c.name)
                for c in df.schema.fields]
        return sorted(tuple(r) for r in df.select(*cols).collect())

    names = ["window_scores", "daily_rating_counts", "parse_error_summary", "partition_throughput",
             "watermark_progress", "user_rating_sessions", "report_lines", "parse_rating_messages"]
    before = {n: snapshot(n) for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = {n: snapshot(n) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for n in names:
        assert after[n] == before[n], n

"""Each job against its DuckDB statement of the same result."""

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from screenscore.plans import jobs, oracles

TABLES = ("rating_messages", "rating_lines", "title_lines", "stored_scores", "score_changelog")

CASES = [
    ("window_film_aggregates", oracles.WINDOW_FILM_AGGREGATES),
    ("window_assignment", oracles.WINDOW_ASSIGNMENT),
    ("rate_histogram", oracles.RATE_HISTOGRAM),
    ("null_rate_share", oracles.NULL_RATE_SHARE),
    ("out_of_range_rates", oracles.OUT_OF_RANGE_RATES),
    ("heavy_users", oracles.HEAVY_USERS),
    ("daily_rating_counts", oracles.DAILY_RATING_COUNTS),
    ("user_activity_per_window", oracles.USER_ACTIVITY_PER_WINDOW),
    ("partition_offset_gaps", oracles.PARTITION_OFFSET_GAPS),
    ("duplicate_messages", oracles.DUPLICATE_MESSAGES),
    ("partition_throughput", oracles.PARTITION_THROUGHPUT),
    ("load_titles", oracles.LOAD_TITLES),
    ("title_rejects", oracles.TITLE_REJECTS),
    ("window_scores", oracles.WINDOW_SCORES),
    ("window_scores_days", oracles.WINDOW_SCORES_DAYS),
    ("sliding_window_scores", oracles.SLIDING_WINDOW_SCORES),
    ("user_rating_sessions", oracles.USER_RATING_SESSIONS),
    ("archive_scores_backfill", oracles.ARCHIVE_SCORES_BACKFILL),
    ("combined_source_scores", oracles.COMBINED_SOURCE_SCORES),
    ("orphan_film_scores", oracles.ORPHAN_FILM_SCORES),
    ("latest_window_scores", oracles.LATEST_WINDOW_SCORES),
    ("top_films_per_window", oracles.TOP_FILMS_PER_WINDOW),
    ("window_totals", oracles.WINDOW_TOTALS),
    ("distinct_users_exact", oracles.DISTINCT_USERS_EXACT),
    ("unrated_films", oracles.UNRATED_FILMS),
    ("film_rating_span", oracles.FILM_RATING_SPAN),
    ("parse_rating_messages", oracles.PARSE_RATING_MESSAGES),
    ("film_mean_rating", oracles.FILM_MEAN_RATING),
    ("orphan_film_ratings", oracles.ORPHAN_FILM_RATINGS),
    ("release_year_scores", oracles.RELEASE_YEAR_SCORES),
    ("film_cumulative_scores", oracles.FILM_CUMULATIVE_SCORES),
    ("trending_films", oracles.TRENDING_FILMS),
    ("user_rating_bias", oracles.USER_RATING_BIAS),
    ("rating_backtest", oracles.RATING_BACKTEST),
    ("latest_user_film_rating", oracles.LATEST_USER_FILM_RATING),
    ("film_rating_share", oracles.FILM_RATING_SHARE),
    ("scores_since_start", oracles.SCORES_SINCE_START),
    ("stored_scores_scan", oracles.STORED_SCORES_SCAN),
    ("score_history", oracles.SCORE_HISTORY),
    ("changelog_compaction", oracles.CHANGELOG_COMPACTION),
    ("changelog_replays", oracles.CHANGELOG_REPLAYS),
    ("score_rejects", oracles.SCORE_REJECTS),
    ("report_lines", oracles.REPORT_LINES),
    ("latest_scores_report", oracles.LATEST_SCORES_REPORT),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp(), 6)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def _rows(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_oracle(spark, small_dir, odd_dir, name, sql):
    for folder in (small_dir, odd_dir):
        got = getattr(jobs, name)(spark, folder)
        want = _duck(folder).sql(sql)
        assert list(got.columns) == list(want.columns)
        assert _rows(got.collect()) == _rows(want.fetchall()), f"{name} differs on {folder}"

"""Batch jobs over a folder of tables; each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds ``rating_messages`` (recorded topic records),
``rating_lines`` (archive lines), ``title_lines`` (raw title file),
``stored_scores`` (the keyed result table) and ``score_changelog``
(running results per micro-batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_archive_line
from ..operators import changelog as clog
from ..operators import audience, film_stats, microbatch, offsets, quality, recommend, replay, revisions, scores, similar, store, title_history, user_stats
from ..sources import archive, archive_dataset, titles, topic
from ..sources.keyed_table import KeyedTable
from ..sources.tables import read_table
from . import inputs
from .scratch import run_dir, stored_rows

WINDOW_DAYS = 30


# --- decoding and parsing -------------------------------------------------

def parse_rating_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message typed into (date, film_id, user_id, rate)."""
    return inputs.ratings(spark, data_dir)


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload as UTF-8 text with a validity flag; never fails on bad bytes."""
    return topic.decode_messages(inputs.messages(spark, data_dir))


def parse_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive line typed as a rating, exactly as a topic payload."""
    return inputs.archive_ratings(spark, data_dir)


def unusable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that scoring ignores because the date or film id is missing."""
    return quality.unusable(inputs.ratings_with_raw(spark, data_dir))


def window_assignment(spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Each dated rating with its epoch-aligned window start and end."""
    r = inputs.ratings(spark, data_dir)
    return scores.assign_windows(r, days).select("partition", "offset", "date", "window_start", "window_end")


# --- titles ---------------------------------------------------------------

def load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed title row per film id from the raw title lines."""
    return titles.load_titles(read_table(spark, data_dir, "title_lines"))


def duplicate_title_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ids on several title lines, with every parsed title and the one kept."""
    parsed = titles.split_title_lines(titles.decode_title_lines(read_table(spark, data_dir, "title_lines")))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("line_no", "title"))), lambda s: s["title"])
    dups = (parsed.groupBy("film_id")
            .agg(F.count(F.lit(1)).alias("line_count"), ordered.alias("titles"))
            .where(F.col("line_count") > 1))
    kept = titles.keep_one_per_film(parsed).select("film_id", F.col("title").alias("kept_title"))
    return dups.join(kept, "film_id", "inner").select("film_id", "line_count", "kept_title", "titles")


def title_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose title the result table refuses: missing or over 128 characters."""
    t = load_titles(spark, data_dir)
    n = F.char_length("title")
    reason = F.when(F.col("title").isNull(), F.lit("missing")).when(n > 128, F.lit("too_long"))
    return (t.select("film_id", reason.alias("reason"), n.cast("int").alias("length"))
            .where(F.col("reason").isNotNull()))


def film_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title of a film over the runs that used it, with the stored rows that carry it and those that are out of date."""
    by_run = title_history.titles_by_run(read_table(spark, data_dir, "title_file_runs"))
    return title_history.with_stored_rows(title_history.spells(by_run), inputs.stored(spark, data_dir))


# --- window scores --------------------------------------------------------

def window_scores(spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Per titled film and window: rating count, rate sum, distinct rate values."""
    return scores.window_scores(inputs.ratings(spark, data_dir), inputs.title_table(spark, data_dir), days)


def window_scores_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window scores of each topic partition, to see whether a popular film is split evenly."""
    return scores.partition_scores(inputs.ratings(spark, data_dir), inputs.title_table(spark, data_dir), WINDOW_DAYS)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each first-rating window who rate again in later windows."""
    return user_stats.retention(inputs.ratings(spark, data_dir), WINDOW_DAYS)


def window_scores_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window scores with 7-day windows."""
    return window_scores(spark, data_dir, days=7)


def window_film_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates per window and film before the title join, titled or not."""
    return scores.window_film_aggregates(inputs.ratings(spark, data_dir), WINDOW_DAYS)


def orphan_film_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates the inner title join drops: films with no title line."""
    aggs = scores.window_film_aggregates(inputs.ratings(spark, data_dir), WINDOW_DAYS)
    return scores.orphan_aggregates(aggs, inputs.title_table(spark, data_dir))


def approx_unique_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window scores whose distinct rate count comes from a HyperLogLog++ sketch."""
    return scores.window_scores(inputs.ratings(spark, data_dir), inputs.title_table(spark, data_dir),
                                WINDOW_DAYS, exact=False)


def combined_source_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window scores over the archive and the topic together, without deduplication."""
    cols = ("date", "film_id", "user_id", "rate")
    both = inputs.archive_ratings(spark, data_dir).select(*cols).unionByName(
        inputs.ratings(spark, data_dir).select(*cols))
    return scores.window_scores(both, inputs.title_table(spark, data_dir), WINDOW_DAYS)


def dedup_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window scores after removing producer retries."""
    kept = offsets.without_retries(inputs.messages(spark, data_dir))
    return scores.window_scores(topic.parse_messages(kept), inputs.title_table(spark, data_dir), WINDOW_DAYS)


def latest_window_scores(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """The n result rows with the newest windows, ties by film id."""
    top = store.latest_rows(window_scores(spark, data_dir), n, F.col("film_id"))
    return top.select("rank", *scores.RESULT_COLUMNS)


def scores_since_start(spark: SparkSession, data_dir: str, start_micros: int | None = None) -> DataFrame:
    """Scores of a job that subscribed at broker time T and so starts at the latest offsets then.

    Per partition, messages after the largest offset stamped before T are
    read; partitions with none are read whole.  T defaults to the midpoint
    of the broker time range.
    """
    m = inputs.messages(spark, data_dir)
    ts = F.unix_micros("timestamp")
    if start_micros is None:
        bounds = m.agg(F.min(ts) + F.max(ts))
        before = ts * 2 < bounds.scalar()
    else:
        before = ts < F.lit(int(start_micros))
    # One row for each partition of the topic.
    starts = m.where(before).groupBy("topic", "partition").agg(F.max("offset").alias("_start"))
    seen = (m.join(F.broadcast(starts), ["topic", "partition"], "left")
            .where(F.col("_start").isNull() | (F.col("offset") > F.col("_start"))))
    return scores.window_scores(topic.parse_messages(seen), inputs.title_table(spark, data_dir), WINDOW_DAYS)


def sliding_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores over 30-day windows sliding every 7 days."""
    return scores.sliding_window_scores(inputs.ratings(spark, data_dir), inputs.title_table(spark, data_dir))


# --- message quality ------------------------------------------------------

def bad_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not one clean rating line, with the first failing check.

    The quarantined messages are written to a table of their own, which is read back.
    """
    path = run_dir(spark, "quarantine")
    quality.quarantine(inputs.messages(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select("partition", "offset", "reason", "raw")


def film_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed messages whose key disagrees with the payload's film id."""
    return quality.key_mismatch(inputs.messages(spark, data_dir))


def parse_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per partition, broker hour and quarantine reason ('clean' included)."""
    return quality.error_summary(inputs.messages(spark, data_dir))


def partition_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each partition's offset sequence."""
    return offsets.offset_gaps(inputs.messages(spark, data_dir))


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and payload bytes per partition per broker minute."""
    return quality.throughput(inputs.messages(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries: a message repeating the key and payload of its predecessor."""
    r = offsets.retries(inputs.messages(spark, data_dir))
    return r.select("partition", "offset", "original_offset", "delay_ms")


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of broker time minus event time per partition."""
    return quality.lateness_profile(inputs.ratings(spark, data_dir, ("partition", "timestamp")))


def out_of_range_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per film and integer rate outside the 1 to 5 scale."""
    return film_stats.out_of_range(inputs.ratings(spark, data_dir))


def null_rate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, the share of usable ratings without a parseable rate."""
    return film_stats.null_rate_share(inputs.ratings(spark, data_dir), WINDOW_DAYS)


def orphan_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings of films the title file lacks, per film."""
    return film_stats.orphan_ratings(inputs.ratings(spark, data_dir), inputs.title_table(spark, data_dir))


def unrated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled films without any usable rating."""
    return film_stats.unrated(inputs.ratings(spark, data_dir), inputs.title_table(spark, data_dir))


def archive_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive file: lines, header, CRLF lines, usable ratings and date range."""
    lines = inputs.archive_lines(spark, data_dir)
    parsed = lines.select("file_name", "line_no", "line", *parse_archive_line("line"))
    ok = F.col("date").isNotNull() & F.col("film_id").isNotNull()
    header_at_0 = (F.col("line_no") == 0) & archive.is_header("line")
    return (parsed.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.max(header_at_0).alias("has_header"),
                 F.count_if(F.col("line").endswith("\r")).alias("crlf_lines"),
                 F.count_if(ok).alias("usable"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


# --- film and user analytics ----------------------------------------------

def film_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean in-scale rate per titled film and window."""
    return film_stats.mean_rating(inputs.ratings(spark, data_dir), inputs.title_table(spark, data_dir))


def rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per window, film and rate value."""
    return film_stats.rate_histogram(inputs.ratings(spark, data_dir), WINDOW_DAYS)


def distinct_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact different users per titled film and window."""
    return film_stats.distinct_users(inputs.ratings(spark, data_dir), inputs.title_table(spark, data_dir),
                                     WINDOW_DAYS, exact=True)


def distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated different users per titled film and window."""
    return film_stats.distinct_users(inputs.ratings(spark, data_dir), inputs.title_table(spark, data_dir),
                                     WINDOW_DAYS, exact=False)


def top_films_per_window(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most-rated titled films of each window."""
    return film_stats.top_per_window(window_scores(spark, data_dir), k)


def trending_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose count grew most against the previous window."""
    return film_stats.trending(window_scores(spark, data_dir), WINDOW_DAYS)


def film_cumulative_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and rate sum per film across its windows."""
    return film_stats.cumulative(window_scores(spark, data_dir))


def release_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per release year and window."""
    return film_stats.by_release_year(inputs.ratings(spark, data_dir), inputs.title_table(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    """Users with at least ``threshold`` ratings in a window."""
    return user_stats.heavy_users(inputs.ratings(spark, data_dir), threshold)


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings per UTC event day."""
    return film_stats.daily_counts(inputs.ratings(spark, data_dir))


def user_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of user activity split by gaps over 3 days."""
    return user_stats.sessions(inputs.ratings(spark, data_dir))


def latest_user_film_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each film."""
    r = inputs.ratings(spark, data_dir, ("partition", "offset", "timestamp"))
    return user_stats.latest_per_user_film(r)


def audience_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated different users and exact ratings of each film by month, quarter and year, from stored daily summaries."""
    path = run_dir(spark, "daily-audience")
    audience.add_ratings(path, inputs.ratings(spark, data_dir), "topic")
    return audience.by_period(audience.read_daily(spark, path))


def rating_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film windows far above the film's usual window count."""
    return film_stats.burst_alerts(window_scores(spark, data_dir))


def film_rating_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last rating date and lifetime counts per titled film."""
    return film_stats.rating_span(inputs.ratings(spark, data_dir), inputs.title_table(spark, data_dir))


def user_activity_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean in-scale rate per user and window."""
    return user_stats.activity_per_window(inputs.ratings(spark, data_dir), WINDOW_DAYS)


def film_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each titled film's rates."""
    return film_stats.rate_quantiles(inputs.ratings(spark, data_dir), inputs.title_table(spark, data_dir))


def film_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of each film's window mean rate."""
    return film_stats.rating_trend(film_mean_rating(spark, data_dir), WINDOW_DAYS)


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per window across titled films."""
    return film_stats.window_totals(window_scores(spark, data_dir))


def user_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each user rates above or below film means."""
    return user_stats.rating_bias(inputs.ratings(spark, data_dir))


def rating_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well earlier ratings predict the rates of each later window."""
    return user_stats.backtest(inputs.ratings(spark, data_dir))


def film_rating_share(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k films with the largest shares of all usable ratings."""
    return film_stats.rating_share(inputs.ratings(spark, data_dir), k)


# --- changelog and stored results -----------------------------------------

def changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest revision of each window-film group of the micro-batch changelog, stored as a keyed table."""
    compacted = clog.compact(inputs.changelog(spark, data_dir))
    path = run_dir(spark, "compacted-scores")
    compacted.write.parquet(path)
    return spark.read.parquet(path)


def changelog_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-batches delivered more than once to the changelog."""
    return clog.replays(inputs.changelog(spark, data_dir))


def score_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of the changelog's result rows, with the batches between which it was valid, from the stored history."""
    path = run_dir(spark, "revisions")
    revisions.add_batches(path, inputs.changelog(spark, data_dir), "changelog")
    return revisions.history(revisions.read_revisions(spark, path))


def score_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog rows that break the result table's constraints, with the reason.

    Valid and rejected rows are written apart; the reject output is read back.
    """
    _, bad = clog.write_checked(inputs.changelog(spark, data_dir), run_dir(spark, "checked-changelog"))
    return bad.select("batch_id", "reason", "window_start", "film_id", "title", "scores_sum",
                                          "scores_count", "unique_scores_count")


def _keyed_table(spark: SparkSession, name: str) -> KeyedTable:
    return KeyedTable(spark, run_dir(spark, name))


def stored_form_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window scores written to a fresh keyed table in stored types; rejects kept apart."""
    table = _keyed_table(spark, "stored-form")
    table.write_revisions(window_scores(spark, data_dir), batch_id=0)
    return table.current()


def stored_scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh window scores merged into the existing stored table, new rows replacing old."""
    table = _keyed_table(spark, "upsert")
    table.write_revisions(inputs.stored(spark, data_dir).select(*store.STORED_COLUMNS), batch_id=0)
    table.write_revisions(window_scores(spark, data_dir), batch_id=1)
    return table.current()


def stored_scores_scan(spark: SparkSession, data_dir: str, from_start: int | None = None) -> DataFrame:
    """The stored table read back with film_id as int, optionally from a window onward."""
    return store.scan(inputs.stored(spark, data_dir), from_start)


def latest_scores_report(spark: SparkSession, data_dir: str, n: int = 60, days: int = WINDOW_DAYS) -> DataFrame:
    """The n newest stored rows as report lines."""
    return store.latest_report(inputs.stored(spark, data_dir), n, days)


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row, oldest window first, with its position."""
    return store.history(inputs.stored(spark, data_dir))


def report_lines(spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Every stored row as a report line."""
    return store.report_lines(inputs.stored(spark, data_dir), days)


def stored_vs_recomputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the stored table and scores recomputed from the topic differ."""
    return store.reconcile(inputs.stored(spark, data_dir), window_scores(spark, data_dir))


# --- archive --------------------------------------------------------------

def archive_scores_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window scores of the whole archive, written to the keyed result table.

    Valid rows go to the table and failing rows to its reject output; the
    write is batch 0 of the table, so rerunning leaves it unchanged.
    """
    sc = scores.window_scores(inputs.archive_ratings(spark, data_dir), inputs.title_table(spark, data_dir),
                              WINDOW_DAYS)
    table = _keyed_table(spark, "backfill")
    table.write_revisions(sc, batch_id=0)
    return store.scan(table.current())


def archive_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive data lines as UTF-8 topic payloads, written to a message folder."""
    msgs = archive.publishable_messages(inputs.archive_lines(spark, data_dir))
    path = run_dir(spark, "published")
    msgs.write.parquet(path)
    return spark.read.parquet(path)


def replay_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines that never arrived in the topic, as payloads to publish again."""
    lines = archive.publishable_messages(inputs.archive_lines(spark, data_dir))
    return replay.missing_lines(lines, inputs.messages(spark, data_dir))


def typed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable archive ratings as a dataset by month, each copied file once."""
    return archive_dataset.write_dataset(inputs.archive_lines(spark, data_dir), run_dir(spark, "archive-dataset")).ratings


# --- micro-batch behaviour of the streaming job ---------------------------

def _hourly(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Ratings with their hourly batch, and the stored table of the watermark after each batch."""
    batched = microbatch.batched_ratings(inputs.messages(spark, data_dir))
    path = run_dir(spark, "hourly-watermarks")
    microbatch.watermarks(batched).write.parquet(path)
    return batched, spark.read.parquet(path)


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark of the final-mode job after each hourly micro-batch."""
    _, hours = _hourly(spark, data_dir)
    return hours.select(F.col("batch").cast("int"), "rows_in", "max_event", "watermark")


def late_rating_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings the final-mode job drops because their window had closed."""
    return microbatch.drops(*_hourly(spark, data_dir), WINDOW_DAYS)


def open_window_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and closed window-film groups of the final-mode job after each batch."""
    return microbatch.open_state(*_hourly(spark, data_dir), WINDOW_DAYS)


def watermark_tradeoff(spark: SparkSession, data_dir: str, delays: tuple[int, ...] = (1, 3, 7, 14, 30, 60)) -> DataFrame:
    """Ratings lost and groups held by the final-mode job for several watermark delays in days."""
    batched, hours = _hourly(spark, data_dir)
    cells = stored_rows(microbatch.cells_by_batch(batched, WINDOW_DAYS), "batch-cells")
    return microbatch.delay_costs(cells, hours, delays, WINDOW_DAYS)


# --- recommendation -------------------------------------------------------

def rating_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of an ALS model of user and film factors."""
    return recommend.held_out_predictions(inputs.ratings(spark, data_dir))


def _latest_and_liked(spark: SparkSession, data_dir: str, titled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each user's latest ratings, and the films they like, both stored."""
    latest = stored_rows(latest_user_film_rating(spark, data_dir), "latest-ratings", inputs.messages(spark, data_dir).count())
    return latest, stored_rows(similar.likes(latest, titled), "likes")


def similar_films(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """For each film, the films whose likers overlap most with its own."""
    titled = inputs.title_table(spark, data_dir)
    _, liked = _latest_and_liked(spark, data_dir, titled)
    return stored_rows(similar.most_similar(liked, titled, count), "similar-films", similar.pair_count(liked))


def film_recommendations(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """For each user, unrated films that are most similar to those they like."""
    titled = inputs.title_table(spark, data_dir)
    latest, liked = _latest_and_liked(spark, data_dir, titled)
    lists = stored_rows(similar.most_similar(liked, titled), "similar-films", similar.pair_count(liked))
    return stored_rows(similar.recommend(liked, latest, lists, titled, count), "recommendations", 10 * liked.count())

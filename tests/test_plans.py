"""Physical plan shape of the main jobs."""

from screenscore.plans import inputs, jobs
from screenscore.streaming import dedup


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_scores_plan(spark, small_dir):
    plan = _plan(jobs.window_scores(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "value" in line]
    assert scans and all("ReadSchema: struct<value:binary>" in line for line in scans)
    assert plan.count("partial_count") >= 1


def test_no_python_in_batch_jobs(spark, small_dir):
    for name in ("combined_source_scores", "bad_payload_quarantine", "user_rating_sessions",
                 "late_rating_drops", "duplicate_messages", "latest_user_film_rating"):
        df = getattr(jobs, name)(spark, small_dir)
        plan = _plan(df)
        assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan, name


def test_filtered_ratings_are_parsed_once(spark, small_dir):
    for job in (jobs.latest_user_film_rating, jobs.user_rating_sessions):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert "Generate inline" in plan and not any("make_valid_utf8" in f.lower() or "value#" in f for f in filters)


def _parses_once(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "Generate inline" in plan and not any("value#" in line for line in plan.splitlines() if "Filter" in line or "Aggregate" in line)


def test_deduplicating_stream_parses_each_rating_once(spark, small_dir):
    assert _parses_once(dedup.distinct_ratings(inputs.messages(spark, small_dir)))

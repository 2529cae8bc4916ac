"""Revision history against a plain replay of the changelog."""

from collections import defaultdict

from screenscore.operators import changelog, revisions
from screenscore.plans import inputs, jobs

from . import model


def _key(row):
    return tuple((v is None, v) for v in row)


def test_history_equals_plain_replay(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = defaultdict(set)
        for r in model.table(folder, "score_changelog"):
            rows[r["window_start"], r["film_id"]].add((r["batch_id"], r["title"], r["scores_sum"], r["scores_count"], r["unique_scores_count"]))
        expected = []
        for key, found in rows.items():
            found = sorted(found, key=_key)
            expected += [(*key, r[0], after[0] if after else None, *r[1:]) for r, after in zip(found, [*found[1:], None])]
        got = [tuple(r) for r in jobs.score_revision_history(spark, folder).collect()]
        assert sorted(got, key=_key) == sorted(expected, key=_key)


def test_loads_add_up_and_every_batch_can_be_read(spark, small_dir, tmp_path):
    log, path = inputs.changelog(spark, small_dir), str(tmp_path / "history")
    batches = sorted(r[0] for r in log.select("batch_id").distinct().collect())
    middle = batches[len(batches) // 2]
    for _ in range(2):
        revisions.add_batches(path, log.where(f"batch_id <= {middle}"), "early")
    revisions.add_batches(path, log.where(f"batch_id >= {middle}"), "late")
    stored = revisions.read_revisions(spark, path)
    assert revisions.history(stored).exceptAll(revisions.history(log)).isEmpty() and stored.distinct().count() == revisions.history(stored).count()
    for batch in (batches[0], middle, batches[-1]):
        want = changelog.compact(log.where(f"batch_id <= {batch}")).drop("last_batch_id")
        found = revisions.as_of(stored, batch)
        assert found.exceptAll(want).isEmpty() and found.count() == want.count()
    top = revisions.newest_rows(spark, path, middle, 60)
    want = sorted(revisions.as_of(stored, middle).collect(), key=lambda r: (-r.window_start, r.film_id))[:60]
    assert [(r.window_start, r.film_id) for r in top.orderBy("rank").collect()] == [(r.window_start, r.film_id) for r in want]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "window_start" in plan.split("PartitionFilters: [")[1].split("]")[0]

"""Costs of several watermark delays against a plain walk through the micro-batches."""

from collections import defaultdict

from screenscore.operators import microbatch
from screenscore.plans import inputs, jobs

LENGTH = 30 * 86400


def _plain(rows, delay):
    """Lost ratings, their share, published groups and most open groups; ``rows`` are (batch, seconds, film)."""
    batches = defaultdict(list)
    for batch, seconds, film in rows:
        batches[batch].append((seconds, film))
    marks, newest, lost, usable, held, peak, published = [0, 0], None, 0, 0, set(), 0, set()
    for k in range(max(batches) + 1):
        dates = [s for s, _ in batches[k] if s is not None]
        for seconds, film in batches[k]:
            if seconds is None or film is None:
                continue
            usable += 1
            start = seconds - seconds % LENGTH
            if start + LENGTH <= marks[-2]:
                lost += 1
            else:
                held.add((start, film))
        closed = {g for g in held if g[0] + LENGTH <= marks[-1]}
        published |= closed
        held -= closed
        peak = max(peak, len(held))
        newest = max([*dates, *([newest] if newest is not None else [])], default=None)
        marks.append(newest - delay * 86400 if newest is not None else 0)
    published |= {g for g in held if g[0] + LENGTH <= marks[-1]}
    return lost, lost / usable if usable else None, len(published), peak


def test_costs_equal_plain_walk(spark, small_dir):
    batched = microbatch.batched_ratings(inputs.messages(spark, small_dir))
    rows = batched.selectExpr("batch", "unix_seconds(date)", "film_id").collect()
    found = {r.delay_days: tuple(r)[1:] for r in jobs.watermark_tradeoff(spark, small_dir).collect()}
    assert found == {delay: _plain(rows, delay) for delay in (1, 3, 7, 14, 30, 60)}
    assert found[3][0] == jobs.late_rating_drops(spark, small_dir).count()


def test_empty_topic_has_no_share(spark, small_dir):
    batched = microbatch.batched_ratings(inputs.messages(spark, small_dir)).where("film_id is null")
    cells = microbatch.cells_by_batch(batched)
    (row,) = microbatch.delay_costs(cells, microbatch.watermarks(batched), [3]).collect()
    assert tuple(row) == (3, 0, None, 0, 0)

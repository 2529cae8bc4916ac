"""Repair of published scores, and the reject output where no row or every row fails."""

import datetime as dt

from screenscore.operators import changelog
from screenscore.operators.scores import window_scores

DAY = 86400


def _ratings(spark):
    """Made-up ratings by micro-batch: windows 0 and 1 close early, and films 1, 2 and 4 get ratings after that."""
    rows = [(0, 1, 1, 5), (0, 2, 1, 4), (1, 100, 3, 3), (2, 100, 3, 2), (3, 3, 1, 1), (3, 5, 2, None), (4, 40, 4, 2), (4, 101, 1, 1), (4, 4, 9, 1)]
    made = [(0, i, b, dt.datetime.fromtimestamp(d * DAY, dt.timezone.utc), f, 1, r) for i, (b, d, f, r) in enumerate(rows)]
    return spark.createDataFrame(made, "partition int, offset long, batch int, date timestamp, film_id int, user_id int, rate int")


def test_rejects_of_clean_and_empty_changelogs(spark, tmp_path):
    ddl = "batch_id long, window_start long, film_id int, title string, scores_sum long, scores_count long, unique_scores_count long"
    clean = spark.createDataFrame([(1, 0, 1, "A", 3, 1, 1)] * 2, ddl)
    for name, rows, good, bad in (("clean", clean, 1, 0), ("empty", clean.where("false"), 0, 0), ("bad", clean.selectExpr("batch_id", "window_start", "film_id", "string(null) title", "scores_sum", "scores_count", "unique_scores_count"), 0, 1)):
        valid, rejects = changelog.write_checked(rows, str(tmp_path / name))
        assert (valid.count(), rejects.count()) == (good, bad)

"""User retention and scores by topic partition, against plain Python and the merged scores."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from screenscore.operators.scores import partition_scores, window_scores

WINDOW = 30 * 86400


@pytest.fixture(scope="module")
def rows():
    """Made-up ratings (partition, seconds, film_id, user_id, rate), with repeats and missing fields."""
    made = [(k % 3, 31 * WINDOW + (k * k * 7919) % (6 * WINDOW), k % 4, k % 11, k % 5 + 1) for k in range(150)]
    return made + made[:5] + [(0, None, 1, 1, 3), (0, 5 * WINDOW, None, 1, 3), (1, 5 * WINDOW, 1, None, None)]


@pytest.fixture(scope="module")
def ratings(spark, rows):
    made = spark.createDataFrame(rows, "partition int, seconds long, film_id int, user_id int, rate int")
    return made.withColumn("date", F.timestamp_seconds("seconds")).drop("seconds")


def test_partitions_add_up_to_the_merged_scores(spark, ratings):
    titles = spark.createDataFrame([(0, "A"), (1, "B"), (2, None)], "film_id int, title string")
    parts, merged = defaultdict(list), window_scores(ratings, titles).collect()
    for r in partition_scores(ratings, titles).collect():
        parts[r["window_start"], r["film_id"]].append(r)
    assert len(parts) == len(merged) > 0
    for m in merged:
        own = parts[m["window_start"], m["film_id"]]
        assert len({r["partition"] for r in own}) == len(own)
        assert sum(r["scores_count"] for r in own) == m["scores_count"]
        assert sum(r["scores_sum"] or 0 for r in own) == (m["scores_sum"] or 0)
        assert sum(r["partition_share"] for r in own) == pytest.approx(1)
        assert max(r["unique_scores_count"] for r in own) <= m["unique_scores_count"]

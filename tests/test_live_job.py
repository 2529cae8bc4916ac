"""The live scoring job from a title file to its table, and what its table promises."""

import os

from screenscore.functions.parse import parse_payload
from screenscore.sources import titles, topic

RESULT = "window_start BIGINT, film_id INT, title STRING, scores_sum BIGINT, scores_count BIGINT, unique_scores_count BIGINT"


def _title_file(spark, tmp_path):
    path = tmp_path / "titles.csv"
    path.write_bytes("1,1999,Caf\xe9 Harbor\n2,2001,Salt, Smoke and Rain\n".encode("latin-1"))
    return str(path)


def _keys(rows):
    return {(r.window_start, int(r.film_id)): r.scores_count for r in rows.collect()}


def test_invalid_bytes_spoil_only_their_field(spark):
    payloads = [b"2004-01-10,1,1\xe2,5", b"2004-01-10,1,7\xf0,4\r", b"2004-01-10,1,7,4\xff"]  # deliberately corrupted
    found = spark.createDataFrame([(p,) for p in payloads], "value binary").select(*parse_payload("value")).collect()
    assert [(r.film_id, r.user_id, r.rate) for r in found] == [(1, None, 5), (1, None, 4), (1, 7, None)]


def test_an_overwritten_input_is_read_anew(spark, tmp_path):
    from screenscore.plans import jobs
    columns = ["cast(string(id) as binary) as key", "cast('2004-01-10,1,1,5' as binary) as value", "'t' as topic", "0 as partition",
               "id as offset", "timestamp_seconds(id) as timestamp", "0 as timestampType"]
    for count in (20, 10):
        spark.range(count).selectExpr(*columns).write.mode("overwrite").parquet(str(tmp_path / "rating_messages.parquet"))
        assert jobs.decode_payloads(spark, str(tmp_path)).count() == count


def test_no_pair_is_held_out_and_trained_on(spark):
    from screenscore.operators import recommend
    ratings = spark.range(3000).selectExpr("timestamp_seconds(id) as date", "cast(id % 20 as int) as film_id",
                                           "cast(id % 37 as int) as user_id", "cast(id % 5 + 1 as int) as rate")
    found = recommend.held_out_predictions(ratings).collect()
    pairs = [(r.user_id, r.film_id) for r in found]
    assert len(pairs) == len(set(pairs)) and 20 < len(pairs) < 200
    assert all(1 <= r.prediction <= 5 for r in found)


def test_ratings_are_prepared_for_the_model_once(spark):
    from screenscore.operators import recommend
    ratings = spark.range(3000).selectExpr("timestamp_seconds(id) as date", "cast(id % 20 as int) as film_id",
                                           "cast(id % 37 as int) as user_id", "cast(id % 5 + 1 as int) as rate")
    files = recommend.held_out_predictions(ratings, max_iter=1).inputFiles()
    assert files and all("training-rows" in f for f in files)

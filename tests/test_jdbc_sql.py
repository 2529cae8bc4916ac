"""Statements the JDBC sink sends to the database."""

from screenscore.sources import jdbc


def test_table_ddl_declares_key_and_not_null():
    ddl = jdbc.create_table_sql("film_scores")
    assert ddl.startswith("CREATE TABLE film_scores (")
    for col in ("window_start BIGINT NOT NULL", "film_id VARCHAR(32) NOT NULL", "title VARCHAR(128) NOT NULL",
                "scores_sum INTEGER NOT NULL", "scores_count INTEGER NOT NULL", "unique_scores_count INTEGER NOT NULL"):
        assert col in ddl
    assert ddl.endswith("PRIMARY KEY (window_start, film_id))")


def test_merge_replaces_whole_rows():
    sql = jdbc.merge_sql("film_scores", "film_scores_staging")
    assert "MERGE INTO film_scores t USING film_scores_staging s" in sql
    assert "ON t.window_start = s.window_start AND t.film_id = s.film_id" in sql
    assert "UPDATE SET title = s.title, scores_sum = s.scores_sum, scores_count = s.scores_count, " \
           "unique_scores_count = s.unique_scores_count" in sql
    assert "INSERT (window_start, film_id, title, scores_sum, scores_count, unique_scores_count)" in sql

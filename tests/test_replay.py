"""Missing archive lines against plain counting, and nothing missing once they are published."""

from collections import Counter

from screenscore.operators.replay import missing_lines
from screenscore.plans import inputs, jobs

from . import model


def _plain(lines, values):
    arrived, missing = Counter(values), []
    for name, number, value in sorted(lines):
        if arrived[value]:
            arrived[value] -= 1
        else:
            missing.append((name, number, value))
    return missing


def _rows(frame):
    return sorted((r.file_name, r.line_no, bytes(r.value)) for r in frame.collect())


def test_copies_count(spark):
    # Made-up lines: "a" arrives twice of four times, "b" never, "c" too often, an empty line once of twice.
    lines = [(f, n, v) for f in ("x", "y") for n, v in enumerate([b"a", b"a", b"b", b"c", b""])]
    values = [b"a", b"a", b"c", b"c", b"c", b"", None, b"a\r"]
    table = spark.createDataFrame([(f, n, bytearray(v)) for f, n, v in lines], "file_name string, line_no int, value binary")
    messages = spark.createDataFrame([(None if v is None else bytearray(v),) for v in values], "value binary")
    assert _rows(missing_lines(table, messages)) == _plain(lines, [v for v in values if v is not None])


def test_nothing_is_missing_after_publishing(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        lines = [(r.file_name, r.line_no, bytes(r.value)) for r in jobs.archive_publish(spark, folder).collect()]
        values = [bytes(r["value"]) for r in model.table(folder, "rating_messages") if r["value"] is not None]
        found = jobs.replay_gaps(spark, folder)
        assert _rows(found) == _plain(lines, values)
        published = inputs.messages(spark, folder).select("value").unionByName(found.select("value"))
        assert missing_lines(jobs.archive_publish(spark, folder), published).isEmpty()

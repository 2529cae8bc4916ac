import datetime as dt

from pyspark.sql import functions as F

from screenscore.functions.parse import parse_payload
from screenscore.plans import jobs
from tests import model


def _utc(d):
    return None if d is None else d.replace(tzinfo=dt.timezone.utc) if d.tzinfo is None else d


# Made-up payloads for the test, covering the dirt the parser must survive.
DIRTY = [
    b"2004-01-10,1,100,5", b"2004-01-10 13:45:00,1,101,4", b"date,film_id,user_id,rate",
    b"2004-01-10,1,102,", b"2004-01-10,1,103,x", b"2004-01-10,1,104,4.5", b"2004-01-10,1",
    b"2004-01-10,1,105,3,extra", b"not-a-date,1,106,3", b"2004-01-10,,107,3", b"2004-01-10,1,108,9",
    b"2004-01-10, 1,109,3", b"2004-01-10,2,110,", b"", None, b"2004-13-45,1,1,1", b"2004-02-30,1,1,1",
    b"10/01/2004,1,1,1", b"2004-01-10,1,1,3\r", b"2004-01-10,1,1,3\r\r", b"2004-01-10,1,1,3\n2004-01-11,2,2,2",
    b"2004-01-10,99999999999,1,1", b"2004-01-10,-5,1,-1", b"2004-01-10,1,1,\xff3", b"\xef\xbb\xbf2004-01-10,1,1,1",
    b"2004-01-10 24:00:00,1,1,1", b"2004-01-10 23:59:60,1,1,1", b"2004-01-10T10:00:00,1,1,1",
    b"1969-12-31,1,1,1", b" 2004-01-10,1,1,1",
]


def test_dirty_payloads_match_the_rules(spark):
    df = spark.createDataFrame([(v,) for v in DIRTY], "value binary")
    got = [tuple(r) for r in df.select(*parse_payload("value")).collect()]
    want = [model.parse_payload(v) for v in DIRTY]
    got = [(_utc(a), b, c, d) for a, b, c, d in got]
    assert got == want


def test_fixture_film_totals(spark):
    lines = DIRTY[:14]
    parsed = [model.parse_payload(v) for v in lines]
    film1 = [p for p in parsed if p[1] == 1 and p[0] is not None]
    assert sum(p[3] for p in film1 if p[3] is not None) == 21
    assert len(film1) == 8


def test_messages_parse_like_the_model(spark, small_dir):
    got = {(r.partition, r.offset): (_utc(r.date), r.film_id, r.user_id, r.rate)
           for r in jobs.parse_rating_messages(spark, small_dir).collect()}
    rows = model.table(small_dir, "rating_messages")
    want = {(r["partition"], r["offset"]): model.parse_payload(r["value"]) for r in rows}
    assert got == want


def test_odd_messages_parse_like_the_model(spark, odd_dir):
    got = sorted(((r.partition, r.offset), (_utc(r.date), r.film_id, r.user_id, r.rate))
                 for r in jobs.parse_rating_messages(spark, odd_dir).collect())
    rows = model.table(odd_dir, "rating_messages")
    want = sorted(((r["partition"], r["offset"]), model.parse_payload(r["value"])) for r in rows)
    assert got == want


def test_decode_replaces_bad_bytes(spark, small_dir):
    got = {(r.partition, r.offset): (r.text, r.valid_utf8) for r in jobs.decode_payloads(spark, small_dir).collect()}
    for r in model.table(small_dir, "rating_messages"):
        v = r["value"]
        valid = None
        if v is not None:
            try:
                bytes(v).decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
        assert got[(r["partition"], r["offset"])] == (model.decode(v), valid)


def test_archive_lines_parse_like_payloads(spark, small_dir):
    got = {(r.file_name, r.line_no): (_utc(r.date), r.film_id, r.user_id, r.rate)
           for r in jobs.parse_archive_lines(spark, small_dir).collect()}
    for r in model.table(small_dir, "rating_lines"):
        assert got[(r["file_name"], r["line_no"])] == model.parse_payload(r["line"].encode("utf-8"))


def test_window_edges_are_epoch_aligned(spark):
    from screenscore.functions.timewin import window_start
    rows = [("1969-12-31 00:00:00",), ("2004-01-02 00:00:00",), ("2004-01-05 00:00:00",),
            ("2004-02-02 00:00:00",), ("2004-03-06 00:00:00",)]
    df = spark.createDataFrame(rows, "s string").select(F.to_timestamp("s").alias("d"))
    got = [r[0] for r in df.select(window_start("d", 30)).collect()]
    assert got == [-2592000, 1070496000, 1073088000, 1075680000, 1078272000]


def test_payloads_cut_once_give_the_same_ratings(spark):
    from screenscore.functions.parse import parse_payload, parse_payloads_once
    # Made-up payloads, some deliberately corrupted.
    payloads = [None, b"", b"2004-01-10,1,7,5\r", b"2004-01-10 13:45:00,1,7,x,9", b"2004-02-30,,7", b"2004-01-10,1,1\xe2,5", b"2004-01-10,3,7,4\n2004-01-11,4,7,4"]
    rows = spark.createDataFrame([(p,) for p in payloads], "value binary").coalesce(1)
    assert parse_payloads_once(rows).collect() == rows.select(*parse_payload("value")).collect()

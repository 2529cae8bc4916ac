"""Shards within their limit, and WARC bundles read back record by record."""

import base64
import glob
import hashlib
import io

import pytest

from screenscore.llm.extendible_shards import assign_shards, build_directory, write_shards
from screenscore.llm.warc_bundles import archive_pages, read_records


def test_only_shards_of_equal_rows_exceed_the_limit(spark, tmp_path):
    rows = [(k, "x" * (k % 90), k, "a") for k in range(600)] + [(1000, "y" * 700, 1, "b")] * 9 + [(None, None, 1, "c"), (2000, "z" * 5000, 1, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first int, shard string")
    write_shards(docs, f"{tmp_path}/shards", 1000)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted((r["doc_id"] or -1, r["text"] or "", r["first"]) for r in back.collect()) == sorted((r[0] or -1, r[1] or "", r[2]) for r in rows)
    shards = {}
    for r in back.collect():
        shards.setdefault(r["shard"], []).append((r["doc_id"], len(r["text"] or "")))
    assert all(sum(n for _, n in own) <= 1000 or len(set(own)) == 1 for own in shards.values())
    names = [name[1:] for name in shards]
    assert not any(a != b and b.startswith(a) for a in names for b in names)


def test_equal_rows_over_the_limit_make_parts(spark):
    equal = spark.range(0, 50, 1, 4).selectExpr("1L as doc_id", "repeat('y', 300) as text", "id")
    docs = equal.union(spark.range(100, 140).selectExpr("id as doc_id", "repeat('x', 40) as text", "id"))
    found = assign_shards(docs, build_directory(docs, 1000)).collect()
    assert sorted(r["id"] for r in found) == [*range(50), *range(100, 140)]
    sizes = {}
    for r in found:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + len(r["text"])
    assert max(sizes.values()) <= 1000 and sum(n == 900 for n in sizes.values()) >= 16


def test_more_data_only_splits_shards(spark):
    small = spark.range(300).selectExpr("id as doc_id", "repeat('x', 40) as text")
    large = spark.range(1500).selectExpr("id as doc_id", "repeat('x', 40) as text")
    before, after = ({r["doc_id"]: r["shard"] for r in assign_shards(d, build_directory(d, 2000)).collect()} for d in (small, large))
    assert len(before) == 300 and len(after) == 1500
    assert all(after[k].startswith(shard) for k, shard in before.items())


def test_no_rows_make_no_shards(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert assign_shards(none, build_directory(none, 10)).count() == 0


PAGES = [(5, "http://a.example/x", "<p>same</p>", 1), (2, "http://b.example/", "<p>same</p>", 1), (9, None, None, 1), (7, "http://c.example/ y", "", 1),
         (11, "http://d.example/ü", "line\r\n\r\nWARC/1.1\r\n", None), (12, "u", "é" * 700_000, 1), (13, "u", "f" * 900_000, 1), (None, "u", "no number", 1)]


def _expected(pages):
    payloads = [(p[2] or "").encode() for p in pages]
    for page, payload in zip(pages, payloads):
        first = min((p[0] for p, other in zip(pages, payloads) if other == payload and p[0] is not None), default=None)
        again = first is not None and page[0] != first
        yield (page[0], len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if again else "response", first if again else None)


def test_records_come_back_from_the_bundles(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, first int").repartition(3)
    found = read_records(archive_pages(pages, f"{tmp_path}/warc")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_expected(PAGES), key=str)
    zstandard = pytest.importorskip("zstandard")
    count = 0
    for name in glob.glob(f"{tmp_path}/warc/*.warc.zst"):
        with open(name, "rb") as file:
            content = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
        count += content.count(b"\r\nWARC-Record-ID: ")
    assert count == len(PAGES)


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(archive_pages(none, f"{tmp_path}/none")).count() == 0

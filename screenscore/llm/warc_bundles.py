"""WARC archives in seekable Zstandard bundles.

Every task packs its records into one bundle: a file of independent
Zstandard frames, each holding whole records, ended by a skippable frame with the seek
table of the public seekable format.  Any Zstandard reader can unpack a bundle, and one frame can
be read without the others.  An index table maps each record to its bundle,
its frame and its offset in the frame's content.

A task writes a file under a new name and returns index rows, so the
index names only files of tasks that ended well; a task that runs again leaves
at most an unnamed file.  Of records with equal payloads one holds the payload, and
the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored

FRAME_BYTES = 1 << 20
_TABLE_FRAME, _TABLE_END = 0x184D2A5E, 0x8F92EAB1
# Packed bytes that one task reads.
_TASK_BYTES = 4 << 20
_INDEX = "record long, bundle string, frame_at long, frame_size int, at int, size int"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _location(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Hadoop's s3a and s3n schemes name the same store as s3."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1).replace("s3n://", "s3://", 1))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, sha1: str, first: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit keeps the response's headers but not its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    address = "".join(c for c in url or "" if c > " ") or f"urn:page:{page}"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page}>",
             f"WARC-Target-URI: {address}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{sha1}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{first}>"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _number(urn: str) -> int | None:
    value = urn.rsplit(":", 1)[1].rstrip(">")
    return None if value == "None" else int(value)


def parse_record(data: bytes) -> tuple:
    """Page, payload length, digest, type and the page referred to; a response's payload is measured and hashed anew."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, kind = _number(fields["WARC-Record-ID"]), fields["WARC-Type"]
    if kind == "response":
        return page, len(payload), digest(payload), kind, None
    length = int(http.decode().rsplit("Content-Length: ", 1)[1])
    return page, length, fields["WARC-Payload-Digest"].removeprefix("sha1:"), kind, _number(fields["WARC-Refers-To"])


def pack(records: Iterator[tuple[int | None, bytes]], sink) -> Iterator[tuple]:
    """Write records to a file as frames and a seek table; yield (record, frame at, frame size, at, size)."""
    import zstandard

    table, waiting, held, position = [], [], 0, 0
    compressor = zstandard.ZstdCompressor(level=3)

    def flush():
        nonlocal waiting, held, position
        frame = compressor.compress(b"".join(data for _, data in waiting))
        sink.write(frame)
        table.append(struct.pack("<II", len(frame), held))
        at = 0
        for key, data in waiting:
            yield key, position, len(frame), at, len(data)
            at += len(data)
        waiting, held, position = [], 0, position + len(frame)

    for key, data in records:
        waiting.append((key, data))
        held += len(data)
        if held >= FRAME_BYTES:
            yield from flush()
    if waiting:
        yield from flush()
    body = b"".join(table) + struct.pack("<IBI", len(table), 0, _TABLE_END)
    sink.write(struct.pack("<II", _TABLE_FRAME, len(body)) + body)


def archive_pages(pages: DataFrame, path: str, least_revisit: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of every row as bundles under ``path``; returns the index table.

    ``path`` is a URI in storage that all executors reach.  A null ``html`` is an
    empty payload.  Of equal payloads of at least ``least_revisit`` bytes the smallest
    ``page_id`` is the response, with all rows of that number; the others are revisits.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload")
                        ).withColumn("sha1", F.unhex(F.sha1("payload")))
    repeated = (rows.where(F.length("payload") >= least_revisit).groupBy("sha1")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    located = rows.join(repeated, "sha1", "left")
    root = path if "://" in path else "file://" + path.removeprefix("file:")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, schema = f"{root}/{uuid.uuid4().hex}.warc.zst", pa.schema(
            [("record", pa.int64()), ("bundle", pa.string()), ("frame_at", pa.int64()), ("frame_size", pa.int32()),
             ("at", pa.int32()), ("size", pa.int32())])

        def records():
            for batch in batches:
                for sha1, page, url, payload, first in zip(*[(v.as_py() for v in c) for c in batch.columns]):
                    revisit = first is not None and page != first
                    yield page, record(page, url, payload, base64.b32encode(sha1).decode(), first, revisit)

        waiting = records()
        one = next(waiting, None)
        if one is None:
            return
        store, where = _location(name)
        store.create_dir(where.rsplit("/", 1)[0], recursive=True)
        with store.open_output_stream(where, compression=None) as sink:
            places = [(key, name, *place) for key, *place in pack(chain([one], waiting), sink)]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*places), schema)], schema=schema)

    return stored(located.select("sha1", "page_id", "url", "payload", "first").mapInArrow(write, _INDEX), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """Every record that the index names, each frame read and unpacked once.

    The index is small beside the archive, so the number of tasks is set by the size of the frames.
    """
    packed = index.select("bundle", "frame_at", "frame_size").distinct().agg(F.sum("frame_size")).first()[0] or 0
    frames = (index.repartition(1 + packed // _TASK_BYTES, "bundle", "frame_at").groupBy("bundle", "frame_at", "frame_size")
              .agg(F.sort_array(F.collect_list(F.struct("at", "size"))).alias("records")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        for batch in batches:
            for frame in batch.to_pylist():
                store, where = _location(frame["bundle"])
                with store.open_input_file(where) as source:
                    source.seek(frame["frame_at"])
                    content = zstandard.ZstdDecompressor().decompress(source.read(frame["frame_size"]))
                found = [parse_record(content[r["at"]:r["at"] + r["size"]]) for r in frame["records"]]
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                                 names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return frames.mapInArrow(read, _RECORD)

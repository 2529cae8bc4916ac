"""Token ids of documents in Parquet files made for selective reads.

Each row holds one document's ids as a list of 32-bit integers.  Ids repeat, so
their pages are dictionary-encoded; document numbers rise, so they are
delta-encoded.  Rows are in order of ``doc_id`` across and within files, row groups
and pages are small, and the page index lets a reader fetch a few documents or only
the lengths without touching other ids.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END_ID = 0
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_SIGNS = r"!-/:-@\[-`{-~"
_UNITS = re.compile(f"[{_SPACES}]*+(?:[{_LETTERS}]++(?=[{_SIGNS}])|[^{_SPACES}]+)|[{_SPACES}]+")
# Two of these take about 40 MB in each worker.
_CACHED_UNITS = 100_000
_JOINED = 32


class UnitEncoder:
    """Encode texts with a byte-level tokenizer, each different word once.

    A text is cut where white space follows other characters, and where an ASCII sign follows a word of
    Latin letters.  The tokenizer's own splitting never joins characters across such a place, so the units' ids
    in a row are the text's ids.
    """

    def __init__(self, definition: str, end_id: int = END_ID):
        # One thread for each task: Spark has the other cores busy.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.end = array("i", [end_id]).tobytes()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text with the end id; a null text is empty."""
        if len(self.known) > _CACHED_UNITS:
            self.known, self.older = {}, self.known
        units = [_UNITS.findall(t or "") for t in texts]
        new = []
        for unit in set().union(*units).difference(self.known):
            ids = self.older.get(unit)
            if ids is None:
                new.append(unit)
            else:
                self.known[unit] = ids
        self._learn(new)
        return [np.frombuffer(b"".join([*map(self.known.__getitem__, row), self.end]), dtype=np.int32) for row in units]

    def _learn(self, units: list[str]) -> None:
        """Encode units, many in one call, parted by line ends.  One that starts with more white space would join the line end."""
        alone = [u for u in units if u[:2].isspace()]
        for unit, encoding in zip(alone, self.tokenizer.encode_batch(alone, add_special_tokens=False)):
            self.known[unit] = array("i", encoding.ids).tobytes()
        rest = [u for u in units if not u[:2].isspace()] if alone else units
        groups = [rest[i:i + _JOINED] for i in range(0, len(rest), _JOINED)]
        for group, encoding in zip(groups, self.tokenizer.encode_batch(["\n".join(g) for g in groups], add_special_tokens=False)):
            ids = array("i", encoding.ids).tobytes()
            starts = [start for start, _ in encoding.offsets]
            at = low = 0
            for unit in group:
                high = bisect_left(starts, at + len(unit), low)
                self.known[unit] = ids[4 * low:4 * high]
                at += len(unit) + 1
                low = bisect_left(starts, at, high)


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every row; ``definition`` is the tokenizer's JSON text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                ids = encoder.encode(part.column(1).to_pylist())
                lengths = np.array([len(x) for x in ids], dtype=np.int32)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths), lists], names=["doc_id", "n_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens int, ids array<int>")


def write_token_files(documents: DataFrame, definition: str, path: str) -> None:
    """Write the token files of all documents in order of ``doc_id``, null first."""
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (encode_documents(ordered, definition).write
     .option("parquet.writer.version", "v2").option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#ids.list.element", "true")
     .option("parquet.dictionary.page.size", 1 << 20).option("parquet.page.size", 1 << 18)
     .option("parquet.page.row.count.limit", 1000).option("parquet.block.size", 32 << 20)
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    Starts come from the lengths alone: a sum for each file, then a running sum within files.
    """
    files = spark.read.schema("doc_id long, n_tokens int, ids array<int>").parquet(path).select(
        "doc_id", "n_tokens", "ids", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    by_file = files.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min(F.struct("doc_id", "file")).alias("at"))
    before = by_file.select("file", F.coalesce(
        F.sum("total").over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in (0, 1, 3, 4)), pa.array(found, pa.int64())],
                                             names=["doc_id", "n_tokens", "file", "row", "ids_crc32"])

    checked = files.mapInArrow(checksums, "doc_id long, n_tokens int, file string, row long, ids_crc32 long")
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    return checked.withColumn("within", within).join(before, "file").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")

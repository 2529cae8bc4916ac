"""Ranked search by words: an inverted index in shared storage, and a search that joins two ways of reading it.

The index is cut into segments of a bounded number of words.  A segment has a list for each term: the documents that hold
it, how often, and the most that it can add to a score.  To search a segment, short lists are first summed into
accumulators, term at a time.  The accumulators then count as one list with a bound of its own,
beside the long lists, and documents are scored in order.  Once enough documents are found, lists whose bounds cannot lift
a document into the result are no longer read through but only looked up, and most of their entries are skipped.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from .stored import stored

# Longest runs without ASCII signs, spaces and controls, in UTF-8 bytes.
_TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SEGMENT_WORDS = 1 << 21
# Lists with at most this many entries are summed up front.
SHORT_LIST = 512
_STEP = 1024
BLOCK_TERMS = 100_000
_INDEX = ("segment long, term binary, size int, top_count int, least_words int, documents array<int>, counts array<int>, "
          "doc_ids array<long>")


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order; only A to Z are lower-cased, and null has none."""
    return _TERM.findall((text or b"").lower())


def build_index(documents: DataFrame, path: str) -> None:
    """Write an index of all documents, each row on its own, whatever its ``doc_id``.

    One row of a segment has no term: it lists the segment's documents, in order of ``doc_id`` with null last, and their lengths.
    A document without a term isn't listed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 33
        vocabulary: dict[bytes, int] = defaultdict(lambda: len(vocabulary))
        keys, sizes, words = [], [], array("i")
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = terms(text.as_py())
                if not found:
                    continue
                keys.append(key)
                sizes.append(len(found))
                words.extend(map(vocabulary.__getitem__, found))
                if len(words) >= SEGMENT_WORDS:
                    yield from _segment(segment, keys, sizes, words, list(vocabulary))
                    segment += 1
                    vocabulary.clear()
                    keys, sizes, words = [], [], array("i")
        if keys:
            yield from _segment(segment, keys, sizes, words, list(vocabulary))

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    rows.mapInArrow(run, _INDEX).write.option("parquet.block.size", 32 << 20).parquet(path)


def _segment(segment: int, keys: list, sizes: list[int], words: array, vocabulary: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Index rows of one segment."""
    order = sorted(range(len(keys)), key=lambda d: (keys[d] is None, keys[d] or 0))
    place = np.empty(len(keys), dtype=np.int64)
    place[order] = np.arange(len(keys))
    lengths = np.array(sizes, dtype=np.int32)[order]
    pairs, counts = np.unique(np.asarray(words, dtype=np.int64) * len(keys) + np.repeat(place, sizes), return_counts=True)
    term, document = np.divmod(pairs, len(keys))
    counts = counts.astype(np.int32)
    starts = np.searchsorted(term, np.arange(len(vocabulary)))
    most, least = np.maximum.reduceat(counts, starts), np.minimum.reduceat(lengths[document], starts)
    ends = np.append(starts[1:], len(term))

    def batch(names: list, at: np.ndarray, numbers: np.ndarray, times: np.ndarray, top: np.ndarray, few: np.ndarray, ids: list) -> pa.RecordBatch:
        bounds = pa.array(at.astype(np.int32))
        columns = [pa.array([segment] * len(names), pa.int64()), pa.array(names, pa.binary()), pa.array(np.diff(at).astype(np.int32)),
                   pa.array(top), pa.array(few), pa.ListArray.from_arrays(bounds, pa.array(numbers.astype(np.int32))),
                   pa.ListArray.from_arrays(bounds, pa.array(times)), pa.array(ids, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in _INDEX.split(", ")])

    everything = np.array([0, len(keys)])
    yield batch([None], everything, np.arange(len(keys)), lengths, lengths.max(keepdims=True), lengths.min(keepdims=True), [[keys[d] for d in order]])
    for low in range(0, len(vocabulary), 20_000):
        part = slice(low, low + 20_000)
        first, last = starts[low], ends[part][-1]
        yield batch(vocabulary[part], np.append(starts[part], last) - first, document[first:last], counts[first:last],
                    most[part], least[part], [None] * len(ends[part]))


def weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_share(length, documents: int, words: int):
    """10, and 90 times a document's length over the mean length, rounded down."""
    return 10 + (90 * length * documents) // words


def gain(weight: int, count, share):
    """What a term adds to the score of a document that holds it ``count`` times."""
    return weight * ((1_000_000_000 * count) // (1000 * count + 8 * share))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray, int, int]], shares: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest-scoring documents of a segment and their scores, equal scores by place in the segment.

    Each list has the documents, the term's occurrences, its weight, and the most it can add to a score.  ``shares`` has the length share of each document.
    """
    def gains(found: tuple, at: np.ndarray | slice) -> np.ndarray:
        return gain(found[2], found[1][at].astype(np.int64), shares[found[0][at]])

    short = [x for x in lists if len(x[0]) <= SHORT_LIST]
    runs = [(x[3], x[0], lambda at, x=x: gains(x, at)) for x in lists if len(x[0]) > SHORT_LIST]
    if short:
        held, at = np.unique(np.concatenate([x[0] for x in short]), return_inverse=True)
        sums = np.zeros(len(held), dtype=np.int64)
        np.add.at(sums, at, np.concatenate([gains(x, slice(None)) for x in short]))
        runs.append((int(sums.max()), held, lambda at, sums=sums: sums[at]))
    runs.sort(key=lambda r: r[0])
    reach = np.cumsum([bound for bound, *_ in runs])
    documents, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    least, at = 0, 0
    while True:
        # Runs before ``first`` can't lift a document over the least score by themselves: they are only looked up.
        first = int(np.searchsorted(reach, least, side="right"))
        ahead = [(r[1], int(np.searchsorted(r[1], at))) for r in runs[first:]]
        ahead = [(held, low) for held, low in ahead if low < len(held)]
        if not ahead:
            return documents, scores
        stop = min(int(held[min(low + _STEP, len(held)) - 1]) for held, low in ahead) + 1
        found = np.unique(np.concatenate([held[low:np.searchsorted(held, stop)] for held, low in ahead]))
        at, total = stop, np.zeros(len(found), dtype=np.int64)
        for k in range(len(runs) - 1, -1, -1):
            if k < first:
                able = total + reach[k] > least
                found, total = found[able], total[able]
            if not len(found):
                break
            _, held, score = runs[k]
            place = np.minimum(np.searchsorted(held, found), len(held) - 1)
            same = held[place] == found
            total[same] += score(place[same])
        documents, scores = np.append(documents, found), np.append(scores, total)
        best = np.lexsort((documents, -scores))
        best = best[scores[best] > 0][:count]
        documents, scores = documents[best], scores[best]
        least = int(scores[-1]) if len(scores) == count else 0


def search(items: DataFrame, path: str, count: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``count`` best documents of an index for each item.

    Each row of ``items`` is an item of its own, whatever its ``item_id``.  Equal scores are in order of ``doc_id``, null
    last.  An item that shares no term with any document has no row.  Items are taken in blocks of a bounded number of terms,
    and each block is searched in the whole index.
    """
    index = items.sparkSession.read.schema(_INDEX).parquet(path)
    lengths = index.where(F.col("term").isNull()).select(F.explode("counts").alias("n"))
    documents, words = lengths.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    item = items.schema["item_id"]
    found = items.sparkSession.createDataFrame([], StructType([item]).add("rank", "integer").add("doc_id", "long").add("score", "long"))
    for block in _blocks(items):
        found = found.unionByName(stored(_search_block(index, block, item, documents, words, count), "found"))
    return found


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Items with their different terms, in blocks of about ``BLOCK_TERMS`` terms."""
    block, size = [], 0
    for key, text in items.select("item_id", F.col("text").cast("string").cast("binary")).toLocalIterator():
        block.append((key, sorted(set(terms(text)))))
        size += len(block[-1][1])
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(index: DataFrame, block: list[tuple[object, list[bytes]]], item: StructField, documents: int, words: int,
                  count: int) -> DataFrame:
    """The best documents for each item of a block, by its lists in each segment."""
    wanted = sorted({t for _, found in block for t in found})
    numbered = index.sparkSession.createDataFrame([(None, -1), *((bytearray(t), i) for i, t in enumerate(wanted))], "wanted binary, number int")
    lists = index.join(F.broadcast(numbered), F.col("term").eqNullSafe(F.col("wanted"))).drop("term", "wanted")
    holding = dict(lists.where("number >= 0").groupBy("number").agg(F.sum("size")).collect())
    weights = {number: weight(documents, held) for number, held in holding.items()}
    number_of = {t: i for i, t in enumerate(wanted)}
    sought = [[n for n in map(number_of.__getitem__, found) if n in weights] for _, found in block]
    keys = pa.array([key for key, _ in block], to_arrow_type(item.dataType))

    def search_segment(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("number")
        numbers, most, least = (rows[c].to_pylist() for c in ("number", "top_count", "least_words"))
        held, counts = ([x.values.to_numpy() for x in rows[c]] for c in ("documents", "counts"))
        shares = length_share(counts[0].astype(np.int64), documents, words)
        lists = {n: (held[i], counts[i], weights[n], gain(weights[n], most[i], length_share(least[i], documents, words)))
                 for i, n in enumerate(numbers) if n >= 0}
        at, places, scores = [], [], []
        for i, wanted in enumerate(sought):
            best, score = best_documents([lists[n] for n in wanted if n in lists], shares, count)
            at.append(np.full(len(best), i))
            places.append(best)
            scores.append(score)
        at = pa.array(np.concatenate(at))
        ids = rows["doc_ids"][0].values.take(pa.array(np.concatenate(places)))
        return pa.table([at, keys.take(at), ids, pa.array(np.concatenate(scores))], names=["item", "item_id", "doc_id", "score"])

    schema = StructType().add("item", "long").add(item).add("doc_id", "long").add("score", "long")
    best = lists.groupBy("segment").applyInArrow(search_segment, schema)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")

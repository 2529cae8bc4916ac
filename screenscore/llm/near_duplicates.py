"""Groups of near-duplicate documents by a multi-index Hamming join.

Documents are compared as sets of word shingles.  Documents with equal sets form one class, and only
classes are compared.  Each class has 60 minimum hashes of eight bits, split
into twelve chunks of five.  Two signatures that differ in at most 23 of the 60 places have,
by the pigeonhole principle, a chunk that differs in at most one place.  So
each chunk is indexed five times, leaving out one place each time, and all such pairs meet under a common key.
At a similarity of 0.8 fewer than one pair in a million meets under no key.

A key may hold very many classes, so they are not paired at once.  In each round
each key has two centres, a class is compared only with the centre that it shares most keys with,
and linked classes merge into components.  Rounds go on while they still link many classes.  Then all pairs that share a key but lie in different
components are compared, after two sketches have ruled out most of them: 1024 one-bit
minimum hashes, and the parities of 1024 bins, which bound the sets' difference from below.
Links are confirmed on full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow_rows import map_texts
from .components import connected_components
from .stored import numbered, stored
from .text_arrays import shingle_hashes, span_hashes, text_bytes, word_spans

_CHUNKS, _PLACES = 12, 5
_COARSE_BITS, _FINE_BITS, _BINS = 256, 1024, 1024
_random = np.random.default_rng(11)
_XOR = _random.integers(0, 2**63, _FINE_BITS, dtype=np.uint64)
_TIMES = _random.integers(0, 2**63, _FINE_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the different runs of ``size`` words, case ignored in ASCII.

    A text of fewer words has its whole sequence as one; a text without words has none.
    """
    data = np.frombuffer(text_bytes(text).tobytes().lower(), dtype=np.uint8)
    words = span_hashes(data, *word_spans(data))
    return np.unique(shingle_hashes(words, min(size, len(words)))) if len(words) else words


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def minimum_hashes(shingles: np.ndarray, count: int) -> np.ndarray:
    """24 bits of the smallest value of each of ``count`` hash functions over a set."""
    least = np.full(count, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 1024):
        least = np.minimum(least, ((shingles[at:at + 1024, None] ^ _XOR[:count]) * _TIMES[:count]).min(axis=0))
    return (least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)


def _one_bits(hashes: np.ndarray) -> list[int]:
    """One bit of each hash, packed in 64-bit numbers."""
    return np.packbits((hashes >> np.uint64(8) & np.uint64(1)).astype(np.uint8)).view(">i8").tolist()


def bin_parities(shingles: np.ndarray) -> list[int]:
    """Whether each bin holds an odd number of the shingles, packed in 64-bit numbers."""
    counts = np.bincount((shingles % np.uint64(_BINS)).astype(np.int64), minlength=_BINS)
    return np.packbits((counts & 1).astype(np.uint8)).view(">i8").tolist()


def describe(text: str | None, size: int) -> tuple[int, bytes | None, bytes | None, list[int] | None]:
    """Set size, digest of the set, its 60-byte signature and its 256 one-bit hashes in four numbers."""
    shingles = shingle_set(text, size)
    if not len(shingles):
        return 0, None, None, None
    hashes = minimum_hashes(shingles, _COARSE_BITS)
    return len(shingles), _digest(shingles), hashes[:_CHUNKS * _PLACES].astype(np.uint8).tobytes(), _one_bits(hashes)


def _keys(signature: str) -> Column:
    """The index keys of a signature: every chunk with every one of its places left out."""
    return F.array(*[
        F.xxhash64(F.lit(chunk * _PLACES + out), F.substring(signature, chunk * _PLACES + 1, out),
                   F.substring(signature, chunk * _PLACES + out + 2, _PLACES - 1 - out))
        for chunk in range(_CHUNKS) for out in range(_PLACES)])


def _close(a: str, b: str, count: int, percent: int) -> Column:
    """Whether sets of the wanted similarity can be as far apart as two columns of one-bit hashes.

    One-bit hashes differ at half the rate of the sets' distance; five standard deviations are allowed.
    """
    rate = (1 - percent / 100) / 2
    return _differing_bits(a, b, count) <= count * rate + 5 * (count * rate * (1 - rate)) ** 0.5


def _differing_bits(a: str, b: str, count: int) -> Column:
    """Number of places in which the first ``count`` bits of two columns differ.

    Long sketches are summed in a loop: written out, several of them make a join condition too large to be compiled.
    """
    if count > _COARSE_BITS:
        return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(count // 64)), F.lit(0))


class _Classes:
    """The classes of equal shingle sets of some documents, and their links.

    ``texts`` has the ``doc_id`` and ``text`` of every document, and the ``row`` number by which its text is found again.
    """

    def __init__(self, texts: DataFrame, size: int, percent: int):
        self.size, self.percent, self.texts = size, percent, texts
        self.members = stored(map_texts(self.texts, {"row": F.col("row"), "doc_id": F.col("doc_id")}, F.col("text"),
                                        lambda: lambda text: describe(text, size),
                                        "n_shingles long, digest binary, signature binary, bits array<long>"), "shingle-sets")
        self.classes = stored(
            self.members.where("digest is not null").groupBy("digest")
            .agg(F.min("row").alias("row"), F.min("doc_id").alias("first"), F.first("signature").alias("signature"),
                 F.first("bits").alias("bits"))
            .withColumn("node", F.monotonically_increasing_id()), "shingle-classes")

    def close(self, pairs: DataFrame) -> DataFrame:
        """The pairs that may be similar enough."""
        bits = self.classes.select("node", "bits")
        return (pairs.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
                .where(_close("bits_a", "bits_b", _COARSE_BITS, self.percent)).select("a", "b"))

    def full_sets(self, nodes: DataFrame, fine: int = 64) -> DataFrame:
        """``node``, its ``shingles``, ``fine`` one-bit hashes and bin ``parities``, from the texts."""
        wanted = nodes.distinct().join(self.classes.select("node", "row", F.col("digest").alias("expected")), "node")
        size = self.size

        def full_set(text: str | None) -> tuple[bytes, np.ndarray, list[int], list[int]]:
            shingles = shingle_set(text, size)
            return _digest(shingles), shingles.view(np.int64), _one_bits(minimum_hashes(shingles, fine)), bin_parities(shingles)

        texts = self.texts.select("row", "text").join(wanted, "row")
        return stored(map_texts(texts, {"node": F.col("node"), "expected": F.col("expected")}, F.col("text"), lambda: full_set,
                                "digest binary, shingles array<long>, fine array<long>, parities array<long>")
                      .where("digest = expected").dropDuplicates(["node"]).select("node", "shingles", "fine", "parities"), "full-sets")

    def confirmed(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Pairs whose full sets are similar enough."""
        sets = sets.select("node", "shingles")
        both = F.size(F.array_intersect("set_a", "set_b"))
        return stored(pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                      .select("a", "b", both.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
                      .where(100 * F.col("common") >= self.percent * (F.col("total") - F.col("common"))).select("a", "b"), "links")

    def components(self, rounds: int = 4) -> DataFrame:
        """``node`` and ``component`` of every class that is linked with another one."""
        entries = self.classes.select("node", F.explode(_keys("signature")).alias("key"))
        shared = entries.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("key")
        shared = stored(entries.join(shared, "key"), "shared-keys")
        found = shared.select("node", F.col("node").alias("component")).limit(0)
        links, most = shared.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0), 0
        for turn in range(rounds):
            keyed = shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
            order = F.struct(F.xxhash64("component", F.lit(turn)).alias("order"), "component", "node")
            mixed = keyed.groupBy("key").agg(F.min(order).alias("low"), F.max(order).alias("high")).where("low.component <> high.component")
            pairs = (keyed.join(mixed, "key").select("node", "component", F.explode(F.array("low", "high")).alias("centre"))
                     .where("component <> centre.component").groupBy(F.col("node").alias("a"), F.col("centre.node").alias("b"))
                     .agg(F.count("*").alias("keys")).groupBy("a").agg(F.max_by("b", F.struct("keys", "b")).alias("b")))
            pairs = stored(self.close(pairs), "nearest-centres")
            new = self.confirmed(pairs, self.full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node"))))
            links = links.union(new)
            found = connected_components(links)
            linked = new.count()
            most = max(most, linked)
            # What few classes are left to link costs less in the full comparison than in another round.
            if 4 * linked <= most:
                break
        return connected_components(links.union(self.confirmed(*self.remaining(shared, found))))

    def remaining(self, shared: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
        """All pairs that share a key, lie in different components and may be similar enough; and the full sets of their ends.

        A pair appears once, at the first key that it shares.
        """
        keyed = shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = keyed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        keyed = stored(keyed.join(mixed.select("key"), "key"), "mixed-keys")
        sets = self.full_sets(keyed.select("node"), _FINE_BITS)
        keys = keyed.groupBy("node").agg(F.sort_array(F.collect_set("key")).alias("keys"))
        sketches = sets.select("node", "fine", "parities", F.size("shingles").alias("size"))
        ends = keyed.join(sketches, "node").join(keys, "node").select("key", "node", "component", "fine", "parities", "size", "keys")
        # A few hashes rule out most pairs cheaply, all of them nearly all.
        few, all_of_them = (_close("fine_a", "fine_b", count, self.percent) for count in (_COARSE_BITS, _FINE_BITS))
        # A shingle in only one of two sets changes one parity, so sets differ in at least as many shingles as parities.
        differing = _differing_bits("parities_a", "parities_b", _BINS)
        possible = (100 + self.percent) * differing <= (100 - self.percent) * (F.col("size_a") + F.col("size_b"))
        first = F.array_min(F.array_intersect("keys_a", "keys_b")) == F.col("key")
        pairs = ends.toDF("key", "a", "component_a", "fine_a", "parities_a", "size_a", "keys_a").join(
            ends.toDF("key_b", "b", "component_b", "fine_b", "parities_b", "size_b", "keys_b"),
            (F.col("key") == F.col("key_b")) & (F.col("component_a") < F.col("component_b")) & few & possible & all_of_them & first)
        return stored(pairs.select("a", "b"), "remaining-pairs"), sets


def group_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Documents are linked if their sets of ``size``-word shingles have a Jaccard similarity of
    at least ``percent``; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Texts without words are linked with nothing.  Null numbers stay null and never name a component
    that holds another number.
    """
    # Rows without a number are found again by their text.
    row = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return _grouped(documents.select(row.alias("row"), "doc_id", "text"), size, percent)


def _grouped(texts: DataFrame, size: int, percent: int) -> DataFrame:
    index = _Classes(texts, size, percent)
    classes = index.classes.join(index.components(), "node", "left").select(
        "digest", "first", F.coalesce("component", "node").alias("component"))
    names = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(names, "component").select("digest", "component_id")
    return (index.members.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_first_of_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with only one row of each group of near duplicates: the one of the smallest ``doc_id``.

    Rows are told apart by themselves, so null and repeated numbers make no difference; a null number comes
    last.  Texts without words are in no group; of those, only repeated rows are dropped.
    """
    rows, row = numbered(documents, "numbered-documents")
    name = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col(row).alias("row"))
    groups = _grouped(rows.select(F.col(row).alias("row"), name.alias("doc_id"), "text"), size, percent)
    first = groups.where((F.col("n_shingles") > 0) & (F.col("doc_id.row") == F.col("component_id.row"))).select(F.col("doc_id.row").alias(row))
    wordless = rows.where(~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False)))
    first = first.union(wordless.groupBy("doc_id", "text").agg(F.min(row).alias(row)).select(row))
    return rows.join(first, row, "left_semi").drop(row)

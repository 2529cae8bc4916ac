"""Find benchmark items inside documents by containment of word shingles.

An item is found in a document that holds at least a given share of the item's
different five-word shingles.  Documents may be far longer than items, so
similarity of whole sets says nothing; containment is searched instead:

1.  Items are partitioned by size.  An item may miss a fifth of its shingles, so one of its
    ``missable + 1`` smallest shingle hashes occurs in every document that contains it.
    Each partition keeps that many minimum hashes of its items, for its largest size.
2.  Documents that hold one of these minimum hashes are candidates for the item.
3.  Exact containment over all shingles decides.

Everything is DataFrame code.  Words are runs of letters and digits in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import stored

SHINGLE_WORDS = 5


def shingles(text: Column) -> Column:
    """Hashes of the different five-word shingles; none for null and shorter texts."""
    def of_words(words: Column) -> Column:
        starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1))
        return F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, SHINGLE_WORDS)))

    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    # The outer transform binds the words to a variable, so they are split once and not for every shingle.
    found = F.transform(F.array(words), of_words)[0]
    return F.array_distinct(F.coalesce(found, F.array().cast("array<bigint>")))


def item_sketches(items: DataFrame, share: float) -> DataFrame:
    """``item_id``, its ``shingles`` in order of their hash, and how many of the first make its ``sketch``."""
    sized = (items.select("item_id", F.array_sort(shingles(F.col("text"))).alias("shingles")).distinct()
             .where(F.size("shingles") > 0).withColumn("size_class", F.floor(F.log2(F.size("shingles")))))
    largest = sized.groupBy("size_class").agg(F.max(F.size("shingles")).alias("largest"))
    return sized.join(largest, "size_class").withColumn(
        "sketch", F.expr("slice(shingles, 1, least(size(shingles), cast(ceil((1 - {0}) * largest + 1e-9) as int) + 1))".format(share)))


def find_items(documents: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """Each (``doc_id``, ``item_id``) where the document contains the item, with ``n_shingles``, ``n_found`` and ``containment``.

    Items of fewer than five words carry too little evidence and match nothing, as do
    null and shorter texts.  Repeated rows give one result; rows whose ``doc_id`` is null share one.
    """
    sketched = stored(item_sketches(items, share), "item-sketches")
    marks = sketched.select("item_id", F.explode("sketch").alias("mark"))
    highest = marks.agg(F.max("mark")).first()[0]
    texts = documents.select("doc_id", "text")
    held = texts.select("doc_id", F.explode(F.filter(shingles(F.col("text")), lambda h: h <= F.lit(highest))).alias("mark"))
    candidates = stored(held.join(marks, "mark").groupBy("doc_id").agg(F.collect_set("item_id").alias("items")), "overlap-candidates")
    whole = (texts.join(candidates.withColumnRenamed("doc_id", "candidate"), F.col("doc_id").eqNullSafe(F.col("candidate")))
             .select("doc_id", "items", shingles(F.col("text")).alias("held"))
             .select("doc_id", "held", F.explode("items").alias("item_id")))
    found = F.size(F.array_intersect("shingles", "held"))
    return (whole.join(sketched.select("item_id", "shingles"), "item_id")
            .select("doc_id", "item_id", F.size("shingles").alias("n_shingles"), found.alias("n_found"))
            .where(F.col("n_found") >= share * F.col("n_shingles") - 1e-9)
            .groupBy("doc_id", "item_id").agg(F.max("n_shingles").alias("n_shingles"), F.max("n_found").alias("n_found"))
            .withColumn("containment", F.col("n_found") / F.col("n_shingles")))

"""Bounded samples of labelled texts, for fitting classifiers on the driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 30


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one fold, by the CRC-32 of its key as text; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_texts(documents: DataFrame, labels: DataFrame, key: str = "doc_id", per_label: int = 2000,
                   longest: int = 50_000) -> list[tuple[str, object]]:
    """About ``per_label`` (text, label) pairs of each label, picked by the hash of their key.

    ``labels`` has columns ``key`` and ``label``; null keys and labels are ignored, and a key
    with several labels counts with the largest, one with several texts with the smallest.  Texts of
    over ``longest`` characters are left out, which bounds the sample's size.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(_SLOTS))
    one_each = (labels.where(F.col("label").isNotNull() & F.col(key).isNotNull())
                .groupBy(key).agg(F.max("label").alias("label")))
    counts = {r["label"]: r["count"] for r in one_each.groupBy("label").count().collect()}
    if not counts:
        return []
    picked = reduce(lambda a, b: a | b, [
        (F.col("label") == label) & (slot < int(_SLOTS * min(1.0, per_label / n))) for label, n in counts.items()])
    chosen = one_each.where(picked).limit(2 * per_label * len(counts))
    texts = documents.select(key, "text").where(F.length("text") <= longest)
    found = (texts.join(F.broadcast(chosen), key).groupBy(key, "label").agg(F.min("text").alias("text"))
             .select("text", "label", key).collect())
    return [(r[0], r[1]) for r in sorted(found, key=lambda r: (r[2], r[0]))]

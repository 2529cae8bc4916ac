"""Sharding by extendible hashing.

Rows are placed by the leading bits of a hash.  The directory starts with one
bucket, and only buckets over the byte limit split on the next bit, until every bucket
fits.  A shard is named by its bits, so when data is added later single shards
split and all others stay as they are.

The tree of buckets is built from byte counts per hash prefix, not from the
rows; buckets that are still too large at the last counted bit are counted again with more bits.
Equal rows share all bits, so a bucket of them can't split; it is cut into numbered parts instead.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

_BITS = 63


def _place(by: tuple[str, ...]):
    return F.shiftrightunsigned(F.xxhash64(*by), 1)


def build_directory(rows: DataFrame, limit: int, by: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """One row per bucket: ``shard``, ``depth``, ``first`` and ``last`` place, ``bytes``, ``n_rows`` and ``part_rows``.

    A row's size is the length of its ``text`` in bytes, zero for null.  A bucket is one shard, except
    where rows that are equal in all ``by`` columns exceed ``limit``: they make parts of ``part_rows`` rows, which
    is null for all others.  So a shard exceeds ``limit`` only if it holds a single row.
    """
    placed = stored(rows.select(_place(by).alias("place"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")),
                    "shard-sizes")
    total = placed.agg(F.sum("bytes")).first()[0] or 0
    start, top = 0, min(_BITS, ceil(log2(max(1.0, total / limit))) + 3)
    shards = []
    over = (F.col("bytes") > limit) & (F.col("n_rows") > 1)
    while True:
        cells = placed.groupBy(F.shiftright("place", _BITS - top).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("n_rows"), F.max("bytes").alias("largest"))
        buckets = stored(
            cells.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(top))))
            .groupBy("depth", F.expr(f"shiftright(cell, {top} - depth)").alias("bits"))
            .agg(F.sum("bytes").alias("bytes"), F.sum("n_rows").alias("n_rows"), F.max("largest").alias("largest")), "shard-buckets")
        too_large = over & (F.col("depth") < _BITS)
        split = buckets.where(too_large).select((F.col("depth") + 1).alias("below"), F.col("bits").alias("parent"))
        fitting = buckets.where(~too_large)
        shards.append(fitting.join(split, (F.col("depth") == F.col("below")) & (F.shiftright("bits", 1) == F.col("parent")), "left_semi"))
        if start == 0:
            shards.append(fitting.where("depth = 0"))
        still = buckets.where(too_large & (F.col("depth") == top)).select("bits")
        if not still.head(1):
            break
        placed = placed.join(still, F.shiftright("place", _BITS - top) == F.col("bits"), "left_semi")
        start, top = top, min(_BITS, top + 8)
    name = F.concat(F.lit("s"), F.expr("right(lpad(bin(bits), 63, '0'), depth)"))
    first = F.expr(f"shiftleft(bits, {_BITS} - depth)")
    part_rows = F.when(over, F.greatest(F.lit(1), F.floor(F.lit(limit) / F.col("largest"))))
    return stored(reduce(DataFrame.union, shards).select(
        name.alias("shard"), "depth", first.alias("first"),
        (first + F.expr("shiftrightunsigned(shiftrightunsigned(-1L, 1), depth)")).alias("last"), "bytes", "n_rows",
        part_rows.cast("long").alias("part_rows")), "shard-directory")


def assign_shards(rows: DataFrame, directory: DataFrame, by: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """The rows with their ``shard``; a column of that name is replaced."""
    depth = directory.agg(F.min("depth")).first()[0] or 0
    ranges = directory.select(F.struct("shard", "first", "last", "part_rows").alias("_range"), F.shiftright("first", _BITS - depth).alias("_group"))
    placed = rows.drop("shard").withColumn("_place", _place(by)).withColumn("_group", F.shiftright("_place", _BITS - depth))
    found = (placed.join(ranges, "_group").where("_place between _range.first and _range.last")
             .withColumn("shard", F.col("_range.shard")).drop("_group"))
    if directory.where("part_rows is not null").head(1):
        found = found.where("_range.part_rows is null").unionByName(_in_parts(found.where("_range.part_rows is not null")))
    return found.drop("_place", "_range")


def _in_parts(equal: DataFrame) -> DataFrame:
    """Number the rows of each place and name their shards by part.

    Rows are numbered within the task that read them, and tasks by their counts, so no task needs all rows of a place.
    """
    rows = stored(equal.withColumn("_at", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_at", 33)), "equal-rows")
    earlier = Window.partitionBy("_place").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_place", "_task").agg(F.count("*").alias("_n"))
    before = counts.select("_place", "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_place", "_task").orderBy("_at")) - 1
    part = F.floor((F.col("_before") + F.col("_within")) / F.col("_range.part_rows")).cast("string")
    return (rows.withColumn("_within", within).join(before, ["_place", "_task"])
            .withColumn("shard", F.concat("shard", F.lit("-"), F.lpad(part, 12, "0"))).select(*equal.columns))


def write_shards(rows: DataFrame, path: str, limit: int, by: tuple[str, ...] = ("doc_id", "text")) -> None:
    """Write rows as Parquet, one folder and one file for each shard of at most ``limit`` bytes of text.

    There are as many tasks as the text has limits, so a task writes a few shards however large the table is.
    """
    directory = build_directory(rows, limit, by)
    tasks = 1 + 2 * (directory.agg(F.sum("bytes")).first()[0] or 0) // limit
    assign_shards(rows, directory, by).repartition(tasks, "shard").write.partitionBy("shard").parquet(path)

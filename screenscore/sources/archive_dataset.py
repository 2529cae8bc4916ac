"""The CSV archive as a typed Parquet dataset by month, without copied files."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import computed_once, parse_archive_line
from ..operators.joins import dimension
from .archive import is_header
from .files import exists

_LINE = "file_name STRING, line_no INT, "
RATINGS_DDL = _LINE + "date TIMESTAMP, film_id INT, user_id INT, rate INT, event_month STRING"
REJECTS_DDL = _LINE + "line STRING"
COPIES_DDL = "file_name STRING, copy_of STRING"


class ArchiveDataset(NamedTuple):
    """Ratings, unusable lines, and skipped files with the file each copies."""

    ratings: DataFrame
    rejects: DataFrame
    copies: DataFrame


def file_originals(lines: DataFrame) -> DataFrame:
    """Each file with its fingerprint and its ``original``: of files with the same lines, the one with the shortest name, then the smallest.

    The fingerprint sums two 64-bit hashes of each line and its number.  So it depends on the order of the lines, but a
    large file is hashed by many tasks.
    """
    hashes = [F.sum(F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(38,0)")) for seed in (1, 2)]
    files = lines.groupBy("file_name").agg(F.concat_ws(":", F.count(F.lit(1)), *hashes).alias("fingerprint"))
    first = files.groupBy("fingerprint").agg(F.min(F.struct(F.char_length("file_name"), "file_name")).alias("first"))
    return files.join(first, "fingerprint").select("file_name", "fingerprint", F.col("first.file_name").alias("original"))


def write_dataset(lines: DataFrame, folder: str) -> ArchiveDataset:
    """Write the archive's lines (``file_name``, ``line_no``, ``line``) below ``folder``, unless the same archive is there already.

    A changed archive gets a new version beside the old one; nothing is overwritten.  Header lines vanish.
    """
    spark = lines.sparkSession
    originals = file_originals(lines).select("file_name", "fingerprint", "original")
    # One number for the whole archive, whatever the order of its files.
    state = originals.agg(F.count(F.lit(1)), F.sum(F.xxhash64("file_name", "fingerprint").cast("decimal(38,0)"))).first()
    version = f"{folder.rstrip('/')}/version-{hashlib.sha256(str(tuple(state)).encode()).hexdigest()[:16]}"
    if not exists(spark, f"{version}/copies/_SUCCESS"):
        _write(lines, dimension(originals), version)
    return read_dataset(spark, version)


def _write(lines: DataFrame, originals: DataFrame, version: str) -> None:
    kept = lines.join(originals.where(F.col("file_name") == F.col("original")).select("file_name"), "file_name", "left_semi")
    parsed = computed_once(kept.where(~is_header("line")).select("file_name", F.col("line_no").cast("int"), "line", *parse_archive_line("line")))
    usable = F.col("date").isNotNull() & F.col("film_id").isNotNull()
    month = F.date_format(F.date_from_unix_date(F.floor(F.unix_seconds("date") / F.lit(86400)).cast("int")), "yyyy-MM")
    marked = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    # A part whose writing broke off lacks its mark and keeps the next run from adding to it.
    for part, rows in (("ratings", parsed.where(usable).drop("line").withColumn("event_month", month).hint("rebalance", "event_month")),
                       ("rejects", parsed.where(~usable).select("file_name", "line_no", "line")),
                       ("copies", originals.where(F.col("file_name") != F.col("original")).select("file_name", F.col("original").alias("copy_of")))):
        if not exists(lines.sparkSession, f"{version}/{part}/_SUCCESS"):
            writer = rows.write.option(marked, "true")
            (writer.partitionBy("event_month") if part == "ratings" else writer).parquet(f"{version}/{part}")


def read_dataset(spark: SparkSession, version: str) -> ArchiveDataset:
    """Read one written version; a filter on ``event_month`` reads only those months."""
    return ArchiveDataset(*(spark.read.schema(ddl).parquet(f"{version}/{part}")
                            for part, ddl in (("ratings", RATINGS_DDL), ("rejects", REJECTS_DDL), ("copies", COPIES_DDL))))

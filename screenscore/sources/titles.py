"""The film title file: headerless ``id,year,title`` lines in a single-byte encoding.

Everything after the second comma is the title, which may hold commas and
may be quoted CSV-style.  The file is small (one row per film) and does not
grow with the rating volume, so the loaded titles are a broadcast candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decode_latin1, strip_one_cr

TITLE_ENCODING = "ISO-8859-1"


def read_title_file(spark: SparkSession, path: str, encoding: str = TITLE_ENCODING) -> DataFrame:
    """Raw lines of a title file as (line_no, text), decoded with ``encoding``.

    The CSV reader is used with a field separator that never occurs, so each
    line arrives whole, and with an explicit encoding so accented letters
    survive.  Line numbers follow the file order within each split.
    """
    raw = (spark.read.option("sep", "\x01").option("quote", "").option("escape", "")
           .option("header", "false").option("encoding", encoding)
           .schema("text STRING").csv(path))
    return raw.select(F.monotonically_increasing_id().alias("line_no"), "text")


def decode_title_lines(lines: DataFrame, encoding: str = TITLE_ENCODING, keep: tuple[str, ...] = ()) -> DataFrame:
    """(line_no, binary line) to (line_no, text), after the columns ``keep``."""
    text = decode_latin1("line") if encoding.upper() in ("ISO-8859-1", "LATIN1") else F.decode("line", encoding)
    return lines.select(*keep, "line_no", text.alias("text"))


def split_title_lines(texts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split decoded lines into (line_no, film_id, release_year, title), after the columns ``keep``; invalid ids dropped."""
    parts = F.split(strip_one_cr("text"), ",", 3)
    raw_id, raw_year, raw_title = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    film_id = F.when(raw_id.rlike(r"^[0-9]+\z"), raw_id.try_cast("int"))
    year = F.when(raw_year.rlike(r"^[0-9]+\z"), raw_year.try_cast("int"))
    quoted = (F.char_length(raw_title) >= 2) & raw_title.startswith('"') & raw_title.endswith('"')
    return (texts.select(*keep, "line_no", film_id.alias("film_id"), year.alias("release_year"),
                         raw_title.alias("t"), quoted.alias("q"))
            .where(F.col("film_id").isNotNull())
            .select(*keep, "line_no", "film_id", "release_year",
                    F.nullif(F.when(F.col("q"), F.replace(F.expr("substring(t, 2, char_length(t) - 2)"), F.lit('""'), F.lit('"')))
                             .otherwise(F.col("t")), F.lit("")).alias("title")))


def keep_one_per_film(parsed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per film_id, and per value of the columns ``by``: the smallest title (non-null first), then the smallest line_no."""
    pick = F.min(F.struct(F.col("title").isNull().alias("n"), F.col("title").alias("t"),
                          F.col("line_no").alias("l"), F.col("release_year").alias("y")))
    return (parsed.groupBy(*by, "film_id").agg(pick.alias("k"))
            .select(*by, "film_id", F.col("k.y").alias("release_year"), F.col("k.t").alias("title")))


def load_titles(lines: DataFrame, encoding: str = TITLE_ENCODING) -> DataFrame:
    """Title table (film_id INT, release_year INT, title STRING) from binary title lines."""
    return keep_one_per_film(split_title_lines(decode_title_lines(lines, encoding)))


def load_title_file(spark: SparkSession, path: str, encoding: str = TITLE_ENCODING) -> DataFrame:
    """Title table read straight from a title file with an explicit encoding."""
    return keep_one_per_film(split_title_lines(read_title_file(spark, path, encoding)))

"""Backfill from files: score an archive folder of rating CSVs into the keyed result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import scores
from ..operators.joins import dimension
from ..sources import archive, titles
from ..sources.keyed_table import KeyedTable


def backfill_archive(spark: SparkSession, archive_folder: str, title_file: str, table_path: str,
                     days: int = 30, batch_id: int = 0, title_encoding: str = titles.TITLE_ENCODING) -> DataFrame:
    """Score every line of every file under ``archive_folder`` and store the result as one revision.

    Files may start with the header line and may use Windows line ends;
    every line counts (repeats and copied files included) and header lines
    parse to nothing.  Rows the table refuses go to its reject output.  Rerunning
    writes the same rows again, and a stream that starts later continues behind them.
    Returns the table's current rows.
    """
    ratings = archive.parse_lines(archive.read_lines(spark, archive_folder), keep=())
    dim = dimension(titles.load_title_file(spark, title_file, title_encoding))
    table = KeyedTable(spark, table_path)
    table.write_revisions(scores.window_scores(ratings, dim, days), batch_id)
    return table.current()

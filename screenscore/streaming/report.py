"""The monitoring report: the newest stored rows as text lines, refreshed on a fixed interval.

A streaming query watches the keyed table's revision files; whenever new
revisions arrived since the last trigger (checked every 15 s by default) it
recomputes the newest rows from the whole table and overwrites the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..operators.store import latest_report
from ..sources.keyed_table import REVISION_DDL, KeyedTable

REFRESH_INTERVAL = "15 seconds"


def start_report(table: KeyedTable, out_path: str, checkpoint: str, n: int = 60, days: int = 30,
                 interval: str = REFRESH_INTERVAL, available_now: bool = False) -> StreamingQuery:
    """Keep ``out_path`` holding the ``n`` newest stored rows as report lines."""
    spark = table.spark
    revisions = (spark.readStream.schema(REVISION_DDL)
                 .option("recursiveFileLookup", "true").parquet(table.changes_path))

    def refresh(_batch: DataFrame, _batch_id: int) -> None:
        latest_report(table.current(), n, days).write.mode("overwrite").parquet(out_path)

    w = revisions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()

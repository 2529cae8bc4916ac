"""Apply a Python function to every text of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_texts(rows: DataFrame, keep: dict[str, Column], text: Column, setup: Callable[[], Callable[[str | None], tuple]],
              results: str) -> DataFrame:
    """Columns ``keep`` of every row followed by the results of a function of its text.

    ``setup`` runs once per task and returns the function; ``results`` names
    and types what it returns, as a DDL string.  Only the kept columns and
    the text reach Python, and rows stay in their partitions.
    """
    passed = rows.select(*[c.alias(n) for n, c in keep.items()], text.cast("string").alias("_text"))
    kept = [f for f in passed.schema.fields if f.name != "_text"]
    schema = StructType(kept + StructType.fromDDL(results).fields)
    types = to_arrow_schema(StructType.fromDDL(results))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = setup()
        for batch in batches:
            if not batch.num_rows:
                continue
            found = zip(*[function(t.as_py()) for t in batch.column(len(kept))])
            columns = [pa.array(list(values), type=f.type) for values, f in zip(found, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], *types.names])

    return passed.mapInArrow(run, schema)

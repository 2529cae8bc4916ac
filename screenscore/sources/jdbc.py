"""The relational result table over JDBC: DDL, parallel write, staged merge, ranged read.

The stored table is ``(window_start BIGINT, film_id VARCHAR(32),
title VARCHAR(128), scores_sum INTEGER, scores_count INTEGER,
unique_scores_count INTEGER)``, all NOT NULL, keyed by
``(window_start, film_id)``.  Spark's JDBC writer only inserts, so an upsert
writes the batch to a staging table and then runs one MERGE statement in a
single transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constraints import MEASURES

# Column types of the stored table, as the database declares them.
STORED_COLUMN_TYPES = ("window_start BIGINT, film_id VARCHAR(32), title VARCHAR(128), "
                       "scores_sum INTEGER, scores_count INTEGER, unique_scores_count INTEGER")


def create_table_sql(table: str) -> str:
    """DDL of the keyed result table with NOT NULL columns and its primary key."""
    cols = ", ".join(f"{c.strip()} NOT NULL" for c in STORED_COLUMN_TYPES.split(","))
    return f"CREATE TABLE {table} ({cols}, PRIMARY KEY (window_start, film_id))"


def merge_sql(table: str, staging: str) -> str:
    """Standard MERGE of a staging table into the keyed table; new rows replace whole rows."""
    sets = ", ".join(f"{c} = s.{c}" for c in ("title", *MEASURES))
    cols = "window_start, film_id, title, " + ", ".join(MEASURES)
    vals = ", ".join(f"s.{c.strip()}" for c in cols.split(","))
    return (f"MERGE INTO {table} t USING {staging} s "
            f"ON t.window_start = s.window_start AND t.film_id = s.film_id "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def write_rows(rows: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "append", batchsize: int = 10000, num_partitions: int | None = None) -> None:
    """Insert stored-type rows in parallel: one connection and transaction per partition."""
    writer = (rows.write.mode(mode)
              .option("batchsize", str(batchsize))
              .option("createTableColumnTypes", STORED_COLUMN_TYPES))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, mode=mode, properties=properties)


def execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    """Run SQL statements in one transaction on a connection opened by the Spark driver.

    Spark has no public API for DDL or MERGE over JDBC, so this goes through
    the JVM's ``DriverManager``; it is the one replaceable place that does.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def upsert_rows(spark: SparkSession, rows: DataFrame, url: str, table: str, properties: dict[str, str],
                staging: str | None = None, batchsize: int = 10000, num_partitions: int | None = None) -> None:
    """Stage rows with a parallel write, then merge them into ``table`` in one transaction."""
    staging = staging or f"{table}_staging"
    write_rows(rows, url, staging, properties, mode="overwrite", batchsize=batchsize, num_partitions=num_partitions)
    execute(spark, url, properties, [merge_sql(table, staging)])


def read_rows(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              lower_bound: int, upper_bound: int, num_partitions: int = 8,
              from_start: int | None = None) -> DataFrame:
    """Read the table in parallel ranges of ``window_start``; a lower bound is pushed down."""
    df = spark.read.jdbc(url, table, column="window_start", lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions, properties=properties)
    if from_start is not None:
        df = df.where(F.col("window_start") >= F.lit(int(from_start)))
    return df

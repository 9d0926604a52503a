"""Relational tables over JDBC: replace a table and verify its row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  batch_size: int = 1000, connections: int | None = None) -> dict:
    """Drop and recreate ``table``, insert every row in batches, then count the stored rows.

    ``connections`` caps the parallel inserts (one per partition) to protect the database.
    Returns ``{"table", "rows_written", "rows_in_table"}``.
    """
    props = dict(properties or {})
    out = df if connections is None else df.coalesce(connections)
    rows = out.count()
    (out.write.mode("overwrite").option("truncate", "false").option("batchsize", batch_size)
     .jdbc(url, table, properties=props))
    stored = count_rows(df.sparkSession, url, table, props)
    return {"table": table, "rows_written": rows, "rows_in_table": stored}


def count_rows(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> int:
    """``SELECT COUNT(*)`` run by the database itself."""
    q = spark.read.format("jdbc").option("url", url).option("query", f"SELECT COUNT(*) AS n FROM {table}")
    for k, v in (properties or {}).items():
        q = q.option(k, v)
    return int(q.load().first()[0])

"""Generations: replace-on-write folders that never delete anything.

A job that "replaces" a table, report folder or saved model writes a new generation
``<folder>/gen-<UTC time>-<id>`` and marks it committed only after the write succeeded.
Readers take the newest committed generation, so a re-run replaces the visible contents, a
failed or lost write is never read, and no earlier output is removed by the library.
Listing goes through the Hadoop file system of the path, so it works on any store Spark can
write to.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"
PREFIX = "gen-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def new_generation(folder: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{folder.rstrip('/')}/{PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, generation: str) -> str:
    fs, p = _fs(spark, f"{generation}/{COMMIT_MARKER}")
    fs.create(p, False).close()
    return generation


def latest(spark: SparkSession, folder: str) -> str | None:
    """The newest committed generation of ``folder`` (None when there is none)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()), reverse=True)
    for name in names:
        if name.startswith(PREFIX):
            g = f"{folder.rstrip('/')}/{name}"
            fs2, m = _fs(spark, f"{g}/{COMMIT_MARKER}")
            if fs2.exists(m):
                return g
    return None


def write(df: DataFrame, folder: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new committed generation of ``folder``; returns its path."""
    gen = new_generation(folder)
    partition_by = options.pop("partitionBy", None)
    w = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.save(gen)
    return commit(df.sparkSession, gen)


def read(spark: SparkSession, folder: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Read the newest committed generation of ``folder``."""
    gen = latest(spark, folder)
    if gen is None:
        raise FileNotFoundError(f"no committed output in {folder}")
    r = spark.read.format(fmt).options(**options)
    if schema is not None:
        r = r.schema(schema)
    return r.load(gen)

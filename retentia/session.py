"""Session helpers: a sensible builder and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "retentia", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session configured for this library.

    UTC session time, AQE with skew-join handling, and the RocksDB state store for the request
    streams, whose de-duplication state grows with the number of request ids.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their outputs, models and stream checkpoints below it so that every executor
    (and a later session) sees them.  It is an error when the setting is absent.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/retentia/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that several passes read.

    Uses a reliable checkpoint in the shared folder, so a lost executor does not force the
    whole upstream plan (the snapshot shuffle, for example) to run again.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cache(df: DataFrame) -> DataFrame:
    """Keep a frame that a few cheap passes reuse; spilled to disk under memory pressure."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def right_sized(df: DataFrame, key: str, rows_of_one_task: int = 1000) -> DataFrame:
    """Materialise a training input in as many partitions as an iterative learner is fastest with.

    A learner passes over its input thousands of times, and each pass costs a start per task and a time
    per row. Their sum is least when the partitions grow with the square root of the rows: one for a few
    thousand rows, 11 for 120,000, 35 for 1.2 million. Rows are dealt by ``key`` and sorted by it, so a
    seeded learner draws the same samples again.
    """
    parts = max(1, round((df.count() / rows_of_one_task) ** 0.5))
    return materialize(df.coalesce(1) if parts == 1 else df.repartition(parts, key).sortWithinPartitions(key))


def together(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """The results of ``jobs``, which run at the same time: learners leave most cores idle between their passes."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]

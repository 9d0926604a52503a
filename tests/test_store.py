"""Replace-on-write generations: readers see the newest committed write; nothing is deleted."""

import os
import tempfile

import pytest

from retentia.sources import store


def test_newest_committed_generation_wins(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    assert store.latest(spark, folder) is None
    with pytest.raises(FileNotFoundError):
        store.read(spark, folder)
    first = store.write(spark.createDataFrame([(1,)], "x int"), folder)
    second = store.write(spark.createDataFrame([(2,), (3,)], "x int"), folder)
    assert store.latest(spark, folder) == second
    assert sorted(r.x for r in store.read(spark, folder).collect()) == [2, 3]
    # A write that never committed (for example a lost job) is not read.
    broken = store.new_generation(folder)
    spark.createDataFrame([(9,)], "x int").write.parquet(broken)
    assert store.latest(spark, folder) == second
    # Earlier generations stay in place.
    assert os.path.isdir(first.replace("file:", "")) and os.path.isdir(second.replace("file:", ""))


def test_generations_order_by_time(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    names = [store.new_generation(folder) for _ in range(3)]
    assert names == sorted(names)

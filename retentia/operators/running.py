"""Running totals over any number of rows per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentia.session import materialize


def running_totals(df: DataFrame, keys: list[str], order: str, *columns: str) -> DataFrame:
    """``df`` with ``<column>_before`` and ``<column>_total`` for each of the ``columns``: its sum over
    the rows of the same keys with a smaller ``order``, and over all of them. No two rows may share both
    keys and order.

    Rows are dealt into ranges of nearly equal size, with edges sampled from the data. A row's total is
    that of its range up to it plus those of the ranges before. So one key may hold all rows, and crowded
    values share no task as long as they differ.
    """
    ranged = materialize(df.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()))   # read twice
    sums = ranged.groupBy(*keys, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    every = Window.partitionBy(*keys)
    before = every.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)       # a row per key and range
    sums = sums.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_range").alias("_of"),
                       *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in columns],
                       *[F.sum(f"_{c}").over(every).alias(f"{c}_total") for c in columns])
    same = F.col("_range") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    inside = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    counted = ranged.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in columns})
    counted = counted.join(sums, same)
    return counted.withColumns({f"{c}_before": F.col(f"{c}_before") + F.col(f"_{c}") for c in columns}).drop(
        "_range", "_of", *[f"_key_{k}" for k in keys], *[f"_{c}" for c in columns])

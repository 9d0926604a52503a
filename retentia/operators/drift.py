"""Distances between the distributions of values in groups of rows and in a common population.

Only counts per distinct value are compared, never pairs of rows, and every group is compared with
the population at once. Counts are (group, field, value, n) and (field, value, n), without null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.operators.running import running_totals


def text_distance(groups: DataFrame, population: DataFrame, group: str) -> DataFrame:
    """(group, field, distance): half the sum, over all values, of the differences between their shares.

    Values that a group lacks add their share of the population, which is what its own values leave.
    """
    total = population.groupBy("field").agg(F.sum("n").alias("all"))
    own = groups.groupBy(group, "field").agg(F.sum("n").alias("size"))
    both = (groups.join(own, [group, "field"]).join(population.withColumnRenamed("n", "m"), ["field", "value"], "left")
            .join(F.broadcast(total), "field").withColumn("m", F.coalesce("m", F.lit(0))))      # a row per field
    apart = F.sum(F.abs(F.col("n") / F.col("size") - F.col("m") / F.col("all")))
    lacking = (F.max("all") - F.sum("m")) / F.max("all")
    return both.groupBy(group, "field").agg(F.least(F.lit(1.0), (apart + lacking) / 2).alias("distance"))


def number_distance(groups: DataFrame, population: DataFrame, group: str) -> DataFrame:
    """(group, field, distance): the largest difference between the shares of values up to any value.

    A group's share changes at its own values only, so the largest difference lies at one of them or
    just below it.
    """
    counted = running_totals(groups, [group, "field"], "value", "n")
    asked = groups.select("field", "value", F.lit(0).cast("bigint").alias("m")).unionByName(population.select("field", "value", F.col("n").alias("m")))
    known = running_totals(asked.groupBy("field", "value").agg(F.sum("m").alias("m")), ["field"], "value", "m").where("m_total > 0")
    below = F.abs(F.col("n_before") / F.col("n_total") - F.col("m_before") / F.col("m_total"))
    upto = F.abs((F.col("n_before") + F.col("n")) / F.col("n_total") - (F.col("m_before") + F.col("m")) / F.col("m_total"))
    return counted.join(known, ["field", "value"]).groupBy(group, "field").agg(F.max(F.greatest(below, upto)).alias("distance"))

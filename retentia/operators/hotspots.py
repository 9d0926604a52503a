"""Combinations of attributes with a higher rate of positive labels than their parts.

Rows are first counted by all their attributes. A group that is large enough consists of values that
are frequent by themselves, so only those are combined. Their number is bounded by the smallest share
that counts, and so is the number of groups that are left to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.session import materialize


def find_hotspots(rows: DataFrame, attributes: list[str], min_percent: float) -> DataFrame:
    """attribute_1 to attribute_3 ('Column=value', ascending, null where there are fewer), customers,
    churned, churn_rate and churn_uplift (against all rows) of every hotspot.

    ``rows`` have a ``label`` of 0 or 1. A group shares non-null values of one to three attributes. It is
    a hotspot if it holds ``min_percent`` % of all rows and a higher rate than each group with one
    attribute fewer. Rates are compared as fractions of whole numbers.
    """
    values = F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in attributes]))
    profiles = materialize(rows.groupBy(values.alias("values")).agg(F.count("*").alias("n"), F.sum("label").alias("churned")))
    profiles = profiles.repartition(max(profiles.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism))   # few bytes, much work
    everyone = profiles.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("churned"), F.lit(0)).alias("churned")).first()
    large = F.col("n") * 100 >= min_percent * everyone["n"]
    single = profiles.select("n", F.explode("values").alias("value")).groupBy("value").agg(F.sum("n").alias("n")).where(large)
    frequent = sorted((r["value"] for r in single.collect()), key=str.encode)      # at most 100 / min_percent per attribute
    names, base = F.array(*map(F.lit, frequent)).cast("array<string>"), len(frequent) + 1

    # a group is a number whose digits are its values' places in ``frequent``, ascending
    places = F.array_sort(F.filter(F.transform("values", lambda v: F.array_position(names, v)), lambda x: x > 0))

    def extended(groups):
        return F.flatten(F.transform(groups, lambda g: F.transform(F.filter("places", lambda x: x > g % base), lambda x: g * base + x)))

    combined = (profiles.select("n", "churned", places.alias("places")).withColumn("pairs", extended(F.col("places")))
                .select("n", "churned", F.explode(F.concat("places", "pairs", extended(F.col("pairs")))).alias("g")))
    groups = materialize(combined.groupBy("g").agg(F.sum("n").alias("n"), F.sum("churned").alias("churned")).where(large))

    g, last, middle = F.col("g"), F.col("g") % base, F.floor(F.col("g") / base) % base
    first = F.floor(g / (base * base))
    parts = (F.when(first > 0, F.array(first * base + middle, first * base + last, middle * base + last))
             .when(middle > 0, F.array(middle, last)).otherwise(F.array(F.lit(0).cast("bigint"))))
    smaller = groups.unionByName(rows.sparkSession.createDataFrame([(0, everyone["n"], everyone["churned"])], "g bigint, n bigint, churned bigint"))
    smaller = smaller.select(F.col("g").alias("part"), F.col("n").alias("part_n"), F.col("churned").alias("part_churned"))
    whole = "decimal(19,0)"
    higher = F.col("churned").cast(whole) * F.col("part_n").cast(whole) > F.col("part_churned").cast(whole) * F.col("n").cast(whole)
    found = (groups.withColumn("part", F.explode(parts)).join(smaller, "part").groupBy("g", "n", "churned").agg(F.bool_and(higher).alias("hot")).where("hot"))
    digits = F.filter(F.array(first, middle, last), lambda x: x > 0)
    rate = F.col("churned") / F.col("n")
    return (found.withColumn("named", F.transform(digits, lambda x: F.element_at(names, x.cast("int"))))
            .select(*[F.get("named", F.lit(k)).alias(f"attribute_{k + 1}") for k in range(3)], F.col("n").alias("customers"), "churned",
                    rate.alias("churn_rate"), F.try_divide(rate, F.lit(everyone["churned"] / max(everyone["n"], 1))).alias("churn_uplift")))

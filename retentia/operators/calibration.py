"""Rates that never fall as a score rises (isotonic regression), over any number of rows per model.

Neighbouring scores whose rates fall are pooled until none fall. The order of pooling doesn't change
the result, so every range of scores is pooled by a task of its own first. What is left of a model
are blocks with rising rates. N rows leave on the order of N^(2/3) of them at most, since only so many
different fractions have denominators that add up to N; those are pooled by one task per model.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.session import materialize


def pool(sizes: list[int], hits: list[int]) -> list[int]:
    """For each place, the first place of its block. Sizes are positive whole numbers."""
    blocks: list[list[int]] = []       # first place, size, hits
    for k, (n, hit) in enumerate(zip(sizes, hits)):
        now = [k, n, hit]
        while blocks and blocks[-1][2] * now[1] >= now[2] * blocks[-1][1]:
            first, n, hit = blocks.pop()
            now = [first, n + now[1], hit + now[2]]
        blocks.append(now)
    ends = [b[0] for b in blocks[1:]] + [len(sizes)]
    return [b[0] for b, end in zip(blocks, ends) for _ in range(b[0], end)]


def _pooled(df: DataFrame, groups: list[str], order: str, block: str) -> DataFrame:
    """``df`` with the smallest ``order`` of each row's block within its group."""
    def label(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, ignore_index=True)
        first = pool(rows["rows"].tolist(), rows["churned"].tolist())
        return rows.assign(**{block: rows[order].to_numpy()[first]})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema) + f", `{block}` double"
    return df.groupBy(*groups).applyInPandas(label, schema)


def isotonic_rates(scores: DataFrame, keys: list[str], score: str = "probability", label: str = "label") -> DataFrame:
    """``keys``, ``score``, rows, churned and calibrated_probability for every distinct score.

    Scores that are null or NaN don't count; a label other than 1 is not a churner. The calibrated
    values are the ones closest to the labels, by squares, among all that never fall.
    """
    counts = (scores.where(F.col(score).isNotNull() & ~F.isnan(score)).groupBy(*keys, F.col(score).cast("double").alias(score))
              .agg(F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("churned")))
    ranged = materialize(counts.repartitionByRange(*keys, score).withColumn("_range", F.spark_partition_id()))
    local = materialize(_pooled(ranged, [*keys, "_range"], score, "_part"))
    parts = local.groupBy(*keys, "_part").agg(F.sum("rows").alias("rows"), F.sum("churned").alias("churned"))
    whole = materialize(_pooled(parts, keys, "_part", "_block"))
    rates = whole.groupBy(*keys, "_block").agg((F.sum("churned") / F.sum("rows")).alias("calibrated_probability"))
    a = whole.select(*[F.col(k).alias(f"_a_{k}") for k in keys], F.col("_part").alias("_p"), "_block")
    b = rates.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col("_block").alias("_q"), "calibrated_probability")

    def same(side: str):
        found = F.lit(True)
        for k in keys:
            found = found & F.col(k).eqNullSafe(F.col(f"_{side}_{k}"))
        return found

    return (local.join(a, same("a") & (F.col("_part") == F.col("_p"))).join(b, same("b") & (F.col("_block") == F.col("_q")))
            .select(*keys, score, "rows", "churned", "calibrated_probability"))

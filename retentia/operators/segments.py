"""Value segments of customers by quantiles of their lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia import config as C
from retentia.functions.ltv import segment_by_cuts
from retentia.operators.quantiles import approx_quantiles, exact_quantiles


def quantile_cuts(df: DataFrame, value: str = "total_ltv", low: float = 0.2, high: float = 0.8,
                  exact: bool = True, accuracy: int = 10000) -> tuple:
    """The low and high cut points of ``value`` (exact interpolated, or approximate)."""
    q = (exact_quantiles(df, [value], [low, high]) if exact
         else approx_quantiles(df, [value], [low, high], accuracy))[value]["quantiles"]
    return q[0], q[1]


def quantile_segments(df: DataFrame, value: str = "total_ltv", out: str = "ltv_segment",
                      low: float = 0.2, high: float = 0.8, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Low / Medium / High Value by the low and high quantiles of ``value``.

    ``<= p_low`` is Low, ``<= p_high`` Medium, above High; NULL stays NULL.  When the two cuts are
    equal the same comparisons apply and Medium is empty.  Tied values always share a segment.
    The cuts are two literals, so applying them is a projection without a shuffle (unlike
    ``ntile``, which would sort every row in one window).
    """
    lo, hi = quantile_cuts(df, value, low, high, exact, accuracy)
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("string"))
    return df.withColumn(out, segment_by_cuts(F.col(value), F.lit(lo), F.lit(hi)))


def segment_summary(df: DataFrame, segment: str = "ltv_segment", value: str = "total_ltv") -> DataFrame:
    """Customers and mean value per segment, all three segments listed (empty ones with NULL mean)."""
    spark = df.sparkSession
    levels = spark.createDataFrame([(s, i) for i, s in enumerate(C.SEGMENT_LEVELS)], f"{segment} string, _o int")
    stats = (df.filter(F.col(segment).isNotNull())
             .groupBy(segment).agg(F.count(F.lit(1)).alias("customers"), F.avg(value).alias(f"avg_{value}")))
    return (F.broadcast(levels).join(stats, segment, "left")
            .select(segment, F.coalesce("customers", F.lit(0)).cast("long").alias("customers"), f"avg_{value}"))

"""Exact and approximate quantiles that scale with the data.

Spark's exact ``percentile``/``median`` keep a map of every distinct value in one buffer, which
does not survive a continuous column over billions of rows.  ``exact_quantiles`` instead closes in on
each order statistic with counted bins: a pass cuts the range around every wanted rank into equal
bins, counts each bin's values and notes its smallest and largest one.  The bin that holds the rank is
the next range.  All ranks of all columns share a pass, and a pass returns a fixed number of rows per
rank however many values there are.  Quantiles use linear interpolation between order statistics at
position ``q * (k - 1)``, as NumPy and pandas do; the median of an even count is the mean of the
middle two.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
BINS = 1000


def _value(c: str):
    # NaN is not a value here.
    return F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], bins: int = BINS, median_as_mean: bool = True) -> dict:
    """Exact interpolated quantiles of each column over its non-null, non-NaN values.

    Returns ``{column: {"count": k, "quantiles": [value or None per prob]}}``.  The narrow
    value projection is kept in memory (spilling to disk) for the few passes and released after.
    """
    vals = df.select(*[_value(c).alias(f"v{i}") for i, c in enumerate(columns)]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        finite = [F.when(F.abs(f"v{i}") < math.inf, F.col(f"v{i}")) for i in range(len(columns))]
        ends = vals.agg(*[F.struct(F.count(f"v{i}"), F.min(x), F.max(x)).alias(f"s{i}") for i, x in enumerate(finite)]).first()
        wanted = {}
        for i in range(len(columns)):
            k, low, high = ends[i]
            places = {int(math.floor(q * (k - 1))) for q in probs} if k else ()
            wanted |= {(i, rank): (rank, 0.0 if low is None else low, 0.0 if high is None else high)
                       for j in places for rank in (j, min(j + 1, k - 1))}
        found = _order_statistics(vals, wanted, bins)
    finally:
        vals.unpersist()

    out = {}
    for i, c in enumerate(columns):
        k, qs = ends[i][0], []
        for q in probs:
            if not k:
                qs.append(None)
                continue
            j = int(math.floor(q * (k - 1)))
            part = q * (k - 1) - j
            a, b = found[i, j], found[i, min(j + 1, k - 1)]
            qs.append(a if part == 0 else (a + b) / 2.0 if median_as_mean and q == 0.5 else a + (b - a) * part)
        out[c] = {"count": k, "quantiles": qs}
    return out


def _bin(v: Column, low: float, high: float, bins: int) -> Column:
    """The number of the bin that ``v`` falls into; infinities have bins of their own at the ends."""
    half = 0.5 if math.isinf(high - low) else 1.0      # the width of a range may exceed every number
    share = (v * half - low * half) / ((high * half - low * half) or 1.0)
    return (F.when(v == math.inf, bins).when(v == -math.inf, -1)
            .otherwise(F.least(F.floor(share * bins), F.lit(bins - 1))).cast("int"))


def _order_statistics(vals: DataFrame, wanted: dict[tuple[int, int], tuple], bins: int) -> dict[tuple[int, int], float]:
    """The value of every target (column number, 0-based rank), given its rank within a range and the
    range's smallest and largest finite value. The first ranges hold all values."""
    found, first = {}, True
    while wanted:
        ranges = sorted({(i, low, high) for (i, _), (_, low, high) in wanted.items()})
        cells = []
        for n, (i, low, high) in enumerate(ranges):
            v = F.col(f"v{i}")
            inside = v.isNotNull() if first else v.between(low, high)
            cells.append(F.when(inside, F.struct(F.lit(n).alias("range"), _bin(v, low, high, bins).alias("bin"), v.alias("v"))))
        counted = (vals.select(F.explode(F.array_compact(F.array(*cells))).alias("c")).groupBy("c.range", "c.bin")
                   .agg(F.count("*").alias("n"), F.min("c.v").alias("low"), F.max("c.v").alias("high")).collect())
        per_range: dict[int, list] = {}
        for r in sorted(counted):
            per_range.setdefault(r["range"], []).append(r)
        following = {}
        for target, (rank, low, high) in wanted.items():
            for r in per_range[ranges.index((target[0], low, high))]:
                if rank < r["n"]:
                    break
                rank -= r["n"]
            if rank == 0 or r["low"] == r["high"]:
                found[target] = r["low"]
            elif rank == r["n"] - 1:
                found[target] = r["high"]
            else:
                following[target] = (rank, r["low"], r["high"])
        wanted, first = following, False
    return found


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = DEFAULT_ACCURACY) -> dict:
    """Approximate quantiles (values from the data, rank error at most k/accuracy), one pass."""
    row = df.agg(*[F.percentile_approx(_value(c), probs, accuracy).alias(f"q{i}") for i, c in enumerate(columns)]
                 + [F.count(_value(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    return {c: {"count": row[f"n{i}"], "quantiles": list(row[f"q{i}"]) if row[f"q{i}"] is not None else [None] * len(probs)}
            for i, c in enumerate(columns)}

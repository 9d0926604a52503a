"""Profiles of customer tables returned as small DataFrames: shape, missing values, class
shares, cross counts, histograms and smoothed densities.

Every profile is one or two aggregate passes; only a handful of statistics (never customer
rows) reach the driver, where they become literals of the next pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentia.operators.quantiles import exact_quantiles


def shape_and_preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order, with the table's row and column counts attached."""
    total = df.count()
    width = len(df.columns)
    head = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return head.withColumns({"total_rows": F.lit(total).cast("long"), "total_columns": F.lit(width).cast("int")})


def null_profile(df: DataFrame, missing: dict | None = None, total_label: str = "_all_columns") -> DataFrame:
    """Missing values per column (columns without any are left out) plus an overall total.

    ``missing`` maps a column name to a boolean Column that overrides plain ``isNull`` for it
    (for example NaN or unparseable text counting as missing).
    """
    missing = missing or {}
    conds = {c: missing.get(c, F.col(c).isNull()) for c in df.columns}
    counts = df.agg(*[F.count_if(cond).alias(c) for c, cond in conds.items()])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("long").alias("null_count")) for c in conds
    ])).alias("r")).select("r.*").filter(F.col("null_count") > 0)
    total = counts.select(F.lit(total_label).alias("column"),
                          sum((F.col(f"`{c}`").cast("long") for c in conds), F.lit(0).cast("long")).alias("null_count"))
    return stacked.unionByName(total)


def class_distribution(df: DataFrame, column: str, classes: list[str]) -> DataFrame:
    """Rows and percent of all rows for each listed class (exact text); absent classes count 0."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(column) == v).alias(f"_c{i}") for i, v in enumerate(classes)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias(column), F.col(f"_c{i}").cast("long").alias("rows"),
                 F.coalesce(F.try_divide(F.lit(100.0) * F.col(f"_c{i}"), F.col("_n")), F.lit(0.0)).alias("percent"))
        for i, v in enumerate(classes)])).alias("r")).select("r.*")


def cross_counts(df: DataFrame, columns: list[str], name: str = "customers") -> DataFrame:
    """Row counts per distinct combination of non-null values."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond).groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def rate_by_group(df: DataFrame, group: str, flag: str) -> DataFrame:
    """Customers, flagged customers and their share per group (a NULL group is its own row)."""
    return (df.groupBy(group)
            .agg(F.count(F.lit(1)).alias("customers"), F.sum(F.col(flag)).cast("long").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def _bin_index(value, lo: float, width: float, bins: int):
    """Index of the half-open bin [lo + b*w, lo + (b+1)*w) holding value; the last bin is closed.

    The first guess is corrected against the edges themselves so that values on an edge land
    exactly where the edge formula says.
    """
    guess = F.floor((value - F.lit(lo)) / F.lit(width)).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    left = F.lit(lo) + guess * F.lit(width)
    right = F.lit(lo) + (guess + 1) * F.lit(width)
    guess = F.when(value < left, guess - 1).when((value >= right) & (guess < bins - 1), guess + 1).otherwise(guess)
    return F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))


def equal_width_histogram(df: DataFrame, value: str, group: str, bins: int, lo: float, hi: float) -> DataFrame:
    """Counts per (group, non-empty bin) over ``bins`` equal bins of [lo, hi]."""
    width = (hi - lo) / bins
    b = _bin_index(F.col(value).cast("double"), lo, width, bins)
    return (df.withColumn("bin", b)
            .groupBy(group, "bin").agg(F.count(F.lit(1)).alias("customers"))
            .withColumns({"bin_start": F.lit(lo) + F.col("bin") * F.lit(width),
                          "bin_end": F.lit(lo) + (F.col("bin") + 1) * F.lit(width)})
            .select(group, "bin", "bin_start", "bin_end", "customers"))


def fixed_bins_histogram(df: DataFrame, value: str, group: str, bins: int) -> DataFrame:
    """Equal-width bins over the min..max of ``value`` shared by all groups.

    When min equals max the range is widened by 0.5 on each side.
    """
    stats = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    if stats["lo"] is None:
        return _empty_histogram(df, group)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return equal_width_histogram(df, value, group, bins, lo, hi)


def auto_bins_histogram(df: DataFrame, value: str, group: str) -> DataFrame:
    """Shared bins chosen automatically, as NumPy's 'auto' rule does.

    Width ``h = min(max(2*IQR/n^(1/3), range/(2*sqrt(n))), range/(log2(n)+1))``, bin count
    ``ceil(range/h)`` (at least 1); a zero range gives one bin [lo-0.5, hi+0.5].  IQR uses exact
    interpolated quartiles.
    """
    stats = df.agg(F.count(value).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    n = stats["n"]
    if not n:
        return _empty_histogram(df, group)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    rng = hi - lo
    if rng == 0:
        return equal_width_histogram(df, value, group, 1, lo - 0.5, hi + 0.5)
    q = exact_quantiles(df, [value], [0.25, 0.75])[value]["quantiles"]
    iqr = q[1] - q[0]
    fd = 2.0 * iqr / (n ** (1.0 / 3.0))
    h = min(max(fd, rng / (2.0 * math.sqrt(n))), rng / (math.log2(n) + 1.0))
    bins = max(int(math.ceil(rng / h)), 1)
    return equal_width_histogram(df, value, group, bins, lo, hi)


def _empty_histogram(df: DataFrame, group: str) -> DataFrame:
    gtype = df.schema[group].dataType
    schema = T.StructType([T.StructField(group, gtype), T.StructField("bin", T.IntegerType()),
                           T.StructField("bin_start", T.DoubleType()), T.StructField("bin_end", T.DoubleType()),
                           T.StructField("customers", T.LongType(), False)])
    return df.sparkSession.createDataFrame([], schema)


def gaussian_density(df: DataFrame, value: str, group: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``value`` per group, each normalised on its own.

    Bandwidth is the sample standard deviation times ``n^(-1/5)``; the grid has ``points``
    even steps from ``min - 3*bw`` to ``max + 3*bw``.  Groups with fewer than two values or a
    zero bandwidth are left out.  Values are first reduced to (group, value, count), so the
    kernel sum runs once per distinct value and grid point, combined map-side.
    """
    stats = (df.groupBy(group)
             .agg(F.count(value).alias("n"), F.stddev_samp(value).alias("sd"),
                  F.min(value).alias("lo"), F.max(value).alias("hi"))
             .collect())
    grids = {}
    for r in stats:
        n, sd = r["n"], r["sd"]
        if n is None or n < 2 or sd is None or sd == 0 or math.isnan(sd):
            continue
        bw = sd * n ** (-0.2)
        grids[r[group]] = (n, bw, r["lo"] - 3 * bw, r["hi"] + 3 * bw)
    schema = T.StructType([T.StructField(group, df.schema[group].dataType), T.StructField("point", T.IntegerType()),
                           T.StructField("x", T.DoubleType()), T.StructField("density", T.DoubleType())])
    if not grids:
        return df.sparkSession.createDataFrame([], schema)
    n_c = bw_c = start_c = step_c = None
    for g, (n, bw, a, b) in grids.items():
        step = (b - a) / (points - 1)
        cond = F.col(group) == F.lit(g)
        n_c = F.when(cond, F.lit(float(n))) if n_c is None else n_c.when(cond, F.lit(float(n)))
        bw_c = F.when(cond, F.lit(bw)) if bw_c is None else bw_c.when(cond, F.lit(bw))
        start_c = F.when(cond, F.lit(a)) if start_c is None else start_c.when(cond, F.lit(a))
        step_c = F.when(cond, F.lit(step)) if step_c is None else step_c.when(cond, F.lit(step))
    distinct = (df.filter(F.col(group).isin(list(grids)) & F.col(value).isNotNull())
                .groupBy(group, value).agg(F.count(F.lit(1)).alias("_k")))
    x = start_c + F.col("point") * step_c
    kernel = F.col("_k") * F.exp(-F.pow(x - F.col(value), 2) / (2 * bw_c * bw_c))
    return (distinct.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .groupBy(group, "point")
            .agg(F.sum(kernel / (n_c * bw_c * F.lit(math.sqrt(2 * math.pi)))).alias("density"))
            .withColumn("x", x)
            .select(group, "point", "x", "density"))

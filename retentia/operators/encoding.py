"""Vocabularies, fill values and scaling statistics of customer columns.

Fill values and statistics are aggregates with one row per column, returned to the driver as plain
Python values that the transforming stages turn into literals. Levels are tables of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.operators.joins import bounded_broadcast
from retentia.operators.quantiles import exact_quantiles
from retentia.operators.running import running_totals


def stacked_cells(df: DataFrame, columns: list[str], *keep: str) -> DataFrame:
    """The ``keep`` columns, ``column`` and ``value`` (text), one row per row and column of ``df``."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]))
    return df.select(*keep, cells.alias("_cell")).select(*keep, "_cell.*")


def level_table(cells: DataFrame) -> DataFrame:
    """(column, position, level): each column's distinct non-null values in binary order, from 0.

    Stays a table whatever the number of levels is, and many tasks rank the levels of one column."""
    levels = (cells.filter(F.col("value").isNotNull()).select("column", F.col("value").alias("level")).distinct()
              .withColumn("one", F.lit(1)))
    return running_totals(levels, ["column"], "level", "one").select("column", F.col("one_before").cast("int").alias("position"), "level")


def label_codes(cells: DataFrame, levels: DataFrame) -> DataFrame:
    """``cells`` with ``code``, the position of the value in ``level_table``. Values that it lacks get
    one more code, the column's number of levels."""
    known = levels.select("column", F.col("level").alias("value"), F.col("position").alias("_code"))
    unseen = levels.groupBy("column").agg((F.max("position") + 1).alias("_unseen"))   # one row per column
    return (cells.join(bounded_broadcast(known), ["column", "value"], "left").join(F.broadcast(unseen), "column", "left")
            .withColumn("code", F.coalesce("_code", "_unseen", F.lit(0))).drop("_code", "_unseen"))


def column_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column (ties: smallest value), without collecting levels.

    Counts per (column, value) are combined map-side; the pick per column is
    ``min(struct(-count, value))``, another partial aggregate, so only one row per column
    reaches the driver however many distinct values a column has.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    counted = (df.select(cells.alias("cell")).select("cell.*").filter(F.col("value").isNotNull())
               .groupBy("column", "value").count())
    best = counted.groupBy("column").agg(F.min(F.struct((-F.col("count")).alias("n"), "value")).alias("b"))
    found = {r["column"]: r["b"]["value"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column over its non-null values (None when it has none)."""
    q = exact_quantiles(df, columns, [0.5])
    return {c: q[c]["quantiles"][0] for c in columns}


def scaling_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """(mean, population standard deviation with 0 replaced by 1) per column, one aggregate."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        m, s = row[f"m{i}"], row[f"s{i}"]
        if s is not None and s == 0:
            s = 1.0
        out[c] = (m, s)
    return out


def fill_values(df: DataFrame, fills: dict) -> DataFrame:
    """Replace NULLs by per-column fill values (columns with no fill are left alone)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items() if v is not None})


def one_hot_cells(levels: dict[str, list[str]], drop_first: bool = True) -> list[tuple[str, str, str]]:
    """(column, level, feature name) of every indicator, first level of each column dropped."""
    out = []
    for c, lv in levels.items():
        for level in (lv[1:] if drop_first else lv):
            out.append((c, level, f"{c}_{level}"))
    return out

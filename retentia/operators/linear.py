"""Saved linear churn models given as (model_name, term, weight) rows.

A model is small - one weight per term - so it is read once to the driver and compiled into a
single native expression ``logit = sum(weight * x_term)``; scoring is then a projection with
whole-stage code generation and no join.  Terms:

* ``(intercept)`` - 1;
* a numeric input (``tenure``, ``MonthlyCharges``, ``TotalCharges``, ``SeniorCitizen``) or a
  derived feature - its value;
* ``Column=Level`` - 1 when the column (or ``tenure_group``) equals Level exactly, else 0;
* a NULL value, or a term naming no known column, counts as 0.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia import config as C
from retentia.functions.labels import predicted_class, sigmoid

MAX_TERMS = 100_000

NUMERIC_TERMS = ["tenure", "MonthlyCharges", "TotalCharges", "SeniorCitizen", "avg_monthly_charge",
                 "charge_tenure_ratio", "total_services", "is_long_term", "has_premium_support",
                 "is_autopay", "has_streaming"]
LEVEL_COLUMNS = C.RAW_CATEGORICALS + ["tenure_group"]


def load_weights(weights: DataFrame, model: str) -> dict[str, float]:
    """The terms of one saved model as {term: weight}; copies of a term are one term."""
    rows = (weights.filter(F.col("model_name") == model)
            .select("term", "weight").dropDuplicates(["term"]).limit(MAX_TERMS + 1).collect())
    if not rows:
        raise ValueError(f"no linear model named {model!r}")
    if len(rows) > MAX_TERMS:
        raise ValueError(f"model {model!r} has more than {MAX_TERMS} terms")
    return {r["term"]: float(r["weight"]) for r in rows}


def known_columns(df: DataFrame) -> set[str]:
    """Columns of ``df`` that model terms may name (ids, labels and bookkeeping excluded)."""
    return set(df.columns) & (set(NUMERIC_TERMS) | set(LEVEL_COLUMNS))


def term_value(term: str, get: Callable[[str], Column], known: set[str]) -> Column:
    """Value of one term for a row, NULL counted as 0."""
    if term == C.INTERCEPT_TERM:
        return F.lit(1.0)
    if "=" in term:
        column, level = term.split("=", 1)
        if column not in known:
            return F.lit(0.0)
        return F.when(get(column).cast("string") == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
    if term not in known or term not in NUMERIC_TERMS:
        return F.lit(0.0)
    return F.coalesce(get(term).cast("double"), F.lit(0.0))


def term_values(terms: list[str], get: Callable[[str], Column], known: set[str]) -> dict[str, Column]:
    return {t: term_value(t, get, known) for t in terms}


def logit(weights: dict[str, float], get: Callable[[str], Column], known: set[str]) -> Column:
    out = F.lit(0.0)
    for term, w in weights.items():
        out = out + F.lit(w) * term_value(term, get, known)
    return out


def with_score(df: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``df`` plus logit, churn_probability and churn_prediction (a projection, no join)."""
    z = logit(weights, F.col, known_columns(df))
    return (df.withColumn("logit", z)
            .withColumn("churn_probability", sigmoid(F.col("logit")))
            .withColumn("churn_prediction", predicted_class(F.col("churn_probability"))))


def score(df: DataFrame, weights: dict[str, float], id_col: str = C.ID) -> DataFrame:
    """customerID, logit, churn_probability (unrounded) and churn_prediction (p > 0.5).

    ``df`` must carry the model inputs: numbers cleaned (see ``with_model_numbers``) and features.
    """
    known = known_columns(df)
    z = logit(weights, F.col, known)
    return (df.select(id_col, z.alias("logit"))
            .withColumn("churn_probability", sigmoid(F.col("logit")))
            .withColumn("churn_prediction", predicted_class(F.col("churn_probability"))))


def attributions(df: DataFrame, weights: dict[str, float], id_col: str = C.ID) -> tuple[DataFrame, dict]:
    """Per-row, per-term contributions ``weight * (x - mean x)`` in log-odds, with the means.

    The means are one aggregate over ``df`` (the background); the long table is a projection
    plus ``explode`` of one struct per term.  Returns (contributions, {term: mean}).
    """
    known = known_columns(df)
    terms = [t for t in weights if t != C.INTERCEPT_TERM]
    xs = term_values(terms, F.col, known)
    means_row = df.agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(xs.values())]).first()
    means = {t: (means_row[f"m{i}"] if means_row[f"m{i}"] is not None else 0.0) for i, t in enumerate(terms)}
    cells = [F.struct(F.lit(t).alias("term"),
                      (F.lit(weights[t]) * (xs[t] - F.lit(means[t]))).alias("contribution"))
             for t in terms]
    long = df.select(id_col, F.explode(F.array(*cells)).alias("c")).select(id_col, "c.term", "c.contribution")
    return long, means


def importance(df: DataFrame, weights: dict[str, float], means: dict[str, float]) -> DataFrame:
    """Mean absolute contribution of each term over the rows of ``df``, computed in one aggregate."""
    known = known_columns(df)
    terms = [t for t in weights if t != C.INTERCEPT_TERM]
    xs = term_values(terms, F.col, known)
    agg = df.agg(*[F.avg(F.abs(F.lit(weights[t]) * (xs[t] - F.lit(means[t])))).alias(f"a{i}")
                   for i, t in enumerate(terms)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("term"), F.lit(weights[t]).alias("weight"), F.col(f"a{i}").alias("mean_abs_contribution"))
        for i, t in enumerate(terms)])).alias("r")).select("r.*")


def logit_at_means(weights: dict[str, float], means: dict[str, float]) -> float:
    return weights.get(C.INTERCEPT_TERM, 0.0) + sum(w * means.get(t, 0.0) for t, w in weights.items()
                                                   if t != C.INTERCEPT_TERM)


def column_attributions(background: DataFrame, rows: DataFrame, terms: list[tuple[str, object, float]],
                        id_col: str = C.ID) -> tuple[DataFrame, dict]:
    """Contributions ``weight * (x - mean x)`` for terms given as (name, value expression, weight).

    Means come from one aggregate over ``background`` (for example the training rows); the
    contributions are computed for ``rows``.  Returns (long table, {term: mean}).
    """
    means_row = background.agg(*[F.avg(x).alias(f"m{i}") for i, (_, x, _) in enumerate(terms)]).first()
    means = {t: (means_row[f"m{i}"] or 0.0) for i, (t, _, _) in enumerate(terms)}
    cells = [F.struct(F.lit(t).alias("term"), (F.lit(w) * (x - F.lit(means[t]))).alias("contribution"))
             for t, x, w in terms]
    long = rows.select(id_col, F.explode(F.array(*cells)).alias("c")).select(id_col, "c.term", "c.contribution")
    return long, means

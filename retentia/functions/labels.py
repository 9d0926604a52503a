"""Risk bands and predicted classes of churn probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentia import config as C


def risk_level(p: Column, high=C.HIGH_RISK_FROM, medium=C.MEDIUM_RISK_FROM,
               labels=(C.HIGH_RISK, C.MEDIUM_RISK, C.LOW_RISK)) -> Column:
    """Risk band on the unrounded probability; NULL stays NULL."""
    return (F.when(p >= high, F.lit(labels[0]))
            .when(p >= medium, F.lit(labels[1]))
            .when(p.isNotNull(), F.lit(labels[2])))


def predicted_class(p: Column, threshold: float | Column = C.DECISION_THRESHOLD) -> Column:
    """1 when the probability is above the threshold, else 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(p > t, F.lit(1)).otherwise(F.lit(0))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))

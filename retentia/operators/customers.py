"""Shared preparation of customer rows: clean numbers, features, model inputs, lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia import config as C
from retentia.functions.features import with_features
from retentia.functions.ltv import ltv_exprs
from retentia.functions.parsing import churn_label


def with_model_numbers(df: DataFrame) -> DataFrame:
    """Features plus the seven numeric model inputs as doubles.

    ``TotalCharges`` becomes the parsed total charge with NULL as 0, as the models see it.
    """
    df = with_features(df)
    return df.withColumns({
        "TotalCharges": F.coalesce(F.col("total_charges"), F.lit(0.0)),
        **{c: F.col(c).cast("double") for c in C.NUMERIC_INPUTS if c != "TotalCharges"},
    })


def with_ltv(df: DataFrame) -> DataFrame:
    """Contract-based lifetime value columns; MonthlyCharges NaN counts as NULL."""
    m = F.when(~F.isnan("MonthlyCharges"), F.col("MonthlyCharges"))
    contract = F.col("Contract") if "Contract" in df.columns else None
    return df.withColumns(ltv_exprs(m, F.col("tenure"), contract))


def labelled(df: DataFrame) -> DataFrame:
    """Rows whose Churn is exactly 'Yes' or 'No', with ``label`` 1/0."""
    return df.withColumn("label", churn_label(F.col(C.TARGET))).filter(F.col("label").isNotNull())

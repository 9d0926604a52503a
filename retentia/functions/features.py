"""The eight derived churn features as native column expressions.

Every builder takes a *field accessor* ``get(name) -> Column`` instead of a DataFrame, so the
same expressions serve table rows (``F.col``) and JSON request records (a lambda variable
inside ``F.transform``).  Comparisons are exact: case and spaces count.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentia import config as C
from retentia.functions.parsing import nan_to_null, parse_decimal

Accessor = Callable[[str], Column]


def tenure_group(t: Column, bins=C.TENURE_BINS) -> Column:
    """Right-closed tenure bins; negative, above the last bin, or NULL tenure gives NULL."""
    expr = None
    for label, lo, hi in bins:
        cond = (t >= lo) & (t <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def avg_monthly_charge(t: Column, monthly: Column, total: Column) -> Column:
    """Total charges over tenure for tenure > 0, else the monthly charge."""
    return F.when(t > 0, total / t).otherwise(monthly)


def charge_tenure_ratio(t: Column, monthly: Column) -> Column:
    """Monthly charge over tenure for tenure > 0, else the monthly charge."""
    return F.when(t > 0, monthly / t).otherwise(monthly)


def is_long_term(t: Column) -> Column:
    return F.when(t > C.LONG_TERM_MONTHS, F.lit(1)).otherwise(F.lit(0))


def total_services(get: Accessor, columns=C.SERVICE_COLUMNS) -> Column:
    """Number of service columns whose value is exactly a subscribed value."""
    out = F.lit(0)
    for c in columns:
        out = out + F.when(get(c).isin(*C.SUBSCRIBED_VALUES), F.lit(1)).otherwise(F.lit(0))
    return out


def has_premium_support(get: Accessor) -> Column:
    return F.when((get("OnlineSecurity") == "Yes") & (get("TechSupport") == "Yes"), F.lit(1)).otherwise(F.lit(0))


def is_autopay(get: Accessor) -> Column:
    return F.when(F.lower(get("PaymentMethod")).contains("automatic"), F.lit(1)).otherwise(F.lit(0))


def has_streaming(get: Accessor) -> Column:
    return F.when((get("StreamingTV") == "Yes") | (get("StreamingMovies") == "Yes"), F.lit(1)).otherwise(F.lit(0))


# Features that exist only where these columns do.
NEEDED_COLUMNS = {"has_premium_support": {"OnlineSecurity", "TechSupport"}, "is_autopay": {"PaymentMethod"},
                  "has_streaming": {"StreamingTV", "StreamingMovies"}}


def feature_exprs(get: Accessor, tenure: Column, monthly: Column, total_filled: Column,
                  absent: set[str] = frozenset()) -> dict[str, Column]:
    """All eight features, in their declared order, but for those that need an ``absent`` column.

    ``monthly`` must already have NaN as NULL and ``total_filled`` is the parsed total charge
    with NULL as 0.
    """
    features = {
        "avg_monthly_charge": lambda: avg_monthly_charge(tenure, monthly, total_filled),
        "tenure_group": lambda: tenure_group(tenure),
        "is_long_term": lambda: is_long_term(tenure),
        "total_services": lambda: total_services(get, [c for c in C.SERVICE_COLUMNS if c not in absent]),
        "has_premium_support": lambda: has_premium_support(get),
        "charge_tenure_ratio": lambda: charge_tenure_ratio(tenure, monthly),
        "is_autopay": lambda: is_autopay(get),
        "has_streaming": lambda: has_streaming(get),
    }
    return {name: build() for name, build in features.items() if not NEEDED_COLUMNS.get(name, set()) & absent}


def with_clean_numbers(df: DataFrame) -> DataFrame:
    """Add ``total_charges`` (parsed TotalCharges text, or the number when already numeric) and
    turn MonthlyCharges NaN into NULL."""
    total = F.col("TotalCharges")
    numeric = not isinstance(df.schema["TotalCharges"].dataType, T.StringType)
    return df.withColumns({
        "MonthlyCharges": nan_to_null(F.col("MonthlyCharges")),
        "total_charges": nan_to_null(total.cast("double")) if numeric else parse_decimal(total),
    })


def with_features(df: DataFrame) -> DataFrame:
    """Extract rows -> the same rows plus ``total_charges`` and the eight features.

    ``total_charges`` keeps NULL for unparseable text; the features use it with NULL as 0.
    Service columns and PaymentMethod may be absent: features that need them are left out, and
    ``total_services`` counts those present.
    A pure projection: no shuffle, whole-stage code generation.
    """
    df = with_clean_numbers(df)
    feats = feature_exprs(F.col, F.col("tenure"), F.col("MonthlyCharges"),
                          F.coalesce(F.col("total_charges"), F.lit(0.0)),
                          {*C.SERVICE_COLUMNS, "PaymentMethod"}.difference(df.columns))
    return df.withColumns(feats)

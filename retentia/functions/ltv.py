"""Lifetime-value formulas as column expressions.

No discounting or margin: historical value is charge times tenure, future value is charge times
the months a contract is expected to still run.  Nulls propagate; negative inputs are used as given.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentia import config as C


def historical_ltv(monthly: Column, tenure: Column) -> Column:
    return monthly * tenure


def expected_total_tenure(contract: Column | None, lifetimes=C.CONTRACT_LIFETIME_MONTHS,
                          default=C.DEFAULT_LIFETIME_MONTHS) -> Column:
    """Expected lifetime in months by exact contract text; other values and NULL get the default.

    Without a Contract column at all (``contract=None``) every row gets 36 months.
    """
    if contract is None:
        return F.lit(C.NO_CONTRACT_LIFETIME_MONTHS)
    expr = None
    for name, months in lifetimes.items():
        expr = F.when(contract == name, F.lit(months)) if expr is None else expr.when(contract == name, F.lit(months))
    return expr.otherwise(F.lit(default))


def remaining_tenure(expected: Column, tenure: Column) -> Column:
    """Months still to come, floored at 0; NULL when tenure is NULL."""
    return F.when(tenure.isNotNull(), F.greatest(expected - tenure, F.lit(0)))


def ltv_exprs(monthly: Column, tenure: Column, contract: Column | None) -> dict[str, Column]:
    """historical, expected, remaining, predicted and total lifetime value."""
    exp = expected_total_tenure(contract)
    rem = remaining_tenure(exp, tenure)
    hist = historical_ltv(monthly, tenure)
    pred = monthly * rem
    return {
        "historical_ltv": hist,
        "expected_total_tenure": exp,
        "remaining_tenure": rem,
        "predicted_ltv": pred,
        "total_ltv": hist + pred,
    }


def flat_horizon_ltv(monthly: Column, tenure: Column, horizon: int = C.FLAT_HORIZON_MONTHS) -> Column:
    """Future value over a flat horizon, ignoring the contract (used when no regressor is loaded)."""
    return F.when(tenure.isNotNull(), monthly * F.greatest(F.lit(horizon) - tenure, F.lit(0)))


def value_tier(value: Column, high=C.HIGH_VALUE_FROM, medium=C.MEDIUM_VALUE_FROM) -> Column:
    """Fixed value tiers on the unrounded value; NULL stays NULL."""
    return (F.when(value >= high, F.lit(C.HIGH_VALUE))
            .when(value >= medium, F.lit(C.MEDIUM_VALUE))
            .when(value.isNotNull(), F.lit(C.LOW_VALUE)))


def segment_by_cuts(value: Column, low_cut: Column, high_cut: Column) -> Column:
    """Quantile segments: <= low cut Low, <= high cut Medium, above High; NULL stays NULL."""
    return (F.when(value <= low_cut, F.lit(C.LOW_VALUE))
            .when(value <= high_cut, F.lit(C.MEDIUM_VALUE))
            .when(value.isNotNull(), F.lit(C.HIGH_VALUE)))

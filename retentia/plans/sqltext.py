"""Shared fragments of the reference SQL (DuckDB dialect) that state what jobs return.

The statements run over the input tables registered as views under their names; tests run
them next to the Spark jobs and compare the results.
"""

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number(x: str) -> str:
    """Trimmed decimal text -> DOUBLE, anything else NULL."""
    return f"(CASE WHEN regexp_matches(trim({x}), '{DECIMAL_PATTERN}') THEN CAST(trim({x}) AS DOUBLE) END)"


def no_nan(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


# Extract rows with cleaned numbers: m (monthly, NaN as NULL), tc (parsed total), tf (tc, NULL as 0).
CLEAN = f"""
  SELECT *, CAST(as_of AS TIMESTAMP) AS as_of_utc,
         {no_nan('MonthlyCharges')} AS m, {number('TotalCharges')} AS tc,
         coalesce({number('TotalCharges')}, 0.0) AS tf
  FROM subscriber_extract"""

_REST = ["gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService", "MultipleLines",
         "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
         "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges", "Churn"]

# Current rows: newest snapshot per exact customerID (rows tied on the three keys but not
# identical are broken by the smallest remaining values, NULL first).
CURRENT = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customerID
                                 ORDER BY as_of DESC, loaded_at DESC, source_file ASC, """ + ", ".join(
    f"{c} ASC NULLS FIRST" for c in _REST) + """) AS rn
    FROM subscriber_extract) WHERE rn = 1"""

SERVICES = ["PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
            "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]

# The eight features over a relation that has tenure, m and tf.
FEATURES = (
    "CASE WHEN tenure > 0 THEN tf / tenure ELSE m END AS avg_monthly_charge, "
    "CASE WHEN tenure BETWEEN 0 AND 6 THEN '0-6m' WHEN tenure BETWEEN 7 AND 12 THEN '6-12m' "
    "WHEN tenure BETWEEN 13 AND 24 THEN '12-24m' WHEN tenure BETWEEN 25 AND 48 THEN '24-48m' "
    "WHEN tenure BETWEEN 49 AND 72 THEN '48-72m' END AS tenure_group, "
    "CASE WHEN tenure > 24 THEN 1 ELSE 0 END AS is_long_term, "
    "(" + " + ".join(f"CASE WHEN {c} IN ('Yes', 'Fiber optic', 'DSL') THEN 1 ELSE 0 END" for c in SERVICES)
    + ") AS total_services, "
    "CASE WHEN OnlineSecurity = 'Yes' AND TechSupport = 'Yes' THEN 1 ELSE 0 END AS has_premium_support, "
    "CASE WHEN tenure > 0 THEN m / tenure ELSE m END AS charge_tenure_ratio, "
    "CASE WHEN contains(lower(PaymentMethod), 'automatic') THEN 1 ELSE 0 END AS is_autopay, "
    "CASE WHEN StreamingTV = 'Yes' OR StreamingMovies = 'Yes' THEN 1 ELSE 0 END AS has_streaming")

# Contract-based lifetime value over a relation with tenure, m and Contract.
EXPECTED = ("CASE Contract WHEN 'Month-to-month' THEN 18 WHEN 'One year' THEN 36 "
            "WHEN 'Two year' THEN 60 ELSE 24 END")
LTV = (f"m * tenure AS historical_ltv, {EXPECTED} AS expected_total_tenure, "
       f"CASE WHEN tenure IS NOT NULL THEN greatest({EXPECTED} - tenure, 0) END AS remaining_tenure, "
       f"m * CASE WHEN tenure IS NOT NULL THEN greatest({EXPECTED} - tenure, 0) END AS predicted_ltv, "
       f"m * tenure + m * CASE WHEN tenure IS NOT NULL THEN greatest({EXPECTED} - tenure, 0) END AS total_ltv")

FLAT = "m * CASE WHEN tenure IS NOT NULL THEN greatest(36 - tenure, 0) END"

# Current customers with cleaned numbers, features and lifetime value.
CURRENT_FULL = f"""
  WITH cur AS ({CURRENT}),
  c1 AS (SELECT *, {no_nan('MonthlyCharges')} AS m, coalesce({number('TotalCharges')}, 0.0) AS tf FROM cur),
  c2 AS (SELECT *, {FEATURES}, {LTV} FROM c1)"""

SEGMENTED = CURRENT_FULL + """,
  cuts AS (SELECT quantile_cont(total_ltv, 0.2) AS p20, quantile_cont(total_ltv, 0.8) AS p80 FROM c2),
  seg AS (SELECT c2.*, CASE WHEN total_ltv <= p20 THEN 'Low Value' WHEN total_ltv <= p80 THEN 'Medium Value'
                            WHEN total_ltv IS NOT NULL THEN 'High Value' END AS ltv_segment
          FROM c2, cuts)"""

RISK = ("CASE WHEN {p} >= 0.7 THEN '\U0001F534 High Risk' WHEN {p} >= 0.4 THEN '\U0001F7E1 Medium Risk' "
        "WHEN {p} IS NOT NULL THEN '\U0001F7E2 Low Risk' END")

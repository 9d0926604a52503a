"""Jobs over the scoring-service request log: parsing, validation, alignment, batch summaries
and lifetime-value answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia import config as C
from retentia.functions.features import feature_exprs
from retentia.functions.labels import predicted_class, risk_level, sigmoid
from retentia.functions.ltv import flat_horizon_ltv, value_tier
from retentia.operators import linear
from retentia.sources.requests import (BATCH_ENDPOINT, dedupe_requests, record_rows, typed_records,
                                       with_payload_records)
from retentia.sources.tables import read_requests, read_table

FIELDS = [name for name, _ in C.SCORING_FIELDS]


def record_inputs(get) -> dict[str, Column]:
    """Typed fields plus the eight features of a record, for model terms.

    ``get`` reads a typed field (a column or a struct field).  TotalCharges NULL counts as 0
    in the features, as in training.
    """
    cols = {name: get(name) for name in FIELDS}
    feats = feature_exprs(get, get("tenure"), get("MonthlyCharges"), F.coalesce(get("TotalCharges"), F.lit(0.0)))
    cols.update(feats)
    return cols


def record_logit(get, weights: dict[str, float]) -> Column:
    cols = record_inputs(get)
    return linear.logit(weights, lambda n: cols[n], set(cols) & (set(linear.NUMERIC_TERMS) | set(linear.LEVEL_COLUMNS)))


def parse_score_requests(spark, base_dir) -> DataFrame:
    """One typed row per customer record of each distinct request, with its batch position."""
    rows = record_rows(read_requests(spark, base_dir))
    return rows.select("request_id", "endpoint", "record_index", *FIELDS)


def validate_customer_records(spark, base_dir) -> DataFrame:
    """Every record with ``valid`` and the sorted names of the fields breaking a rule."""
    return record_rows(read_requests(spark, base_dir), ["request_id"], []).select("request_id", "record_index", "valid", "errors")


def align_to_training_columns(spark, base_dir, model: str = C.DEFAULT_LINEAR_MODEL) -> DataFrame:
    """Each record as exactly the model's input terms (ascending), absent or NULL inputs as 0."""
    weights = linear.load_weights(read_table(spark, base_dir, "churn_model_weights"), model)
    terms = sorted(t for t in weights if t != C.INTERCEPT_TERM)
    rows = record_rows(read_requests(spark, base_dir))
    cols = record_inputs(F.col)
    known = set(cols) & (set(linear.NUMERIC_TERMS) | set(linear.LEVEL_COLUMNS))
    values = [linear.term_value(t, lambda n: cols[n], known) for t in terms]
    return rows.select("request_id", "record_index", F.array(*values).alias("term_values"))


def batch_request_summary(spark, base_dir, model: str = C.DEFAULT_LINEAR_MODEL) -> DataFrame:
    """Per batch request: records received and rejected, predicted churners, high-band count and
    mean churn probability of the valid records.

    Computed on each request's own array with higher-order functions, before repeated requests are
    dropped, so no payload is shuffled; one invalid record never rejects the rest of its batch.
    """
    weights = linear.load_weights(read_table(spark, base_dir, "churn_model_weights"), model)
    # Copies of a retried request share its endpoint, so filtering before de-duplicating is
    # exact and lets the filter reach the parquet scan.
    batch_reqs = read_requests(spark, base_dir).filter(F.col("endpoint") == BATCH_ENDPOINT)
    return dedupe_requests(summarise_batches(with_payload_records(batch_reqs), weights)).where("total_customers is not null")


def summarise_batches(batches: DataFrame, weights: dict[str, float]) -> DataFrame:
    """A row per request; its numbers are null where the payload was not accepted."""
    typed = typed_records(F.col("_records"))
    scored = F.transform(typed, lambda r: F.struct(
        (F.size(r.getField("errors")) == 0).alias("ok"),
        sigmoid(record_logit(lambda n: r.getField(n), weights)).alias("p")))
    probs = F.transform(F.filter(scored, lambda s: s.getField("ok")), lambda s: s.getField("p"))
    return (batches.withColumn("_p", probs)
            .select("request_id", "client_id",
                    F.when(F.col("_records").isNotNull(), F.size("_records")).cast("int").alias("total_customers"),
                    (F.size("_records") - F.size("_p")).cast("int").alias("rejected_records"),
                    F.size(F.filter("_p", lambda p: p > C.DECISION_THRESHOLD)).cast("int").alias("high_risk_count"),
                    F.size(F.filter("_p", lambda p: p >= C.HIGH_RISK_FROM)).cast("int").alias("high_band_count"),
                    F.when(F.size("_p") > 0, F.aggregate("_p", F.lit(0.0), lambda a, p: a + p) / F.size("_p"))
                    .alias("avg_churn_probability")))


def ltv_records(requests: DataFrame) -> DataFrame:
    """Valid record 0 of each distinct '/predict/ltv' request."""
    return record_rows(requests.filter(F.col("endpoint") == "/predict/ltv"), ["request_id", "client_id", "received_at"]).filter("valid")


def flat_ltv_answers(records: DataFrame) -> DataFrame:
    """Flat 36-month value rounded to cents (halves away from zero) and its tier (unrounded)."""
    v = flat_horizon_ltv(F.col("MonthlyCharges"), F.col("tenure"))
    return records.withColumns({"_v": v}).withColumns({
        "predicted_ltv": F.round("_v", 2),
        "ltv_segment": value_tier(F.col("_v")),
        "ltv_method": F.lit("flat_36_month"),
    }).drop("_v")


def score_ltv_fallback(spark, base_dir) -> DataFrame:
    """Answer lifetime-value requests without a model."""
    return flat_ltv_answers(ltv_records(read_requests(spark, base_dir))).select(
        "request_id", "predicted_ltv", "ltv_segment", "ltv_method")


def churn_answers(records: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Probability, predicted class and risk band of valid typed records."""
    p = sigmoid(record_logit(F.col, weights))
    return (records.withColumn("churn_probability", p)
            .withColumn("churn_prediction", predicted_class(F.col("churn_probability")))
            .withColumn("risk_level", risk_level(F.col("churn_probability"))))


# --- reference SQL (DuckDB) stating what the jobs above return ------------------------------

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _typed_sql(name: str, kind: str) -> str:
    t = f"json_type(rec, '$.{name}')"
    s = f"json_extract_string(rec, '$.{name}')"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {s} END"
    if kind == "int":
        d = f"CAST(json_extract(rec, '$.{name}') AS DOUBLE)"
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.{name}') AS INTEGER) "
                f"WHEN {t} = 'DOUBLE' AND {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) "
                f"WHEN {t} = 'VARCHAR' AND regexp_matches(trim({s}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({s}) AS INTEGER) END")
    return (f"CASE WHEN {t} IN {_NUMBER_TYPES} THEN CAST(json_extract(rec, '$.{name}') AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_matches(trim({s}), '{_DECIMAL}') THEN CAST(trim({s}) AS DOUBLE) END")


def _rule_sql(name: str, kind: str) -> str:
    v = f"v_{name}"
    if kind == "string":
        return f"CASE WHEN {v} IS NULL THEN '{name}' END"
    if name == "SeniorCitizen":
        return f"CASE WHEN {v} IS NULL OR {v} NOT IN (0, 1) THEN '{name}' END"
    return f"CASE WHEN {v} IS NULL OR {v} < 0 THEN '{name}' END"


_FIELDS = [(n, k) for n, k in C.SCORING_FIELDS]

PAYLOAD_RECORDS_SQL = f"""
  WITH r AS (SELECT request_id, any_value(endpoint) AS endpoint, any_value(client_id) AS client_id,
                    any_value(received_at) AS received_at, any_value(payload) AS payload
             FROM score_requests GROUP BY request_id),
  v AS (SELECT *, json_valid(payload) AS ok FROM r),
  single AS (SELECT request_id, endpoint, client_id, received_at, 0 AS record_index, CAST(payload AS JSON) AS rec
             FROM v WHERE ok AND endpoint IN ('/predict', '/predict/ltv') AND json_type(payload) = 'OBJECT'),
  arrays AS (SELECT request_id, endpoint, client_id, received_at,
                    CAST(json_extract(payload, '$.customers') AS JSON[]) AS arr FROM v
             WHERE ok AND endpoint = '/predict/batch' AND json_type(payload) = 'OBJECT'
               AND json_type(payload, '$.customers') = 'ARRAY'),
  batch AS (SELECT request_id, endpoint, client_id, received_at, CAST(i - 1 AS INTEGER) AS record_index, arr[i] AS rec
            FROM arrays, range(1, len(arr) + 1) t(i)),
  recs AS (SELECT * FROM single UNION ALL SELECT * FROM batch),
  typed AS (SELECT request_id, endpoint, client_id, received_at, record_index, """ + ", ".join(
    f"{_typed_sql(n, k)} AS v_{n}" for n, k in _FIELDS) + """ FROM recs),
  checked AS (SELECT *, list_sort([e FOR e IN [""" + ", ".join(_rule_sql(n, k) for n, k in _FIELDS) + """]
                                   IF e IS NOT NULL]) AS errors FROM typed)"""

PARSED_RECORDS_SQL = (PAYLOAD_RECORDS_SQL + " SELECT request_id, endpoint, record_index, "
                      + ", ".join(f"v_{n} AS {n}" for n, _ in _FIELDS) + " FROM checked")

RECORD_VALIDATION_SQL = (PAYLOAD_RECORDS_SQL + " SELECT request_id, record_index, len(errors) = 0 AS valid, "
                         "errors FROM checked")

FLAT_LTV_ANSWERS_SQL = (PAYLOAD_RECORDS_SQL + """
  SELECT request_id, round(v_MonthlyCharges * greatest(36 - v_tenure, 0), 2) AS predicted_ltv,
         CASE WHEN v_MonthlyCharges * greatest(36 - v_tenure, 0) >= 3000 THEN 'High Value'
              WHEN v_MonthlyCharges * greatest(36 - v_tenure, 0) >= 1000 THEN 'Medium Value' ELSE 'Low Value' END
         AS ltv_segment, 'flat_36_month' AS ltv_method
  FROM checked WHERE endpoint = '/predict/ltv' AND len(errors) = 0""")

STREAMED_LTV_ANSWERS_SQL = FLAT_LTV_ANSWERS_SQL.replace(
    "SELECT request_id, round(", "SELECT request_id, client_id, CAST(received_at AS TIMESTAMP) AS received_at, round(")

_SERVICES = ["PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
             "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]
_RECORD_FEATURES = (
    "CASE WHEN v_tenure > 0 THEN coalesce(v_TotalCharges, 0.0) / v_tenure ELSE v_MonthlyCharges END AS avg_monthly_charge, "
    "CASE WHEN v_tenure BETWEEN 0 AND 6 THEN '0-6m' WHEN v_tenure BETWEEN 7 AND 12 THEN '6-12m' "
    "WHEN v_tenure BETWEEN 13 AND 24 THEN '12-24m' WHEN v_tenure BETWEEN 25 AND 48 THEN '24-48m' "
    "WHEN v_tenure BETWEEN 49 AND 72 THEN '48-72m' END AS tenure_group, "
    "CASE WHEN v_tenure > 24 THEN 1 ELSE 0 END AS is_long_term, ("
    + " + ".join(f"CASE WHEN v_{c} IN ('Yes', 'Fiber optic', 'DSL') THEN 1 ELSE 0 END" for c in _SERVICES)
    + ") AS total_services, "
    "CASE WHEN v_OnlineSecurity = 'Yes' AND v_TechSupport = 'Yes' THEN 1 ELSE 0 END AS has_premium_support, "
    "CASE WHEN v_tenure > 0 THEN v_MonthlyCharges / v_tenure ELSE v_MonthlyCharges END AS charge_tenure_ratio, "
    "CASE WHEN contains(lower(v_PaymentMethod), 'automatic') THEN 1 ELSE 0 END AS is_autopay, "
    "CASE WHEN v_StreamingTV = 'Yes' OR v_StreamingMovies = 'Yes' THEN 1 ELSE 0 END AS has_streaming")
_DERIVED = ["avg_monthly_charge", "charge_tenure_ratio", "total_services", "is_long_term", "has_premium_support",
            "is_autopay", "has_streaming"]
_TERM_OF_RECORD = (
    "CASE " + " ".join(f"WHEN w.term = '{c}' THEN coalesce(CAST(f.v_{c} AS DOUBLE), 0.0)"
                       for c in ["tenure", "MonthlyCharges", "TotalCharges", "SeniorCitizen"])
    + " " + " ".join(f"WHEN w.term = '{c}' THEN coalesce(CAST(f.{c} AS DOUBLE), 0.0)" for c in _DERIVED)
    + " WHEN position('=' IN w.term) > 0 THEN CASE WHEN (CASE split_part(w.term, '=', 1) "
    + " ".join(f"WHEN '{n}' THEN CAST(f.v_{n} AS VARCHAR)" for n, _ in _FIELDS)
    + " WHEN 'tenure_group' THEN f.tenure_group"
    + " END) = substr(w.term, position('=' IN w.term) + 1) THEN 1.0 ELSE 0.0 END ELSE 0.0 END")

ALIGNED_TERMS_SQL = (PAYLOAD_RECORDS_SQL + f""",
  f AS (SELECT *, {_RECORD_FEATURES} FROM checked),
  w AS (SELECT DISTINCT term FROM churn_model_weights WHERE model_name = 'linear_2026_01' AND term <> '(intercept)')
  SELECT f.request_id, f.record_index, list({_TERM_OF_RECORD} ORDER BY w.term) AS term_values
  FROM f, w GROUP BY f.request_id, f.record_index""")

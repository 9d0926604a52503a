"""Jobs scoring and explaining saved linear churn models over current customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentia import config as C
from retentia.functions.labels import risk_level
from retentia.operators import linear, segments
from retentia.operators.customers import with_ltv
from retentia.plans.customers import current_inputs
from retentia.plans.sqltext import CURRENT_FULL, RISK, SEGMENTED
from retentia.session import materialize, run_folder
from retentia.sources import store
from retentia.sources.tables import read_table


def model_weights(spark: SparkSession, base_dir: str, model: str = C.DEFAULT_LINEAR_MODEL) -> dict[str, float]:
    return linear.load_weights(read_table(spark, base_dir, "churn_model_weights"), model)


def score_churn_probability(spark, base_dir, model: str = C.DEFAULT_LINEAR_MODEL) -> DataFrame:
    """logit, churn probability and predicted class of every current customer."""
    return linear.score(current_inputs(spark, base_dir), model_weights(spark, base_dir, model))


def linear_attributions(spark, base_dir, model: str = C.DEFAULT_LINEAR_MODEL) -> DataFrame:
    """Per-customer, per-term contributions relative to the average current customer (log-odds)."""
    contrib, _ = linear.attributions(materialize(current_inputs(spark, base_dir)), model_weights(spark, base_dir, model))
    return contrib


def _ranked_importance(df: DataFrame, weights: dict, means: dict) -> DataFrame:
    imp = linear.importance(df, weights, means)
    w = Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("term").asc())
    return imp.withColumn("rank", F.row_number().over(w))


def attribution_importance(spark, base_dir, model: str = C.DEFAULT_LINEAR_MODEL, top: int = 20) -> DataFrame:
    """The terms with the largest mean absolute contribution, ranked."""
    df = materialize(current_inputs(spark, base_dir))
    weights = model_weights(spark, base_dir, model)
    _, means = linear.attributions(df, weights)
    ranked = _ranked_importance(df, weights, means).filter(F.col("rank") <= top)
    return ranked.select("term", F.col("mean_abs_contribution").alias("importance"), "rank")


def explain_churn_scores(spark, base_dir, model: str = C.DEFAULT_LINEAR_MODEL, output: str | None = None) -> DataFrame:
    """Every non-intercept term with its weight, mean absolute contribution and rank.

    The per-customer contribution table is written as a side output.
    """
    df = materialize(current_inputs(spark, base_dir))
    weights = model_weights(spark, base_dir, model)
    contrib, means = linear.attributions(df, weights)
    store.write(contrib, f"{output or run_folder(spark, 'explanations')}/contributions")
    return _ranked_importance(df, weights, means).select("term", "weight", "mean_abs_contribution", "rank")


def retention_target_list(spark, base_dir, k: int = 1000, model: str = C.DEFAULT_LINEAR_MODEL) -> DataFrame:
    """Retained current customers with the largest churn probability times lifetime value.

    A top-k: every partition keeps its own k best rows before one task merges them.
    """
    df = with_ltv(current_inputs(spark, base_dir).filter(F.col("Churn") == "No"))
    scored = linear.with_score(df, model_weights(spark, base_dir, model))
    scored = (scored.filter(F.col("total_ltv").isNotNull())
              .withColumn("value_at_risk", F.col("churn_probability") * F.col("total_ltv")))
    top = scored.orderBy(F.col("value_at_risk").desc(), F.col(C.ID).asc()).limit(k)
    w = Window.orderBy(F.col("value_at_risk").desc(), F.col(C.ID).asc())
    return top.select(C.ID, "churn_probability", "total_ltv", "value_at_risk",
                      F.row_number().over(w).alias("rank"))


def risk_by_ltv_segment(spark, base_dir, model: str = C.DEFAULT_LINEAR_MODEL) -> DataFrame:
    """Current customers by churn risk band and value segment."""
    df = materialize(with_ltv(current_inputs(spark, base_dir)))
    scored = linear.with_score(df, model_weights(spark, base_dir, model))
    both = (segments.quantile_segments(scored.select(C.ID, "churn_probability", "total_ltv"))
            .withColumn("risk_level", risk_level(F.col("churn_probability"))))
    return (both.groupBy("risk_level", "ltv_segment")
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("churn_probability").alias("avg_churn_probability"),
                 F.sum("total_ltv").alias("sum_total_ltv")))


# --- reference SQL (DuckDB) stating what the jobs above return ------------------------------

_NUMERIC_TERMS = {"tenure": "tenure", "MonthlyCharges": "m", "TotalCharges": "tf", "SeniorCitizen": "SeniorCitizen",
                  "avg_monthly_charge": "avg_monthly_charge", "charge_tenure_ratio": "charge_tenure_ratio",
                  "total_services": "total_services", "is_long_term": "is_long_term",
                  "has_premium_support": "has_premium_support", "is_autopay": "is_autopay",
                  "has_streaming": "has_streaming"}
_LEVEL_COLUMNS = ["gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
                  "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
                  "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod", "tenure_group"]

_TERM_VALUE = ("CASE WHEN w.term = '(intercept)' THEN 1.0 "
               + " ".join(f"WHEN w.term = '{t}' THEN coalesce(CAST(c.{col} AS DOUBLE), 0.0)"
                          for t, col in _NUMERIC_TERMS.items())
               + " WHEN position('=' IN w.term) > 0 THEN CASE WHEN (CASE split_part(w.term, '=', 1) "
               + " ".join(f"WHEN '{col}' THEN CAST(c.{col} AS VARCHAR)"
                          for col in _LEVEL_COLUMNS + list(_NUMERIC_TERMS))
               + " END) = substr(w.term, position('=' IN w.term) + 1) THEN 1.0 ELSE 0.0 END ELSE 0.0 END")

TERM_VALUES_SQL = (CURRENT_FULL + ", w AS (SELECT DISTINCT term, weight FROM churn_model_weights "
                   "WHERE model_name = 'linear_2026_01'), "
                   f"x AS (SELECT c.customerID, w.term, w.weight, {_TERM_VALUE} AS x FROM c2 c, w)")

LINEAR_CHURN_SCORES_SQL = TERM_VALUES_SQL + """
  SELECT customerID, sum(weight * x) AS logit, 1 / (1 + exp(-sum(weight * x))) AS churn_probability,
         CASE WHEN 1 / (1 + exp(-sum(weight * x))) > 0.5 THEN 1 ELSE 0 END AS churn_prediction
  FROM x GROUP BY customerID"""

_CONTRIBUTIONS = TERM_VALUES_SQL + """,
  mx AS (SELECT term, avg(x) AS xbar FROM x GROUP BY term),
  ct AS (SELECT x.customerID, x.term, x.weight, x.weight * (x.x - mx.xbar) AS contribution
         FROM x JOIN mx USING (term) WHERE x.term <> '(intercept)')"""

TERM_CONTRIBUTIONS_SQL = _CONTRIBUTIONS + " SELECT customerID, term, contribution FROM ct"

TERM_IMPORTANCE_SQL = _CONTRIBUTIONS + """,
  imp AS (SELECT term, any_value(weight) AS weight, avg(abs(contribution)) AS mean_abs_contribution FROM ct
          GROUP BY term)
  SELECT term, weight, mean_abs_contribution,
         CAST(row_number() OVER (ORDER BY mean_abs_contribution DESC, term ASC) AS INTEGER) AS rank FROM imp"""

TOP_TERMS_SQL = ("SELECT term, mean_abs_contribution AS importance, rank FROM (" + TERM_IMPORTANCE_SQL
                 + ") WHERE rank <= 20")

RETENTION_TARGETS_SQL = """
  WITH sc AS (""" + LINEAR_CHURN_SCORES_SQL + """), cur2 AS (""" + CURRENT_FULL + """ SELECT * FROM c2)
  SELECT sc.customerID, sc.churn_probability, cur2.total_ltv, sc.churn_probability * cur2.total_ltv AS value_at_risk,
         CAST(row_number() OVER (ORDER BY sc.churn_probability * cur2.total_ltv DESC, sc.customerID ASC) AS INTEGER)
         AS rank
  FROM sc JOIN cur2 USING (customerID) WHERE cur2.Churn = 'No' AND cur2.total_ltv IS NOT NULL
  ORDER BY value_at_risk DESC, customerID LIMIT 1000"""

RISK_VALUE_CROSS_SQL = """
  WITH sc AS (""" + LINEAR_CHURN_SCORES_SQL + """), sg AS (""" + SEGMENTED + """ SELECT * FROM seg)
  SELECT """ + RISK.format(p="sc.churn_probability") + """ AS risk_level, sg.ltv_segment, count(*) AS customers,
         avg(sc.churn_probability) AS avg_churn_probability, sum(sg.total_ltv) AS sum_total_ltv
  FROM sc JOIN sg USING (customerID) GROUP BY ALL"""

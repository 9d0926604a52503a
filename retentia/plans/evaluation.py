"""Jobs evaluating trained churn models from their holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia import config as C
from retentia.functions.labels import risk_level
from retentia.operators import evaluation as V
from retentia.operators.calibration import isotonic_rates
from retentia.operators.joins import bounded_broadcast
from retentia.plans.sqltext import RISK
from retentia.session import run_folder
from retentia.sources import store
from retentia.sources.tables import read_table

KEYS = ["run_id", "model_name"]


def _scores(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "holdout_scores")


def _catalog(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "model_catalog")


def confusion_matrix(spark, base_dir):
    return V.confusion_counts(_scores(spark, base_dir), KEYS, C.DECISION_THRESHOLD)


def classification_metrics(spark, base_dir):
    m = V.with_classification_metrics(V.confusion_counts(_scores(spark, base_dir), KEYS, C.DECISION_THRESHOLD))
    return m.select(*KEYS, "accuracy", "precision", "recall", "f1_score")


def roc_auc(spark, base_dir):
    return V.roc_auc(_scores(spark, base_dir), KEYS)


def _metrics(spark, base_dir, threshold=None) -> DataFrame:
    scores = _scores(spark, base_dir)
    if threshold is None:
        cat = _catalog(spark, base_dir).select(F.col("model_name").alias("_m"), "decision_threshold")
        scores = (scores.join(bounded_broadcast(cat), scores["model_name"] == cat["_m"], "left")
                  .withColumn("_t", F.coalesce(F.col("decision_threshold"), F.lit(C.DECISION_THRESHOLD)))
                  .drop("_m", "decision_threshold"))
        t = F.col("_t")
    else:
        t = threshold
    return V.evaluate(scores, KEYS, t)


def model_leaderboard(spark, base_dir):
    """One row per model of each run with its five metrics, ranked by recall."""
    m = _metrics(spark, base_dir, C.DECISION_THRESHOLD)
    ranked = V.rank_models(m, "run_id", "recall", _catalog(spark, base_dir))
    return ranked.select(*KEYS, *V.METRICS, F.col("rank").cast("int").alias("rank"))


def select_best_model(spark, base_dir, metric: str = "recall"):
    """Each run's best model by ``metric`` (ties: catalog position, then name)."""
    if metric not in V.METRICS:
        raise ValueError(f"metric must be one of {V.METRICS}")
    m = _metrics(spark, base_dir, C.DECISION_THRESHOLD)
    ranked = V.rank_models(m, "run_id", metric, _catalog(spark, base_dir)).filter(F.col("rank") == 1)
    return ranked.select("run_id", "model_name", F.lit(metric).alias("metric"), F.col(metric).alias("score"))


def evaluate_models(spark, base_dir) -> DataFrame:
    m = _metrics(spark, base_dir)
    ranked = V.rank_models(m, "run_id", "recall", _catalog(spark, base_dir))
    return ranked.select(*KEYS, "tn", "fp", "fn", "tp", *V.METRICS, (F.col("rank") == 1).alias("is_best"))


def evaluate_holdout_models(spark, base_dir, output: str | None = None):
    """Counts, metrics, ROC AUC and the best model by recall per run, at each model's catalog
    threshold; the metrics report is written per run."""
    ev = evaluate_models(spark, base_dir)
    folder = f"{output or run_folder(spark, 'model_evaluation')}/report"
    store.write(ev, folder, partitionBy="run_id")
    return store.read(spark, folder, schema=ev.schema).select(*ev.columns)


def write_metrics_reports(ev: DataFrame, folder: str) -> str:
    """Write one JSON line per model into a new generation of ``folder``, partitioned by run.

    Every line of one write carries the same ``generated_at``.
    """
    report = ev.select(*KEYS, *V.METRICS,
                       F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"),
                       F.current_timestamp().alias("generated_at"))
    return store.write(report, folder, fmt="json", partitionBy="run_id")


def read_metrics_reports(spark: SparkSession, folder: str) -> DataFrame:
    schema = ("model_name string, accuracy double, precision double, recall double, f1_score double, "
              "roc_auc double, confusion_matrix array<array<bigint>>, generated_at timestamp, run_id string")
    return store.read(spark, folder, fmt="json", schema=schema).select(
        "run_id", "model_name", *V.METRICS, "confusion_matrix", "generated_at")


def export_metrics_report(spark, base_dir, folder: str | None = None):
    """Write each run's model comparison as JSON lines and read the written lines back."""
    folder = folder or f"{run_folder(spark, 'metrics_report')}/report"
    write_metrics_reports(evaluate_models(spark, base_dir), folder)
    return read_metrics_reports(spark, folder)


def tune_decision_thresholds(spark, base_dir, miss_cost: float = 3.0):
    """Each model's cheapest churn threshold, where a missed churner costs ``miss_cost`` times a needless
    retention offer, with the cost at the threshold that the catalog declares (0.5 if it lists none)."""
    scores = _scores(spark, base_dir).where(~F.isnan("probability"))
    cat = _catalog(spark, base_dir).select(F.col("model_name").alias("_m"), "decision_threshold")
    declared = (scores.join(bounded_broadcast(cat), scores["model_name"] == cat["_m"], "left")
                .withColumn("_t", F.coalesce("decision_threshold", F.lit(C.DECISION_THRESHOLD))))
    counts = V.confusion_counts(declared, KEYS, F.col("_t"))
    return V.cheapest_thresholds(scores, KEYS, miss_cost).join(counts, KEYS).select(
        *KEYS, "threshold", "cost", "precision", "recall", (F.col("fn") * float(miss_cost) + F.col("fp")).alias("current_cost"))


def calibrate_churn_probabilities(spark, base_dir):
    """The real churn rate behind every score of each trained model, since class-balanced training
    overstates churn. Higher scores never get lower rates."""
    return isotonic_rates(_scores(spark, base_dir), KEYS)


def churn_risk_level(spark, base_dir):
    """Risk band of every holdout probability (unrounded)."""
    s = _scores(spark, base_dir).filter(F.col("probability").isNotNull())
    return s.select(*KEYS, C.ID, "probability", risk_level(F.col("probability")).alias("risk_level"))


# --- reference SQL (DuckDB) stating what the jobs above return ------------------------------

_COUNTS = """
  SELECT run_id, model_name,
         count_if(NOT coalesce(label = 1, false) AND NOT probability > {t}) AS tn,
         count_if(NOT coalesce(label = 1, false) AND probability > {t}) AS fp,
         count_if(coalesce(label = 1, false) AND NOT probability > {t}) AS fn,
         count_if(coalesce(label = 1, false) AND probability > {t}) AS tp
  FROM {src} WHERE probability IS NOT NULL GROUP BY run_id, model_name"""

CONFUSION_COUNTS_SQL = _COUNTS.format(t="0.5", src="holdout_scores")

_RATES = """
  SELECT *, CASE WHEN tn + fp + fn + tp > 0 THEN (tp + tn) / (tn + fp + fn + tp) ELSE 0 END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM ({counts})"""

_METRICS = "SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END " \
           "AS f1_score FROM ({rates})"

CLASS_ONE_METRICS_SQL = ("SELECT run_id, model_name, accuracy, precision, recall, f1_score FROM ("
                         + _METRICS.format(rates=_RATES.format(counts=CONFUSION_COUNTS_SQL)) + ")")

# Brute force over (positive, negative) pairs: exact, ties counted one half.
PAIRWISE_AUC_SQL = """
  WITH s AS (SELECT run_id, model_name, coalesce(label = 1, false) AS pos, probability FROM holdout_scores
             WHERE probability IS NOT NULL),
  g AS (SELECT run_id, model_name, count_if(pos) AS p, count_if(NOT pos) AS n FROM s GROUP BY ALL),
  w AS (SELECT a.run_id, a.model_name,
               sum(CASE WHEN a.probability > b.probability THEN 1.0 WHEN a.probability = b.probability THEN 0.5
                        ELSE 0 END) AS wins
        FROM s a JOIN s b ON a.run_id = b.run_id AND a.model_name = b.model_name AND a.pos AND NOT b.pos
        GROUP BY ALL)
  SELECT g.run_id, g.model_name, CASE WHEN g.p > 0 AND g.n > 0 THEN coalesce(w.wins, 0) / (g.p * g.n) END AS roc_auc
  FROM g LEFT JOIN w USING (run_id, model_name)"""

_ALL_METRICS = ("SELECT m.*, a.roc_auc FROM (" + _METRICS.format(rates=_RATES.format(counts="{counts}")) + ") m "
                "LEFT JOIN (" + PAIRWISE_AUC_SQL + ") a USING (run_id, model_name)")

_RANKED = """
  SELECT x.*, row_number() OVER (PARTITION BY run_id ORDER BY {metric} DESC NULLS LAST, c.position ASC NULLS LAST,
                                 x.model_name ASC) AS rnk
  FROM ({metrics}) x LEFT JOIN model_catalog c ON c.model_name = x.model_name"""

LEADERBOARD_SQL = ("SELECT run_id, model_name, accuracy, precision, recall, f1_score, roc_auc, CAST(rnk AS INTEGER) "
                   "AS rank FROM (" + _RANKED.format(metric="recall", metrics=_ALL_METRICS.format(
                       counts=CONFUSION_COUNTS_SQL)) + ")")

BEST_BY_RECALL_SQL = ("SELECT run_id, model_name, 'recall' AS metric, recall AS score FROM ("
                      + _RANKED.format(metric="recall", metrics=_ALL_METRICS.format(counts=CONFUSION_COUNTS_SQL))
                      + ") WHERE rnk = 1")

_WITH_THRESHOLD = ("(SELECT h.*, coalesce(c.decision_threshold, 0.5) AS thr FROM holdout_scores h "
                   "LEFT JOIN model_catalog c ON c.model_name = h.model_name)")

HOLDOUT_EVALUATION_SQL = ("SELECT run_id, model_name, tn, fp, fn, tp, accuracy, precision, recall, f1_score, roc_auc, "
                          "rnk = 1 AS is_best FROM (" + _RANKED.format(
                              metric="recall", metrics=_ALL_METRICS.format(
                                  counts=_COUNTS.format(t="thr", src=_WITH_THRESHOLD))) + ")")

METRICS_REPORT_SQL = ("SELECT run_id, model_name, accuracy, precision, recall, f1_score, roc_auc, "
                      "[[tn, fp], [fn, tp]] AS confusion_matrix FROM (" + HOLDOUT_EVALUATION_SQL + ")")

RISK_BANDS_SQL = ("SELECT run_id, model_name, customerID, probability, " + RISK.format(p="probability")
                  + " AS risk_level FROM holdout_scores WHERE probability IS NOT NULL")

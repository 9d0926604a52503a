"""Stream jobs run to completion over the request log table (``trigger(availableNow=True)``).

Each run uses a fresh sink and checkpoint below the shared folder; calling the ``start_*``
functions of ``retentia.streaming.requests`` with a fixed sink and checkpoint instead gives a
long-running, restartable service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentia import config as C
from retentia.operators import linear
from retentia.session import run_folder
from retentia.sources.tables import read_table, table_path
from retentia.streaming import requests as S


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def score_request_stream(spark: SparkSession, base_dir: str, model: str = C.DEFAULT_LINEAR_MODEL) -> DataFrame:
    """Scores of every valid record; rejects and batch summaries land in the same sink."""
    weights = linear.load_weights(read_table(spark, base_dir, "churn_model_weights"), model)
    run = run_folder(spark, "request_stream")
    _run(S.start_outcome_stream(spark, table_path(base_dir, "score_requests"), f"{run}/sink",
                                f"{run}/checkpoint", weights))
    return S.read_scores(spark, f"{run}/sink")


def stream_request_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected request or record with its reason."""
    run = run_folder(spark, "request_quarantine")
    _run(S.start_outcome_stream(spark, table_path(base_dir, "score_requests"), f"{run}/sink",
                                f"{run}/checkpoint", {}, kinds=("reject",)))
    return S.read_quarantine(spark, f"{run}/sink")


def stream_ltv_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat-horizon value and tier of every valid lifetime-value request."""
    run = run_folder(spark, "ltv_stream")
    _run(S.start_ltv_stream(spark, table_path(base_dir, "score_requests"), f"{run}/sink", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/sink")

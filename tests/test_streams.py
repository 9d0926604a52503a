"""Request streams: the final output equals the batch result over the whole log, however the
log is split into micro-batches, stopped and restarted, with retries spread across batches."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from retentia.operators import linear
from retentia.plans import requests as RQ
from retentia.sources.tables import read_requests, read_table
from retentia.streaming import requests as S


@pytest.fixture(scope="module")
def log_files(spark, sf01):
    """The request log as four files; copies of a retried request often land in different files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reqs = read_requests(spark, sf01)
    parts = []
    for i in range(4):
        part = os.path.join(folder, f"part{i}")
        reqs.filter(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(4)) == i).coalesce(1).write.parquet(part)
        parts.append(part)
    return folder, parts


def _stage(spark, parts, dest):
    """Copy the given parts into the watched folder as plain files."""
    for p in parts:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(dest)


def test_outcome_stream_survives_restart(spark, sf01, log_files):
    folder, parts = log_files
    weights = linear.load_weights(read_table(spark, sf01, "churn_model_weights"), "linear_2026_01")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    watched, sink, ckpt = f"{run}/in", f"{run}/sink", f"{run}/ckpt"
    _stage(spark, parts[:2], watched)
    q = S.start_outcome_stream(spark, watched, sink, ckpt, weights, max_files_per_trigger=1)
    q.awaitTermination()
    _stage(spark, parts[2:], watched)
    q = S.start_outcome_stream(spark, watched, sink, ckpt, weights, max_files_per_trigger=2)
    q.awaitTermination()
    q = S.start_outcome_stream(spark, watched, sink, ckpt, weights)  # nothing new: no copies
    q.awaitTermination()

    whole = S.batch_outcomes(spark.read.parquet(watched), weights)
    assert_same(S.read_scores(spark, sink),
                whole.filter("kind = 'score'").select("request_id", "record_index", "churn_probability",
                                                      "churn_prediction", "risk_level").toPandas())
    assert_same(S.read_quarantine(spark, sink),
                whole.filter("kind = 'reject'").select("request_id", "client_id", "record_index", "reason",
                                                       "errors").toPandas())
    summaries = S.read_batch_summaries(spark, sink)
    assert_same(summaries, RQ.batch_request_summary(spark, sf01).toPandas())


def test_scores_equal_batch_scoring(spark, sf01):
    from retentia.plans.streams import score_request_stream
    from retentia.sources.requests import dedupe_requests, record_rows
    weights = linear.load_weights(read_table(spark, sf01, "churn_model_weights"), "linear_2026_01")
    batch = RQ.churn_answers(record_rows(dedupe_requests(read_requests(spark, sf01))).filter("valid"), weights)
    assert_same(score_request_stream(spark, sf01),
                batch.select("request_id", "record_index", "churn_probability", "churn_prediction",
                             "risk_level").toPandas())


def test_quarantine_reasons(spark, sf01):
    from retentia.plans.streams import stream_request_quarantine
    q = stream_request_quarantine(spark, sf01)
    reasons = {r.reason for r in q.select("reason").distinct().collect()}
    assert reasons <= {"invalid_json", "bad_shape", "invalid_record"}
    shapes = q.filter("reason <> 'invalid_record'")
    assert shapes.filter("record_index <> -1 OR size(errors) <> 0").count() == 0
    bad = q.filter("reason = 'invalid_record'")
    assert bad.filter("record_index < 0 OR size(errors) = 0").count() == 0


def test_ltv_stream_restart(spark, sf01, log_files):
    folder, parts = log_files
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    watched, sink, ckpt = f"{run}/in", f"{run}/sink", f"{run}/ckpt"
    _stage(spark, parts[:2], watched)
    S.start_ltv_stream(spark, watched, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    _stage(spark, parts[2:], watched)
    S.start_ltv_stream(spark, watched, sink, ckpt).awaitTermination()
    expected = RQ.flat_ltv_answers(RQ.ltv_records(spark.read.parquet(watched)))
    assert_same(spark.read.parquet(sink),
                expected.select("request_id", "client_id", "received_at", "predicted_ltv", "ltv_segment",
                                "ltv_method").toPandas())


def test_bounded_dedup_state_with_generous_horizon(spark, sf01, log_files):
    """With a horizon wider than any arrival delay, watermark-bounded de-duplication is exact."""
    folder, parts = log_files
    weights = linear.load_weights(read_table(spark, sf01, "churn_model_weights"), "linear_2026_01")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    watched, sink, ckpt = f"{run}/in", f"{run}/sink", f"{run}/ckpt"
    _stage(spark, parts, watched)
    S.start_outcome_stream(spark, watched, sink, ckpt, weights, max_files_per_trigger=2,
                           dedup_horizon="1000 days").awaitTermination()
    whole = S.batch_outcomes(spark.read.parquet(watched), weights)
    assert_same(S.read_scores(spark, sink),
                whole.filter("kind = 'score'").select("request_id", "record_index", "churn_probability",
                                                      "churn_prediction", "risk_level").toPandas())


def test_outcomes_of_a_stream_without_any(spark):
    from retentia.streaming.requests import read_quarantine, read_scores
    sink = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sink"
    assert read_scores(spark, sink).count() == 0 and read_quarantine(spark, sink).count() == 0

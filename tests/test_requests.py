"""Request-log jobs: parsing, validation and value answers against an independent DuckDB JSON
implementation; batch summaries against the per-record path."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same, reference
from retentia.operators import linear
from retentia.plans import requests as RQ
from retentia.sources.requests import dedupe_requests, record_rows
from retentia.sources.tables import read_requests, read_table

CASES = [
    (RQ.parse_score_requests, RQ.PARSED_RECORDS_SQL),
    (RQ.validate_customer_records, RQ.RECORD_VALIDATION_SQL),
    (RQ.score_ltv_fallback, RQ.FLAT_LTV_ANSWERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_matches_reference(spark, request, dataset, job, sql):
    base = request.getfixturevalue(dataset)
    assert_same(job(spark, base), reference(base, sql))


def _made_up_requests(spark):
    # Made-up request bodies covering the odd shapes a caller can send.
    good = ('{"gender": "Female", "SeniorCitizen": 0, "Partner": "Yes", "Dependents": "No", "tenure": 12, '
            '"PhoneService": "Yes", "MultipleLines": "No", "InternetService": "Fiber optic", "OnlineSecurity": "No", '
            '"OnlineBackup": "Yes", "DeviceProtection": "No", "TechSupport": "No", "StreamingTV": "No", '
            '"StreamingMovies": "No", "Contract": "Month-to-month", "PaperlessBilling": "Yes", '
            '"PaymentMethod": "Electronic check", "MonthlyCharges": 70.35, "TotalCharges": 844.2}')
    texty = good.replace('"tenure": 12', '"tenure": " 12 "').replace('"MonthlyCharges": 70.35', '"MonthlyCharges": "70.35"')
    bad = good.replace('"SeniorCitizen": 0', '"SeniorCitizen": 2').replace('"gender": "Female"', '"gender": 5')
    frac = good.replace('"tenure": 12', '"tenure": 12.5')
    rows = [
        (1, "/predict", good), (2, "/predict", texty), (3, "/predict", bad), (4, "/predict", frac),
        (5, "/predict", "[]"), (6, "/predict", "null"), (7, "/predict", '{"gender": "Male"'),
        (8, "/predict/batch", '{"customers": [' + good + ', 7, ' + bad + ']}'),
        (9, "/predict/batch", '{"records": [' + good + ']}'), (10, "/predict/batch", '{"customers": []}'),
        (11, "/predict/ltv", good), (1, "/predict", good),
    ]
    return spark.createDataFrame(
        [(i, None, None, "test-client", e, None, p) for i, e, p in rows],
        "request_id bigint, received_at timestamp, sent_at timestamp, client_id string, endpoint string, "
        "customer_ref string, payload string")


def test_record_rules_on_made_up_bodies(spark):
    rows = {(r.request_id, r.record_index): r for r in record_rows(dedupe_requests(_made_up_requests(spark))).collect()}
    assert set(rows) == {(1, 0), (2, 0), (3, 0), (4, 0), (8, 0), (8, 1), (8, 2), (11, 0)}
    assert rows[(1, 0)].valid and rows[(1, 0)].tenure == 12 and rows[(1, 0)].MonthlyCharges == 70.35
    assert rows[(2, 0)].valid and rows[(2, 0)].tenure == 12 and rows[(2, 0)].MonthlyCharges == 70.35
    assert rows[(3, 0)].errors == ["SeniorCitizen", "gender"]
    assert rows[(4, 0)].errors == ["tenure"]
    assert len(rows[(8, 1)].errors) == 19
    assert rows[(8, 0)].valid and not rows[(8, 2)].valid


def test_batch_summary_matches_record_path(spark, sf01):
    weights = linear.load_weights(read_table(spark, sf01, "churn_model_weights"), "linear_2026_01")
    got = RQ.batch_request_summary(spark, sf01)
    reqs = dedupe_requests(read_requests(spark, sf01))
    recs = record_rows(reqs.filter(F.col("endpoint") == "/predict/batch"), ["request_id", "client_id"])
    scored = RQ.churn_answers(recs.filter("valid"), weights)
    ok = reqs.filter(F.col("endpoint") == "/predict/batch").join(
        RQ.batch_request_summary(spark, sf01).select("request_id"), "request_id")
    counts = recs.groupBy("request_id").agg(F.count("*").alias("n"), F.count_if(~F.col("valid")).alias("bad"))
    probs = scored.groupBy("request_id").agg(
        F.count_if(F.col("churn_probability") > 0.5).alias("hi"), F.count_if(F.col("churn_probability") >= 0.7).alias("band"),
        F.avg("churn_probability").alias("avg"))
    expected = (ok.select("request_id", "client_id").join(counts, "request_id", "left").join(probs, "request_id", "left")
                .select("request_id", "client_id", F.coalesce("n", F.lit(0)).cast("int").alias("total_customers"),
                        F.coalesce("bad", F.lit(0)).cast("int").alias("rejected_records"),
                        F.coalesce("hi", F.lit(0)).cast("int").alias("high_risk_count"),
                        F.coalesce("band", F.lit(0)).cast("int").alias("high_band_count"),
                        F.col("avg").alias("avg_churn_probability")))
    assert_same(got, expected.toPandas())


def test_record_scores_match_table_scoring(spark, sf01):
    """A record scores the same through the record path and through the customer-table path."""
    from retentia.operators.customers import with_model_numbers
    weights = linear.load_weights(read_table(spark, sf01, "churn_model_weights"), "linear_2026_01")
    recs = record_rows(dedupe_requests(read_requests(spark, sf01))).filter("valid")
    via_records = RQ.churn_answers(recs, weights).select("request_id", "record_index", "churn_probability")
    as_table = with_model_numbers(recs.withColumn("customerID", F.concat_ws("/", "request_id", "record_index")))
    via_table = linear.with_score(as_table, weights).select("request_id", "record_index", "churn_probability")
    assert_same(via_records, via_table.toPandas())


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_aligned_terms(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    assert_same(RQ.align_to_training_columns(spark, base), reference(base, RQ.ALIGNED_TERMS_SQL))


def test_a_payload_is_exactly_one_json_value(spark):
    from retentia.sources.requests import with_payload_records
    # made-up payloads
    wanted = {'{"a":1}': "ok", ' {"a":1} ': "ok", '{"a":1,"a":2}': "ok", '{"a":1} xyz': "invalid_json", '{"a":1}{"b":2}': "invalid_json",
              '{"a":1},{"b":2}': "invalid_json", "1],[2": "invalid_json", "": "invalid_json", "null": "bad_shape", "[]": "bad_shape"}
    df = spark.createDataFrame([("/predict", p) for p in wanted], "endpoint string, payload string")
    assert {r.payload: r._status for r in with_payload_records(df).collect()} == wanted


@pytest.mark.parametrize("job", [RQ.parse_score_requests, RQ.validate_customer_records, RQ.batch_request_summary, RQ.score_ltv_fallback])
def test_payloads_are_parsed_once_and_not_shuffled(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") + plan.count("parse_json") == 1, plan
    assert "payload" not in plan[:plan.index("Aggregate")]      # nothing above the de-duplication reads it

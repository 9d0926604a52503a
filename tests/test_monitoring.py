"""Live quality, drift and thresholds against brute force. All requests, snapshots and scores are made up."""

import collections
import datetime as dt
import json
import math
import random

import pytest

from retentia import config as C
from retentia.operators import drift, linear
from retentia.operators.running import running_totals
from retentia.plans import evaluation, monitoring
from retentia.plans.requests import record_logit
from retentia.sources.requests import record_rows
from retentia.sources.tables import EXTRACT_SCHEMA, REQUEST_SCHEMA, read_requests, read_table


def test_running_totals(spark):
    r = random.Random(1)
    rows = [(None if k % 5 == 0 else k % 2, v, r.randrange(9)) for k, v in enumerate(r.sample(range(10**6), 4000))]
    df = spark.createDataFrame(rows, "k int, v long, n long").repartition(6)
    seen = collections.Counter()
    expected = {}
    for k, v, n in sorted(rows, key=lambda x: x[1]):
        expected[k, v] = seen[k]
        seen[k] += n
    found = running_totals(df, ["k"], "v", "n").collect()
    assert {(x["k"], x["v"]): x["n_before"] for x in found} == expected and len(found) == len(rows)
    assert all(x["n_total"] == seen[x["k"]] for x in found)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_tuned_thresholds_never_cost_more(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    rows = evaluation.tune_decision_thresholds(spark, base).collect()
    assert len(rows) == read_table(spark, base, "holdout_scores").select("run_id", "model_name").distinct().count()
    assert all(r["cost"] <= r["current_cost"] for r in rows)


def test_distances_equal_brute_force(spark):
    r = random.Random(3)
    groups = {"same": [1.0, 2.0, 2.0, 5.0] * 3, "shifted": [2.5, 9.0, 2.0], "far": [100.0], "random": [float(r.randrange(8)) for _ in range(50)]}
    people = [1.0, 2.0, 2.0, 5.0]
    count = lambda rows: collections.Counter(rows)
    table = lambda kind: (spark.createDataFrame([(g, "f", v, n) for g, values in groups.items() for v, n in count(values).items()], "g string, field string, value double, n long")
                          .selectExpr("g", "field", f"cast(value as {kind}) value", "n"),
                          spark.createDataFrame([("f", v, n) for v, n in count(people).items()], "field string, value double, n long").selectExpr("field", f"cast(value as {kind}) value", "n"))
    numbers = {x["g"]: x["distance"] for x in drift.number_distance(*table("double"), "g").collect()}
    texts = {x["g"]: x["distance"] for x in drift.text_distance(*table("string"), "g").collect()}
    for g, values in groups.items():
        share = lambda rows, test: sum(map(test, rows)) / len(rows)
        every = set(values) | set(people)
        assert numbers[g] == pytest.approx(max(abs(share(values, lambda x: x <= v) - share(people, lambda x: x <= v)) for v in every), abs=1e-12)
        assert texts[g] == pytest.approx(sum(abs(share(values, lambda x: x == v) - share(people, lambda x: x == v)) for v in every) / 2, abs=1e-12)
    assert numbers["same"] == texts["same"] == 0 and texts["far"] == 1


def _made_up_service(spark, folder, seed):
    """A request log and snapshots with late, early, repeated and conflicting rows, written as tables."""
    r = random.Random(seed)
    day = lambda k: dt.datetime(2026, 1, 1) + dt.timedelta(hours=k)
    record = lambda: {n: (r.randrange(2) if n == "SeniorCitizen" else r.randrange(70)) if kind == "int" else r.randrange(9000) / 100 if kind != "string"
                      else r.choice(["Yes", "No", "Month-to-month", "Fiber optic"]) for n, kind in C.SCORING_FIELDS}
    requests = []
    for k in range(600):
        body = record() | ({"gender": None} if k % 11 == 0 else {})
        at = day(r.choice([0, 24 * 30, 24 * 31, r.randrange(24 * 90)]))
        requests.append((k, at, None, r.choice("ab"), r.choice(["/predict", "/predict", "/predict", "/predict/ltv"]), r.choice([None, "c1", *(f"c{x}" for x in range(45))]), json.dumps(body)))
    requests += requests[:20]
    snapshots = []
    for c in range(40):
        for _ in range(r.randrange(7)):
            snapshots.append({"customerID": f"c{c}" + r.choice(["", "", "", " "]), "as_of": day(r.choice([0, 24 * 30, r.randrange(24 * 120)])),
                              "loaded_at": day(9999), "source_file": "f", "Churn": r.choice(["Yes", "No", "No", "No", "yes", None])})
    spark.createDataFrame(requests, REQUEST_SCHEMA).write.parquet(f"{folder}/score_requests.parquet")
    spark.createDataFrame([tuple(s.get(f.name) for f in EXTRACT_SCHEMA.fields) for s in snapshots], EXTRACT_SCHEMA).write.parquet(f"{folder}/subscriber_extract.parquet")
    return {x[0]: x for x in requests}.values(), snapshots


def test_live_quality_equals_brute_force(spark, tmp_path, sf001):
    requests, snapshots = _made_up_service(spark, str(tmp_path), 4)
    weights = read_table(spark, sf001, "churn_model_weights")
    weights.write.parquet(f"{tmp_path}/churn_model_weights.parquet")
    models = sorted({x["model_name"] for x in weights.collect()})
    logits = record_rows(read_requests(spark, str(tmp_path))).where("valid").select(
        "request_id", *[record_logit(lambda n: monitoring.F.col(n), linear.load_weights(weights, m)).alias(m) for m in models]).collect()
    valid = {x["request_id"]: x for x in logits}
    latest = {}
    for i, at, _, _, endpoint, ref, _ in requests:
        if endpoint != "/predict" or ref is None or i not in valid:
            continue
        own = [s for s in snapshots if s["customerID"] == ref]
        later = {s["Churn"] for s in own if s["as_of"] > at}
        if any(s["Churn"] == "Yes" and s["as_of"] <= at for s in own) or not later & {"Yes", "No"}:
            continue
        latest[ref, at.month] = max(latest.get((ref, at.month), (dt.datetime.min,)), (at, i, "Yes" in later))
    found = {(x["model_name"], x["month"].month): x for x in monitoring.live_model_quality(spark, str(tmp_path)).collect()}
    assert set(found) == {(m, month) for m in models for _, month in latest} and len(latest) > 20
    for (m, month), got in found.items():
        p = [(1 / (1 + math.exp(-valid[i][m])), y) for (_, mm), (_, i, y) in latest.items() if mm == month]
        yes, no = [round(x, 4) for x, y in p if y], [round(x, 4) for x, y in p if not y]
        hits, said = sum(y and x > 0.5 for x, y in p), sum(x > 0.5 for x, _ in p)
        auc = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no)) if yes and no else None
        expected = (len(p), len(yes), sum(round(x, 4) for x, _ in p) / len(p), len(yes) / len(p), hits / said if said else 0, hits / len(yes) if yes else 0, auc)
        assert tuple(got)[2:] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_drift_of_clients(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    rows = monitoring.request_drift_by_client(spark, base).collect()
    records = record_rows(read_requests(spark, base), ["request_id", "client_id"]).where("valid")
    sizes = {x["client_id"]: x["count"] for x in records.groupBy("client_id").count().collect()}
    assert {(x["client_id"], x["field"]) for x in rows} == {(c, f) for c in sizes for f, _ in C.SCORING_FIELDS} and len(rows) == 19 * len(sizes)
    assert all(x["records"] == sizes[x["client_id"]] and 0 <= x["distance"] <= 1 for x in rows)

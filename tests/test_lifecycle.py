"""Histories, calibrated rates, risk changes, hotspots and observed retention against plain Python.

Small tables in here are made up for the tests.
"""

import collections
import itertools
import math
import random
import tempfile
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from retentia import config as C
from retentia.operators import calibration, hotspots
from retentia.operators.customers import with_model_numbers
from retentia.operators.snapshots import current_rows
from retentia.plans import customers, evaluation, lifecycle, linear
from retentia.sources.tables import read_extract


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def same(a, b) -> bool:
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)


def states(row) -> list:
    return [row[c] for c in lifecycle.HISTORY_COLUMNS]


def test_history_follows_the_snapshots(spark, base):
    extract = read_extract(spark, base)
    snapshots = collections.defaultdict(list)
    for r in current_rows(extract, C.ID, C.AS_OF).collect():
        snapshots[r[C.ID]].append(r)
    expected = []
    for rows in snapshots.values():
        rows.sort(key=lambda r: r[C.AS_OF])
        starts = [r for k, r in enumerate(rows) if not k or not all(map(same, states(rows[k - 1]), states(r)))]
        expected += [(r[C.ID], r[C.AS_OF], end and end[C.AS_OF], states(r)) for r, end in itertools.zip_longest(starts, starts[1:])]

    def check(found):
        found = {(r[C.ID], r["valid_from"]): r for r in found.collect()}
        assert len(found) == len(expected)
        for who, start, end, values in expected:
            assert found[who, start]["valid_to"] == end and all(map(same, states(found[who, start]), values))

    check(lifecycle.build_customer_history(spark, base))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    late = F.pmod(F.xxhash64(C.ID, C.AS_OF, C.LOADED_AT), F.lit(3))
    for part in (2, 0, 1, 0):      # in any order, and one load twice
        found = lifecycle.load_history(extract.where(late == part), folder)
    check(found)


def test_pooled_rates():
    r = random.Random(4)
    for _ in range(200):
        sizes = [r.randint(1, 4) for _ in range(r.randint(0, 9))]
        hits = [r.randint(0, n) for n in sizes]
        first = calibration.pool(sizes, hits)
        for k in range(len(sizes)):
            of = [j for j in range(len(sizes)) if first[j] == first[k]]
            exact = max(min(Fraction(sum(hits[a:b]), sum(sizes[a:b])) for b in range(k + 1, len(sizes) + 1)) for a in range(k + 1))
            assert Fraction(sum(hits[j] for j in of), sum(sizes[j] for j in of)) == exact


def test_calibrated_rates_over_many_ranges(spark):
    r = random.Random(5)
    rows = [(g, int(r.random() < p * p) if r.random() < 0.9 else None, p) for g in ("a", None) for p in (round(r.random(), 3) for _ in range(4000))]
    rows += [("a", 1, None), ("a", 1, float("nan")), ("b", 0, 0.5)]
    found = calibration.isotonic_rates(spark.createDataFrame(rows, "g string, label int, probability double").repartition(4), ["g"]).collect()
    for g in ("a", "b", None):
        count = collections.defaultdict(lambda: [0, 0])
        for h, y, p in rows:
            if h == g and p is not None and p == p:
                count[p][0] += 1
                count[p][1] += y == 1
        scores = sorted(count)
        first = calibration.pool([count[p][0] for p in scores], [count[p][1] for p in scores])
        total = collections.defaultdict(lambda: [0, 0])
        for k, p in zip(first, scores):
            total[k][0] += count[p][0]
            total[k][1] += count[p][1]
        expected = {p: (*count[p], total[k][1] / total[k][0]) for k, p in zip(first, scores)}
        got = {x["probability"]: (x["rows"], x["churned"], x["calibrated_probability"]) for x in found if x["g"] == g}
        assert got == expected


def test_calibration_keeps_the_number_of_churners(spark, base):
    rows = evaluation.calibrate_churn_probabilities(spark, base)
    sums = rows.groupBy("run_id", "model_name").agg(F.sum(F.col("rows") * F.col("calibrated_probability")).alias("x"), F.sum("churned").alias("y")).collect()
    assert sums and all(r["x"] == pytest.approx(r["y"]) for r in sums)


@pytest.mark.parametrize("percent", [1.0, 4.0])
def test_hotspots_equal_trying_every_group(spark, percent):
    r = random.Random(6)
    rows = []
    for _ in range(1500):
        a, b, c, d = r.choice("xyz"), r.choice(["u", "v", None]), r.randrange(9), r.choice(["é", "z=1", "Z"])
        rows.append((a, b, c, d, int(r.random() < (0.7 if (a, b) == ("x", "u") else 0.2))))
    names = ["a", "b", "c", "d"]
    found = hotspots.find_hotspots(spark.createDataFrame(rows, "a string, b string, c int, d string, label int"), names, percent).collect()
    count = collections.defaultdict(lambda: [0, 0])
    for *values, y in rows:
        items = [f"{n}={v}" for n, v in zip(names, values) if v is not None]
        for k in range(4):
            for group in itertools.combinations(sorted(items, key=str.encode), k):
                count[group][0] += 1
                count[group][1] += y
    rate = {g: Fraction(y, n) for g, (n, y) in count.items()}
    expected = {g: (n, y, float(rate[g]), float(rate[g] / rate[()])) for g, (n, y) in count.items()
                if g and 100 * n >= percent * len(rows) and all(rate[g] > rate[p] for p in itertools.combinations(g, len(g) - 1))}
    got = {tuple(x for x in tuple(r)[:3] if x is not None): tuple(r)[3:] for r in found}
    assert got.keys() == expected.keys() and all(got[g] == pytest.approx(expected[g]) for g in got) and len(got) > 10
    none = spark.createDataFrame([], "a string, b string, c int, d string, label int")
    assert hotspots.find_hotspots(none, names, percent).count() == 0


def test_hotspots_of_customers(spark, base):
    rows = lifecycle.find_churn_hotspots(spark, base).collect()
    assert all(r["attribute_1"] and (r["attribute_2"] or r["churn_uplift"] > 1) for r in rows)


def test_value_by_observed_retention(spark, base):
    curve = collections.defaultdict(dict)
    for r in lifecycle.retention_curve_by_contract(spark, base).collect():
        curve[r["Contract"]][r["tenure"]] = r["retained_share"]
    found = {r[C.ID]: r for r in lifecycle.ltv_from_observed_retention(spark, base).collect()}
    kept = customers.current_customers(spark, base).where("Churn = 'No'").collect()
    assert len(found) == len(kept)
    for r in kept:
        t, got, shares = r["tenure"], found[r[C.ID]], curve.get(r["Contract"], {})
        months = None
        if r["Contract"] is not None and t is not None and t >= 0:
            now, months = shares[t], 0.0
            for u in range(t, t + 36):
                now = shares.get(u, now)
                months += now / shares[t]
        monthly = r["MonthlyCharges"] if r["MonthlyCharges"] == r["MonthlyCharges"] else None
        predicted = None if months is None or monthly is None else monthly * months
        assert got["expected_months"] == (months if months is None else pytest.approx(months))
        assert got["predicted_ltv"] == (predicted if predicted is None else pytest.approx(predicted))
        assert got["total_ltv"] == (None if predicted is None else pytest.approx(monthly * t + predicted))


def test_risk_changes_explain_the_rise(spark, base):
    weights = linear.model_weights(spark, base)
    rows = with_model_numbers(current_rows(read_extract(spark, base), C.ID, C.AS_OF)).collect()
    latest = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r[C.AS_OF], reverse=True):
        latest[r[C.ID]].append(r.asDict())

    def value(row, term):
        if term == C.INTERCEPT_TERM:
            return 1.0
        column, _, level = term.partition("=")
        return float(str(row.get(column)) == level) if level else float(row.get(column) or 0)

    found = {r[C.ID]: r for r in lifecycle.explain_risk_changes(spark, base).collect()}
    risen = set()
    for who, (now, *older) in latest.items():
        if now[C.TARGET] == "No" and older:
            change = {t: w * value(now, t) - w * value(older[0], t) for t, w in weights.items()}
            if sum(change.values()) > 1e-9:
                risen.add(who)
                assert found[who]["main_change"] == pytest.approx(max(change.values()))
                assert change[found[who]["main_term"]] == pytest.approx(max(change.values()))
                assert found[who]["churn_probability"] >= found[who]["previous_probability"]
    assert found.keys() == risen

"""Operator laws and boundary cases, checked against brute force on small inputs."""

import math
import tempfile

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retentia import config as C
from retentia.functions.features import with_features
from retentia.functions.ltv import ltv_exprs
from retentia.operators import encoding, profiling, snapshots
from retentia.operators.quantiles import exact_quantiles
from retentia.plans import customers as CU
from retentia.plans import extract as X
from retentia.sources import csv as csv_io
from retentia.sources.tables import EXTRACT_SCHEMA, read_extract


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e3, 1e3)), min_size=0, max_size=60),
       st.sampled_from([2, 10, 1000]))
def test_exact_quantiles_match_numpy(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.2, 0.25, 0.5, 0.75, 0.8, 1.0]
    got = exact_quantiles(df, ["x"], probs, bins=bins)["x"]
    clean = np.array([v for v in values if v is not None])
    assert got["count"] == len(clean)
    if len(clean) == 0:
        assert got["quantiles"] == [None] * len(probs)
        return
    for q, g in zip(probs, got["quantiles"]):
        assert math.isclose(g, float(np.percentile(clean, q * 100)), rel_tol=1e-9, abs_tol=1e-9)


def test_quantiles_of_extreme_values(spark):
    """Ranges wider than any number, infinities, neighbouring doubles and tiny values among huge ones."""
    values = [-math.inf, -1.7e308, -1.0, 5e-324, 1e-323, 1.5e-323, 1.0, math.nextafter(1.0, 2.0), 3.0, 1.7e308, math.inf, math.inf]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (math.nan,)], "x double")
    probs = [k / (len(values) - 1) for k in range(len(values))]
    for bins in (2, 1000):
        got = exact_quantiles(df, ["x"], probs, bins=bins, median_as_mean=False)["x"]
        assert got["count"] == len(values)
        exact = [round(q * (len(values) - 1), 9).is_integer() and q * (len(values) - 1) % 1 == 0 for q in probs]
        assert [g for g, e in zip(got["quantiles"], exact) if e] == [v for v, e in zip(values, exact) if e]


def test_quantile_fixture_values(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (40.0,), (1000.0,)], "x double")
    lo, hi = exact_quantiles(df, ["x"], [0.2, 0.8])["x"]["quantiles"]
    assert math.isclose(lo, 18.0) and math.isclose(hi, 232.0)
    seg = {r.x: r.s for r in CU.segments.quantile_segments(df, "x", "s").collect()}
    assert [seg[v] for v in (10.0, 20.0, 30.0, 40.0, 1000.0)] == [
        "Low Value", "Medium Value", "Medium Value", "Medium Value", "High Value"]


def test_equal_cuts_leave_medium_empty(spark):
    df = spark.createDataFrame([(5.0,)] * 6 + [(9.0,)], "x double")
    seg = CU.segments.quantile_segments(df, "x", "s")
    assert {r.s for r in seg.collect()} == {"Low Value", "High Value"}
    summary = CU.segments.segment_summary(seg.withColumnRenamed("s", "ltv_segment").withColumnRenamed("x", "total_ltv"))
    rows = {r.ltv_segment: (r.customers, r.avg_total_ltv) for r in summary.collect()}
    assert rows["Medium Value"] == (0, None)


def test_random_split_size(spark, sf01):
    got = CU.random_holdout_split(spark, sf01)
    n = got.count()
    assert got.filter("split = 'test'").count() == math.ceil(round(0.2 * n, 9))


def test_approx_segments_within_rank_error(spark, sf01):
    approx = CU.approx_ltv_segments(spark, sf01).toPandas()
    values = np.sort(approx["total_ltv"].dropna().to_numpy())
    k = len(values)
    for seg_hi, q in (("Low Value", 0.2), ("Medium Value", 0.8)):
        members = approx.loc[approx["ltv_segment"].isin(["Low Value"] if q == 0.2 else ["Low Value", "Medium Value"])]
        a = members["total_ltv"].max()
        assert (values < a).sum() < q * k + 0.01 * k
        assert (values <= a).sum() >= q * k - 0.01 * k
    order = approx.dropna().sort_values("total_ltv")
    rank = order["ltv_segment"].map({"Low Value": 0, "Medium Value": 1, "High Value": 2}).to_numpy()
    assert (np.diff(rank) >= 0).all()


def test_approx_median_within_rank_error(spark, sf01):
    got = {r.column: r for r in CU.approx_median_imputation(spark, sf01).collect()}
    df = CU.current_inputs(spark, sf01).select(*C.NUMERIC_INPUTS).toPandas()
    for c in C.NUMERIC_INPUTS:
        vals = df[c].dropna().to_numpy()
        k = len(vals)
        r = got[c]
        assert r.non_null == k and r.filled == df[c].isna().sum()
        assert (vals < r.fill_value).sum() < 0.51 * k and (vals <= r.fill_value).sum() >= 0.49 * k


def test_density_matches_brute_force(spark, sf01):
    got = CU.charge_density_by_class(spark, sf01).toPandas()
    cur = CU.current_customers(spark, sf01).toPandas()
    for cls in ("Yes", "No"):
        v = cur.loc[(cur["Churn"] == cls), "MonthlyCharges"].dropna().to_numpy()
        bw = v.std(ddof=1) * len(v) ** (-0.2)
        xs = np.linspace(v.min() - 3 * bw, v.max() + 3 * bw, 200)
        dens = np.exp(-((xs[:, None] - v[None, :]) ** 2) / (2 * bw * bw)).sum(axis=1) / (len(v) * bw * math.sqrt(2 * math.pi))
        g = got[got["Churn"] == cls].sort_values("point")
        assert np.allclose(g["x"].to_numpy(), xs, rtol=1e-9, atol=1e-9)
        assert np.allclose(g["density"].to_numpy(), dens, rtol=1e-9, atol=1e-12)


def test_ltv_histogram_matches_numpy_rule(spark, sf01):
    got = CU.ltv_histogram(spark, sf01).toPandas()
    seg = CU.ltv_quantile_segments(spark, sf01).toPandas().dropna()
    v = seg["total_ltv"].to_numpy()
    n, lo, hi = len(v), v.min(), v.max()
    iqr = np.percentile(v, 75) - np.percentile(v, 25)
    h = min(max(2 * iqr / n ** (1 / 3), (hi - lo) / (2 * math.sqrt(n))), (hi - lo) / (math.log2(n) + 1))
    bins = max(int(math.ceil((hi - lo) / h)), 1)
    edges = lo + np.arange(bins + 1) * ((hi - lo) / bins)
    for s, grp in seg.groupby("ltv_segment"):
        idx = np.clip(np.searchsorted(edges, grp["total_ltv"].to_numpy(), side="right") - 1, 0, bins - 1)
        expected = dict(zip(*np.unique(idx, return_counts=True)))
        mine = got[got["ltv_segment"] == s].set_index("bin")["customers"].to_dict()
        assert {int(k): int(c) for k, c in expected.items()} == {int(k): int(c) for k, c in mine.items()}
    assert got["bin"].max() < bins


def test_upsert_laws(spark, odd):
    ex = read_extract(spark, odd)
    whole = snapshots.current_rows(ex)
    a, b = ex.randomSplit([0.5, 0.5], seed=7)
    in_two = snapshots.merge_snapshots(snapshots.merge_snapshots(None, b), a)
    twice = snapshots.merge_snapshots(in_two, a)
    key = ["customerID"]
    for other in (in_two, twice):
        assert other.count() == whole.count()
        assert other.exceptAll(whole).count() == 0 and whole.exceptAll(other).count() == 0
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    first = X.upsert_customer_state(spark, odd, folder).count()
    assert X.upsert_customer_state(spark, odd, folder).count() == first == whole.select(*key).distinct().count()


def test_boundary_rows(spark):
    # Made-up customers at the edges of the bins, ratios and lifetimes.
    rows = [
        ("example", 12, 70.35, "844.20", "Month-to-month"), ("new", 0, 50.0, " ", "Two year"),
        ("edge6", 6, 100.0, "630", "Month-to-month"), ("badtext", 7, 21.0, "abc", "One year"),
        ("edge24", 24, 60.0, "1440", "Month-to-month"), ("weekly", 26, 100.0, "2600", "Weekly"),
        ("edge72", 72, 90.0, "6480", "Two year"), ("past72", 73, 73.0, "5329", "Two year"),
        ("neg", -2, 10.0, "1e3", None), ("nan", None, float("nan"), None, "One year"),
    ]
    df = spark.createDataFrame(rows, "customerID string, tenure int, MonthlyCharges double, TotalCharges string, "
                                     "Contract string")
    for c in C.RAW_CATEGORICALS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    out = with_features(df)
    out = out.withColumns(ltv_exprs(F.col("MonthlyCharges"), F.col("tenure"), F.col("Contract")))
    got = {r.customerID: r for r in out.collect()}
    e = got["example"]
    assert (e.tenure_group, e.is_long_term, e.expected_total_tenure, e.remaining_tenure) == ("6-12m", 0, 18, 6)
    assert math.isclose(e.avg_monthly_charge, 70.35) and math.isclose(e.historical_ltv, 844.2)
    assert math.isclose(e.charge_tenure_ratio, 5.8625) and math.isclose(e.total_ltv, 1266.3)
    assert got["new"].avg_monthly_charge == 50 and got["new"].predicted_ltv == 3000 and got["new"].tenure_group == "0-6m"
    assert got["edge6"].tenure_group == "0-6m" and got["edge6"].avg_monthly_charge == 105
    assert got["badtext"].avg_monthly_charge == 0 and got["badtext"].remaining_tenure == 29
    assert got["edge24"].is_long_term == 0 and got["edge24"].remaining_tenure == 0
    assert got["weekly"].expected_total_tenure == 24 and got["weekly"].is_long_term == 1
    assert got["edge72"].tenure_group == "48-72m" and got["past72"].tenure_group is None
    assert got["neg"].tenure_group is None and got["neg"].expected_total_tenure == 24 and got["neg"].remaining_tenure == 26
    n = got["nan"]
    assert n.MonthlyCharges is None and n.avg_monthly_charge is None and n.remaining_tenure is None and n.is_long_term == 0


def test_histogram_bins_on_edges(spark):
    df = spark.createDataFrame([(float(v), "a") for v in range(0, 73)], "t double, g string")
    got = profiling.fixed_bins_histogram(df, "t", "g", 36).toPandas()
    assert got["customers"].sum() == 73 and got["bin"].max() == 35 and got["bin"].min() == 0
    assert got.set_index("bin")["customers"][35] == 3  # 70, 71 and the maximum 72
    one = profiling.fixed_bins_histogram(spark.createDataFrame([(5.0, "a")], "t double, g string"), "t", "g", 36)
    r = one.collect()
    assert len(r) == 1 and r[0].bin_start <= 5.0 < r[0].bin_end


def test_csv_round_trip_keeps_text(spark):
    # Made-up rows with quotes, commas, line breaks, spaces and null tokens.
    rows = [("C1", 'say "hi", ok', " Yes ", "NA", 1.5), ("C2", "two\nlines", "", None, float("nan")),
            ("C3", "n/a", "  ", "1,000", 2.0)]
    df = spark.createDataFrame(rows, "customerID string, gender string, Partner string, TotalCharges string, "
                                     "MonthlyCharges double")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    csv_io.export_csv_folder(df, folder)
    csv_io.export_csv_folder(df, folder)  # writing twice leaves one copy visible
    back = {r.customerID: r for r in csv_io.read_csv_folder(spark, folder, df.schema).collect()}
    assert len(back) == 3
    assert back["C1"].gender == 'say "hi", ok' and back["C1"].Partner == " Yes " and back["C1"].TotalCharges == "NA"
    assert back["C2"].gender == "two\nlines" and back["C2"].Partner == "" and back["C2"].TotalCharges is None and back["C2"].MonthlyCharges is None
    assert back["C3"].gender == "n/a" and back["C3"].Partner == "  " and back["C3"].TotalCharges == "1,000"


def test_csv_missing_path_fails(spark):
    with pytest.raises(Exception):
        csv_io.read_csv(spark, "/tmp/definitely-not-here-" + str(id(spark)), EXTRACT_SCHEMA).count()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b "]), st.integers(0, 5), st.integers(0, 30)),
                min_size=1, max_size=40))
def test_late_rows_match_brute_force(spark, rows):
    """Made-up snapshots: months as_of, minutes loaded_at (many share an hour and some a minute)."""
    from datetime import datetime, timedelta
    t0 = datetime(2025, 1, 1)
    data = [(c, t0 + timedelta(days=31 * m), t0 + timedelta(minutes=7 * k), f"f{k}") for c, m, k in rows]
    df = spark.createDataFrame(data, "customerID string, as_of timestamp, loaded_at timestamp, source_file string")
    got = {(r.customerID, r.as_of, r.loaded_at, r.source_file): r.newer_as_of
           for r in snapshots.late_rows(df).collect()}
    expected = {}
    for r in data:
        newer = [s[1] for s in data if s[0] == r[0] and s[1] > r[1] and s[2] < r[2]]
        if newer:
            expected[r] = max(newer)
    assert got == expected


def test_class_shares_of_an_empty_table(spark):
    got = profiling.class_distribution(spark.createDataFrame([], "Churn string"), "Churn", ["No", "Yes"]).collect()
    assert [(r.Churn, r.rows) for r in got] == [("No", 0), ("Yes", 0)]


def test_levels_are_a_table_of_any_size(spark):
    cells = spark.range(150_000).selectExpr("'PaymentMethod' as column", "concat('junk ', id) as value")
    levels = encoding.level_table(cells)
    assert levels.count() == 150_000 and levels.agg({"position": "max"}).first()[0] == 149_999


def test_failed_table_write_falls_back_to_csv(spark, sf001, monkeypatch):
    from retentia.plans import extract
    from retentia.sources.tables import read_extract

    def fail(df, folder, *args, **options):
        raise OSError("no space left (made up for the test)")

    raw = read_extract(spark, sf001)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    monkeypatch.setattr(extract.store, "write", fail)
    result = extract.ingest(spark, raw, f"{folder}/table", f"{folder}/csv")
    clean = extract.clean_extract(raw)
    assert result["sink"] == "csv" and result["rows_stored"] == result["rows_in"] == clean.count()
    back = csv_io.read_csv_folder(spark, f"{folder}/csv", clean.schema)
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0

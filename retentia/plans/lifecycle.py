"""How long customers stay, when they leave, and what it costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia import config as C
from retentia.functions.features import with_features
from retentia.operators import hotspots, linear, segments
from retentia.operators.customers import labelled, with_ltv, with_model_numbers
from retentia.operators.joins import bounded_broadcast
from retentia.operators.snapshots import current_rows, merge_snapshots, versions
from retentia.plans.customers import current_customers, current_inputs
from retentia.plans.linear import LINEAR_CHURN_SCORES_SQL, model_weights
from retentia.plans.sqltext import CURRENT, SEGMENTED
from retentia.session import materialize, run_folder
from retentia.sources import store
from retentia.sources.tables import read_extract


def monthly_churn_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, leavers, churn rate and lost monthly revenue per snapshot month and contract.

    A re-delivered month replaces the earlier delivery, and a customer's rows after the first month
    with churn don't count, so every leaver counts once. After the first reduction a customer has one
    row per month, so the window over a customer stays small.
    """
    months = labelled(current_rows(read_extract(spark, base_dir), C.ID, C.AS_OF))
    left_at = F.min(F.when(F.col("label") == 1, F.col(C.AS_OF))).over(Window.partitionBy(C.ID))
    counted = months.withColumn("_left_at", left_at).where(F.col("_left_at").isNull() | (F.col(C.AS_OF) <= F.col("_left_at")))
    lost = F.when((F.col("label") == 1) & ~F.isnan("MonthlyCharges"), F.col("MonthlyCharges"))
    return counted.groupBy(C.AS_OF, "Contract").agg(
        F.count("*").alias("customers"), F.count_if(F.col("label") == 1).alias("churned"),
        F.avg("label").alias("churn_rate"), F.coalesce(F.sum(lost), F.lit(0.0)).alias("revenue_lost"))


def retention_curve_by_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of customers still there after each tenure, and mean months stayed, per contract.

    The product-limit estimate: customers who haven't left count as at risk up to their tenure. Rows
    are counted per (contract, tenure) first, so a window holds one row per tenure.
    """
    rows = labelled(current_customers(spark, base_dir)).where("Contract is not null and tenure >= 0")
    counts = rows.groupBy("Contract", "tenure").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("churned"))
    up = Window.partitionBy("Contract").orderBy("tenure")
    so_far = up.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far)
    stayed = (F.col("tenure") - F.lag("tenure", 1, 0).over(up)) * F.lag("retained_share", 1, 1.0).over(up)
    return (counts.withColumn("at_risk", F.sum("n").over(up.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .withColumn("retained_share", share).withColumn("_stayed", stayed)
            .select("Contract", "tenure", "at_risk", "churned", "retained_share", F.sum("_stayed").over(so_far).alias("expected_months")))


def churn_uplift_by_segment(spark: SparkSession, base_dir: str, model: str = C.DEFAULT_LINEAR_MODEL) -> DataFrame:
    """Churn rate against the average, and revenue at risk, per value segment and contract."""
    scored = linear.with_score(with_ltv(current_inputs(spark, base_dir)), model_weights(spark, base_dir, model))
    scored = materialize(scored.select("Contract", C.TARGET, "churn_probability", "total_ltv"))
    rows = labelled(segments.quantile_segments(scored))
    at_risk = F.when(F.col("label") == 0, F.col("churn_probability") * F.col("total_ltv"))
    found = materialize(rows.groupBy("ltv_segment", "Contract").agg(
        F.count("*").alias("customers"), F.count_if(F.col("label") == 1).alias("churned"),
        F.coalesce(F.sum(at_risk), F.lit(0.0)).alias("revenue_at_risk")))
    average = found.agg(F.try_divide(F.sum("churned"), F.sum("customers"))).first()[0]
    rate = F.col("churned") / F.col("customers")
    return found.select("ltv_segment", "Contract", "customers", "churned", rate.alias("churn_rate"),
                        F.try_divide(rate, F.lit(average).cast("double")).alias("churn_uplift"), "revenue_at_risk")


HISTORY_COLUMNS = ["gender", "SeniorCitizen", "Partner", "Dependents", *C.RAW_CATEGORICALS[3:], "MonthlyCharges", C.TARGET]


def load_history(load: DataFrame, folder: str) -> DataFrame:
    """Merge a load of snapshots into the customer history stored in ``folder``; return all versions.

    ``folder`` keeps one row per customer and month, since a late row can split a version or join two.
    A load may come late, in parts or twice: the history depends only on what has been loaded.
    """
    spark = load.sparkSession
    known = store.read(spark, f"{folder}/snapshots") if store.latest(spark, f"{folder}/snapshots") else None
    store.write(merge_snapshots(known, load, C.ID, C.AS_OF), f"{folder}/snapshots")
    store.write(versions(store.read(spark, f"{folder}/snapshots"), HISTORY_COLUMNS), f"{folder}/versions")
    return store.read(spark, f"{folder}/versions")


def build_customer_history(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Every customer's past states with the time each was valid; tenure and total charges, which
    change every month, are left out."""
    return load_history(read_extract(spark, base_dir), folder or run_folder(spark, "customer_history"))


def months_to_come(curve: DataFrame, horizon: int) -> DataFrame:
    """(Contract, tenure, expected_months): how many of the next ``horizon`` months a customer of that
    tenure stays on average, for every tenure of ``curve``, a table like that of ``retention_curve_by_contract``.

    It is the area under the curve from the tenure to the horizon, divided by the share still there.
    """
    points = curve.select("Contract", F.col("tenure").cast("bigint").alias("tenure"), F.lit(None).cast("int").alias("of"),
                          F.struct("tenure", "retained_share", "expected_months").alias("known"))
    ends = curve.select("Contract", (F.col("tenure").cast("bigint") + horizon).alias("tenure"), F.col("tenure").alias("of"), F.lit(None).alias("known"))
    up_to = Window.partitionBy("Contract").orderBy("tenure").rangeBetween(Window.unboundedPreceding, Window.currentRow)   # two rows per tenure
    last = points.unionByName(ends).withColumn("last", F.max("known").over(up_to)).where("of is not null")
    area = F.col("last.expected_months") + (F.col("tenure") - F.col("last.tenure")) * F.col("last.retained_share")
    return (last.select("Contract", F.col("of").alias("tenure"), area.alias("area")).join(curve, ["Contract", "tenure"])
            .where("retained_share > 0").select("Contract", "tenure", ((F.col("area") - F.col("expected_months")) / F.col("retained_share")).alias("expected_months")))


def ltv_from_observed_retention(spark: SparkSession, base_dir: str, horizon: int = C.FLAT_HORIZON_MONTHS, output: str | None = None) -> DataFrame:
    """Value of every retained customer by how long customers of their contract and tenure really
    stayed, beside the months that the contract alone suggests. The table is written and read back."""
    months = materialize(months_to_come(materialize(retention_curve_by_contract(spark, base_dir)), horizon))
    rows = with_ltv(current_customers(spark, base_dir).where(F.col(C.TARGET) == "No")).select(
        C.ID, "Contract", "tenure", "historical_ltv", F.col("remaining_tenure").alias("assumed_months"),
        F.when(~F.isnan("MonthlyCharges"), F.col("MonthlyCharges")).alias("monthly"))
    valued = rows.join(bounded_broadcast(months), ["Contract", "tenure"], "left").withColumn("predicted_ltv", F.col("monthly") * F.col("expected_months"))
    folder = output or run_folder(spark, "observed_ltv")
    store.write(valued.select(C.ID, "expected_months", "assumed_months", "predicted_ltv", (F.col("historical_ltv") + F.col("predicted_ltv")).alias("total_ltv")), folder)
    return store.read(spark, folder)


def explain_risk_changes(spark: SparkSession, base_dir: str, model: str = C.DEFAULT_LINEAR_MODEL) -> DataFrame:
    """Retained customers whose churn risk has risen since their previous snapshot, with the model term
    that raised it most and by how much (log-odds)."""
    weights = model_weights(spark, base_dir, model)
    rows = linear.with_score(with_model_numbers(current_rows(read_extract(spark, base_dir), C.ID, C.AS_OF)), weights)
    values = linear.term_values(list(weights), F.col, linear.known_columns(rows))
    state = F.struct("logit", "churn_probability", F.array(*[F.lit(weights[t]) * x for t, x in values.items()]).alias("parts"))
    newest = Window.partitionBy(C.ID).orderBy(F.col(C.AS_OF).desc())
    pairs = (rows.select(C.ID, C.AS_OF, C.TARGET, state.alias("now")).withColumn("before", F.lead("now").over(newest))
             .withColumn("_n", F.row_number().over(newest)).where((F.col("_n") == 1) & (F.col(C.TARGET) == "No") & F.col("before").isNotNull()))
    names = F.array(*[F.lit(t) for t in weights])
    changes = F.transform(F.arrays_zip(names.alias("term"), F.col("now.parts").alias("now"), F.col("before.parts").alias("before")),
                          lambda x: F.struct((x["before"] - x["now"]).alias("fall"), x["term"].alias("term")))
    return (pairs.where(F.col("now.logit") - F.col("before.logit") > 1e-9).withColumn("_main", F.array_min(changes))
            .select(C.ID, F.col("before.churn_probability").alias("previous_probability"), F.col("now.churn_probability").alias("churn_probability"),
                    F.col("_main.term").alias("main_term"), (-F.col("_main.fall")).alias("main_change")))


def find_churn_hotspots(spark: SparkSession, base_dir: str, min_percent: float = 1.0) -> DataFrame:
    """Groups of customers that share up to three attributes and leave more often than each of those
    attributes, or pair of them, explains."""
    rows = labelled(with_features(current_customers(spark, base_dir)))
    return hotspots.find_hotspots(rows, [*C.RAW_CATEGORICALS, "SeniorCitizen", "tenure_group"], min_percent)


# --- reference SQL (DuckDB) stating what the jobs above return ------------------------------

MONTHLY_CHURN_SQL = f"""
  WITH months AS ({CURRENT.replace("PARTITION BY customerID", "PARTITION BY customerID, as_of")}),
  l AS (SELECT *, min(CASE WHEN Churn = 'Yes' THEN as_of END) OVER (PARTITION BY customerID) AS left_at
        FROM months WHERE Churn IN ('Yes', 'No'))
  SELECT CAST(as_of AS TIMESTAMP) AS as_of, Contract, count(*) AS customers, count_if(Churn = 'Yes') AS churned,
         count_if(Churn = 'Yes') / count(*) AS churn_rate,
         coalesce(sum(CASE WHEN Churn = 'Yes' AND NOT isnan(MonthlyCharges) THEN MonthlyCharges END), 0.0) AS revenue_lost
  FROM l WHERE left_at IS NULL OR l.as_of <= left_at GROUP BY l.as_of, Contract"""

RETENTION_CURVE_SQL = f"""
  WITH cur AS ({CURRENT}),
  g AS (SELECT Contract, tenure, count(*) AS n, count_if(Churn = 'Yes') AS churned FROM cur
        WHERE Contract IS NOT NULL AND tenure >= 0 AND Churn IN ('Yes', 'No') GROUP BY Contract, tenure),
  r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY Contract ORDER BY tenure DESC) AS BIGINT) AS at_risk FROM g),
  s AS (SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY Contract ORDER BY tenure) AS retained_share FROM r),
  p AS (SELECT *, lag(tenure, 1, 0) OVER w AS t0, lag(retained_share, 1, 1.0) OVER w AS s0 FROM s
        WINDOW w AS (PARTITION BY Contract ORDER BY tenure))
  SELECT Contract, tenure, at_risk, churned, retained_share,
         sum((tenure - t0) * s0) OVER (PARTITION BY Contract ORDER BY tenure) AS expected_months FROM p"""

SEGMENT_UPLIFT_SQL = f"""
  WITH s AS ({SEGMENTED} SELECT customerID, Contract, Churn, total_ltv, ltv_segment FROM seg),
  p AS (SELECT customerID, churn_probability FROM ({LINEAR_CHURN_SCORES_SQL})),
  l AS (SELECT * FROM s JOIN p USING (customerID) WHERE Churn IN ('Yes', 'No')),
  a AS (SELECT count_if(Churn = 'Yes') / count(*) AS average FROM l)
  SELECT ltv_segment, Contract, count(*) AS customers, count_if(Churn = 'Yes') AS churned,
         count_if(Churn = 'Yes') / count(*) AS churn_rate,
         CASE WHEN any_value(average) > 0 THEN count_if(Churn = 'Yes') / count(*) / any_value(average) END AS churn_uplift,
         coalesce(sum(CASE WHEN Churn = 'No' THEN churn_probability * total_ltv END), 0.0) AS revenue_at_risk
  FROM l, a GROUP BY ltv_segment, Contract"""

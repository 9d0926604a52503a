"""Jobs over current customers: the newest snapshot of each exact customerID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia import config as C
from retentia.functions.ltv import flat_horizon_ltv
from retentia.operators.joins import bounded_broadcast
from retentia.operators import encoding as E
from retentia.operators import profiling, segments, splitting
from retentia.operators.customers import labelled, with_ltv, with_model_numbers
from retentia.operators.quantiles import approx_quantiles
from retentia.operators.snapshots import current_rows
from retentia.plans.sqltext import CURRENT, CURRENT_FULL, FLAT, SEGMENTED
from retentia.session import materialize, run_folder
from retentia.sources import store
from retentia.sources.tables import read_extract


def current_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest snapshot per exact customerID (latest as_of, loaded_at; smallest source_file)."""
    return current_rows(read_extract(spark, base_dir))


def current_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current customers with cleaned model numbers and the eight features."""
    return with_model_numbers(current_customers(spark, base_dir))


# --- profiles -----------------------------------------------------------------------------

def churn_by_contract(spark, base_dir):
    """Current customers counted by exact (Contract, Churn) pairs."""
    return profiling.cross_counts(current_customers(spark, base_dir), ["Contract", "Churn"])


def churn_by_category(spark, base_dir, columns: list[str] | None = None):
    """Current customers counted by (categorical column, its exact value, Churn), one long table.

    The columns are stacked into (column, value) cells and counted in one aggregate, combined
    map-side; rows with a NULL value or NULL Churn are left out of that column's counts.
    """
    cols = columns or C.ENCODED_CATEGORICALS
    df = current_inputs(spark, base_dir)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in cols]))
    return (df.select(cells.alias("cell"), "Churn").select("cell.*", "Churn")
            .filter(F.col("value").isNotNull() & F.col("Churn").isNotNull())
            .groupBy("column", "value", "Churn").agg(F.count(F.lit(1)).alias("customers")))


def churn_rate_by_tenure_group(spark, base_dir):
    """Churn rate of labelled current customers per tenure group (NULL group included)."""
    df = labelled(current_inputs(spark, base_dir))
    return profiling.rate_by_group(df, "tenure_group", "label")


def tenure_histogram(spark, base_dir, bins: int = 36):
    """Current customers' tenure in equal-width bins shared by every Churn value."""
    df = current_customers(spark, base_dir).filter(F.col("tenure").isNotNull() & F.col("Churn").isNotNull())
    return profiling.fixed_bins_histogram(df, "tenure", "Churn", bins)


def charge_density_by_class(spark, base_dir, points: int = 200):
    """Gaussian density of monthly charges for churned and retained current customers."""
    df = (current_customers(spark, base_dir)
          .filter(F.col("Churn").isin("Yes", "No") & F.col("MonthlyCharges").isNotNull() & ~F.isnan("MonthlyCharges")))
    return profiling.gaussian_density(df, "MonthlyCharges", "Churn", points)


# --- imputation, encoding, scaling -----------------------------------------------------------

def impute_numeric_median(spark, base_dir, fills_folder: str | None = None):
    """Fill missing numeric model inputs with each column's exact median over current customers.

    The fill values are kept (written) for scoring.
    """
    df = materialize(current_inputs(spark, base_dir).select(C.ID, *C.NUMERIC_INPUTS))
    fills = E.medians(df, C.NUMERIC_INPUTS)
    _keep_fills(spark, fills, fills_folder or f"{run_folder(spark, 'median_fills')}/fills")
    return E.fill_values(df, fills).select(C.ID, *[F.col(c).cast("double").alias(c) for c in C.NUMERIC_INPUTS])


def impute_categorical_mode(spark, base_dir, fills_folder: str | None = None):
    """Fill missing raw categoricals with each column's most frequent value over current customers."""
    df = materialize(current_customers(spark, base_dir).select(C.ID, *C.RAW_CATEGORICALS))
    fills = E.column_modes(df, C.RAW_CATEGORICALS)
    _keep_fills(spark, fills, fills_folder or f"{run_folder(spark, 'mode_fills')}/fills")
    return E.fill_values(df, fills)


def _keep_fills(spark: SparkSession, fills: dict, folder: str) -> None:
    rows = [(c, None if v is None else str(v)) for c, v in fills.items()]
    store.write(spark.createDataFrame(rows, "column string, fill_value string").coalesce(1), folder)


def one_hot_encode_categoricals(spark, base_dir):
    """Long one-hot table: (customer, column, level) indicators, first level of each column dropped."""
    df = materialize(current_inputs(spark, base_dir).select(C.ID, *C.ENCODED_CATEGORICALS))
    folder = f"{run_folder(spark, 'one_hot_levels')}/levels"
    store.write(E.level_table(E.stacked_cells(df, C.RAW_CATEGORICALS)).unionByName(_fixed_levels(spark)), folder)
    # features are named once per level, not once per customer and level
    levels = store.read(spark, folder).filter("position > 0").withColumn("feature", F.concat_ws("_", "column", "level"))
    return (E.stacked_cells(df, C.ENCODED_CATEGORICALS, C.ID).join(bounded_broadcast(levels), "column")
            .select(C.ID, "column", "level", "feature",
                    F.coalesce(F.col("value") == F.col("level"), F.lit(False)).cast("int").alias("value")))


def label_encode_categoricals(spark, base_dir):
    """Each categorical value -> its rank among the column's sorted distinct values (NULL as 'nan')."""
    df = current_inputs(spark, base_dir).select(C.ID, *C.ENCODED_CATEGORICALS)
    df = materialize(df.withColumns({c: F.coalesce(F.col(c), F.lit("nan")) for c in C.ENCODED_CATEGORICALS}))
    cells = E.stacked_cells(df, C.ENCODED_CATEGORICALS, C.ID)
    folder = f"{run_folder(spark, 'label_codes')}/codes"
    store.write(E.level_table(cells), folder)
    codes = store.read(spark, folder).select("column", F.col("level").alias("value"), F.col("position").alias("code"))
    return cells.join(bounded_broadcast(codes), ["column", "value"]).select(C.ID, "column", "code")


def standardize_numerics(spark, base_dir):
    """(x - mean) / population deviation per numeric model input over current customers."""
    df = materialize(current_inputs(spark, base_dir).select(C.ID, *C.NUMERIC_INPUTS))
    stats = E.scaling_stats(df, C.NUMERIC_INPUTS)
    store.write(spark.createDataFrame([(c, m, s) for c, (m, s) in stats.items()],
                                      "column string, mean double, deviation double").coalesce(1),
                f"{run_folder(spark, 'scaling')}/stats")
    cells = []
    for c in C.NUMERIC_INPUTS:
        m, s = stats[c]
        v = (F.col(c).cast("double") - F.lit(m)) / F.lit(s) if m is not None else F.lit(None).cast("double")
        cells.append(F.struct(F.lit(c).alias("column"), v.alias("value")))
    return df.select(C.ID, F.explode(F.array(*cells)).alias("x")).select(C.ID, "x.*")


def _fixed_levels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("tenure_group", i, v) for i, v in enumerate(C.TENURE_GROUP_LEVELS)],
                                 "column string, position int, level string")


def preprocess_for_training(spark, base_dir):
    """Labelled current customers -> full model input, one row per customer and feature."""
    return preprocess_with_label_codes(spark, base_dir, "onehot", True)


def preprocess_with_label_codes(spark, base_dir, encode: str = "label", scale: bool = False, output: str | None = None):
    """Labelled current customers -> model input, one row per customer and feature.

    ``encode`` is 'label' (one integer code per categorical, for tree models) or 'onehot'; ``scale``
    standardises the numerics. Fill values, scaling statistics and levels are written for scoring.
    """
    if encode not in ("label", "onehot"):
        raise ValueError(f"encode must be 'label' or 'onehot', not {encode!r}")
    df = labelled(current_inputs(spark, base_dir)).withColumn("label", F.col("label").cast("int"))
    df = materialize(df.withColumns({c: F.col(c).cast("double") for c in C.NUMERIC_INPUTS + C.FLAG_INPUTS}))
    fills = {**E.medians(df, C.NUMERIC_INPUTS), **E.column_modes(df, C.RAW_CATEGORICALS)}
    df = E.fill_values(df, fills)
    stats = E.scaling_stats(df, C.NUMERIC_INPUTS) if scale else {}
    out = output or run_folder(spark, "preprocessing")
    _keep_fills(spark, fills, f"{out}/fills")
    store.write(spark.createDataFrame([(c, *stats.get(c, (None, None))) for c in C.NUMERIC_INPUTS],
                                      "column string, mean double, deviation double").coalesce(1), f"{out}/scaling")

    values = {c: F.col(c) for c in C.NUMERIC_INPUTS + C.FLAG_INPUTS}
    values |= {c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items() if m is not None}
    numbers = df.select(C.ID, "label", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), v.alias("value"))
                                                           for c, v in values.items()])).alias("x")).select(C.ID, "label", "x.*")
    cells = E.stacked_cells(df, C.ENCODED_CATEGORICALS, C.ID, "label")
    if encode == "label":
        cells = cells.withColumn("value", F.coalesce("value", F.lit("nan")))
        store.write(E.level_table(cells), f"{out}/levels")
        texts = E.label_codes(cells, store.read(spark, f"{out}/levels")).select(C.ID, "label", F.col("column").alias("feature"),
                                                                                F.col("code").cast("double").alias("value"))
    else:
        store.write(E.level_table(cells.where("column <> 'tenure_group'")).unionByName(_fixed_levels(spark)), f"{out}/levels")
        levels = bounded_broadcast(store.read(spark, f"{out}/levels").where("position > 0"))
        texts = cells.join(levels, "column").select(C.ID, "label", F.concat_ws("_", "column", "level").alias("feature"),
                                                    F.coalesce(F.col("value") == F.col("level"), F.lit(False)).cast("int").cast("double").alias("value"))
    return numbers.unionByName(texts)


def project_features_and_label(spark, base_dir):
    """Labelled current customers -> (id, 11 model numbers in order, label); nothing imputed."""
    df = labelled(current_inputs(spark, base_dir))
    order = C.NUMERIC_INPUTS + C.FLAG_INPUTS
    return df.select(C.ID, F.array(*[F.col(c).cast("double") for c in order]).alias("features"),
                     F.col("label").cast("int").alias("label"))


def approx_median_imputation(spark, base_dir, accuracy: int = 10000):
    """Approximate-median fill values of the numeric inputs, with exact counts of values filled."""
    df = materialize(current_inputs(spark, base_dir).select(*C.NUMERIC_INPUTS))
    q = approx_quantiles(df, C.NUMERIC_INPUTS, [0.5], accuracy)
    missing = df.agg(*[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c)
                       for c in C.NUMERIC_INPUTS]).first()
    rows = [(c, int(q[c]["count"]), int(missing[c]),
             None if q[c]["quantiles"][0] is None else float(q[c]["quantiles"][0])) for c in C.NUMERIC_INPUTS]
    return spark.createDataFrame(rows, "column string, non_null bigint, filled bigint, fill_value double")


# --- splits ------------------------------------------------------------------------------

def stratified_holdout_split(spark, base_dir, test_share: float = C.TEST_SHARE, seed: int = C.SPLIT_SEED):
    """Labelled current customers split into train and an exactly stratified test share."""
    df = materialize(labelled(current_customers(spark, base_dir)).select(C.ID, F.col("label").cast("int").alias("label")))
    return splitting.stratified_split(df, C.ID, "label", test_share, seed).select(C.ID, "label", "split")


def split_summary(spark, base_dir):
    """Rows and churn rate of the train and test parts of the stratified split."""
    sp = stratified_holdout_split(spark, base_dir)
    stats = sp.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("churn_rate"))
    parts = spark.createDataFrame([("train",), ("test",)], "split string")
    return (F.broadcast(parts).join(stats, "split", "left")
            .select("split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "churn_rate"))


def random_holdout_split(spark, base_dir, test_share: float = C.TEST_SHARE, seed: int = C.SPLIT_SEED):
    """Current customers with a lifetime value split into train and a seeded random test share."""
    df = materialize(with_ltv(current_customers(spark, base_dir)).filter(F.col("total_ltv").isNotNull()).select(C.ID))
    return splitting.random_split(df, C.ID, test_share, seed).select(C.ID, "split")


# --- lifetime value --------------------------------------------------------------------

LTV_COLUMNS = ["historical_ltv", "expected_total_tenure", "remaining_tenure", "predicted_ltv", "total_ltv"]


def customer_ltv(spark, base_dir) -> DataFrame:
    """Contract-based lifetime value of current customers, materialised for the passes that follow."""
    return materialize(with_ltv(current_customers(spark, base_dir)).select(C.ID, *LTV_COLUMNS))


def ltv_segment_report(spark, base_dir, output: str | None = None):
    """Contract-based lifetime value and quantile segments of every current customer.

    Writes the segmented table and, as a side output, the per-segment summary; returns the
    written table read back.
    """
    seg = segments.quantile_segments(customer_ltv(spark, base_dir))
    out = output or run_folder(spark, "ltv_segments")
    store.write(seg, f"{out}/customers")
    table = store.read(spark, f"{out}/customers")
    store.write(segments.segment_summary(table), f"{out}/summary")
    return table


def ltv_quantile_segments(spark, base_dir):
    seg = segments.quantile_segments(customer_ltv(spark, base_dir))
    return seg.select(C.ID, "total_ltv", "ltv_segment")


def approx_ltv_segments(spark, base_dir, accuracy: int = 10000):
    """Quantile segments from approximate p20/p80 (rank error at most k/accuracy)."""
    seg = segments.quantile_segments(customer_ltv(spark, base_dir), exact=False, accuracy=accuracy)
    return seg.select(C.ID, "total_ltv", "ltv_segment")


def ltv_summary(spark, base_dir):
    df = with_ltv(current_customers(spark, base_dir))
    return df.agg(F.count(F.lit(1)).alias("customers"), F.avg("historical_ltv").alias("avg_historical_ltv"),
                  F.avg("predicted_ltv").alias("avg_predicted_ltv"), F.avg("total_ltv").alias("avg_total_ltv"))


def ltv_segment_summary(spark, base_dir):
    seg = segments.quantile_segments(customer_ltv(spark, base_dir))
    return segments.segment_summary(seg)


def ltv_histogram(spark, base_dir):
    """Total lifetime value per segment in shared, automatically chosen bins."""
    seg = segments.quantile_segments(customer_ltv(spark, base_dir))
    seg = seg.filter(F.col("total_ltv").isNotNull() & F.col("ltv_segment").isNotNull())
    return profiling.auto_bins_histogram(seg, "total_ltv", "ltv_segment")


def regression_errors(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """rows, MAE, RMSE and R^2 (1 - MSE / population variance of the actual values)."""
    e = F.col(predicted) - F.col(actual)
    agg = df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull()).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("_mse"),
        F.var_pop(actual).alias("_var"))
    return agg.select("rows", "mae", F.sqrt("_mse").alias("rmse"),
                      F.when(F.col("_var") != 0, F.lit(1.0) - F.col("_mse") / F.col("_var")).alias("r2"))


def ltv_regression_metrics(spark, base_dir):
    """Error of the flat 36-month value against the contract-based total value."""
    df = with_ltv(current_customers(spark, base_dir))
    df = df.withColumn("flat_ltv", flat_horizon_ltv(F.when(~F.isnan("MonthlyCharges"), F.col("MonthlyCharges")),
                                                    F.col("tenure")))
    return regression_errors(df, "total_ltv", "flat_ltv")




# --- reference SQL (DuckDB) stating what the jobs above return ------------------------------

CONTRACT_CHURN_COUNTS_SQL = (f"WITH cur AS ({CURRENT}) SELECT Contract, Churn, count(*) AS customers FROM cur "
                             "WHERE Contract IS NOT NULL AND Churn IS NOT NULL GROUP BY Contract, Churn")

TENURE_GROUP_CHURN_RATE_SQL = CURRENT_FULL + """
  SELECT tenure_group, count(*) AS customers, count_if(Churn = 'Yes') AS churned,
         count_if(Churn = 'Yes') / count(*) AS churn_rate
  FROM c2 WHERE Churn IN ('Yes', 'No') GROUP BY tenure_group"""

TENURE_HISTOGRAM_SQL = f"""
  WITH cur AS ({CURRENT}), r AS (SELECT tenure, Churn FROM cur WHERE tenure IS NOT NULL AND Churn IS NOT NULL),
  s AS (SELECT CASE WHEN min(tenure) = max(tenure) THEN min(tenure) - 0.5 ELSE min(tenure) END AS lo,
               CASE WHEN min(tenure) = max(tenure) THEN max(tenure) + 0.5 ELSE max(tenure) END AS hi FROM r),
  b AS (SELECT r.Churn, (SELECT count(*) FROM range(1, 36) e(i) WHERE s.lo + e.i * (s.hi - s.lo) / 36 <= r.tenure) AS bin,
               s.lo, (s.hi - s.lo) / 36 AS w FROM r, s)
  SELECT Churn, CAST(bin AS INTEGER) AS bin, lo + bin * w AS bin_start, lo + (bin + 1) * w AS bin_end,
         count(*) AS customers
  FROM b GROUP BY Churn, bin, lo, w"""

_NUMS = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges", "avg_monthly_charge",
         "charge_tenure_ratio", "total_services"]
_CATS = ["gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
         "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
         "PaperlessBilling", "PaymentMethod"]

# Model numbers over current customers: TotalCharges parsed with NULL as 0 (the column tf).
_MODEL_NUMBERS = CURRENT_FULL + ", n AS (SELECT customerID, " + ", ".join(
    f"CAST({'tf' if c == 'TotalCharges' else 'm' if c == 'MonthlyCharges' else c} AS DOUBLE) AS {c}" for c in _NUMS
) + " FROM c2)"

MEDIAN_FILLED_NUMERICS_SQL = _MODEL_NUMBERS + ", med AS (SELECT " + ", ".join(
    f"median({c}) AS {c}" for c in _NUMS) + " FROM n) SELECT n.customerID, " + ", ".join(
    f"coalesce(n.{c}, med.{c}) AS {c}" for c in _NUMS) + " FROM n, med"

MODE_FILLED_CATEGORICALS_SQL = f"WITH cur AS ({CURRENT}) SELECT customerID, " + ", ".join(
    f"coalesce({c}, (SELECT v FROM (SELECT {c} AS v, count(*) AS k FROM cur WHERE {c} IS NOT NULL GROUP BY 1) "
    f"ORDER BY k DESC, v ASC LIMIT 1)) AS {c}" for c in _CATS) + " FROM cur"

STANDARDIZED_NUMERICS_SQL = _MODEL_NUMBERS + ", st AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in _NUMS
) + " FROM n) " + " UNION ALL ".join(
    f"SELECT customerID, '{c}' AS \"column\", ({c} - m_{c}) / s_{c} AS value FROM n, st" for c in _NUMS)

_ENCODED = CURRENT_FULL + ", e AS (SELECT customerID, " + ", ".join(_CATS + ["tenure_group"]) + " FROM c2)"

LABEL_CODES_SQL = _ENCODED + " " + " UNION ALL ".join(
    f"SELECT customerID, '{c}' AS \"column\", CAST(dense_rank() OVER (ORDER BY coalesce({c}, 'nan')) - 1 AS INTEGER) "
    f"AS code FROM e" for c in _CATS + ["tenure_group"])

_LEVELS = " UNION ALL ".join(
    f"SELECT '{c}' AS col, v AS level FROM (SELECT DISTINCT {c} AS v FROM e WHERE {c} IS NOT NULL) "
    f"WHERE v > (SELECT min({c}) FROM e)" for c in _CATS)
_PICK = " ".join(f"WHEN '{c}' THEN e.{c}" for c in _CATS + ["tenure_group"])
ONE_HOT_SQL = (_ENCODED + ", lv AS (" + _LEVELS
               + " UNION ALL SELECT 'tenure_group', unnest(['6-12m', '12-24m', '24-48m', '48-72m']))"
               + " SELECT e.customerID, lv.col AS \"column\", lv.level, lv.col || '_' || lv.level AS feature,"
               + f" CASE WHEN (CASE lv.col {_PICK} END) = lv.level THEN 1 ELSE 0 END AS value FROM e, lv")

FEATURES_AND_LABEL_SQL = _MODEL_NUMBERS.replace("SELECT customerID, CAST", "SELECT customerID, Churn, "
                                                "is_long_term, has_premium_support, is_autopay, has_streaming, CAST") + \
    " SELECT customerID, [" + ", ".join(
        f"CAST({c} AS DOUBLE)" for c in _NUMS + ["is_long_term", "has_premium_support", "is_autopay", "has_streaming"]
    ) + "] AS features, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label FROM n WHERE Churn IN ('Yes', 'No')"

# Split sizes follow from class counts alone: test k = ceil(0.2 n), largest remainder quotas.
SPLIT_SIZES_SQL = f"""
  WITH cur AS ({CURRENT}), l AS (SELECT CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label FROM cur
                                  WHERE Churn IN ('Yes', 'No')),
  c AS (SELECT label, count(*) AS nc FROM l GROUP BY label),
  t AS (SELECT sum(nc) AS n, CAST(ceil(0.2 * sum(nc) - 1e-9) AS BIGINT) AS k FROM c),
  q AS (SELECT c.label, c.nc, (t.k * c.nc) // t.n AS base, (t.k * c.nc) % t.n AS rem, t.k, t.n FROM c, t),
  r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rk,
               k - sum(base) OVER () AS leftover FROM q),
  f AS (SELECT label, nc, base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS test FROM r)
  SELECT 'train' AS split, sum(nc - test) AS rows, sum(label * (nc - test)) / sum(nc - test) AS churn_rate FROM f
  UNION ALL SELECT 'test', sum(test), sum(label * test) / sum(test) FROM f"""

CUSTOMER_LTV_SQL = SEGMENTED + """
  SELECT customerID, historical_ltv, expected_total_tenure, remaining_tenure, predicted_ltv, total_ltv, ltv_segment
  FROM seg"""

LTV_QUANTILE_SEGMENTS_SQL = SEGMENTED + " SELECT customerID, total_ltv, ltv_segment FROM seg"

LTV_MEANS_SQL = CURRENT_FULL + """
  SELECT count(*) AS customers, avg(historical_ltv) AS avg_historical_ltv, avg(predicted_ltv) AS avg_predicted_ltv,
         avg(total_ltv) AS avg_total_ltv FROM c2"""

SEGMENT_MEANS_SQL = SEGMENTED + """
  SELECT k.s AS ltv_segment, count(seg.customerID) AS customers, avg(seg.total_ltv) AS avg_total_ltv
  FROM (VALUES ('Low Value'), ('Medium Value'), ('High Value')) k(s) LEFT JOIN seg ON seg.ltv_segment = k.s
  GROUP BY k.s"""

FLAT_VS_CONTRACT_LTV_ERRORS_SQL = CURRENT_FULL + f"""
  , p AS (SELECT total_ltv AS y, {FLAT} AS p FROM c2 WHERE total_ltv IS NOT NULL AND {FLAT} IS NOT NULL)
  SELECT count(*) AS rows, avg(abs(p - y)) AS mae, sqrt(avg((p - y) * (p - y))) AS rmse,
         CASE WHEN var_pop(y) <> 0 THEN 1 - avg((p - y) * (p - y)) / var_pop(y) END AS r2 FROM p"""

_FLAGS = ["is_long_term", "has_premium_support", "is_autopay", "has_streaming"]
_LAB = CURRENT_FULL + ", l AS (SELECT customerID, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label, " + ", ".join(
    f"CAST({'tf' if c == 'TotalCharges' else 'm' if c == 'MonthlyCharges' else c} AS DOUBLE) AS {c}" for c in _NUMS
) + ", " + ", ".join(_FLAGS + _CATS + ["tenure_group"]) + " FROM c2 WHERE Churn IN ('Yes', 'No'))"

_IMPUTED_INPUT = (
    _LAB + ", med AS (SELECT " + ", ".join(f"median({c}) AS {c}" for c in _NUMS) + " FROM l), "
    "imp AS (SELECT l.customerID, l.label, " + ", ".join(f"coalesce(l.{c}, med.{c}) AS {c}" for c in _NUMS) + ", "
    + ", ".join(f"l.{c}" for c in _FLAGS) + ", " + ", ".join(
        f"coalesce(l.{c}, (SELECT v FROM (SELECT {c} AS v, count(*) AS k FROM l WHERE {c} IS NOT NULL GROUP BY 1) "
        f"ORDER BY k DESC, v ASC LIMIT 1)) AS {c}" for c in _CATS) + ", l.tenure_group FROM l, med)")

PREPROCESSED_INPUT_SQL = (
    _IMPUTED_INPUT + ", st AS (SELECT " + ", ".join(
        f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in _NUMS)
    + " FROM imp), lv AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS col, v AS level FROM (SELECT DISTINCT {c} AS v FROM l WHERE {c} IS NOT NULL) "
        f"WHERE v > (SELECT min({c}) FROM l)" for c in _CATS)
    + " UNION ALL SELECT 'tenure_group', unnest(['6-12m', '12-24m', '24-48m', '48-72m'])) "
    + " UNION ALL ".join(
        f"SELECT customerID, label, '{c}' AS feature, ({c} - m_{c}) / s_{c} AS value FROM imp, st" for c in _NUMS)
    + " UNION ALL " + " UNION ALL ".join(
        f"SELECT customerID, label, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM imp" for c in _FLAGS)
    + " UNION ALL SELECT imp.customerID, imp.label, lv.col || '_' || lv.level AS feature, "
    + "CASE WHEN (CASE lv.col " + " ".join(f"WHEN '{c}' THEN imp.{c}" for c in _CATS + ["tenure_group"])
    + " END) = lv.level THEN 1.0 ELSE 0.0 END AS value FROM imp, lv")

CATEGORY_CHURN_COUNTS_SQL = CURRENT_FULL + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, Churn, count(*) AS customers FROM c2 "
    f"WHERE {c} IS NOT NULL AND Churn IS NOT NULL GROUP BY {c}, Churn" for c in _CATS + ["tenure_group"])

LABEL_CODED_INPUT_SQL = _IMPUTED_INPUT + " " + " UNION ALL ".join(
    [f"SELECT customerID, label, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM imp" for c in _NUMS + _FLAGS]
    + [f"SELECT customerID, label, '{c}' AS feature, CAST(dense_rank() OVER (ORDER BY coalesce({c}, 'nan')) - 1 AS DOUBLE) "
       f"AS value FROM imp" for c in _CATS + ["tenure_group"]])

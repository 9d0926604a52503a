"""Jobs over every row of the raw customer extract: cleaning, per-row features and values,
profiles, load auditing, the current-state upsert and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia import config as C
from retentia.functions.features import with_features
from retentia.functions.ltv import flat_horizon_ltv, value_tier
from retentia.functions.parsing import churn_label, nan_to_null, parse_decimal
from retentia.operators import profiling, snapshots
from retentia.operators.customers import with_ltv
from retentia.plans.sqltext import CLEAN, CURRENT, FEATURES, FLAT, LTV, SERVICES, number
from retentia.session import run_folder
from retentia.sources import csv as csv_io
from retentia.sources import store
from retentia.sources.tables import EXTRACT_COLUMNS, read_extract

KEYS = [C.ID, C.AS_OF]


def clean_extract(df: DataFrame) -> DataFrame:
    """Names stripped, TotalCharges text -> double (malformed as NULL), MonthlyCharges NaN -> NULL."""
    df = strip_column_names(df)
    return df.withColumns({"TotalCharges": parse_decimal(F.col("TotalCharges")),
                           "MonthlyCharges": nan_to_null(F.col("MonthlyCharges"))})


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip white space around every column name; values are untouched."""
    return df.toDF(*[c.strip() for c in df.columns])


# --- per-row cleaning -----------------------------------------------------------------

def coerce_total_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """TotalCharges text -> number; blank or malformed text -> NULL."""
    ex = read_extract(spark, base_dir)
    return ex.select(*KEYS, "TotalCharges", parse_decimal(F.col("TotalCharges")).alias("total_charges"))


def fill_missing_total_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coerced total charges with every missing value replaced by 0, whatever the tenure."""
    ex = read_extract(spark, base_dir)
    return ex.select(*KEYS, "tenure",
                     F.coalesce(parse_decimal(F.col("TotalCharges")), F.lit(0.0)).alias("total_charges"))


def encode_churn_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn text -> 1 for exactly 'Yes', 0 for exactly 'No', otherwise NULL."""
    ex = read_extract(spark, base_dir)
    return ex.select(*KEYS, "Churn", churn_label(F.col("Churn")).alias("label"))


# --- per-row features -----------------------------------------------------------------

def _features(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return with_features(read_extract(spark, base_dir)).select(*KEYS, *cols)


def avg_monthly_charge(spark, base_dir):
    return _features(spark, base_dir, "avg_monthly_charge")


def tenure_group(spark, base_dir):
    return _features(spark, base_dir, "tenure", "tenure_group")


def long_term_flag(spark, base_dir):
    return _features(spark, base_dir, "is_long_term")


def total_services(spark, base_dir):
    return _features(spark, base_dir, "total_services")


def premium_support_flag(spark, base_dir):
    return _features(spark, base_dir, "has_premium_support")


def charge_tenure_ratio(spark, base_dir):
    return _features(spark, base_dir, "charge_tenure_ratio")


def autopay_flag(spark, base_dir):
    return _features(spark, base_dir, "is_autopay")


def streaming_flag(spark, base_dir):
    return _features(spark, base_dir, "has_streaming")


def build_customer_features(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Derive the eight features for every extract row and write them as a feature table.

    Returns the written table read back.
    """
    feats = _features(spark, base_dir, *C.DERIVED_FEATURES)
    folder = output or f"{run_folder(spark, 'customer_features')}/table"
    store.write(feats, folder)
    return store.read(spark, folder)


def features_from_partial_extract(spark: SparkSession, base_dir: str,
                                  absent: tuple[str, ...] = ("OnlineBackup", "TechSupport", "PaymentMethod")) -> DataFrame:
    """Features of an extract delivered without the ``absent`` columns; only features that need one are left out."""
    feats = with_features(read_extract(spark, base_dir).drop(*absent))
    return feats.select(*KEYS, *[c for c in C.DERIVED_FEATURES if c in feats.columns])


# --- per-row lifetime value ------------------------------------------------------------

def historical_ltv(spark, base_dir):
    return with_ltv(read_extract(spark, base_dir)).select(*KEYS, "historical_ltv")


def remaining_tenure(spark, base_dir):
    return with_ltv(read_extract(spark, base_dir)).select(*KEYS, "expected_total_tenure", "remaining_tenure")


def total_ltv(spark, base_dir):
    return with_ltv(read_extract(spark, base_dir)).select(*KEYS, "predicted_ltv", "total_ltv")


def _flat(ex: DataFrame) -> DataFrame:
    return ex.withColumn("flat_ltv", flat_horizon_ltv(nan_to_null(F.col("MonthlyCharges")), F.col("tenure")))


def flat_horizon_ltv_rows(spark, base_dir):
    """Future value over a flat 36-month horizon, ignoring the contract."""
    return _flat(read_extract(spark, base_dir)).select(*KEYS, "flat_ltv")


def ltv_threshold_tiers(spark, base_dir):
    """Fixed value tiers of the flat-horizon value."""
    return (_flat(read_extract(spark, base_dir))
            .withColumn("ltv_tier", value_tier(F.col("flat_ltv"))).select(*KEYS, "flat_ltv", "ltv_tier"))


# --- profiles ---------------------------------------------------------------------------

def shape_and_preview(spark, base_dir, n: int = 5):
    """Row and column counts with the first rows in (customerID, as_of, loaded_at, source_file) order."""
    ex = read_extract(spark, base_dir)
    return profiling.shape_and_preview(ex, [C.ID, C.AS_OF, C.LOADED_AT, C.SOURCE_FILE], n)


def null_profile(spark, base_dir):
    """Missing values per column after TotalCharges coercion (NaN and unparseable text count)."""
    ex = read_extract(spark, base_dir)
    return profiling.null_profile(ex, {
        "TotalCharges": parse_decimal(F.col("TotalCharges")).isNull(),
        "MonthlyCharges": F.col("MonthlyCharges").isNull() | F.isnan("MonthlyCharges"),
    })


def churn_class_distribution(spark, base_dir):
    """Rows and percent of all rows with Churn exactly 'No' and 'Yes'."""
    return profiling.class_distribution(read_extract(spark, base_dir), "Churn", ["No", "Yes"])


# --- load auditing and current state ---------------------------------------------------

def late_extract_rows(spark, base_dir):
    """Rows that landed after a newer snapshot of the same customer had already landed."""
    return snapshots.late_rows(read_extract(spark, base_dir))


def upsert_customer_state(spark: SparkSession, base_dir: str, state_folder: str | None = None) -> DataFrame:
    """Merge the extract into the current-state table kept in ``state_folder`` and return it.

    The previous state (if any) and the new load are merged by newest snapshot per customer;
    the result is written as a new generation of the state table.
    """
    folder = state_folder or f"{run_folder(spark, 'customer_state')}/table"
    previous = store.read(spark, folder) if store.latest(spark, folder) else None
    merged = snapshots.merge_snapshots(previous, read_extract(spark, base_dir))
    store.write(merged.repartition(C.ID), folder)
    return store.read(spark, folder).select(*EXTRACT_COLUMNS)


# --- ingestion -------------------------------------------------------------------------

def ingest(spark: SparkSession, raw: DataFrame, table_folder: str, fallback_folder: str | None = None,
           profile_folder: str | None = None, jdbc: dict | None = None) -> dict:
    """Load a raw extract: clean names and numbers, profile it, replace the stored table.

    The stored table is a generation of ``table_folder`` (or a JDBC table when ``jdbc`` gives
    ``url``, ``table`` and ``properties``).  The row count read back must equal the input count.
    When the table write fails and ``fallback_folder`` is given, the rows go there as header CSV.
    Returns ``{"sink", "path", "rows_in", "rows_stored"}``.
    """
    clean = clean_extract(raw)
    if profile_folder:
        store.write(profiling.null_profile(clean, {"MonthlyCharges": F.col("MonthlyCharges").isNull()}),
                    f"{profile_folder}/null_profile")
        store.write(profiling.class_distribution(clean, "Churn", ["No", "Yes"]), f"{profile_folder}/churn_distribution")
    rows_in = clean.count()
    try:
        if jdbc:
            from retentia.sources.jdbc import replace_table
            res = replace_table(clean, jdbc["url"], jdbc["table"], jdbc.get("properties"))
            stored, sink, path = res["rows_in_table"], "jdbc", jdbc["table"]
        else:
            path = store.write(clean, table_folder)
            stored, sink = spark.read.parquet(path).count(), "table"
        if stored != rows_in:
            raise RuntimeError(f"stored {stored} rows, expected {rows_in}")
    except Exception:
        if not fallback_folder:
            raise
        path = csv_io.export_csv_folder(clean, fallback_folder)
        stored, sink = csv_io.read_csv_folder(spark, fallback_folder, clean.schema).count(), "csv"
    return {"sink": sink, "path": path, "rows_in": rows_in, "rows_stored": stored}


def ingest_customer_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the extract into a fresh stored table and return the stored rows."""
    run = run_folder(spark, "ingest")
    res = ingest(spark, read_extract(spark, base_dir), f"{run}/customers", f"{run}/fallback_csv", f"{run}/profile")
    store.write(spark.createDataFrame([(res["sink"], res["path"], res["rows_in"], res["rows_stored"])],
                                      "sink string, path string, rows_in bigint, rows_stored bigint").coalesce(1),
                f"{run}/load_report", fmt="json")
    if res["sink"] == "csv":
        return csv_io.read_csv_folder(spark, f"{run}/fallback_csv", clean_extract(read_extract(spark, base_dir)).schema)
    return spark.read.parquet(res["path"])


def csv_folder_export(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write the cleaned customer rows as header CSV to a folder and read it back."""
    clean = clean_extract(read_extract(spark, base_dir))
    folder = folder or f"{run_folder(spark, 'csv_export')}/customers"
    csv_io.export_csv_folder(clean, folder)
    return csv_io.read_csv_folder(spark, folder, clean.schema)


# --- reference SQL (DuckDB) stating what the jobs above return ------------------------------

_ROW = "customerID, CAST(as_of AS TIMESTAMP) AS as_of"

TOTAL_CHARGES_AS_NUMBER_SQL = f"SELECT {_ROW}, TotalCharges, {number('TotalCharges')} AS total_charges FROM subscriber_extract"

TOTAL_CHARGES_ZERO_FILLED_SQL = (f"SELECT {_ROW}, tenure, coalesce({number('TotalCharges')}, 0.0) AS total_charges "
                                 "FROM subscriber_extract")

CHURN_LABEL_SQL = (f"SELECT {_ROW}, Churn, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS label "
                   "FROM subscriber_extract")

ROW_FEATURES_SQL = f"SELECT {_ROW}, tenure, {FEATURES} FROM ({CLEAN})"


def _feature_sql(*cols: str) -> str:
    return f"SELECT customerID, as_of, {', '.join(cols)} FROM ({ROW_FEATURES_SQL})"


FEATURE_TABLE_SQL = _feature_sql("avg_monthly_charge", "tenure_group", "is_long_term", "total_services",
                                 "has_premium_support", "charge_tenure_ratio", "is_autopay", "has_streaming")
AVG_MONTHLY_CHARGE_SQL = _feature_sql("avg_monthly_charge")
TENURE_GROUP_SQL = _feature_sql("tenure", "tenure_group")
LONG_TERM_FLAG_SQL = _feature_sql("is_long_term")
TOTAL_SERVICES_SQL = _feature_sql("total_services")
PREMIUM_SUPPORT_FLAG_SQL = _feature_sql("has_premium_support")
CHARGE_TENURE_RATIO_SQL = _feature_sql("charge_tenure_ratio")
AUTOPAY_FLAG_SQL = _feature_sql("is_autopay")
STREAMING_FLAG_SQL = _feature_sql("has_streaming")

ROW_LTV_SQL = f"SELECT {_ROW}, {LTV}, {FLAT} AS flat_ltv FROM ({CLEAN})"
HISTORICAL_LTV_SQL = f"SELECT customerID, as_of, historical_ltv FROM ({ROW_LTV_SQL})"
REMAINING_TENURE_SQL = f"SELECT customerID, as_of, expected_total_tenure, remaining_tenure FROM ({ROW_LTV_SQL})"
TOTAL_LTV_SQL = f"SELECT customerID, as_of, predicted_ltv, total_ltv FROM ({ROW_LTV_SQL})"
FLAT_HORIZON_LTV_SQL = f"SELECT customerID, as_of, flat_ltv FROM ({ROW_LTV_SQL})"
FLAT_VALUE_TIERS_SQL = (f"SELECT customerID, as_of, flat_ltv, CASE WHEN flat_ltv >= 3000 THEN 'High Value' "
                        "WHEN flat_ltv >= 1000 THEN 'Medium Value' WHEN flat_ltv IS NOT NULL THEN 'Low Value' END "
                        f"AS ltv_tier FROM ({ROW_LTV_SQL})")

_EXTRACT_COLS = ", ".join(c if c not in ("as_of", "loaded_at") else f"CAST({c} AS TIMESTAMP) AS {c}"
                          for c in EXTRACT_COLUMNS)

EXTRACT_PREVIEW_SQL = (f"SELECT {_EXTRACT_COLS}, (SELECT count(*) FROM subscriber_extract) AS total_rows, "
                       "24 AS total_columns FROM subscriber_extract "
                       "ORDER BY customerID, as_of, loaded_at, source_file LIMIT 5")


def _null_count(c: str) -> str:
    if c == "TotalCharges":
        return f"count_if({number('TotalCharges')} IS NULL)"
    if c == "MonthlyCharges":
        return "count_if(MonthlyCharges IS NULL OR isnan(MonthlyCharges))"
    return f"count_if({c} IS NULL)"


MISSING_VALUES_SQL = ("WITH c AS (SELECT " + ", ".join(f"{_null_count(c)} AS {c}" for c in EXTRACT_COLUMNS)
                      + " FROM subscriber_extract), u AS ("
                      + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS null_count FROM c" for c in EXTRACT_COLUMNS)
                      + ") SELECT * FROM u WHERE null_count > 0 "
                      "UNION ALL SELECT '_all_columns', sum(null_count) FROM u")

CHURN_CLASS_SHARES_SQL = """
  SELECT k.Churn, count_if(e.Churn = k.Churn) AS rows,
         100.0 * count_if(e.Churn = k.Churn) / (SELECT count(*) FROM subscriber_extract) AS percent
  FROM (VALUES ('No'), ('Yes')) k(Churn) LEFT JOIN subscriber_extract e ON e.Churn = k.Churn
  GROUP BY k.Churn"""

LATE_ROWS_SQL = """
  SELECT r.customerID, CAST(r.as_of AS TIMESTAMP) AS as_of, CAST(r.loaded_at AS TIMESTAMP) AS loaded_at,
         r.source_file, CAST(max(s.as_of) AS TIMESTAMP) AS newer_as_of
  FROM subscriber_extract r JOIN subscriber_extract s
    ON r.customerID = s.customerID AND s.as_of > r.as_of AND s.loaded_at < r.loaded_at
  GROUP BY r.customerID, r.as_of, r.loaded_at, r.source_file"""

CURRENT_STATE_SQL = f"SELECT {_EXTRACT_COLS} FROM ({CURRENT})"

CLEANED_EXTRACT_SQL = ("SELECT " + ", ".join(
    f"{number('TotalCharges')} AS TotalCharges" if c == "TotalCharges"
    else "CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges" if c == "MonthlyCharges"
    else (f"CAST({c} AS TIMESTAMP) AS {c}" if c in ("as_of", "loaded_at") else c)
    for c in EXTRACT_COLUMNS) + " FROM subscriber_extract")

PARTIAL_FEATURES_SQL = (f"WITH e AS ({CLEAN}), f AS (SELECT * EXCLUDE (as_of), {FEATURES} FROM e) "
                        "SELECT customerID, as_of_utc AS as_of, avg_monthly_charge, tenure_group, is_long_term, "
                        + " + ".join(f"CASE WHEN {c} IN ('Yes', 'Fiber optic', 'DSL') THEN 1 ELSE 0 END"
                                     for c in SERVICES if c not in ("OnlineBackup", "TechSupport"))
                        + " AS total_services, charge_tenure_ratio, has_streaming FROM f")

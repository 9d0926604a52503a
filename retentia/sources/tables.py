"""Reading the input tables by name from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of a delivered customer extract (one row per monthly snapshot record).
EXTRACT_SCHEMA = T.StructType([
    T.StructField("customerID", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("SeniorCitizen", T.IntegerType()),
    T.StructField("Partner", T.StringType()),
    T.StructField("Dependents", T.StringType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("PhoneService", T.StringType()),
    T.StructField("MultipleLines", T.StringType()),
    T.StructField("InternetService", T.StringType()),
    T.StructField("OnlineSecurity", T.StringType()),
    T.StructField("OnlineBackup", T.StringType()),
    T.StructField("DeviceProtection", T.StringType()),
    T.StructField("TechSupport", T.StringType()),
    T.StructField("StreamingTV", T.StringType()),
    T.StructField("StreamingMovies", T.StringType()),
    T.StructField("Contract", T.StringType()),
    T.StructField("PaperlessBilling", T.StringType()),
    T.StructField("PaymentMethod", T.StringType()),
    T.StructField("MonthlyCharges", T.DoubleType()),
    T.StructField("TotalCharges", T.StringType()),
    T.StructField("Churn", T.StringType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])
EXTRACT_COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]

# Declared schema of the scoring-service request log.
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("customer_ref", T.StringType()),
    T.StructField("payload", T.StringType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw customer extract with its declared schema."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(table_path(base_dir, "subscriber_extract"))


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scoring-service request log with its declared schema."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(base_dir, "score_requests"))

"""Jobs that watch the scoring service: how good its answers turned out, and whether what it is
asked still looks like the customers its models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia import config as C
from retentia.functions.labels import predicted_class, sigmoid
from retentia.functions.parsing import nan_to_null, parse_decimal
from retentia.operators import drift, linear
from retentia.operators import evaluation as V
from retentia.operators.encoding import stacked_cells
from retentia.operators.snapshots import current_rows
from retentia.plans.requests import FIELDS, record_logit
from retentia.session import materialize
from retentia.sources.requests import record_rows
from retentia.sources.tables import read_extract, read_requests, read_table

NUMBERS = [name for name, kind in C.SCORING_FIELDS if kind != "string"]
TEXTS = [name for name, kind in C.SCORING_FIELDS if kind == "string"]


def with_outcomes(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``requests`` (customer_ref, received_at) whose customer had not left yet and whose fate later
    snapshots tell, with ``churned`` 1 or 0.

    A customer has churned if any snapshot says so, and stayed if one after the request does. So three
    dates per customer decide, and requests aren't paired with snapshots.
    """
    fates = snapshots.groupBy(F.col(C.ID).alias("customer_ref")).agg(
        F.min(F.when(F.col(C.TARGET) == "Yes", F.col(C.AS_OF))).alias("left_at"),
        F.max(F.when(F.col(C.TARGET) == "No", F.col(C.AS_OF))).alias("last_seen"))
    known = requests.join(fates, "customer_ref").where(F.col("received_at") < F.coalesce("left_at", "last_seen"))
    return known.withColumn("churned", F.col("left_at").isNotNull().cast("int")).drop("left_at", "last_seen")


def live_model_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each saved churn model foresaw real churn, by month of the request.

    A customer counts once per month, with the latest request whose outcome is known. Probabilities are
    rounded to four decimals, classes are those of the unrounded ones.
    """
    weights = read_table(spark, base_dir, "churn_model_weights")
    models = [r["model_name"] for r in weights.select("model_name").distinct().collect()]
    asked = read_requests(spark, base_dir).where((F.col("endpoint") == "/predict") & F.col("customer_ref").isNotNull())
    records = record_rows(asked, ["request_id", "customer_ref", "received_at"]).where("valid")
    probabilities = F.array(*[sigmoid(record_logit(F.col, linear.load_weights(weights, m))) for m in models])
    scored = with_outcomes(records.select("request_id", "customer_ref", "received_at", probabilities.alias("p")), read_extract(spark, base_dir))
    month = F.trunc(F.to_utc_timestamp("received_at", F.current_timezone()), "month")
    latest = scored.groupBy("customer_ref", month.alias("month")).agg(F.max(F.struct("received_at", "request_id", "churned", "p")).alias("r"))
    names = F.array(*[F.lit(m) for m in models]).cast("array<string>")
    rows = materialize(latest.select("month", F.col("r.churned").alias("label"), F.explode(F.arrays_zip(names.alias("name"), F.col("r.p").alias("p"))).alias("m"))
                       .select(F.col("m.name").alias("model_name"), "month", "label", F.round("m.p", 4).alias("probability"), predicted_class(F.col("m.p")).alias("predicted")))
    keys = ["model_name", "month"]
    rates = rows.groupBy(*keys).agg(F.count("*").alias("customers"), F.sum("label").alias("churned"), F.avg("probability").alias("avg_churn_probability"))
    found = V.with_classification_metrics(V.confusion_counts(rows, keys, probability="predicted"))
    return (rates.join(found, keys).join(V.roc_auc(rows, keys), keys)
            .select(*keys, "customers", "churned", "avg_churn_probability", (F.col("churned") / F.col("customers")).alias("churn_rate"),
                    "precision", "recall", "roc_auc"))


def request_drift_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every calling system and scoring field, how far the values of its valid records are from
    those of current customers: 0 for equal shares, 1 for nothing in common."""
    records = materialize(record_rows(read_requests(spark, base_dir), ["request_id", "client_id"]).where("valid").select("client_id", *FIELDS))
    customers = current_rows(read_extract(spark, base_dir)).withColumns(
        {"MonthlyCharges": nan_to_null(F.col("MonthlyCharges")), "TotalCharges": parse_decimal(F.col("TotalCharges"))})
    customers = materialize(customers.select(*FIELDS))

    def counts(df: DataFrame, columns: list[str], *keys: str) -> DataFrame:
        cells = stacked_cells(df.withColumns({c: F.col(c).cast("double") for c in columns if c in NUMBERS}), columns, *keys)
        cells = cells.where("value is not null").withColumnRenamed("column", "field")
        if columns == NUMBERS:
            cells = cells.withColumn("value", F.col("value").cast("double"))
        return cells.groupBy(*keys, "field", "value").agg(F.count("*").alias("n"))

    distances = drift.number_distance(counts(records, NUMBERS, "client_id"), counts(customers, NUMBERS), "client_id").unionByName(
        drift.text_distance(counts(records, TEXTS, "client_id"), counts(customers, TEXTS), "client_id"))
    filled = customers.agg(*[F.count(c).alias(c) for c in FIELDS]).select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(c).alias("customers")) for c in FIELDS])).alias("f")).select("f.*")
    every = records.groupBy("client_id").agg(F.count("*").alias("records")).select(
        "client_id", "records", F.explode(F.array(*[F.lit(c) for c in FIELDS])).alias("field"))
    return (every.join(F.broadcast(filled), "field").join(distances, ["client_id", "field"], "left")      # a row per field
            .select("client_id", "field", "records", "customers", "distance"))

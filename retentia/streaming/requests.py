"""Request-log streams: score, quarantine and value requests as they arrive, restartably.

Design:

* the source is the request log's files (``readStream.parquet``), optionally rate-limited with
  ``maxFilesPerTrigger``;
* retried requests are dropped with streaming ``dropDuplicates(["request_id"])``: exact across
  micro-batches and restarts, with its state in the checkpoint.  The state grows with the number
  of distinct request ids (use the RocksDB state store); when the log is known to be ordered by
  ``received_at``, ``dedup_horizon`` bounds it with a watermark instead;
* payloads are parsed once, and a request's records are scored inside its own array, before the
  de-duplication, so that it shuffles outcomes and not payloads; no shuffle follows;
* results go to a parquet file sink with a checkpoint.  The sink's commit log makes the output
  exactly-once: after a crash the query restarts from the checkpoint without loss or copies.
  The score stream writes three kinds of rows (``kind`` = score / reject / summary) into one
  sink partitioned by kind, so one read of the source feeds scores, quarantine and batch
  summaries.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentia import config as C
from retentia.functions.labels import predicted_class, risk_level, sigmoid
from retentia.plans.requests import flat_ltv_answers, record_logit
from retentia.sources import store
from retentia.sources.requests import BATCH_ENDPOINT, dedupe_requests, record_rows, typed_records, with_payload_records
from retentia.sources.tables import REQUEST_SCHEMA

OUTCOME_FIELDS = [
    ("kind", "string"), ("record_index", "int"), ("churn_probability", "double"), ("churn_prediction", "int"),
    ("risk_level", "string"), ("reason", "string"), ("errors", "array<string>"),
    ("total_customers", "int"), ("rejected_records", "int"), ("high_risk_count", "int"),
    ("high_band_count", "int"), ("avg_churn_probability", "double"),
]

SINK_SCHEMA = "request_id bigint, client_id string, received_at timestamp, endpoint string, " + ", ".join(
    f"{name} {kind}" for name, kind in OUTCOME_FIELDS)


def open_request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the request log's parquet files at ``path`` (a folder, or one file)."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if store.is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def drop_retries(stream: DataFrame, dedup_horizon: str | None = None) -> DataFrame:
    """Keep the first copy of every request_id, across micro-batches and restarts."""
    if dedup_horizon:
        return stream.withWatermark("received_at", dedup_horizon).dropDuplicatesWithinWatermark(["request_id"])
    return stream.dropDuplicates(["request_id"])


def _outcome(**values) -> Column:
    return F.struct(*[(values[n] if n in values else F.lit(None)).cast(t).alias(n) for n, t in OUTCOME_FIELDS])


def request_outcomes(requests: DataFrame, weights: dict[str, float], kinds=("score", "reject", "summary"),
                     distinct: Callable[[DataFrame], DataFrame] = dedupe_requests) -> DataFrame:
    """Requests -> one row per outcome. ``distinct`` drops repeated requests.

    * ``score``: a valid record with churn probability, class and risk band;
    * ``reject``: an unparseable payload or bad shape (record_index -1) or an invalid record;
    * ``summary``: per batch request, records received and rejected, churners and mean probability.

    Each stage is its own column, so the typed and scored records are computed once per request
    and the outcome and summary expressions only read them.
    """
    reqs = with_payload_records(requests)
    scored = F.transform(typed_records(F.col("_records")), lambda r, i: F.struct(
        i.alias("i"), (F.size(r.getField("errors")) == 0).alias("ok"), r.getField("errors").alias("errors"),
        sigmoid(record_logit(lambda n: r.getField(n), weights)).alias("p")))

    def per_record(s):
        p = s.getField("p")
        return F.when(s.getField("ok"), _outcome(kind=F.lit("score"), record_index=s.getField("i"),
                                                 churn_probability=p, churn_prediction=predicted_class(p),
                                                 risk_level=risk_level(p))) \
            .otherwise(_outcome(kind=F.lit("reject"), record_index=s.getField("i"), reason=F.lit("invalid_record"),
                                errors=s.getField("errors")))

    probs = F.col("_probs")
    summary = _outcome(
        kind=F.lit("summary"), total_customers=F.size("_records"),
        rejected_records=F.size("_records") - F.size(probs),
        high_risk_count=F.size(F.filter(probs, lambda p: p > C.DECISION_THRESHOLD)),
        high_band_count=F.size(F.filter(probs, lambda p: p >= C.HIGH_RISK_FROM)),
        avg_churn_probability=F.when(F.size(probs) > 0,
                                     F.aggregate(probs, F.lit(0.0), lambda a, p: a + p) / F.size(probs)))
    bad = F.array(_outcome(kind=F.lit("reject"), record_index=F.lit(-1), reason=F.col("_status"),
                           errors=F.array().cast("array<string>")))
    records = F.transform(F.col("_scored"), per_record)
    all_out = F.when(F.col("_status") != "ok", bad).otherwise(
        F.when(F.col("endpoint") == BATCH_ENDPOINT, F.concat(records, F.array(summary))).otherwise(records))
    kept = F.filter(all_out, lambda o: o.getField("kind").isin(*kinds))
    known = ["request_id", "client_id", "received_at", "endpoint"]
    found = (reqs.withColumn("_scored", scored)
             .withColumn("_probs", F.transform(F.filter("_scored", lambda s: s.getField("ok")), lambda s: s.getField("p")))
             .select(*known, kept.alias("_outcomes")))
    return distinct(found).select(*known, F.explode("_outcomes").alias("o")).select(*known, "o.*")


def start_outcome_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, weights: dict[str, float],
                         kinds=("score", "reject", "summary"), max_files_per_trigger: int | None = None,
                         dedup_horizon: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start the score/quarantine/summary stream; ``trigger`` defaults to availableNow."""
    out = request_outcomes(open_request_stream(spark, source, max_files_per_trigger), weights, kinds, lambda x: drop_retries(x, dedup_horizon))
    return (out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .partitionBy("kind").outputMode("append")
            .trigger(**(trigger or {"availableNow": True})).start(sink))


def start_ltv_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, dedup_horizon: str | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Start the flat-horizon value stream over '/predict/ltv' requests."""
    stream = open_request_stream(spark, source, max_files_per_trigger).filter(F.col("endpoint") == "/predict/ltv")
    recs = record_rows(stream, ["request_id", "client_id", "received_at"], distinct=lambda x: drop_retries(x, dedup_horizon)).filter("valid")
    out = flat_ltv_answers(recs).select("request_id", "client_id", "received_at", "predicted_ltv",
                                        "ltv_segment", "ltv_method")
    return (out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})).start(sink))


def read_outcomes(spark: SparkSession, sink: str, kind: str) -> DataFrame:
    """Rows of one kind from the sink, with the declared schema: a stream that had nothing to write
    has no such rows, or no sink folder yet."""
    if not store.exists(spark, sink):
        return spark.createDataFrame([], SINK_SCHEMA)
    return spark.read.schema(SINK_SCHEMA).parquet(sink).filter(F.col("kind") == kind)


def read_scores(spark: SparkSession, sink: str) -> DataFrame:
    return read_outcomes(spark, sink, "score").select(
        "request_id", "record_index", "churn_probability", "churn_prediction", "risk_level")


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    return read_outcomes(spark, sink, "reject").select("request_id", "client_id", "record_index", "reason", "errors")


def read_batch_summaries(spark: SparkSession, sink: str) -> DataFrame:
    return read_outcomes(spark, sink, "summary").select(
        "request_id", "client_id", "total_customers", "rejected_records", "high_risk_count",
        "high_band_count", "avg_churn_probability")


def batch_outcomes(requests: DataFrame, weights: dict[str, float], kinds=("score", "reject", "summary")) -> DataFrame:
    """The same outcomes computed in one batch over a whole request table (the stream's law)."""
    return request_outcomes(requests, weights, kinds)

"""The scoring-service request log: payloads -> typed customer records.

Payloads are parsed once, and before repeated requests are dropped, so that only the parsed results a
job asks for are shuffled by request id. They are parsed with ``try_parse_json`` into Spark's VARIANT type, which keeps JSON types, so "a string field must hold a JSON string" and "a number may come as numeric text" are
checked with native expressions (no Python per row).

* ``/predict`` and ``/predict/ltv``: the payload must be a JSON object; it is record 0.
* ``/predict/batch``: the payload must be an object whose ``customers`` member is an array;
  its elements are records 0, 1, ...  A non-object element has every field missing.

``typed_records`` turns a payload's records into structs of the 19 typed scoring fields plus
``errors`` (the names of fields breaking a rule, sorted), inside the payload's own array, so it
needs no shuffle; exploding that array gives one row per record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia import config as C
from retentia.functions.parsing import DECIMAL_TEXT, INTEGER_TEXT, strip_spaces

SINGLE_ENDPOINTS = ["/predict", "/predict/ltv"]
BATCH_ENDPOINT = "/predict/batch"
BATCH_MEMBER = "customers"

_END_MARK = "end of payload"

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """A repeated request_id counts once (copies are identical rows)."""
    return requests.dropDuplicates(["request_id"])


def with_payload_records(requests: DataFrame) -> DataFrame:
    """Add ``_status`` ('ok', 'invalid_json', 'bad_shape') and ``_records`` (array of VARIANT).

    Each step is a ``transform`` of a one-element array: it reads the result of the step before, where
    a plain expression would repeat it, parsing included, wherever it is used.
    """
    # A repeated member is valid JSON; the last one counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value; as part of an array with an end mark, the payload has
    # to be exactly one.
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(f',"{_END_MARK}"]')))
    is_object = F.col("payload").rlike(r"^[ \t\r\n]*\{")

    def value(whole: Column) -> Column:
        return F.when((F.size(whole) == 2) & (F.try_variant_get(whole[1], "$", "string") == _END_MARK), whole[0])

    def records(v: Column) -> Column:
        batch = F.try_variant_get(v, f"$.{BATCH_MEMBER}", "array<variant>")
        found = F.when(F.col("endpoint").isin(*SINGLE_ENDPOINTS) & is_object, F.array(v)).when(F.col("endpoint") == BATCH_ENDPOINT, batch)
        return F.struct(v.isNull().alias("broken"), F.when(v.isNotNull(), found).alias("records"))

    whole = F.array(F.try_variant_get(framed, "$", "array<variant>"))
    return (requests.withColumn("_parsed", F.transform(F.transform(whole, value), records)[0])
            .withColumns({"_records": F.col("_parsed.records"),
                          "_status": F.when(F.col("_parsed.broken"), "invalid_json").when(F.col("_parsed.records").isNull(), "bad_shape").otherwise("ok")})
            .drop("_parsed"))


# All 19 fields of a record as VARIANT values: one pass over the JSON object per record.
RECORD_VARIANTS = "struct<" + ",".join(f"`{name}`:variant" for name, _ in C.SCORING_FIELDS) + ">"
_NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def record_fields(rec: Column) -> Column:
    """Stage 1: the record's fields as VARIANT values (all NULL when it is not an object)."""
    return F.try_variant_get(rec, "$", RECORD_VARIANTS)


def field_parts(fields: Column) -> Column:
    """Stage 2: per field, its JSON kind, its text (JSON strings only) and its number (JSON numbers)."""
    parts = []
    for name, kind in C.SCORING_FIELDS:
        f = fields.getField(name)
        # String fields never need the numeric reading.
        num = F.try_variant_get(f, "$", "double") if kind != "string" else F.lit(None).cast("double")
        parts.append(F.struct(
            F.schema_of_variant(f).alias("kind"),
            F.try_variant_get(f, "$", "string").alias("text"),
            num.alias("num"),
        ).alias(name))
    return F.struct(*parts)


def typed_fields(parts: Column) -> Column:
    """Stage 3: typed values of the 19 fields and ``errors`` (names of fields breaking a rule)."""
    values, errors = {}, []
    for name, kind in C.SCORING_FIELDS:
        p = parts.getField(name)
        k = p.getField("kind")
        is_str = k == "STRING"
        is_num = k.rlike(_NUMERIC_KINDS)
        text = F.when(is_str, p.getField("text"))
        if kind == "string":
            val = text
            bad = ~F.coalesce(is_str, F.lit(False))
        elif kind == "int":
            d = F.when(is_num, p.getField("num"))
            t = strip_spaces(text)
            val = F.coalesce(F.when((d == F.floor(d)) & (d >= INT_MIN) & (d <= INT_MAX), d.cast("int")),
                             F.when(t.rlike(INTEGER_TEXT), t.try_cast("int")))
            bad = val.isNull() | (~val.isin(0, 1) if name == "SeniorCitizen" else (val < 0))
        else:
            t = strip_spaces(text)
            val = F.coalesce(F.when(is_num, p.getField("num")), F.when(t.rlike(DECIMAL_TEXT), t.cast("double")))
            bad = val.isNull() | (val < 0)
        values[name] = val
        errors.append(F.when(F.coalesce(bad, F.lit(True)), F.lit(name)))
    return F.struct(*[v.alias(k) for k, v in values.items()],
                    F.array_sort(F.array_compact(F.array(*errors))).alias("errors"))


def typed_records(records: Column) -> Column:
    """Array of records -> array of typed record structs (see ``typed_fields``).

    The three stages run as successive ``transform``s, so every stage is computed once per
    record and the next one reads its result instead of re-deriving it.
    """
    return F.transform(F.transform(F.transform(records, record_fields), field_parts), typed_fields)


def record_rows(requests: DataFrame, keep: list[str] | None = None, fields: list[str] | None = None,
                distinct: Callable[[DataFrame], DataFrame] = dedupe_requests) -> DataFrame:
    """One row per record of each accepted payload: the ``keep`` columns, ``record_index``, typed
    ``fields`` (all by default), ``errors`` and ``valid``. ``distinct`` drops repeated requests."""
    keep = keep or ["request_id", "endpoint"]
    records = typed_records(F.col("_records"))
    if fields is not None:
        records = F.transform(records, lambda r: F.struct(*[r.getField(x).alias(x) for x in [*fields, "errors"]]))
    reduced = distinct(with_payload_records(requests).select(*keep, records.alias("_typed")))
    exploded = reduced.select(*keep, F.posexplode("_typed").alias("record_index", "_r"))
    return (exploded.select(*keep, F.col("record_index").cast("int").alias("record_index"), "_r.*")
            .withColumn("valid", F.size("errors") == 0))

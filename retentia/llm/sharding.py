"""Splitting documents into shards of nearly equal bytes by sampled splitters.

Every row gets a key: first a hash of its text, then one of its id. A sample of keys, drawn in
proportion to the rows' bytes, gives the boundaries of many small ranges that hold about the same
number of bytes each. Ranges that turn out to hold too many rows are subdivided by further samples of
their own keys. Exact sums per range then say where each shard begins, and the ranges in which a shard
begins are divided row by row. Copies of a text lie side by side and share a shard, unless they fill
more than WHOLE_GROUP_SHARE of one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from retentia.session import materialize

SHARDS = 16
ROWS_PER_RANGE = 50_000
KEYS_PER_RANGE = 32
WHOLE_GROUP_SHARE = 0.04      # of a shard's bytes: larger groups of copies are divided

_TEXT_BIT = 31                # the key's upper 32 bits stand for the text


def _splitters(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Boundaries between ``ranges`` ranges, from about KEYS_PER_RANGE sampled keys for each."""
    rate = KEYS_PER_RANGE * ranges / max(total, 1)
    draw = (F.xxhash64("key", F.lit(1)).cast("double") + 2.0**63) / 2.0**64
    keys = np.sort(rows.where(draw < F.col("size") * rate).select("key").toArrow()["key"].to_numpy())
    if not len(keys):
        return np.zeros(0, np.int64)
    cuts = keys[(np.arange(1, ranges) * len(keys)) // ranges]
    starts = cuts >> _TEXT_BIT << _TEXT_BIT   # a range begins with a new text ...
    inside = np.concatenate([[False], starts[1:] == starts[:-1]])
    return np.unique(np.where(inside, cuts, starts))   # ... unless one text fills several ranges


def _whole_texts(cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``cuts`` with further ones around every text that fills several ranges, and those texts."""
    texts = np.unique(cuts[(cuts & ((1 << _TEXT_BIT) - 1)) != 0] >> _TEXT_BIT)
    return np.unique(np.concatenate([cuts, texts << _TEXT_BIT, (texts[texts < 2**32 - 1] + 1) << _TEXT_BIT])), texts


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col, size (UTF-8 bytes plus 1), text_crc32, shard and slot (0, 1, 2 ... in each shard) per row.

    Null and empty texts have size 1 and count as copies of each other. Repeated rows are placed one
    by one. The result depends on the rows only, not on their order or partitions, apart from which
    of several equal rows gets which slot.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = (F.shiftleft(F.xxhash64(text).bitwiseAND(0xFFFFFFFF), _TEXT_BIT)
           .bitwiseOR(F.shiftleft(F.xxhash64(F.col(id_col)).bitwiseAND(0xFFFF), 15))
           .bitwiseOR(F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(0x7FFF)))   # parts equal rows
    rows = materialize(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                                   F.crc32(text.cast("binary")).alias("crc"), key.alias("key")))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = shards * max(8, -(-count // (ROWS_PER_RANGE * shards)))
    kind = rows.schema["id"].dataType.simpleString()

    def in_ranges(cuts: np.ndarray) -> DataFrame:
        shared = rows.sparkSession.sparkContext.broadcast(cuts)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.searchsorted(shared.value, batch.column(3).to_numpy(), "right")
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.astype(np.int32))], names=[*batch.schema.names, "range"])

        return rows.mapInArrow(place, f"id {kind}, size bigint, crc bigint, key bigint, range int")

    cuts, texts = _whole_texts(_splitters(rows, total, ranges))
    while True:
        ranged = in_ranges(cuts)
        sums = materialize(ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")))
        crowded = sums.where(F.col("n") > 2 * ROWS_PER_RANGE).select("range")
        draw = (F.xxhash64("key", F.lit(2)).cast("double") + 2.0**63) / 2.0**64
        sample = ranged.where(draw < KEYS_PER_RANGE / ROWS_PER_RANGE).join(crowded, "range").select("range", "key")
        keys = sample.toArrow().sort_by([("range", "ascending"), ("key", "ascending")])["key"].to_numpy() if not crowded.isEmpty() else cuts[:0]
        finer, texts_of_finer = _whole_texts(np.union1d(cuts, keys[KEYS_PER_RANGE // 2::KEYS_PER_RANGE]))
        if len(finer) == len(cuts):      # no range is too large, or only ones of equal keys
            break
        cuts, texts = finer, texts_of_finer

    # ranges that hold copies of one text only count as one group
    starts = np.concatenate([[-1], cuts >> _TEXT_BIT])
    parts = [(int(r), int(starts[r])) for r in np.flatnonzero(np.isin(starts, texts))]
    sums = sums.join(F.broadcast(rows.sparkSession.createDataFrame(parts, "range int, text bigint")), "range", "left")     # at most a row per range
    up_to, group = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.coalesce("text", -F.col("range") - 1))
    before = (sums.withColumn("bytes_before", F.coalesce(F.sum("bytes").over(up_to), F.lit(0)))
              .select(F.col("range").alias("of"), "text", "bytes_before", F.coalesce(F.sum("n").over(up_to), F.lit(0)).alias("rows_before"),
                      F.min("bytes_before").over(group).alias("text_start"), F.sum("bytes").over(group).alias("text_size")))

    order = Window.partitionBy("range").orderBy("key", "id")
    copies = Window.partitionBy("range", F.shiftright("key", _TEXT_BIT))
    share = total / shards
    placed = (ranged.withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
              .withColumn("row", F.row_number().over(order) - 1)
              .withColumn("group_start", F.min("start").over(copies)).withColumn("group_size", F.sum("size").over(copies))
              .join(before, F.col("range") == F.col("of"))
              .withColumn("group_start", F.when(F.col("text").isNull(), F.col("bytes_before") + F.col("group_start")).otherwise(F.col("text_start")))
              .withColumn("group_size", F.when(F.col("text").isNull(), F.col("group_size")).otherwise(F.col("text_size"))))
    middle = F.when(F.col("group_size") <= WHOLE_GROUP_SHARE * share, F.col("group_start") + F.col("group_size") / 2
                    ).otherwise(F.col("bytes_before") + F.col("start") + F.col("size") / 2)
    placed = materialize(placed.select("id", "size", "crc", (F.col("rows_before") + F.col("row")).alias("at"),
                                       F.least(F.floor(middle / max(share, 1e-9)), F.lit(shards - 1)).cast("int").alias("shard")))
    firsts = placed.groupBy("shard").agg(F.min("at").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("at") - F.col("first")).alias("slot"))

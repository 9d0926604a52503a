"""Current-state customer table from monthly snapshot loads.

A customer's current row is its newest snapshot: latest ``as_of``, then latest ``loaded_at``,
then smallest ``source_file`` (rows still tied are identical).  Keys compare exactly, so a
trailing space makes another customer.

The choice is an aggregate, not a window: ``groupBy(key).agg(min(struct(order..., row)))`` is
combined map-side before the shuffle, so a customer with a huge number of rows never lands in
one task.  Because the choice is a total order on rows, merging is associative, commutative and
idempotent: loads can arrive in any order, in any number of batches, or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentia import config as C


def _newest_first_key() -> list:
    # Smaller is newer: negated as_of and loaded_at, then the file name ascending.
    return [
        (F.lit(0) - F.unix_micros(F.col(C.AS_OF))).alias("k_as_of"),
        (F.lit(0) - F.unix_micros(F.col(C.LOADED_AT))).alias("k_loaded"),
        F.col(C.SOURCE_FILE).alias("k_file"),
    ]


def current_rows(extract: DataFrame, *key: str) -> DataFrame:
    """One row per distinct key (the customer by default): the newest snapshot, values copied unchanged."""
    key = key or (C.ID,)
    others = [c for c in extract.columns if c not in key]
    picked = (extract
              .groupBy(*key)
              .agg(F.min(F.struct(*_newest_first_key(), F.struct(*others).alias("row"))).alias("best")))
    return picked.select(*key, *[F.col(f"best.row.{c}").alias(c) for c in others])


def merge_snapshots(state: DataFrame | None, load: DataFrame, *key: str) -> DataFrame:
    """Upsert a load into a current-state table: inserts new keys, replaces older snapshots.

    A late row (older ``as_of``) never replaces a newer snapshot; re-merging a load changes nothing.
    """
    load = load.select(*(state.columns if state is not None else load.columns))
    both = load if state is None else state.unionByName(load)
    return current_rows(both, *key)


def versions(snapshots: DataFrame, tracked: list[str], key: str = C.ID, at: str = C.AS_OF) -> DataFrame:
    """The states of every key with the time each was valid: key, valid_from, valid_to, ``tracked``.

    ``snapshots`` has one row per key and time. A snapshot in which a tracked column differs from the
    one before starts a version; null equals null and NaN equals NaN. The last version has no end.
    """
    one = Window.partitionBy(key).orderBy(at)
    now = F.struct(*tracked)
    starts = (snapshots.select(key, at, *tracked).withColumn("_before", F.lag(now).over(one))
              .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(now)))
    return starts.select(key, F.col(at).alias("valid_from"), F.lead(at).over(one).alias("valid_to"), *tracked)


def late_rows(extract: DataFrame, key: str = C.ID, bucket: str = "hour") -> DataFrame:
    """Rows that landed after a newer snapshot of the same customer had already landed.

    Row r is late when some s of the same key has ``s.as_of > r.as_of`` and
    ``s.loaded_at < r.loaded_at``; ``newer_as_of`` is the greatest such ``s.as_of``.  That is the
    running maximum of ``as_of`` over rows loaded strictly earlier, when it exceeds ``r.as_of``.

    The running maximum is computed in two levels so that no task holds all rows of a busy key:
    per (key, time bucket) maxima are scanned per key (at most one row per bucket), and rows are
    ranked only inside their own (key, bucket).
    """
    rows = (extract.select(key, C.AS_OF, C.LOADED_AT, C.SOURCE_FILE)
            .withColumn("_b", F.date_trunc(bucket, C.LOADED_AT))
            .withColumn("_t", F.unix_micros(C.LOADED_AT)))
    per_bucket = rows.groupBy(key, "_b").agg(F.max(C.AS_OF).alias("_bmax"))
    before_bucket = per_bucket.withColumn(
        "_prev", F.max("_bmax").over(Window.partitionBy(key).orderBy("_b")
                                     .rowsBetween(Window.unboundedPreceding, -1))
    ).select(key, "_b", "_prev")
    in_bucket = F.max(C.AS_OF).over(Window.partitionBy(key, "_b").orderBy("_t")
                                    .rangeBetween(Window.unboundedPreceding, -1))
    scanned = (rows.withColumn("_inb", in_bucket)
               .join(before_bucket, [key, "_b"], "left")
               .withColumn("newer_as_of", F.greatest("_prev", "_inb")))
    late = scanned.filter(F.col("newer_as_of") > F.col(C.AS_OF))
    return (late.groupBy(key, C.AS_OF, C.LOADED_AT, C.SOURCE_FILE)
            .agg(F.max("newer_as_of").alias("newer_as_of")))

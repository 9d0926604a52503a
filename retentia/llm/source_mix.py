"""Mixing documents of several sources so that each source gets a wanted share of the words.

Weighted fair queueing: the documents of a source stand in a shuffled queue, and each has a virtual
finish time, the words of its source up to and with it divided by the source's target. All queues
are merged by that time and cut where the total budget is spent. A source whose target is larger
than the source itself starts again from the head of its queue, ``repeats`` times at most.

Only DataFrame functions are used. Running totals go in two levels (parts of a source, then
documents in a part), so a source that holds most of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from retentia.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
REPEATS = 2
ROWS_PER_PART = 2_000
TIME_BINS = 4096

_MIN, _SPAN = -(2**63), 2.0**64


def word_count(text: Column) -> Column:
    """Runs of anything but white space (0x20, 0x09-0x0D); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, rows).

    Sources in order of their name (null last) take the weights in turn and divide ``share`` times
    all words by them. No target exceeds ``repeats`` times its source; what is over goes to the
    others by weight. With sources in order of cap / weight, the words per unit of weight that
    solve this are the largest of the values that each position gives.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.expr("cap / weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("weight", weight).withColumn("cap", F.lit(float(repeats)) * F.col("source_size"))
            .withColumn("level", (F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_ratio), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0.0))))
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "rows", "target"))


def _queued(rows: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Add source_size, target and finish, the virtual time at which a document is first through.

    ``rows`` has id, source, size and copy (a hash of the text), and whatever else it carries along.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = materialize(source_targets(sizes)).withColumn("parts", F.ceil(F.col("rows") / ROWS_PER_PART))
    small = targets.select(F.col("source").alias("of"), "source_size", "target", "parts")
    placed = rows.withColumn("place", F.xxhash64("id", "copy", F.lit(seed)))
    placed = placed.join(small, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "part", F.floor((F.col("place").cast("double") - float(_MIN)) / _SPAN * F.col("parts")))
    before = (placed.groupBy("source", "part").agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(
                  Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select(F.col("source").alias("of"), F.col("part").alias("of_part"), "before"))
    inside = Window.partitionBy("source", "part").orderBy("place", "id", "copy").rowsBetween(Window.unboundedPreceding, 0)
    queued = placed.withColumn("inside", F.sum("size").over(inside))
    queued = queued.join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    return queued.withColumn("finish", F.try_divide(F.col("before") + F.col("inside"), F.col("target"))), targets


def _turns(repeats: int) -> Column:
    """Finish times of a document's first, second ... turn."""
    return F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)),
                       lambda k: F.col("finish") + k * F.try_divide(F.col("source_size"), F.col("target")))


def closing_time(queued: DataFrame, budget: float, repeats: int = REPEATS) -> float:
    """The latest virtual time up to which all turns together take no more than ``budget`` words.

    Narrows the interval by histograms of a fixed number of bins until few turns are left in it.
    """
    turns = queued.where("size > 0").select("size", F.explode(_turns(repeats)).alias("time")).where("time is not null")
    low, high, spent = 0.0, turns.agg(F.max("time")).first()[0], 0
    if high is None:
        return 0.0
    high = high * (1 + 1e-9)
    while True:
        inner = turns.where((F.col("time") > low) & (F.col("time") <= high))
        width = (high - low) / TIME_BINS
        bins = (inner.groupBy(F.least(F.floor((F.col("time") - low) / width), F.lit(TIME_BINS - 1)).alias("bin"))
                .agg(F.sum("size").alias("words"), F.count("*").alias("n"), F.min("time").alias("first"), F.max("time").alias("last"))
                .orderBy("bin").collect())
        for b in bins:
            if spent + b["words"] > budget:
                break
            spent, low = spent + b["words"], b["last"]
        else:
            return high
        if b["first"] == b["last"]:
            return low
        if b["n"] <= TIME_BINS:
            for r in inner.where((F.col("time") > low) & (F.col("time") <= b["last"])).groupBy("time").agg(F.sum("size").alias("words")).orderBy("time").collect():
                if spent + r["words"] > budget:
                    return low
                spent, low = spent + r["words"], r["time"]
            return low
        high = b["last"]


def _narrow(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       F.xxhash64(text_col).alias("copy"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """What the mix takes of every row: id_col, size, source_size, target and taken (words, all
    turns counted).

    Null and empty texts have size 0 and nothing is taken of them. A null source is a source. Equal
    rows are separate documents. Reruns give the same result for the same rows and seed.
    """
    queued, targets = _queued(materialize(_narrow(docs, id_col, text_col, source_col)), seed)
    queued = materialize(queued.select("id", "size", "source_size", "target", "finish"))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    last = closing_time(queued, budget + 0.5)
    taken = F.size(F.filter(_turns(REPEATS), lambda t: t <= last)) * F.col("size")
    return queued.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         F.when(F.col("size") > 0, F.coalesce(taken, F.lit(0))).otherwise(0).cast("bigint").alias("taken"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the columns of ``docs``."""
    whole = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                        F.xxhash64(text_col).alias("copy"), F.struct(*docs.columns).alias("row"))
    narrow, targets = _queued(materialize(whole.drop("row")), seed)
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    last = closing_time(materialize(narrow.select("size", "source_size", "target", "finish")), budget + 0.5)
    queued, _ = _queued(whole, seed)
    return queued.where("size > 0").select("row", F.explode(F.filter(_turns(REPEATS), lambda t: t <= last))).select("row.*")

"""Hard negatives for contrastive training, by the threshold algorithm.

For an anchor and one of its positives, a hard negative is a row of another label that scores almost
as well as the positive: high, but clearly below it. Scores are integer inner products, so results
don't depend on the order of additions.

The vectors are dealt into blocks, and every anchor visits every block. A block keeps one list of its
vectors per dimension, sorted by that component. An anchor reads each list from the end that its own
component's sign favours, and scores what it meets in full. What the lists' next entries would add up
to bounds all vectors that it hasn't met. An anchor is done with a block once that bound is strictly
below the lowest score that each of its windows holds, or below the window itself. Where the bound
can't fall in time, the lists are read to their ends, for many anchors in one matrix product.

A block's answers are merged with those of the others by anchor and positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from retentia.session import materialize

POSITIVES, NEGATIVES = 5, 3
LOW, HIGH = 50, 95          # a negative's score in percent of the positive's
SCALE = 256                 # a component becomes the whole part of so many times itself
BLOCK_ROWS = 100_000
FIRST_DEPTH = 8
ANCHORS_AT_ONCE = 64
_ANY = (-(2**62), 2**62)


def best_within(scores: np.ndarray, ids: np.ndarray, low: int, high: int, k: int) -> np.ndarray:
    """Positions of the k highest scores from ``low`` to ``high``, best first; equal ones by smaller id."""
    at = np.flatnonzero((scores >= low) & (scores <= high))
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return at[np.lexsort((ids[at], -scores[at]))][:k]


class SortedLists:
    """The vectors of a block, with their positions sorted by each component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.largest = float(np.abs(vectors).max(initial=0))
        self.ascending = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
        # Depths worth reading: beyond them, scoring the whole block costs less than looking up what the lists name.
        n, width = vectors.shape
        self.depths = [d for k in range(30) if (d := FIRST_DEPTH << k) * width < n]
        every = np.arange(width)
        self.next_high = np.array([vectors[self.ascending[-d], every] for d in self.depths]).reshape(-1, width)
        self.next_low = np.array([vectors[self.ascending[d - 1], every] for d in self.depths]).reshape(-1, width)

    def _scores(self, vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        if self.largest * float(np.abs(anchors).max(initial=0)) * vectors.shape[1] < 2**53:    # whole in floating point
            return (vectors.astype(float) @ anchors.T.astype(float)).astype(np.int64)
        return vectors @ anchors.T

    def _met(self, anchor: np.ndarray, depth: int) -> np.ndarray:
        """The vectors within the first ``depth`` entries of the lists, read from the end that the anchor favours."""
        return np.unique(np.concatenate([self.ascending[-depth:, anchor > 0].ravel(), self.ascending[:depth, anchor < 0].ravel()]))

    def search(self, names: np.ndarray, labels: np.ndarray, anchors: np.ndarray, windows: list[list[tuple[int, int]]], k: int,
               same: bool) -> Iterator[tuple[int, int, int, int]]:
        """(anchor's number, window's number, id, score) of the k best vectors per anchor and window,
        among those of the anchor's label (``same``) or of all others. An anchor doesn't find itself."""
        def best(anchor: int, rows: np.ndarray, scores: np.ndarray) -> list[list[tuple[int, int]]]:
            open_ = ((self.labels[rows] == labels[anchor]) == same) & (self.ids[rows] != names[anchor])
            rows, scores = rows[open_], scores[open_]
            ids = self.ids[rows]
            return [[(int(ids[x]), int(scores[x])) for x in best_within(scores, ids, low, high, k)] for low, high in windows[anchor]]

        # per anchor and depth, the highest score that a vector further down the lists can have
        bounds = self._scores(self.next_high, np.maximum(anchors, 0)) + self._scores(self.next_low, np.minimum(anchors, 0))
        left = []
        for anchor, vector in enumerate(anchors):
            highest = min((high for _, high in windows[anchor]), default=_ANY[0])
            depth, found = 0, None
            while True:
                # the first entries give scores to beat, and those the depth at which nothing beyond can
                beat = highest if found is None else min(max(low, listed[-1][1] if len(listed) == k else low)
                                                         for (low, _), listed in zip(windows[anchor], found))
                enough = np.flatnonzero(bounds[:, anchor] < beat)
                if not len(enough):
                    left.append(anchor)
                    break
                if found is not None and self.depths[enough[0]] <= depth:
                    yield from ((anchor, w, *x) for w, listed in enumerate(found) for x in listed)
                    break
                depth = self.depths[enough[0]]
                rows = self._met(vector, depth)
                found = best(anchor, rows, self._scores(self.vectors[rows], vector[None])[:, 0])
        everything = np.arange(len(self.ids))
        for lo in range(0, len(left), ANCHORS_AT_ONCE):
            some = left[lo:lo + ANCHORS_AT_ONCE]
            scores = self._scores(self.vectors, anchors[some])
            for column, anchor in enumerate(some):
                yield from ((anchor, w, *x) for w, listed in enumerate(best(anchor, everything, scores[:, column])) for x in listed)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _visit_blocks(rows: DataFrame, anchors: DataFrame, k: int, same: bool, low: int, high: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, id, score): per block, each anchor's k best rows, or with
    ``same`` false its k best rows for each of its ``positives``.

    ``rows`` has block, id, label and vector; ``anchors`` has these and positives, once for every block.
    """
    none = F.lit(None).cast("array<struct<score:bigint,id:bigint>>")
    sent = (rows.select("block", F.lit(False).alias("asks"), "id", "label", "vector", none.alias("positives"))
            .unionByName(anchors.select("block", F.lit(True).alias("asks"), "id", "label", "vector", "positives"))
            .repartition("block").sortWithinPartitions("block", "asks"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, parts, lists = None, [], None
        for batch in batches:
            kind = pd.Series(list(zip(*(batch.column(c).to_pylist() for c in (0, 1)))))
            starts = np.flatnonzero(kind != kind.shift()).tolist()
            for lo, hi in zip(starts, [*starts[1:], len(batch)]):
                (block, asks), part = kind[lo], batch.slice(lo, hi - lo)
                if block != here:
                    here, parts, lists = block, [], None
                ids, labels = part.column(2).to_numpy(), part.column(3).to_numpy()
                width = len(part.column(4)[0])
                vectors = _matrix(part.column(4), width)
                if not asks:
                    parts.append((ids, labels, vectors))
                    continue
                if parts:
                    lists, parts = SortedLists(*map(np.concatenate, zip(*parts))), []
                if lists is None:
                    continue
                positives = part.column(5).to_pylist() if not same else [[{"id": None, "score": None}]] * len(part)
                windows = [[_ANY if same else (-(-low * p["score"] // 100), high * p["score"] // 100) for p in listed] for listed in positives]
                found = [(int(ids[a]), positives[a][w]["id"], positives[a][w]["score"], name, score)
                         for a, w, name, score in lists.search(ids, labels, vectors, windows, k, same)]
                columns = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns],
                                                 names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    return sent.mapInArrow(visit, "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH, scale: int = SCALE) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``is_anchor`` says which rows of ``vectors`` are anchors; ids are whole numbers. An anchor's positives
    are the ``positives`` other rows of its label with the highest scores. For each of them, the
    ``negatives`` best rows of other labels are returned whose score is ``low`` to ``high`` percent of the
    positive's; fewer if there are no more, and none for a positive below 0. Equal scores rank by id.

    Rows with a null id or label, and vectors that are null, empty or have null or non-finite
    components, take no part. Only vectors of equal length are compared. Repeated rows are candidates each;
    of anchors with one id, the smallest label and vector asks.
    """
    good = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(good).select(
        F.col(id_col).cast("bigint").alias("id"), F.xxhash64(label_col).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    rows = materialize(rows.withColumn("width", F.size("vector")))
    # at least one block per core, so that a small table keeps all of them busy
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    widths = materialize(rows.groupBy("width").agg(F.greatest(F.lit(cores), F.ceil(F.count("*") / BLOCK_ROWS)).alias("blocks")))
    dealt = rows.join(F.broadcast(widths), "width").select(
        F.xxhash64("width", F.pmod(F.xxhash64("id"), F.col("blocks"))).alias("block"), "id", "label", "vector")
    anchors = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector", "width")).alias("a")).select("id", "a.*")

    def everywhere(asked: DataFrame) -> DataFrame:
        number = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("number")
        return asked.join(F.broadcast(widths), "width").select("*", number).withColumn("block", F.xxhash64("width", "number"))

    def merged(found: DataFrame, by: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    none = F.lit(None).cast("array<struct<score:bigint,id:bigint>>")
    near = merged(_visit_blocks(dealt, everywhere(anchors.withColumn("positives", none)), positives, True, low, high), ["anchor_id"], positives)
    listed = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("score", F.col("id").alias("id"))).alias("positives"))
    asked = materialize(anchors.join(listed, "id"))
    far = merged(_visit_blocks(dealt, everywhere(asked), negatives, False, low, high), ["anchor_id", "positive_id"], negatives)
    return far.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

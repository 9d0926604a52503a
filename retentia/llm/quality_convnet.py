"""A quality classifier that reads raw bytes: a small convolutional network in numpy.

Bytes become vectors; learned filters slide over them and over a novelty signal (the share of the
last 256 bytes that don't repeat something just before them, which no narrow filter could tell);
each overlapping chunk of 1,024 bytes keeps
the strongest response of every filter; a hidden layer turns a chunk into evidence, and the mean
evidence of all chunks becomes one probability. Chunks cover the whole text, so a long text costs
in proportion to its length and none of it is left out.

Training happens on the driver, on a bounded sample: the whole texts of at most ``per_class`` labelled
documents of each class.
Scoring runs in the executors over every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from retentia.llm.bytetext import Texts, text_slices

STEP = 4             # bytes from one filter position to the next; a filter is 2 * STEP bytes wide
BLOCK = 512          # bytes; a chunk is two neighbouring blocks, and the next one starts a block later
EMBEDDING, FILTERS, HIDDEN = 8, 32, 16
RECENT, LAGS = 256, 32

PER_CLASS = 1500
SLICE_BYTES = 1_000_000      # of texts that are worked on together
EPOCHS = 12
GOOD_FROM = 0.3

SCORE_FIELDS = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]


@dataclass
class Blocks:
    """Texts padded with zero bytes to whole blocks, one after the other."""

    data: np.ndarray     # uint8
    first: np.ndarray    # first block of each text
    count: np.ndarray    # blocks of each text, at least 1


def to_blocks(texts: Texts) -> Blocks:
    lengths = texts.ends - texts.starts
    count = np.maximum(1, -(-lengths // BLOCK))
    first = np.cumsum(count) - count
    data = np.zeros(int(count.sum()) * BLOCK, np.uint8)
    for at, start, end in zip(first * BLOCK, texts.starts, texts.ends):
        data[at:at + end - start] = texts.data[start:end]
    return Blocks(data, first, count)


def novelty(blocks: Blocks) -> np.ndarray:
    """For each filter position, the share of new positions among the last RECENT bytes of its text.
    A position is new unless its four bytes stand up to LAGS bytes earlier in the text too."""
    data = blocks.data
    code = np.zeros(len(data), np.uint32)
    for k in range(4):
        code[k:] |= data[:len(data) - k].astype(np.uint32) << np.uint32(8 * k)
    per_block = BLOCK // STEP
    start = np.repeat(np.repeat(blocks.first, blocks.count) * per_block, per_block)
    at = np.arange(len(start))
    inside = (at - start) * STEP
    now, new = code[STEP - 1::STEP], np.ones(len(start), bool)
    for lag in range(2, LAGS + 1):
        earlier = np.zeros(len(now), np.uint32)
        skip = -(-(lag - STEP + 1) // STEP) if lag >= STEP else 0
        found = code[skip * STEP + STEP - 1 - lag::STEP][:len(now) - skip]
        earlier[skip:skip + len(found)] = found
        new &= (earlier != now) | (inside + STEP - 4 < lag)
    total = np.concatenate([[0], np.cumsum(new)])
    since = np.maximum(start, at + 1 - RECENT // STEP)
    return ((total[1:] - total[since]) / (at + 1 - since)).astype(np.float32)


def _chunks(blocks: Blocks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First block, last block and text of each chunk. A text of one block is one chunk."""
    per_text = np.maximum(1, blocks.count - 1)
    text = np.repeat(np.arange(len(per_text)), per_text)
    first = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + blocks.first[text]
    return first, first + (blocks.count[text] > 1), text


class ByteConvNet:
    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        wide = 2 * STEP * EMBEDDING

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (r.standard_normal(shape) * scale).astype(np.float32)

        self.p = {
            "bytes": normal(256, EMBEDDING, scale=1.0),
            "filters": normal(wide, FILTERS, scale=wide**-0.5),
            "novelty": normal(FILTERS, scale=1.0),
            "filter_bias": np.zeros(FILTERS, np.float32),
            "hidden": normal(FILTERS, HIDDEN, scale=FILTERS**-0.5),
            "hidden_bias": np.zeros(HIDDEN, np.float32),
            "out": normal(HIDDEN, scale=HIDDEN**-0.5),
            "out_bias": np.zeros(1, np.float32),
        }

    def _responses(self, blocks: Blocks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter responses (block, position, filter), and the byte vectors and novelty behind them."""
        p, half = self.p, STEP * EMBEDDING
        x = p["bytes"][blocks.data].reshape(-1, half)
        both = x @ np.hstack([p["filters"][:half], p["filters"][half:]])
        new = novelty(blocks)
        out = both[:, :FILTERS] + p["filter_bias"]
        out += new[:, None] * p["novelty"]
        out[:-1] += both[1:, FILTERS:]
        last = (blocks.first + blocks.count) * (BLOCK // STEP) - 1   # the next text mustn't be seen
        out[last[:-1]] -= both[last[:-1] + 1, FILTERS:]
        return out.reshape(-1, BLOCK // STEP, FILTERS), x, new

    def _logits(self, strongest: np.ndarray, text: np.ndarray, n: int) -> tuple:
        pooled = np.maximum(strongest, 0)
        hidden = np.maximum(pooled @ self.p["hidden"] + self.p["hidden_bias"], 0)
        chunks = np.maximum(np.bincount(text, minlength=n), 1)
        evidence = np.bincount(text, hidden @ self.p["out"], n) / chunks
        return evidence + self.p["out_bias"][0], pooled, hidden, chunks

    def probabilities(self, texts: Texts) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        blocks = to_blocks(texts)
        strongest = self._responses(blocks)[0].max(1)
        first, last, text = _chunks(blocks)
        logit = self._logits(np.maximum(strongest[first], strongest[last]), text, len(texts))[0]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def gradients(self, texts: Texts, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss. Only the strongest position of a chunk and filter gets a share."""
        p, blocks = self.p, to_blocks(texts)
        responses, x, new = self._responses(blocks)
        best, strongest = responses.argmax(1), responses.max(1)
        first, last, text = _chunks(blocks)
        later = strongest[last] > strongest[first]
        at = np.where(later, best[last], best[first]) + np.where(later, last[:, None], first[:, None]) * (BLOCK // STEP)
        logit, pooled, hidden, chunks = self._logits(np.maximum(strongest[first], strongest[last]), text, len(texts))

        d = ((1 / (1 + np.exp(-logit)) - labels) / len(labels)).astype(np.float32)
        d_chunk = (d / chunks)[text].astype(np.float32)
        d_hidden = d_chunk[:, None] * p["out"] * (hidden > 0)
        d_pooled = (d_hidden @ p["hidden"].T) * (pooled > 0)
        ends = ((blocks.first + blocks.count) * (BLOCK // STEP) - 1)[text][:, None]
        following = np.minimum(at + 1, len(x) - 1)
        inside = (at < ends)[..., None]
        seen = np.concatenate([x[at], x[following] * inside], -1)
        d_seen = d_pooled[..., None] * p["filters"].T
        d_seen[..., STEP * EMBEDDING:] *= inside
        read = blocks.data.reshape(-1, STEP)
        which = np.concatenate([read[at], read[following]], -1).ravel()
        spread = d_seen.reshape(-1, EMBEDDING)
        return {
            "bytes": np.stack([np.bincount(which, spread[:, k], 256) for k in range(EMBEDDING)], 1),
            "filters": np.einsum("cf,cfw->wf", d_pooled, seen),
            "novelty": (d_pooled * new[at]).sum(0), "filter_bias": d_pooled.sum(0),
            "hidden": pooled.T @ d_hidden, "hidden_bias": d_hidden.sum(0),
            "out": hidden.T @ d_chunk, "out_bias": np.array([d.sum()]),
        }

    def fit(self, column: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, batch: int = 64, rate: float = 4e-3,
            seed: int = 0) -> "ByteConvNet":
        """Adam over shuffled batches. Without both classes there is nothing to learn: every text
        then gets the share of good labels, or one half if there are no labels."""
        if len(set(labels.tolist())) < 2:
            share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
            self.p["out"][:] = 0
            self.p["out_bias"][:] = np.log(share / (1 - share))
            return self
        r, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        steps = epochs * -(-len(labels) // batch)
        for _ in range(epochs):
            order = r.permutation(len(labels))
            for lo in range(0, len(order), batch):
                chosen = order[lo:lo + batch]
                total = dict.fromkeys(self.p, 0)
                for first, last, texts in text_slices(column.take(pa.array(chosen)), SLICE_BYTES):
                    for k, g in self.gradients(texts, labels[chosen[first:last]]).items():
                        total[k] = total[k] + g * ((last - first) / len(chosen))
                step += 1
                now = rate * min(1.0, step / 20) * (1 - step / (steps + 1))
                for k, g in total.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.p[k] -= (now * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality", per_class: int = PER_CLASS) -> DataFrame:
    """(text, label): at most ``per_class`` documents of each class, chosen by a hash of their id.

    Ids with contradicting labels, and labels other than 0 and 1, aren't used. Null texts are empty ones.
    """
    clear = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id"))
             .agg(F.min(label_col).alias("label"), F.max(label_col).alias("other")).where("label = other"))
    chosen = None
    for value in (0, 1):
        some = clear.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("bytes"))
            .join(F.broadcast(chosen.select("id", "label")), "id")
            .select(F.col("bytes").alias("text"), "label", F.xxhash64("id", "bytes").alias("at")))


def train(docs: DataFrame, labels: DataFrame, **columns) -> ByteConvNet:
    """A network fitted to a bounded sample of the labelled documents."""
    rows = training_sample(docs, labels, **columns).toArrow().sort_by([("at", "ascending"), ("label", "ascending")])
    text = pa.array([x.as_py() for x in rows["text"]], pa.large_binary())
    return ByteConvNet().fit(text, rows["label"].to_numpy().astype(np.float32))


def score_documents(docs: DataFrame, model: ByteConvNet, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, a score from 0 to 1 and the predicted label of every row.

    The whole text is read; null and empty texts are scored as an empty chunk. Equal texts get
    equal scores. No other column has an influence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(text_col).cast("string").alias("_text"), *keep)
    schema = T.StructType([*source.schema.fields[1:], *SCORE_FIELDS])
    names = schema.names

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in text_slices(batch.column(0), SLICE_BYTES):
                p = shared.value.probabilities(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(c[lo:hi] for c in batch.columns[1:]), pa.array(p), pa.array((p >= GOOD_FROM).astype(np.int32))], names=names)

    return source.mapInArrow(score, schema)


def keep_good(docs: DataFrame, model: ByteConvNet, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model takes for good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.probabilities(texts) for _, _, texts in text_slices(batch.column(at), SLICE_BYTES)]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= GOOD_FROM))

    return docs.mapInArrow(keep, docs.schema)

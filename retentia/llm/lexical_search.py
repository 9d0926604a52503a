"""Ranked search for words: the best documents for each of many short texts, exactly.

A document's impact for a term grows with how often it holds the term and falls with its length. The
impacts of all its terms are folded into a sketch: each term hashes to a coordinate, which keeps the
largest impact. Looking up an item's terms in the sketch and weighting them bounds the document's
score from above, for all items and documents of a slice in one matrix product. For each item,
documents are then scored exactly in descending order of their bounds, until the next bound is below
the lowest score that the item's list holds. So every document is either scored or ruled out.

The documents are read twice: once to count documents, terms and how many documents hold each of
the items' terms, and once to search. Texts never leave their task; a task returns its best
documents per item. Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from retentia.llm.bytetext import Texts, span_hashes, text_slices, words_of

BEST = 10
COORDINATES = 2048
PAGE_ITEMS, PAGE_TERMS = 1000, 1_000_000    # what one pass looks up; more items take more passes

# Bytes of terms: digits, letters (A-Z made small) and everything beyond ASCII. All others separate them.
_FOLDED = np.full(256, 0x20, np.uint8)
_FOLDED[0x30:0x3A] = np.arange(0x30, 0x3A)
_FOLDED[0x41:0x5B] = _FOLDED[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLDED[0x80:] = np.arange(0x80, 0x100)


def term_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, times) by text and term, and the number of terms of each text, repeats included."""
    folded = Texts(_FOLDED[texts.data], texts.starts, texts.ends)
    words = words_of(folded)
    terms = span_hashes(folded.data, words.starts, words.ends)
    order = np.lexsort((terms, words.text))
    terms, text = terms[order], words.text[order]
    first = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])])) if len(terms) else order
    return text[first], terms[first], np.diff(np.append(first, len(terms))), words.counts


def _count_corpus(docs: DataFrame, wanted: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all of them, and documents that hold each of the ``wanted`` terms."""
    known = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = known.value
        held, filled, total = np.zeros(len(wanted) + 1, np.int64), 0, 0
        for batch in batches:
            for _, _, texts in text_slices(batch.column(0)):
                _, terms, _, lengths = term_counts(texts)
                at = np.searchsorted(wanted, terms)
                held += np.bincount(at[np.append(wanted, 0)[at] == terms], minlength=len(held))
                filled, total = filled + int((lengths > 0).sum()), total + int(lengths.sum())
        found = np.flatnonzero(held[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-1, -2], found])), pa.array(np.concatenate([[filled, total], held[found]]))],
                                         names=["term", "n"])

    sums = {r["term"]: r["n"] for r in docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return sums.get(-1, 0), sums.get(-2, 0), np.array([sums.get(k, 0) for k in range(len(wanted))], np.int64)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Impacts:
    """The impacts of the terms of some documents, given the number of documents and terms of all."""

    def __init__(self, texts: Texts, documents: int, total: int):
        self.text, self.terms, times, lengths = term_counts(texts)
        spread = np.array([25 + 75 * n * documents // total for n in lengths.tolist()], np.int64)
        self.values = 1_000_000_000 * times // (1000 * times + 8 * spread[self.text])
        self.edge = np.searchsorted(self.text, np.arange(len(texts) + 1))

    def sketches(self, coordinates: int) -> np.ndarray:
        out = np.zeros((len(self.edge) - 1, coordinates))
        np.maximum.at(out, (self.text, (self.terms % np.uint64(coordinates)).astype(np.int64)), self.values)
        return out

    def score(self, text: int, terms: np.ndarray, weights: np.ndarray) -> int:
        own = slice(self.edge[text], self.edge[text + 1])
        held, values = self.terms[own], self.values[own]
        at = np.minimum(np.searchsorted(held, terms), len(held) - 1)
        return int((values[at] * weights)[held[at] == terms].sum()) if len(held) else 0


def _search_page(docs: DataFrame, asked: list[tuple[int, np.ndarray, np.ndarray]], best: int, coordinates: int) -> DataFrame:
    """(item, id, score): every task's best documents for each (item, distinct terms, how often each occurs)."""
    wanted = np.unique(np.concatenate([terms for _, terms, _ in asked]))
    documents, total, holding = _count_corpus(docs, wanted)
    weight = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
    asked = [(item, terms, times * weight[np.searchsorted(wanted, terms)]) for item, terms, times in asked]
    known = docs.sparkSession.sparkContext.broadcast(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = known.value
        lookup = np.zeros((coordinates, len(asked)))
        for k, (_, terms, weights) in enumerate(asked):
            np.add.at(lookup[:, k], (terms % np.uint64(coordinates)).astype(np.int64), weights)
        lists: list[list] = [[] for _ in asked]
        least = np.ones(len(asked), np.int64)      # what a document must score to enter the list
        kind = pa.int64()
        for batch in batches:
            kind = batch.column(1).type
            for lo, _, texts in text_slices(batch.column(0)):
                impacts = Impacts(texts, documents, max(total, 1))
                bounds = impacts.sketches(coordinates) @ lookup * (1 + 1e-9)       # beyond any rounding
                for k in np.flatnonzero((bounds >= least).any(0)):
                    possible = np.flatnonzero(bounds[:, k] >= least[k])
                    for text in possible[np.argsort(-bounds[possible, k], kind="stable")]:
                        if bounds[text, k] < least[k]:
                            break
                        score = impacts.score(text, *asked[k][1:])
                        if score >= least[k]:
                            name = batch.column(1)[lo + int(text)].as_py()
                            insort(lists[k], (-score, name is not None, name), key=lambda x: x if x[1] else x[:2])
                            if len(lists[k]) >= best:
                                del lists[k][best:]
                                least[k] = -lists[k][-1][0]
        found = [(item, name, -score) for (item, _, _), listed in zip(asked, lists) for score, _, name in listed]
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], kind), pa.array(columns[2], pa.int64())],
                                         names=["item", "id", "score"])

    return docs.select("text", "id").mapInArrow(search, f"item bigint, id {docs.schema['id'].dataType.simpleString()}, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                     item_text_col: str = "text", best: int = BEST, coordinates: int = COORDINATES) -> DataFrame:
    """item_id_col, rank (from 1), id_col and score: the ``best`` documents of every item, or all that
    hold one of its terms if they are fewer.

    Equal scores rank by ascending id, null first. Null and empty texts have no terms: such documents
    are never found and don't count, and such items find nothing. Repeated rows of ``docs`` rank each;
    rows of ``items`` with equal id and text are asked once. More ``coordinates`` give tighter bounds, not
    other results. Other columns are neither read nor returned.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_id_col).alias("name"), F.col(item_text_col).cast("string").alias("text")).where("text is not null").distinct()
    size = items.agg(F.count("*").alias("items"), F.sum(F.octet_length("text") / 2).alias("terms")).first()
    pages = math.ceil(max(size["items"] / PAGE_ITEMS, (size["terms"] or 0) / PAGE_TERMS, 1))
    names, found = [], None
    for page in range(pages):
        asked = []
        for row in items.where(F.pmod(F.xxhash64("name", "text"), F.lit(pages)) == page).collect():
            (_, _, texts), = text_slices(pa.array([row["text"]]))
            _, terms, times, _ = term_counts(texts)
            if len(terms):
                asked.append((len(names), terms, times))
                names.append((len(names), row["name"]))
        if asked:
            part = _search_page(docs, asked, best, coordinates)
            found = part if found is None else found.unionByName(part)
    named = docs.sparkSession.createDataFrame(names, f"item bigint, name {items.schema['name'].dataType.simpleString()}")
    if found is None:
        found = docs.select(F.lit(0).cast("bigint").alias("item"), "id", F.lit(0).cast("bigint").alias("score")).where("false")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(F.broadcast(named), "item").select(F.col("name").alias(item_id_col), "rank", F.col("id").alias(id_col), "score")

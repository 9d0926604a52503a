"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from retentia.session import materialize

LINKS_PER_TASK = 1_000_000


def join_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of these links, and the smallest node that it is connected with by them."""
    nodes, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, root = codes[:len(a)], codes[len(a):], np.arange(len(nodes))
    while (root[x] != root[y]).any():
        low = np.minimum(root[x], root[y])
        np.minimum.at(root, np.concatenate([root[x], root[y]]), np.concatenate([low, low]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _joined_by_partition(links: DataFrame) -> DataFrame:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[x.to_numpy() for x in batch.columns] for batch in batches if len(batch)]
        if parts:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, join_links(*map(np.concatenate, zip(*parts))))), names=["node", "component"])

    return links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).mapInArrow(join, "node bigint, component bigint")


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest one around it.

    ``larger_only`` moves a node's larger neighbours; otherwise its smaller ones and the node itself.
    """
    both = links if not larger_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_only:
        both = both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link to another one.

    ``links`` has the columns a and b, whole numbers, in either direction and any number of times; nulls
    and links of a node to itself count for nothing. The component is its smallest node. At first every
    task joins the links that it holds, up to about LINKS_PER_TASK. If one task holds them all, that is
    the answer. Otherwise links are moved to smaller nodes until every node is linked to its component's
    smallest one only. Each round writes the links that remain, never more than there are, into the
    shared folder.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    tasks = -(-links.count() // LINKS_PER_TASK)
    joined = _joined_by_partition(links.coalesce(max(1, tasks)))
    if tasks <= 1:
        return joined
    links, state = materialize(joined.where("node <> component").toDF("a", "b")), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        links = materialize(_toward_smallest(_toward_smallest(links, True), False))

"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random direction until a leaf is
small. Vectors close to a split go to both sides (spill), and every tree draws its own directions,
so two similar vectors share a leaf in at least one tree almost surely. Vectors are compared within
leaves only, exactly. A pair that meets in several leaves counts in the first of them, so the links
of a vector can be summed without listing pairs; of a leaf's links, only a spanning forest is kept.

A node is split by planes fitted to a bounded sample of its own vectors. Every round splits all
nodes that are too large by up to MAX_DEPTH levels; more data means more rounds, not larger tasks.
A node where a good share of all pairs is linked isn't split, however large it is: planes would tear
near copies apart. Its vectors are compared block by block, each pair of blocks in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from retentia.llm.bytetext import mix
from retentia.llm.components import connected_components
from retentia.session import materialize

TREES = 8
LEAF_ROWS = 1000
SPILL = 0.06           # share of a node's vectors on each side of the median that go to both children
SAMPLE_ROWS = 4000     # vectors per node and round that the planes are fitted to
MAX_DEPTH = 5
DENSE = 0.2            # share of linked pairs from which on a node isn't split any more
BLOCK_ROWS = 2000      # vectors of such a node that are compared with as many others at a time
SIMILARITY = 0.93


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _is_dense(vectors: np.ndarray, similarity: float) -> bool:
    some = vectors[:500]
    n = len(some)
    return n > 1 and np.count_nonzero(some @ some.T >= similarity) - n >= DENSE * n * (n - 1)


def fit_planes(vectors: np.ndarray, depth: int, seed: int, similarity: float) -> np.ndarray:
    """A complete tree of ``depth`` levels: per inner node a direction and the two ends of the spill.

    A dense node has a direction of zeros: its vectors stay in it. ``vectors`` are in random order.
    """
    r = np.random.default_rng(seed)
    width = vectors.shape[1]
    planes = np.zeros((2**depth - 1, width + 2))
    members = [vectors]
    for node in range(len(planes)):
        if _is_dense(members[node], similarity):
            members += [members[node][:0]] * 2
            continue
        direction = r.standard_normal(width)
        planes[node, :width] = direction / np.linalg.norm(direction)
        place = members[node] @ planes[node, :width]
        planes[node, width:] = np.quantile(place, [0.5 - SPILL, 0.5 + SPILL]) if len(place) else 0
        members += [members[node][place <= planes[node, -1]], members[node][place > planes[node, -2]]]
        members[node] = None
    return planes


def leaves_of(vectors: np.ndarray, planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf that a vector reaches; dense nodes are leaves with a number below len(planes)."""
    rows, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    dense, ended = ~planes[:, :-2].any(1), []
    while len(node) and node[0] < len(planes):
        stay = dense[node]
        ended.append((rows[stay], node[stay]))
        rows, node = rows[~stay], node[~stay]
        plane = planes[node]
        place = np.einsum("ij,ij->i", vectors[rows], plane[:, :-2])
        left, right = place <= plane[:, -1], place > plane[:, -2]
        rows, node = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
    return tuple(map(np.concatenate, zip((rows, node), *ended)))


def _split_large(placed: DataFrame, similarity: float) -> DataFrame | None:
    """One round: the nodes with more than LEAF_ROWS vectors, split; None if there are none but dense ones."""
    sizes = placed.where("not dense").groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > LEAF_ROWS)
    sizes = materialize(sizes)
    if sizes.isEmpty():
        return None
    draw = (F.xxhash64("vector_id", "node", F.lit(7)).cast("double") + 2.0**63) / 2.0**64
    sample = placed.join(sizes, "node").where(draw * F.col("n") < SAMPLE_ROWS).select("node", "n", "vector", F.xxhash64("vector_id", F.lit(8)).alias("at"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = _unit(np.stack(rows.sort_values("at")["vector"]).astype(float))
        depth = int(min(MAX_DEPTH, max(1, np.ceil(np.log2(rows["n"].iloc[0] / (0.8 * LEAF_ROWS))))))
        planes = fit_planes(vectors, depth, int(rows["node"].iloc[0]) % 2**63, similarity)
        return pd.DataFrame({"node": rows["node"].iloc[:1], "planes": [planes.tobytes()]})

    planes = materialize(sample.groupBy("node").applyInPandas(fit, "node bigint, planes binary"))
    kind = placed.schema["vector"].dataType.simpleString()

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, found = batch.column(0).to_numpy(), batch.column(4)
            for node in np.unique(nodes):
                at = np.flatnonzero(nodes == node)
                part = batch.take(pa.array(at))
                names, dense = part.column(0), part.column(3)
                if found[int(at[0])].is_valid:
                    vectors = _unit(np.stack(part.column(2).to_numpy(zero_copy_only=False)).astype(float))
                    tree = np.frombuffer(found[int(at[0])].as_py()).reshape(-1, vectors.shape[1] + 2)
                    rows, leaf = leaves_of(vectors, tree)
                    part, dense = part.take(pa.array(rows)), pa.array(leaf < len(tree))
                    names = pa.array(mix(np.full(len(leaf), node).view(np.uint64) + mix(leaf.astype(np.uint64))).view(np.int64))
                yield pa.RecordBatch.from_arrays([names, part.column(1), part.column(2), dense], names=["node", "vector_id", "vector", "dense"])

    return materialize(placed.join(planes, "node", "left").select("node", "vector_id", "vector", "dense", "planes")
                       .mapInArrow(descend, f"node bigint, vector_id bigint, vector {kind}, dense boolean"))


def _in_blocks(placed: DataFrame) -> DataFrame:
    """``placed`` with the columns block, i and j: rows with equal node, i and j are compared together.

    Most nodes are one block. Each row of a larger one is repeated for every block of its node.
    """
    large = materialize(placed.where("dense").groupBy("node").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    return (placed.join(large, "node", "left").withColumn("block", F.pmod(F.xxhash64("vector_id", F.lit(9)), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("blocks", "other", "dense"))


def _compare(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links inside one leaf, or between two blocks of it: per vector, its links that no earlier leaf has,
    and a linked vector."""
    unit = _unit(np.stack(rows["vector"]).astype(float))
    node, copies, n = rows["node"].iloc[0], rows["copies"].to_numpy(), len(rows)
    earlier = [np.array([x for x in leaves if x < node], np.int64) for leaves in rows["leaves"]]
    _, which, often = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    shared = often > 1
    member = np.zeros((n, np.count_nonzero(shared)), np.float32)
    of, which = np.repeat(np.arange(n), [len(x) for x in earlier])[shared[which]], which[shared[which]]
    member[of, (np.cumsum(shared) - 1)[which]] = 1
    count, root = np.zeros(n, np.int64), np.full(n, -1)
    block = rows["block"].to_numpy()
    across = rows["i"].iloc[0] != rows["j"].iloc[0]
    linked = np.zeros((n, n), bool)
    for lo in range(0, n, 1024):
        part = slice(lo, lo + 1024)
        linked[part] = unit[part] @ unit.T >= similarity
        linked[range(lo, min(lo + 1024, n)), range(lo, min(lo + 1024, n))] = False
        if across:
            linked[part] &= block[part, None] != block
        count[part] = (linked[part] & (member[part] @ member.T < 0.5)) @ copies
    busy = np.flatnonzero(linked.any(1))
    for first in busy:   # spread to everything within reach
        found = np.array([first] if root[first] < 0 else [], np.int64)
        while len(found):
            root[found] = first
            found = np.flatnonzero(linked[found].any(0) & (root < 0))
    ids = rows["vector_id"].to_numpy()
    return pd.DataFrame({"a": ids[busy], "b": ids[root[busy]], "links": count[busy]})


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 similarity: float = SIMILARITY) -> DataFrame:
    """id_col, n_links, component_id and kept for every row of ``vectors``.

    Vectors are linked if they have the same label, the same length and a cosine (in double
    precision) of at least ``similarity``. ``n_links`` counts the other rows a row is linked to,
    ``component_id`` is the smallest id within reach, ``kept`` is true for the row with that id. A
    null label, and a vector that is null, empty, zero or has null or non-finite components, links
    with nothing. Equal vectors are compared once and counted as often as they occur.
    """
    size = F.aggregate(vector_col, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    good = (F.col(label_col).isNotNull() & F.coalesce(size > 0, F.lit(False)) & F.coalesce(size < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(good, F.xxhash64(label_col, vector_col)).alias("vector_id"),
                          F.when(good, F.xxhash64(label_col, F.size(vector_col))).alias("group"), F.col(vector_col).alias("vector"))
    usable = rows.where("vector_id is not null")
    classes = materialize(usable.groupBy("vector_id").agg(F.count("*").alias("copies"), F.min("id").alias("least")))
    distinct = usable.join(classes, "vector_id").where(F.col("id").eqNullSafe(F.col("least")))
    placed = materialize(distinct.select(F.explode(F.array(*[F.xxhash64("group", F.lit(t)) for t in range(TREES)])).alias("node"),
                                         "vector_id", "vector", F.lit(False).alias("dense")).dropDuplicates(["node", "vector_id"]))
    while (split := _split_large(placed, similarity)) is not None:
        placed = split

    leaves = placed.groupBy("vector_id").agg(F.collect_list("node").alias("leaves"))
    compared = materialize(_in_blocks(placed.join(leaves, "vector_id").join(classes.select("vector_id", "copies"), "vector_id"))
                           .groupBy("node", "i", "j").applyInPandas(lambda x: _compare(x, similarity), "a bigint, b bigint, links bigint"))
    groups = connected_components(compared.select("a", "b"))
    counts = compared.groupBy(F.col("a").alias("vector_id")).agg(F.sum("links").alias("links"))
    known = (classes.join(counts, "vector_id", "left").join(groups.withColumnRenamed("node", "vector_id"), "vector_id", "left")
             .withColumn("component", F.coalesce("component", "vector_id")))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(least, "component").select("vector_id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    linked = usable.select("id", "vector_id").join(known, "vector_id").select("id", "n", "component_id")
    alone = rows.where("vector_id is null").select("id", F.lit(0).cast("bigint").alias("n"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), F.col("n").alias("n_links"), "component_id",
                                            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))

"""Near-duplicate documents by weighted minhash signatures made of darts.

A document is a bag of runs of five words, each as heavy as it is frequent in the text. Every
possible run owns an endless, fixed sequence of darts: each has a rank, a height and a coordinate,
all taken from hashes. A document keeps the darts that land below the weight of one of its runs, and
of those the earliest per coordinate. Two documents agree in a coordinate with a probability equal
to their weighted Jaccard similarity. A document needs some hundred darts, however long it is.

Documents that agree in a whole band of coordinates become candidates. Each one is compared with one
document of its band. Bands that share most of their documents mostly share that one too, so a large
group of near copies costs a few comparisons per document and not one per pair. Where a band still holds documents that aren't
connected, they are compared with further documents of the band, and the pairs that remain in the end
one by one, so no candidate link is lost. Before that, documents and pairs are left out whose runs of
words that no other document has rule out the similarity by themselves.
Candidates are compared exactly, on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from retentia.llm.bytetext import Texts, mix, span_hashes, text_slices, windows, words_of
from retentia.llm.components import connected_components
from retentia.session import materialize

WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 16, 5      # finds a pair of similarity 0.8 with 99.8% certainty, 0.85 with 99.99%
MEMBERS_PER_TASK_KEY = 256
BLOCK_TEXTS = 256

_EMPTY = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def bags(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, weight) of the runs of five words, by text and hash. A text of fewer words is
    one run; one without words has none."""
    words = words_of(texts)
    hashes = span_hashes(texts.data, words.starts, words.ends)
    runs, at = windows(hashes, words.text, WORDS)
    text = words.text[at]
    firsts = np.cumsum(words.counts) - words.counts
    short = np.flatnonzero((words.counts > 0) & (words.counts < WORDS))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(WORDS - 1):
            more = words.counts[short] > k
            whole[more] = mix(whole[more] + hashes[firsts[short[more]] + k] + _STEP)
        runs, text = np.concatenate([runs, whole]), np.concatenate([text, short])
    if not len(runs):
        return text, runs, np.zeros(0)
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])]))
    return text[first], runs[first], np.diff(np.append(first, len(runs))).astype(float)


def _throw(text: np.ndarray, runs: np.ndarray, weight: np.ndarray, until: np.ndarray, k: int) -> np.ndarray:
    """The earliest dart per text and coordinate, of those with a rank up to ``until`` of the text.

    The area under a weight is cut into layers 0-1, 1-2, 2-4, 4-8 and so on, each with its own
    sequence of darts, so that a heavier run sees the darts of a lighter one and more.
    """
    out = np.full(len(until) * k, _EMPTY)
    low, high, layer = 0.0, 1.0, 0
    reach = np.arange(len(runs))
    while len(reach):
        seed = mix(runs[reach] + np.uint64(layer * int(_STEP) % 2**64))
        alive, rank, thrown = reach, np.zeros(len(reach)), 0
        while len(alive):
            many = 1 if len(alive) > 10_000 else 32   # few runs left: several darts each at once
            numbers = np.arange(thrown + 1, thrown + many + 1, dtype=np.uint64) * _STEP
            dart = mix(seed[:, None] + numbers)
            ranks = np.log(((dart >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / (low - high)
            ranks[:, 0] += rank
            ranks = np.cumsum(ranks, 1)
            place = mix(dart ^ _STEP)
            height = low + (place >> np.uint64(40)).astype(float) * 2.0**-24 * (high - low)
            hit = (height < weight[alive, None]) & (ranks <= until[text[alive], None])
            spot = (text[alive, None] * k + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(k)).astype(np.int64))[hit]
            early = ranks[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(out, spot, early | (dart[hit] >> np.uint64(32)))
            thrown, rank = thrown + many, ranks[:, -1]
            stay = rank <= until[text[alive]]
            alive, seed, rank = alive[stay], seed[stay], rank[stay]
        layer, low, high = layer + 1, high, 2 * high
        reach = reach[weight[reach] > low]
    return out.reshape(-1, k)


def signatures(texts: Texts, k: int = BANDS * BAND_SIZE) -> np.ndarray:
    """One row of k numbers per text; all equal to 2**64 - 1 for a text without words."""
    text, runs, weight = bags(texts)
    n = len(texts)
    out = np.full((n, k), _EMPTY)
    total = np.bincount(text, weight, n)
    left, factor = np.flatnonzero(total > 0), np.log(k) + 3
    while len(left):   # a text with an empty coordinate needs more darts
        number = np.full(n, -1)
        number[left] = np.arange(len(left))
        mine = number[text] >= 0
        out[left] = _throw(number[text[mine]], runs[mine], weight[mine], factor * k / total[left], k)
        left, factor = left[(out[left] == _EMPTY).any(1)], 2 * factor
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band and text."""
    n = len(signature)
    parts = signature.reshape(n, BANDS, BAND_SIZE)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS)).copy()
    for j in range(BAND_SIZE):
        out = mix(out * _STEP + parts[:, :, j])
    return out.view(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    """(id, copy, bands): bands is null for texts without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in text_slices(batch.column(2)):
                signature = signatures(texts)
                keys = pa.array(band_keys(signature).ravel())
                offsets = pa.array(np.arange(hi - lo + 1, dtype=np.int32) * BANDS)
                bands = pa.ListArray.from_arrays(offsets, keys, mask=pa.array(signature[:, 0] == _EMPTY))
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], batch.column(1)[lo:hi], bands], names=["id", "copy", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "copy", "text").mapInArrow(sign, f"id {kind}, copy bigint, bands array<bigint>")


def _similar(pairs: DataFrame, docs: DataFrame, first: DataFrame, similarity: float) -> DataFrame:
    """Those pairs (a, b) of texts whose weighted Jaccard similarity is at least ``similarity``.

    A text is sent to wherever it is compared; a text with many partners goes to several tasks.
    """
    pairs = materialize(pairs)
    tasks = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK_KEY).alias("tasks"))
    wanted = pairs.join(tasks, "a").select(F.col("b").alias("copy"), "a", F.expr("pmod(xxhash64(b), tasks)").alias("part"), "b").unionByName(
        tasks.select(F.col("a").alias("copy"), "a", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tasks") - 1)).alias("part"),
                     F.lit(None).cast("bigint").alias("b")))
    named = wanted.join(first.select("copy", "id"), "copy").alias("w")
    texts = docs.select("id", "copy", "text").alias("d")
    placed = (texts.join(named, (F.col("d.copy") == F.col("w.copy")) & F.col("d.id").eqNullSafe(F.col("w.id")))
              .select("a", "part", "b", "text").repartition("a", "part").sortWithinPartitions("a", "part", "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, runs, weight, total = None, None, None, 0.0
        for batch in batches:
            lead, member = batch.column(0).to_numpy(), batch.column(2)
            alone = member.is_null().to_numpy(zero_copy_only=False)
            member = member.fill_null(0).to_numpy()
            found = []
            for lo, hi, texts in text_slices(batch.column(3)):
                text, hashes, weights = bags(texts)
                edge = np.searchsorted(text, np.arange(hi - lo + 1))
                for row in range(lo, hi):
                    own, heavy = (x[edge[row - lo]:edge[row - lo + 1]] for x in (hashes, weights))
                    if alone[row]:
                        name, runs, weight, total = lead[row], own.copy(), heavy.copy(), heavy.sum()
                    elif name == lead[row] and len(runs) and len(own):
                        at = np.minimum(np.searchsorted(runs, own), len(runs) - 1)
                        common = np.minimum(weight[at], heavy)[runs[at] == own].sum()
                        if common >= similarity * (total + heavy.sum() - common):
                            found.append(row)
            yield pa.RecordBatch.from_arrays([pa.array(lead[found]), pa.array(member[found])], names=["a", "b"])

    return placed.mapInArrow(compare, "a bigint, b bigint").distinct()


def _texts_of(copies: DataFrame, docs: DataFrame, first: DataFrame) -> DataFrame:
    """The rows of ``docs`` (id, copy, text) that stand for the listed texts, and those alone."""
    named = copies.select("copy").distinct().join(first.select("copy", "id"), "copy").alias("w")
    return docs.alias("d").join(named, (F.col("d.copy") == F.col("w.copy")) & F.col("d.id").eqNullSafe(F.col("w.id"))).select("d.id", "d.copy", "text")


def _own_runs(texts: DataFrame) -> DataFrame:
    """(copy, own, common) of ``texts``: the weight of the runs of words that no other one of them has,
    and of those that others have too."""
    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, some in text_slices(batch.column(1)):
                text, runs, weight = bags(some)
                copies, total = batch.column(0)[lo:hi], np.bincount(text, weight, hi - lo)
                yield pa.RecordBatch.from_arrays([copies, pa.nulls(hi - lo, pa.int64()), pa.array(total)], names=["copy", "run", "weight"])
                yield pa.RecordBatch.from_arrays([copies.take(pa.array(text)), pa.array(runs.view(np.int64)), pa.array(weight)], names=["copy", "run", "weight"])

    # A row without a run holds the text's whole weight.
    owned = (texts.select("copy", "text").mapInArrow(list_runs, "copy bigint, run bigint, weight double")
             .groupBy("run", F.when(F.col("run").isNull(), F.col("copy")).alias("whole"))
             .agg(F.min("copy").alias("copy"), F.max("copy").alias("last"), F.min("weight").alias("weight")).where("copy = last"))
    sums = owned.groupBy("copy").agg(F.sum(F.expr("if(run is null, weight, 0)")).alias("total"), F.sum(F.expr("if(run is null, 0, weight)")).alias("own"))
    return materialize(sums.select("copy", "own", (F.col("total") - F.col("own")).alias("common")))


def _links_in_task(texts: list[tuple], similarity: float) -> list[tuple[int, int]]:
    """Links between the texts of one task, given as (block, other, copy, component, own, common, bands, runs, weight).

    Texts are compared if they share a band but no component, and if their own runs don't rule the
    similarity out. Texts that links of this task connect by then are left alone, so there are fewer
    links than texts.
    """
    block, other, copy, component, own, common = (np.array([t[k] for t in texts]) for k in range(6))
    names, which = np.unique(np.concatenate([t[6] for t in texts]), return_inverse=True)
    member = np.zeros((len(texts), len(names)), np.float32)
    member[np.repeat(np.arange(len(texts)), [len(t[6]) for t in texts]), which] = 1
    meet = (member @ member.T > 0) & (component[:, None] != component)
    if block[0] != other[0]:      # each block has a task of its own for the pairs within it
        meet &= block[:, None] != block
    # two texts have at most the smaller ``common`` in common, and what they own adds to what they don't
    meet &= np.minimum(common[:, None], common) >= similarity * (own[:, None] + own + np.maximum(common[:, None], common))
    root, links = np.arange(len(texts)), []
    for x, y in zip(*np.nonzero(np.triu(meet, 1))):
        if root[x] == root[y]:
            continue
        (runs, weight), (others, heavy) = texts[x][7:], texts[y][7:]
        at = np.minimum(np.searchsorted(runs, others), len(runs) - 1)
        both = np.minimum(weight[at], heavy)[runs[at] == others].sum()
        if both >= similarity * (weight.sum() + heavy.sum() - both):
            root[root == root[y]] = root[x]
            links.append((int(copy[x]), int(copy[y])))
    return links


def _similar_in_blocks(rest: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all similar texts of ``rest``, which share a band but no component yet.

    Texts that are connected by bands are dealt into blocks, and each text is sent once to every pair
    of blocks. Pairs of texts are formed where both are, and never listed.
    """
    clusters = connected_components(rest.select(F.col("band").alias("a"), F.col("copy").alias("b")))
    texts = rest.groupBy("copy").agg(*[F.min(c).alias(c) for c in ("component", "own", "common")], F.collect_set("band").alias("bands"))
    dealt = materialize(texts.join(clusters.toDF("copy", "cluster"), "copy"))
    blocks = dealt.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    placed = dealt.join(blocks, "cluster").withColumn("block", F.expr("pmod(xxhash64(copy), blocks)")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    task = F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("task")
    sent = (placed.join(docs.dropDuplicates(["copy"]).select("copy", "text"), "copy")
            .select("text", task, "block", "other", "copy", "component", "own", "common", "bands").repartition("task").sortWithinPartitions("task"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = None, []

        def links() -> pa.RecordBatch:
            found = _links_in_task(held, similarity) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[1:]]
            for lo, hi, some in text_slices(batch.column(0)):
                text, hashes, weights = bags(some)
                edge = np.searchsorted(text, np.arange(hi - lo + 1))
                for row in range(lo, hi):
                    if columns[0][row] != task:
                        yield links()
                        task, held = columns[0][row], []
                    own = slice(edge[row - lo], edge[row - lo + 1])
                    held.append((*[c[row] for c in columns[1:]], hashes[own].copy(), weights[own].copy()))
        yield links()

    return sent.mapInArrow(compare, "a bigint, b bigint")


def _open_texts(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``crowded`` in bands with several components, and the component of each."""
    placed = (crowded.join(groups.withColumnRenamed("node", "copy"), "copy", "left")
              .withColumn("component", F.coalesce("component", F.col("copy"))))
    bands = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return materialize(placed.join(bands.where("low <> high").select("band"), "band"))


def _count_pairs(rest: DataFrame) -> int:
    """Pairs of texts of different components in a band, over all bands."""
    sizes = rest.groupBy("band", "component").agg(F.count("*").cast("double").alias("n"))
    bands = sizes.groupBy("band").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same"))
    return int(bands.agg(F.sum((F.col("n") * F.col("n") - F.col("same")) / 2)).first()[0] or 0)


def _pairs_with_one(rest: DataFrame, turn: int) -> DataFrame:
    """One text of each band with all texts of the band's other components. Bands with many texts in
    common mostly agree on that text, so a text is sent to few others in a turn."""
    one = rest.groupBy("band").agg(F.min(F.struct(F.xxhash64("copy", F.lit(turn)), "copy", "component")).alias("one"))
    return (rest.join(one, "band").where(F.col("component") != F.col("one.component"))
            .select(F.col("one.copy").alias("a"), F.col("copy").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(id_col, copy, component, first_copy, first_id, first_rows) for every row of ``docs``.

    ``copy`` is a hash of the exact text, ``component`` stands for all texts connected by links of
    at least ``similarity``. ``first_id`` is the smallest id (null first) of the component, with
    the text ``first_copy``; ``first_rows`` is how many rows have that id and text (more than 1 for
    repeated rows). Null and empty texts and those of white space only are alike to nothing but
    exact copies; null counts as empty. Other columns are neither read nor returned.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("copy", F.xxhash64("text"))
    signed = materialize(_signed(docs))
    rows = signed.groupBy("copy", "id").agg(F.count("*").alias("rows"))
    first = materialize(rows.groupBy("copy").agg(F.min(F.struct("id", "rows")).alias("first")).select("copy", "first.*"))

    banded = signed.where("bands is not null").select("copy", F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.min(F.struct(F.xxhash64("copy", F.lit(0)), "copy")).getField("copy").alias("a"),
                                        F.min("copy").alias("low"), F.max("copy").alias("high")).where("low <> high")
    crowded = materialize(banded.join(shared.select("band", "a"), "band"))
    compared = crowded.where("copy <> a").select("a", F.col("copy").alias("b")).distinct()
    links = materialize(_similar(compared, docs, first, similarity))
    groups = materialize(connected_components(links))

    # Bands whose texts aren't all connected by now. While many pairs are open, compare with another
    # text of the band; in the end, compare every pair that is left. The texts of a band of two have
    # been compared by now, but not those of a band that shrinks to two below.
    larger = crowded.groupBy("band").agg(F.count("*").alias("n")).where("n > 2").select("band")
    rest = _open_texts(crowded.join(larger, "band"), groups)
    docs = materialize(_texts_of(rest, docs, first))
    alike = _own_runs(docs).where(F.col("common") >= similarity * (F.col("own") + F.col("common")))
    crowded = materialize(rest.drop("component").join(alike, "copy"))
    enough, turn, found = 4 * first.count(), 0, None
    while True:
        rest = _open_texts(crowded, groups)
        pairs = _count_pairs(rest)
        if not pairs:
            break
        last = pairs <= enough or (found is not None and 100 * found < rest.count())   # further turns would find little
        turn += 1
        more = materialize(_similar_in_blocks(rest, docs, similarity) if last
                           else _similar(_pairs_with_one(rest, turn), docs, first, similarity))
        found = more.count()
        if found:
            links = materialize(links.unionByName(more))
            groups = materialize(connected_components(links))
        if last:
            break

    texts = first.join(groups.withColumnRenamed("node", "copy"), "copy", "left").withColumn("component", F.coalesce("component", "copy"))
    heads = texts.groupBy("component").agg(F.min(F.struct("id", "copy", "rows")).alias("head"))
    texts = texts.join(heads, "component").select("copy", "component", F.col("head.copy").alias("first_copy"),
                                                  F.col("head.id").alias("first_id"), F.col("head.rows").alias("first_rows"))
    return signed.select(F.col("id").alias(id_col), "copy").join(texts, "copy")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` per group of near duplicates: the one with the smallest id."""
    found = near_duplicates(docs, id_col, text_col, similarity)
    heads = materialize(found.select(F.col("first_id").alias("_first_id"), F.col("first_copy").alias("_first_copy"), "first_rows").distinct())
    copy = F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    kept = docs.join(heads, F.col(id_col).eqNullSafe(F.col("_first_id")) & (copy == F.col("_first_copy")))
    if not heads.where("first_rows > 1").isEmpty():
        kept = kept.dropDuplicates(["_first_id", "_first_copy"])
    return kept.select(*[docs[c] for c in docs.columns])

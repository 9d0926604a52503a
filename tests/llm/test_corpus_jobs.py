"""Jobs that compare or count documents together, against brute force on small rows made for the tests."""

import collections
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from retentia.llm import components, dart_minhash, projection_forest, sharding, source_mix
from retentia.llm.bytetext import text_slices
from retentia.llm.components import connected_components


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return [f"w{r.randrange(5000)}" for _ in range(n)]


def groups(pairs):
    out = collections.defaultdict(set)
    for item, group in pairs:
        out[group].add(item)
    return sorted(map(sorted, out.values()))


@pytest.mark.parametrize("links_per_task", [1_000_000, 20])
def test_components(spark, monkeypatch, links_per_task):
    """In one task, and in several that have to agree."""
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    links = [(1, 2), (2, 3), (3, 1), (5, 4), (9, 9), (None, 1)] + [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 230)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert groups((r["node"], r["component"]) for r in found) == [[1, 2, 3], [4, 5], [7, *range(200, 230)], list(range(100, 141))]
    assert all(r["component"] <= r["node"] for r in found)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_signatures_estimate_weighted_similarity():
    a, b = words(1, 600), words(1, 600)
    b[100:130] = words(2, 30)
    (_, _, texts), = text_slices(pa.array([" ".join(a), " ".join(b), " ".join(a + a[:300]), "x"]))
    text, runs, weight = dart_minhash.bags(texts)
    bag = [dict(zip(runs[text == k].tolist(), weight[text == k])) for k in range(3)]
    signature = dart_minhash.signatures(texts, 2000)
    for other in (1, 2):
        common = sum(min(v, bag[other].get(k, 0)) for k, v in bag[0].items())
        exact = common / (sum(bag[0].values()) + sum(bag[other].values()) - common)
        assert (signature[0] == signature[other]).mean() == pytest.approx(exact, abs=0.04)


def test_near_duplicates(spark):
    texts = {}
    for g in range(12):
        base = words(g, 150)
        for k in range(g % 4 + 1):
            copy = list(base)
            copy[10 * k] = "changed"
            texts[100 * g + k] = " ".join(copy)
    texts |= {5000: "two words", 5001: "two words", 5002: None, 5003: "two  words", 5004: "", 5005: "other two words", 5006: " ".join(words(99, 30_000))}
    rows = [(k, v, "x", 1) for k, v in texts.items()] + [(0, texts[0], "x", 1), (None, texts[300], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy string, component int").repartition(4)
    found = dart_minhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    expected = [[100 * g + k for k in range(g % 4 + 1)] for g in range(12)] + [[5000, 5001, 5003], [5002, 5004], [5005], [5006]]
    expected[3] = [-1, *expected[3]]
    assert groups((-1 if r["doc_id"] is None else r["doc_id"], r["component"]) for r in found) == sorted(expected)
    kept = dart_minhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in kept.collect()) == sorted(x[0] for x in expected)
    assert dart_minhash.keep_first(docs.limit(0)).count() == 0


def test_linked_vectors(spark, monkeypatch):
    monkeypatch.setattr(projection_forest, "LEAF_ROWS", 120)
    r = np.random.default_rng(1)
    centres = r.standard_normal((60, 16))
    vectors = np.concatenate([r.standard_normal((500, 16)), centres[r.integers(0, 60, 300)] + 0.12 * r.standard_normal((300, 16))]).astype(np.float32)
    vectors[1] = vectors[0]
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [], 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, [None] * 16, 0), (905, rows[0][1], None), (906, [1.0], 0)]
    found = {x["vec_id"]: x for x in projection_forest.link_vectors(spark.createDataFrame(rows + odd, "vec_id int, embedding array<float>, label int")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(800)[:, None] % 2 == np.arange(800) % 2) & ~np.eye(800, dtype=bool)
    got = np.array([found[k]["n_links"] for k in range(800)])
    assert (got <= linked.sum(1)).all() and got.sum() >= 0.97 * linked.sum() > 0
    assert all(found[k]["n_links"] == 0 and found[k]["component_id"] == k and found[k]["kept"] for k, _, _ in odd)


def test_vectors_of_one_direction_are_all_linked(spark):
    """More multiples of one vector than a leaf holds: no plane separates them."""
    rows = [(k, [float(k + 1) * x for x in (1.0, -2.0, 0.5, 3.0)], 1) for k in range(1300)]
    found = projection_forest.link_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int")).collect()
    assert len(found) == 1300 and all(r["n_links"] == 1299 and r["component_id"] == 0 for r in found)
    empty = spark.createDataFrame([], "vec_id int, embedding array<double>, label int")
    assert projection_forest.link_vectors(empty).count() == 0


@pytest.mark.parametrize("noise", [0.02, 0.08])
def test_all_links_of_a_large_group(spark, noise):
    """Near copies that make up more than a leaf, with other vectors and small groups around them."""
    r = np.random.default_rng(3)
    centres = np.concatenate([np.zeros(5000, int), np.arange(1, 1001).repeat(2)])
    vectors = (r.standard_normal((1001, 16))[centres] + noise * 4 * r.standard_normal((7000, 16))).round(3)
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id int, embedding array<double>, label int")
    found = projection_forest.link_vectors(rows).toPandas().sort_values("vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & ~np.eye(7000, dtype=bool)
    got, exact = found["n_links"].to_numpy(), linked.sum(1)
    assert (got <= exact).all() and exact[:5000].sum() > 10**6
    assert got[:5000].sum() >= 0.999 * exact[:5000].sum() and got[5000:].sum() >= 0.97 * exact[5000:].sum()


def test_mix_follows_the_targets(spark):
    rows = [(k, "w " * (k % 7), "big" if k % 3 else ["a", "b", None][k % 9 // 3], k) for k in range(3000)] + [(None, None, "a", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, size int").repartition(5)
    plan = source_mix.plan_mix(docs).toPandas()
    sizes = collections.Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, left = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, {}, 1.5 * sum(sizes.values())
    while True:      # give by weight, fix whoever is over its cap, and share the rest again
        open_ = [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not over:
            target |= share
            break
        target |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
    by_size = {sizes[s]: target[s] for s in order}
    assert len(plan) == len(rows) and (plan["taken"] <= 2 * plan["size"]).all()
    for source_size, part in plan.groupby("source_size"):
        assert part["target"].iloc[0] == pytest.approx(by_size[source_size])
        assert part["taken"].sum() == pytest.approx(by_size[source_size], abs=15)
    again = source_mix.plan_mix(docs.repartition(2)).toPandas()
    assert sorted(plan["taken"]) == sorted(again["taken"])
    mixed = source_mix.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == plan["taken"].sum()
    assert source_mix.plan_mix(docs.limit(0)).count() == 0 and source_mix.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows_per_range", [50_000, 200])
def test_shards_are_even_and_gapless(spark, monkeypatch, rows_per_range):
    """With ranges as sampled at first, and with most of them subdivided."""
    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", rows_per_range)
    rows = [(k, f"text {k} " * (k % 50), 1) for k in range(4000)] + [(9000 + k, "a common text", 1) for k in range(3000)] + [(7, "the same row", 1)] * 3000 + [(None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, shard int").repartition(6)
    found = sharding.assign_shards(docs).toPandas()
    assert len(found) == len(rows)
    size = found.groupby("shard")["size"].sum()
    assert len(size) == 16 and size.max() / size.min() < 1.1
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in found.groupby("shard"))
    assert sorted(found["text_crc32"]) == sorted(zlib.crc32((t or "").encode()) for _, t, _ in rows)
    single = {zlib.crc32(t.encode()) for _, t, _ in rows[:4000]}
    assert (found[found["text_crc32"].isin(single)].groupby("text_crc32")["shard"].nunique() == 1).all()
    short = spark.createDataFrame([(k, None if k < 3000 else f"text {k} " * 200) for k in range(4000)], "doc_id int, text string")
    assert sharding.assign_shards(short).where("size = 1").select("shard").distinct().count() == 1
    assert sharding.assign_shards(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_texts", [8, 256])
def test_links_in_a_crowded_band(spark, monkeypatch, block_texts):
    """The links found are right, and connect all that brute force connects, within blocks and across."""
    monkeypatch.setattr(dart_minhash, "BLOCK_TEXTS", block_texts)
    texts = {k: " ".join(words(1, 100) + words(50 + k % 5, 6) + words(k, 4 * (k % 7) + 1)) for k in range(100, 140)}
    docs = spark.createDataFrame([(k, k, v) for k, v in texts.items()], "id long, copy long, text string")
    rest = dart_minhash._own_runs(docs).selectExpr("7L as band", "copy", "copy as component", "own", "common")
    found = {(min(r["a"], r["b"]), max(r["a"], r["b"])) for r in dart_minhash._similar_in_blocks(rest, docs, 0.8).collect()}
    bags = {k: collections.Counter(zip(*[v.split()[i:] for i in range(5)])) for k, v in texts.items()}
    expected = {(a, b) for a in texts for b in texts if a < b and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()}
    joined = lambda links: groups(zip(*map(list, components.join_links(*map(np.array, zip(*links))))))
    assert found <= expected and joined(found) == joined(expected) and len(expected) > 40


def test_near_duplicates_that_meet_through_an_unlike_text(spark, monkeypatch):
    """Each band holds two near copies and a text that has only a passage in common with them."""
    rows = []
    for g in range(12):
        passage = words(g, 100)
        rows += [(3 * g, " ".join(passage + words(100 + g, 300)), g), (3 * g + 1, " ".join(passage + ["one"]), g), (3 * g + 2, " ".join(passage + ["two"]), g)]
    bands = spark.createDataFrame([(k, [g]) for k, _, g in rows], "id long, bands array<long>")
    monkeypatch.setattr(dart_minhash, "_signed", lambda docs: docs.select("id", "copy").join(bands, "id"))
    found = dart_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, g int")).collect()
    assert groups((r["doc_id"], r["component"]) for r in found) == sorted(x for g in range(12) for x in ([3 * g], [3 * g + 1, 3 * g + 2]))

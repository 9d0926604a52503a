"""Byte pairs, hard negatives and ranked search, against the original library and brute force.

All texts and vectors are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from retentia.llm import hard_negatives, lexical_search, pair_merging

ODD_TEXTS = [None, "", " \n ", "<|endoftext|>x <|startoftext|>", "a<|endoftext|", "É́ İΣΑΣ ǅ ß", " ́x\x85q\x1cw​", "I'LL '''s don't", "日本語 123 ½",
             "x" * 5000, "ab" * 3000, "😀😀 \x00\x01", "!!!...???" * 40]


def scrambled(n: int) -> list[str]:
    r = random.Random(3)
    return ["".join(chr(r.choice([r.randrange(1, 0x250), r.randrange(1, 0xD7FF), 32, 39, r.randrange(97, 123)])) for _ in range(50)) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_byte_pairs_equal_the_original(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ODD_TEXTS + scrambled(300) + ["the same row"] * 2
    docs = spark.createDataFrame([(k, t, [1], "x") for k, t in enumerate(texts)], "doc_id int, text string, ids array<int>, _text string").repartition(3)
    encoded = pair_merging.encode_documents(docs, path)
    rows = {r["doc_id"]: r for r in encoded.collect()}
    original = Tokenizer.from_file(path)
    expected = [x.ids for x in original.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [rows[k]["ids"] for k in range(len(texts))] == expected
    assert [rows[k]["n_tokens"] for k in range(len(texts))] == list(map(len, expected))
    decoded = {r["doc_id"]: r["text"] for r in pair_merging.decode_documents(encoded, path).collect()}
    assert [decoded[k] for k in range(len(texts))] == original.decode_batch(expected, skip_special_tokens=False)
    assert pair_merging.encode_documents(docs.limit(0), path).count() == 0


def test_pair_tree_names_the_leftmost_lowest():
    r = random.Random(5)
    for n in (1, 2, 3, 7, 8, 9, 40):
        ranks = [r.choice([1, 2, 3, pair_merging._NONE]) for _ in range(n)]
        tree = pair_merging.PairTree(ranks)
        for _ in range(60):
            least = min(ranks)
            assert tree.lowest() == (None if least == pair_merging._NONE else (least, ranks.index(least)))
            at = r.randrange(n)
            ranks[at] = r.choice([0, 1, 2, 3, pair_merging._NONE, pair_merging._NONE])
            tree.update(at, ranks[at])


def negatives_by_hand(rows, is_anchor):
    rows = [(i, [math.floor(256 * x) for x in v], g) for i, v, g in rows if g is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, g in filter(lambda x: is_anchor(x[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, h) for j, w, h in rows if j != i and len(w) == len(v))
        for p, name, _ in [x for x in scored if x[2] == g][:5]:
            found = [x for x in scored if x[2] != g and 50 * -p <= 100 * -x[0] <= 95 * -p][:3]
            out += [(i, name, k + 1, j, -p, -s) for k, (s, j, _) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("width, block_rows", [(3, 100), (16, 10_000)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, width, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    r = np.random.default_rng(2)
    vectors = (r.standard_normal((30, width))[r.integers(0, 30, 1500)] + 0.2 * r.standard_normal((1500, width))).astype(np.float32)
    vectors[100:140] = vectors[100]      # ties
    rows = [(k, v.tolist(), int(r.integers(0, 3))) for k, v in enumerate(vectors)]
    rows += [(2000, None, 1), (2010, [], 1), (2020, [None] * width, 1), (2030, [float("nan")] * width, 1), (2040, [float("inf")] * width, 1),
             (2050, rows[0][1], None), (2060, [1.0, 2.0], 1), (2070, [1.0, 1.0], 1), (2080, [1.0, 1.5], 2), (2090, [0.0] * width, 0)]
    table = spark.createDataFrame([(*x, 1, "x") for x in rows], "vec_id int, embedding array<float>, label int, id int, block string")
    found = hard_negatives.mine_hard_negatives(table, table["vec_id"] % 10 == 0)
    assert sorted(map(tuple, found.collect())) == negatives_by_hand(rows, lambda k: k % 10 == 0)
    assert hard_negatives.mine_hard_negatives(table.limit(0), table["vec_id"] % 10 == 0).count() == 0


def test_lists_are_read_no_further_than_needed(monkeypatch):
    """With few dimensions the bound falls fast: hardly any vector is scored, and none is missed."""
    r = np.random.default_rng(4)
    vectors = np.floor(256 * r.standard_normal((20_000, 2))).astype(np.int64)
    lists = hard_negatives.SortedLists(np.arange(20_000), np.zeros(20_000), vectors)
    scored = []
    score = lists._scores
    monkeypatch.setattr(lists, "_scores", lambda v, a: (scored.append(len(v)), score(v, a))[1])
    found = list(lists.search(np.array([7]), np.zeros(1), 20 * vectors[7:8], [[hard_negatives._ANY]], 5, True))
    every = vectors @ (20 * vectors[7])
    every[7] = -(2**60)
    assert [x[2] for x in found] == np.lexsort((np.arange(20_000), -every))[:5].tolist()
    assert sum(scored) < 10_000


def ranked_by_hand(docs, items, best=10):
    terms = lambda text: re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower())
    bags = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in bags]
    n, total, held = sum(x > 0 for x in sizes), sum(sizes), Counter(w for _, c in bags for w in c)
    out = []
    for item, text in items:
        scores = []
        for (i, bag), size in zip(bags, sizes):
            m = 100 - 75 + 75 * size * n // max(total, 1)
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in terms(text) if w in bag)
            if s > 0:
                scores.append((-s, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:best])]
    return sorted(out)


@pytest.mark.parametrize("coordinates, page_items", [(2048, 1000), (16, 7)])
def test_search_equals_brute_force(spark, monkeypatch, coordinates, page_items):
    """Also with a sketch so small that most bounds are far too high."""
    monkeypatch.setattr(lexical_search, "PAGE_ITEMS", page_items)
    r = random.Random(7)
    text = lambda n: " ".join(f"{r.choice('abÉñC')}{int(r.paretovariate(0.6)) % 3000}{r.choice(['', '-', '.'])}" for _ in range(n))
    docs = [(k, text(r.choice([3, 40, 200]))) for k in range(600)] + [(700, None), (701, ""), (702, "?! \n"), (703, "A1 a1 " * 9000)]
    docs += [(k + 800, docs[5][1]) for k in range(15)]      # ties
    items = [(k, text(r.choice([1, 8, 30]))) for k in range(30)] + [(40, docs[5][1]), (41, None), (42, ""), (43, "neverseen"), (44, "a1 A1 a1")]
    table = spark.createDataFrame([(*x, 1, "x") for x in docs], "doc_id long, text string, item_id int, name string").repartition(5)
    asked = spark.createDataFrame([(*x, 1) for x in items + items[:1]], "item_id int, text string, doc_id int")
    found = lexical_search.search_documents(table, asked, coordinates=coordinates)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked_by_hand(docs, items)
    assert lexical_search.search_documents(table.limit(0), asked).count() == 0
    assert lexical_search.search_documents(table, asked.limit(0)).count() == 0

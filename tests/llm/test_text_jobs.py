"""Jobs that look at one document at a time, against plain Python on small texts made up for the tests."""

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retentia.llm import license_scan, page_text, perplexity_rules, quality_convnet, sentencepiece_codec, token_files
from retentia.llm.bytetext import text_slices

WORDS = "the of and to in is that for it was on are as with his they at be this have from or one had by word but not what all".split()
PARTS = ["  ", " ", "a", "the", "\n", "\t", "é", "漢", "😀", "　", "\xa0", "'s", "<|endoftext|>", "12", "ing", '."', "x\x1c", "▁", "<s>", "-"]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + ("." if k % 9 == 8 else "") for k in range(n))


def odd_texts(n: int) -> list:
    r = random.Random(5)
    return [None, "", " ", "\n\n", "x" * 70_000] + ["".join(r.choice(PARTS) for _ in range(r.randint(0, 40))) for _ in range(n)]


def documents(spark, texts):
    """With a column that clashes with the results, and ids that are null or repeated."""
    rows = [(None if k == 3 else k // 2, t, "en" if k % 3 else None, "src", "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, score string").repartition(3)


def test_text_counts_match_plain_python():
    texts = odd_texts(300) + ["a b c a b c", "one\none\n \n \none", "a b\na b", "# x | y"]
    found = collections.defaultdict(list)
    for _, _, part in text_slices(pa.array(texts), 500):
        for k, v in perplexity_rules.text_counts(part).items():
            found[k] += v.tolist()
    for k, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (found["n_words"][k], found["word_chars"][k], found["n_symbols"][k]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (found["n_dup_lines"][k], found["n_repeat_words"][k]) == (len(lines) - len(set(lines)), len(covered))


def test_perplexity_rejects_unlike_text(spark):
    texts = [prose(k, 200) for k in range(60)] + ["".join(random.Random(k).choice("zqxjkvw#%~ ") for _ in range(900)) for k in range(3)] + [None, "", "short"]
    docs = documents(spark, texts)
    rows = {r["text"]: r for r in perplexity_rules.score_documents(docs, id_col="text").collect()}
    assert all(rows[t]["kept"] for t in texts[:60]) and not any(rows[t]["kept"] for t in texts[60:])
    kept = perplexity_rules.keep_good(docs)
    assert kept.columns == docs.columns and sorted(r["text"] for r in kept.collect()) == sorted(texts[:60])
    assert perplexity_rules.score_documents(docs.limit(0)).count() == 0


def test_perplexity_band_of_a_rare_language(spark):
    """A few texts of a made-up language beside a large one, and a text of made-up letters that looks like prose."""
    large = [prose(k, 3000) for k in range(40)]
    r = random.Random(9)
    vocabulary = ["".join(r.choices(["ca", "lun", "ve", "go", "ma", "re", "ti", "so", "pri", "no", "del", "fa", "mi", "zu"], k=r.randint(1, 4))) for _ in range(400)]
    rare = [" ".join(r.choices(vocabulary, k=80)) for _ in range(12)]
    noise = " ".join("".join(random.Random(k).choices("qwrtzpsdfghjklyxcvbnm", k=6)) for k in range(200))
    rows = [(t, "en") for t in large * 20 + [noise]] + [(t, lang) for t in rare for lang in ("it", None)]
    kept = perplexity_rules.keep_good(spark.createDataFrame(rows, "text string, lang string").repartition(8)).groupBy("lang").count().collect()
    assert {r["lang"]: r["count"] for r in kept} == {"en": 800, "it": 12, None: 12}


def test_smoothed_probabilities_add_up(spark):
    docs = documents(spark, [prose(k, 300) for k in range(20)]).withColumn("lang", F.lit("en"))
    model = perplexity_rules.fit_model(docs)
    for context in (b"the", b" of", b"zzz"):
        head = int.from_bytes(context, "big") << 8
        bits = model.bits(np.zeros(256, np.int64), np.arange(256, dtype=np.uint64) + np.uint64(head))
        assert 2.0 ** -bits.astype(float) @ np.ones(256) == pytest.approx(1, abs=0.02)


def test_classifier_learns_and_reads_whole_texts(spark):
    good, bad = [prose(k, 120) for k in range(80)], [" ".join(w + "***" for w in prose(k, 120).split()) for k in range(80)]
    docs = spark.createDataFrame(list(enumerate(good + bad + [None, ""])), "doc_id int, text string")
    labels = spark.createDataFrame([(k, int(k < 80), 0) for k in range(160) if k % 4], "doc_id int, quality int, toxic int")
    model = quality_convnet.train(docs, labels)
    sample = quality_convnet.training_sample(docs, labels, per_class=9).collect()
    assert sorted(r["label"] for r in sample) == [0] * 9 + [1] * 9 and {bytes(r["text"]).decode() for r in sample} <= set(good + bad)
    scores = {r["doc_id"]: r for r in quality_convnet.score_documents(docs, model).collect()}
    held = [k for k in range(160) if k % 4 == 0]
    assert sum(scores[k]["predicted"] == int(k < 80) for k in held) >= 0.95 * len(held)
    assert scores[160]["score"] == scores[161]["score"] and 0 <= scores[160]["score"] <= 1
    long = pa.array([prose(1, 20_000), prose(1, 20_000) + " " + bad[0] * 40])
    (_, _, texts), = text_slices(long, 1 << 30)
    first, second = model.probabilities(texts)
    assert first > second     # only the end differs
    assert quality_convnet.train(docs, labels.limit(0)).probabilities(texts).tolist() == [0.5, 0.5]


def test_classifier_gradients():
    (_, _, texts), = text_slices(pa.array([prose(1, 30), prose(2, 300), "aa aa aa"]))
    labels, net = np.array([1.0, 0.0, 1.0]), quality_convnet.ByteConvNet(3)
    net.p = {k: v.astype(float) for k, v in net.p.items()}

    def loss():
        p = net.probabilities(texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in net.gradients(texts, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, step = net.p[name][at], 1e-5
        net.p[name][at] = before + step
        up = loss()
        net.p[name][at] = before - step
        assert (up - loss()) / (2 * step) == pytest.approx(gradient[at], rel=0.02), name
        net.p[name][at] = before


def test_article_text():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header class="site-header"><h1>Site</h1></header>
        <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies, many of them.</div>
        <div id="content"><h2>Title &amp; more</h2><p>First, a paragraph with <b>bold</b>&nbsp;text. It is long enough.
        <ul><li>One item<li>Two items</ul><p>Second   paragraph
        , more words. Yes, more.</p><!-- <p>hidden</p> --></div>
        <div class="comments"><p>I disagree, strongly. This comment is long, with many words, really, many.</p></div>
        <form>Name <input></form><footer>&copy; Somebody</footer></body></html>"""
    assert page_text.main_text(page).split("\n\n") == [
        "Title & more", "First, a paragraph with bold text. It is long enough.", "One item", "Two items", "Second paragraph , more words. Yes, more."]
    assert page_text.main_text("<p>a<p>b") == "a\n\nb"
    assert [page_text.main_text(x) for x in (None, "", "<p>", "<!-- x", "<script>a", "<a href='")] == [""] * 6


def test_article_text_in_several_elements():
    """Pages made up for the test, without an article or main element."""
    long = "This is a sentence, and it goes on for a while, with commas. "
    menu = "<ul><li>Home</li><li>News</li><li>About</li></ul>"
    items = "".join(f"<li>{k} {long * 2}</li>" for k in range(9))
    found = page_text.main_text(f"<body>{menu}<div><h2>Title</h2><p>Intro. {long}</p><ul>{items}</ul><p>Closing. {long}</p></div></body>").split("\n\n")
    assert [x.split()[0] for x in found] == ["Title", "Intro.", *"012345678", "Closing."]
    parts = ["".join(f"<p>{name}{k} {long * 2}</p>" for k in range(n)) for name, n in (("a", 6), ("b", 4))]
    found = page_text.main_text(f"<body>{menu}<div>{parts[0]}</div><h3>More</h3><div>{parts[1]}<ul><li>short</li></ul></div>{menu}</body>").split("\n\n")
    assert [x.split()[0] for x in found] == ["a0", "a1", "a2", "a3", "a4", "a5", "More", "b0", "b1", "b2", "b3", "short"]


@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_article_text_in_wrappers(element):
    """Pages made up for the test, with everything in an element that usually isn't part of an article."""
    long = "This is a sentence, and it goes on for a while, with commas. "
    teaser = f"<div class='related'><article><h3>Other</h3><p>{long}</p></article></div>"
    page = (f"<ul class='menu'><li>Home</li></ul><{element}><h1>Title</h1>" + f"<p>{long * 3}</p>" * 5 + f"</{element}><div class='sidebar'><p>{long}</p></div>"
            f"{teaser}<section id='comments'><article><p>{long * 40}</p></article></section><form><p>Your name, please.</p><input></form>")
    expected = "\n\n".join(["Title", *[(long * 3).strip()] * 5])
    assert page_text.main_text(f"<body>{page}</body>") == expected
    for start in ('form action="/"', 'div class="layout with-sidebar"', 'div class="page no-sidebar"', 'div class="main widget"', 'div id="menu-page"'):
        assert page_text.main_text(f"<body><{start}>{page}</{start.split()[0]}></body>") == expected, start
        assert page_text.main_text(f"<body><{start}><form>{page}</form></{start.split()[0]}></body>") == expected, start


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x", "t"), (1, "u", "<p>x", "t"), (None, None, None, None)], "page_id int, url string, html string, text string")
    assert sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in page_text.extract_pages(pages).collect()) == [(0, "", 0), (1, "x", 1), (1, "x", 1)]


def test_sentencepiece_ids_equal_the_original(spark):
    texts = odd_texts(400) + [prose(1, 50)]
    codec = sentencepiece_codec.Codec(open(sentencepiece_codec.default_model_path(), "rb").read())
    for text, (ids, _, _) in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, np.int32).tolist() == codec.original.encode(text or "")
    encoded = sentencepiece_codec.encode_documents(documents(spark, texts), keep=("doc_id", "text")).withColumnRenamed("text", "was")
    for r in sentencepiece_codec.decode_documents(encoded, keep=("was", "decodes_back")).collect():
        assert not r["decodes_back"] or r["text"] == (r["was"] or "")


def test_elias_fano():
    r = np.random.default_rng(0)
    for values in ([], [0], [5], [3, 3, 3], [0, 2**40], np.sort(r.integers(0, 10**6, 5000)), np.sort(r.integers(0, 50, 5000))):
        values = np.array(values, np.int64)
        coded = token_files.EliasFano.from_bytes(token_files.EliasFano.encode(values).to_bytes())
        some = r.integers(0, len(values), 50) if len(values) else np.zeros(0, np.int64)
        assert coded.select(np.arange(len(values))).tolist() == values.tolist() and coded.select(some).tolist() == values[some].tolist()
    assert 8 * len(coded.to_bytes()) < 3 * len(values) + 1000


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    texts = odd_texts(600) + [prose(3, 400), "<|endoftext|>", "a <|endoftext|> b\n<|endoftext|><|endoftext|>\n\nc", "<|endoftext| >"]
    docs = documents(spark, texts)
    rows = token_files.read_token_files(token_files.write_token_files(docs), with_ids=True).orderBy("start").collect()
    ids = {t: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts}
    assert sorted((r["doc_id"] or -1, r["ids"]) for r in rows) == sorted((r["doc_id"] or -1, ids[r["text"]]) for r in docs.collect())
    assert [r["doc_id"] for r in rows[1:]] == sorted(r["doc_id"] for r in rows[1:]) and rows[0]["doc_id"] is None
    at = 0
    for r in rows:
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(r["ids"]), zlib.crc32(np.array(r["ids"], "<u4")))
        at += r["n_tokens"]
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0))).count() == 0


def test_license_labels(spark):
    texts = odd_texts(30) + ["cc by cc by", "éa CC-BY. x ALL  rights\nreserved", "license MIT released under", " cc byx", "Released under the MIT License."]
    docs = documents(spark, texts)
    pattern, capitals = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), str.maketrans(license_scan._CAPITALS, license_scan._SMALL)

    def expected(text):
        low = (text or "").translate(capitals)
        words, places, base, more = pattern.findall(low), [], set(), set()
        for phrase, label in license_scan.PHRASES.items():
            hits = [i for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
            places += hits
            base |= {label} if hits else set()
        lines = [pattern.findall(line) for line in low.split("\n")]
        for k, line in enumerate(lines):
            after = [w for part in itertools.takewhile(bool, lines[k + 1:]) for w in part]
            for label, notice, key in license_scan.NOTICES:
                wanted, has = set(pattern.findall(notice.translate(capitals))), line + after[:15] if line else []
                if len(wanted & set(has)) >= 0.8 * len(wanted) - 1e-9 and all(f" {x.strip()} " in f" {' '.join(has)} " for x in key.split(";")):
                    more.add(label)
        return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | more))

    found = license_scan.scan_licenses(docs).collect()
    assert sorted(map(repr, ((r["doc_id"], *r[1:7]) for r in found))) == sorted(repr((r["doc_id"], *expected(r["text"]))) for r in docs.collect())
    assert all(0 <= r["score"] <= 1 and (r["score"] > 0) == (r["labels"] != "") for r in found)
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_license_notices_name_their_licence_only(spark):
    """Customary notices, some of them wrapped as in source files."""
    texts = {
        "Licensed under the GNU General Public License, version 3": "gpl,gpl-3",
        "Licensed under the GNU General Public License, version 2": "gpl",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "Licensed under CC BY 4.0": "cc-by",
        "Released under the Zlib License": "",
        "Released under the MIT License": "mit",
        "Licensed under the GNU General Public License, version 3\nDas Haus mit dem Garten": "gpl,gpl-3",
        "Licensed under the GNU Lesser General Public License, version 3": "gpl,lgpl",
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that": "bsd",
        "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy": "mpl-2.0",
        "Redistribution and use\nin source and\nbinary forms, with\nor without\nmodification, are\npermitted": "bsd",
        "Released under the\n\nMIT License": "",
    }
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in found} == dict(enumerate(texts.values()))


def test_license_notices_are_matched_without_their_phrases(spark):
    """Blocks with enough words of a notice match it, also where they do not name its licence."""
    texts = ["Released under the Zlib License", "x\nLicensed under CC BY 4.0", "Licensed under the GNU General Public License, version 2",
             "License text\n\nReleased under the", "Released under the MIT License", None]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    pattern, near = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), []
    for text in texts:
        blocks = [set(pattern.findall(line.lower())) for line in (text or "").split("\n")]
        notices = [(label, set(pattern.findall(notice.lower()))) for label, notice, _ in license_scan.NOTICES]
        near.append(",".join(sorted({label for label, words in notices for b in blocks if len(words & b) >= 0.8 * len(words) - 1e-9})))
    assert [r["near_labels"] for r in found] == near and near[0] == "mit" and near[3] == ""
    assert [r["labels"] for r in found] == ["", "cc-by", "gpl", "", "mit", ""]

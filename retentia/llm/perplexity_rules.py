"""Quality rules for documents: counting rules first, then perplexity bands per language.

The language model is a byte 4-gram model with interpolated modified Kneser-Ney smoothing. Spark
counts the n-grams of every document that reads like prose (see ``looks_like_prose``); markup,
shouting and tables would otherwise teach the model that they are normal. The model is kept as
sorted arrays of hashed n-grams. A document is rejected when its perplexity lies outside the band
of its own language: above it for text unlike the language, below it for text that says the same
few things again and again.

No text may vouch for itself, so an n-gram that a single text holds counts as unseen: its probability
goes to the shorter n-grams. All others are in the model, however rare their language is. The model
grows with the distinct n-grams of the corpus: some 370,000 for 0.5 GB of text in four languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from retentia.llm.bytetext import IS_SPACE, Texts, mix, repeated, span_hashes, text_slices, windows, words_of

ORDER = 4

# A band is the language's own cross-entropy, in bits per byte, plus and minus these widths. Short
# texts get a wider one: SPREAD standard errors of a text of their length.
UPPER_BITS = 1.3
LOWER_BITS = 0.7
SPREAD = 4.0

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True

RULE_FIELDS = [
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("base_failed", T.BooleanType()),
    T.StructField("bits_per_byte", T.DoubleType()), T.StructField("kept", T.BooleanType()),
]


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """What the counting rules look at, one number per text."""
    n, words = len(texts), words_of(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[texts.ends] - total[texts.starts]

    hashes = span_hashes(texts.data, words.starts, words.ends)
    triples, at = windows(hashes, words.text, 3)
    twice = at[repeated(triples, words.text[at], first_too=True)]
    covered = np.zeros(len(hashes) + 2, bool)
    for k in range(3):
        covered[twice + k] = True

    line_start = np.zeros(len(texts.data) + 1, bool)
    line_start[texts.starts] = True
    line_start[1:][texts.data == 0x0A] = True
    starts = np.flatnonzero(line_start[:-1])
    ends = np.append(starts[1:], len(texts.data))
    ends = ends - ((ends > starts) & (texts.data[ends - 1] == 0x0A)) if len(starts) else ends
    total = np.concatenate([[0], np.cumsum(~words.space, dtype=np.int64)])
    full = total[ends] > total[starts]
    starts, ends = starts[full], ends[full]
    line_text = np.searchsorted(texts.starts, starts, "right") - 1
    again = repeated(span_hashes(texts.data, starts, ends), line_text, first_too=False)

    return {
        "n_words": words.counts,
        "word_chars": per_text(~words.space & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": per_text(SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(line_text[again], minlength=n),
        "n_repeat_words": np.bincount(words.text[covered[:len(hashes)]], minlength=n),
        "n_upper": per_text(_UPPER[texts.data]),
    }


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    n = counts["n_words"]
    return (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n)


def looks_like_prose(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Texts the model learns from: they pass the counting rules, hardly hold symbols (2% of the
    characters at most), and aren't written in capitals (20% at most)."""
    chars = counts["word_chars"]
    return ~base_failed(counts) & (50 * counts["n_symbols"] <= chars) & (5 * counts["n_upper"] <= chars)


def grams(texts: Texts) -> np.ndarray:
    """The 4-gram that ends at each byte, as a number; all white space counts as a space."""
    data = np.where(IS_SPACE[texts.data], 0x20, texts.data).astype(np.uint64)
    out = data.copy()
    for k in range(1, ORDER):
        out[k:] |= data[:-k] << np.uint64(8 * k)
    return out


def _complete(texts: Texts, of: np.ndarray) -> np.ndarray:
    """Whether a byte has ORDER - 1 bytes of its own text before it, for the texts chosen by ``of``."""
    edge = np.zeros(len(texts.data) + 1, np.int32)
    first = np.minimum(texts.starts + ORDER - 1, texts.ends)[of]
    np.add.at(edge, first, 1)
    np.add.at(edge, texts.ends[of], -1)
    return np.cumsum(edge[:-1]) > 0


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    if not parts:
        return []
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return [(keys[first], np.add.reduceat(counts, first) if len(keys) else counts)]


def ngram_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, gram, n, texts) over all texts that look like prose: how often a gram occurs, and in how
    many texts. A null language is a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str | None, list] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for lo, hi, texts in text_slices(batch.column(0)):
                chosen, codes = looks_like_prose(text_counts(texts)), grams(texts)
                codes |= (np.searchsorted(texts.starts, np.arange(len(codes)), "right").astype(np.uint64)) << np.uint64(8 * ORDER)
                for lang in set(langs[lo:hi]):
                    mine = codes[_complete(texts, chosen & (langs[lo:hi] == lang))]
                    parts = found.setdefault(lang, [])
                    each, n = np.unique(mine, return_counts=True)
                    parts += _merge([(each & np.uint64((1 << 8 * ORDER) - 1), np.stack([n, np.ones_like(n)], 1))])
                    if len(parts) > 8:
                        found[lang] = _merge(parts)
        for lang, parts in found.items():
            for keys, n in _merge(parts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n[:, 0]), pa.array(n[:, 1])],
                    names=["lang", "gram", "n", "texts"])

    counted = docs.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string")).mapInArrow(
        count, "lang string, gram bigint, n bigint, texts bigint")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


class HashArray:
    """Sorted 64-bit hashes with a value each. The leading bits of a hash say where to look."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self.bits = max(1, int(len(hashes)).bit_length() + 1)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], 0.0).astype(np.float32)
        edges = np.arange(1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits)
        self.index = np.searchsorted(self.hashes[:-1], edges).astype(np.int32)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each hash, or -1."""
        at = self.index[wanted >> np.uint64(64 - self.bits)]
        behind = np.flatnonzero(self.hashes[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < wanted[behind]]
        at[(self.hashes[at] != wanted) | (at == len(self.hashes) - 1)] = -1
        return at


def _key(lang: np.ndarray, gram: np.ndarray, length: int) -> np.ndarray:
    """Hash of a language number and the last ``length`` bytes of a gram."""
    return mix((gram & np.uint64((1 << 8 * length) - 1)) | (lang.astype(np.uint64) << np.uint64(40))
               | np.uint64(length << 36))


@dataclass
class PerplexityModel:
    """Log2 probabilities per n-gram and back-off weights per context, of all languages."""

    langs: dict          # language -> number
    seen: list           # HashArray per order: log2 probability
    backoff: list        # HashArray per order: log2 weight of the shorter n-gram
    entropy: np.ndarray  # bits per byte, per language
    spread: np.ndarray   # standard deviation of the bits of one byte, per language

    def bits(self, lang: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """-log2 of the probability of the last byte of each gram after the bytes before it."""
        out = np.zeros(len(gram), np.float32)
        left = np.arange(len(gram))
        for length in range(ORDER, 0, -1):
            table = self.seen[length]
            at = table.find(_key(lang, gram, length))
            hit = at >= 0
            out[left[hit]] -= table.values[at[hit]]
            left, lang, gram = left[~hit], lang[~hit], gram[~hit]
            if not len(left):
                return out
            table = self.backoff[length]
            at = table.find(_key(lang, gram >> np.uint64(8), length - 1))
            out[left[at >= 0]] -= table.values[at[at >= 0]]
        out[left] += 8.0
        return out

    def score(self, texts: Texts, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits per byte of each text (0 if it has fewer than ORDER bytes), and whether it lies in
        the band. A language the model hasn't seen has no band: its texts are kept."""
        number = np.array([self.langs.get(x, -1) for x in langs])
        scored = np.maximum(texts.ends - texts.starts - ORDER + 1, 0)
        use = _complete(texts, number >= 0)
        bits = np.zeros(len(texts.data) + 1)
        per_byte = np.repeat(np.maximum(number, 0), texts.ends - texts.starts)
        if len(per_byte) != len(use):   # bytes under nulls belong to no text
            per_byte = np.maximum(number, 0)[np.searchsorted(texts.starts, np.arange(len(use)), "right") - 1]
        bits[1:][use] = self.bits(per_byte[use], grams(texts)[use])
        total = np.cumsum(bits)
        mean = (total[texts.ends] - total[texts.starts]) / np.maximum(scored, 1)
        known = (number >= 0) & (scored > 0)
        centre = self.entropy[number] if len(self.entropy) else np.zeros(len(texts))
        spread = self.spread[number] if len(self.spread) else np.zeros(len(texts))
        slack = SPREAD * spread / np.sqrt(np.maximum(scored, 1))
        return mean, ~known | ((mean <= centre + UPPER_BITS + slack) & (mean >= centre - LOWER_BITS - slack))


def _discounts(n: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts for counts 1, 2 and 3 or more, from how many n-grams have the
    counts 1 to 4. Small corpora may lack some of these; then the usual 0.5, 1 and 1.5 stand in."""
    if min(n) == 0:
        return [0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)]


def fit_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> PerplexityModel:
    """Count, discount and smooth. The driver gets every distinct n-gram of the longest order once,
    with its counts; the shorter ones follow from those."""
    counted = ngram_counts(docs, text_col, lang_col).toArrow()
    names = counted["lang"].combine_chunks().dictionary_encode(null_encoding="encode")
    return _smooth(names.dictionary.to_pylist(), names.indices.to_numpy().astype(np.int64), counted["gram"].to_numpy().astype(np.uint64),
                   counted["n"].to_numpy(), counted["texts"].to_numpy() > 1)


def _smooth(names: list, langs: np.ndarray, codes: np.ndarray, counts: np.ndarray, shared: np.ndarray) -> PerplexityModel:
    """Interpolated probabilities, shortest n-grams first. A shorter n-gram counts as often as
    different bytes stand before it. Band centres and spreads are taken over all counted n-grams."""
    levels = {ORDER: (langs, codes, counts, shared)}
    lang, gram = langs[shared], codes[shared]
    for length in range(ORDER - 1, 0, -1):
        both, n = np.unique((lang.astype(np.uint64) << np.uint64(32)) | (gram & np.uint64((1 << 8 * length) - 1)), return_counts=True)
        lang, gram = (both >> np.uint64(32)).astype(np.int64), both & np.uint64(2**32 - 1)
        levels[length] = lang, gram, n, np.ones(len(n), bool)

    seen, backoff = [None] * (ORDER + 1), [None] * (ORDER + 1)
    model = PerplexityModel({x: i for i, x in enumerate(names)}, seen, backoff, np.zeros(len(names)), np.zeros(len(names)))
    for length in range(1, ORDER + 1):
        lang, gram, n, known = levels[length]
        few = np.bincount(lang * 5 + np.minimum(n, 5) - 1, minlength=5 * len(names)).reshape(-1, 5)
        off = np.array([_discounts(x[:4].tolist()) for x in few]).reshape(-1, 3)
        contexts, which = np.unique(_key(lang, gram >> np.uint64(8), length - 1), return_inverse=True)
        own = known * (n - off[lang, np.minimum(n, 3) - 1]) / np.bincount(which, n, len(contexts))[which]
        weight = np.maximum(1 - np.bincount(which, own, len(contexts)), 1e-6)
        backoff[length] = HashArray(contexts, np.log2(weight))
        lang, gram = lang[known], gram[known]
        shorter = 1 / 256 if length == 1 else 2.0 ** seen[length - 1].values[seen[length - 1].find(_key(lang, gram, length - 1))]
        seen[length] = HashArray(_key(lang, gram, length), np.log2(own[known] + weight[which[known]] * shorter))
    bits, total = model.bits(langs, codes).astype(float), np.maximum(np.bincount(langs, counts, len(names)), 1)
    model.entropy[:] = np.bincount(langs, counts * bits, len(names)) / total
    model.spread[:] = np.sqrt(np.maximum(np.bincount(langs, counts * bits**2, len(names)) / total - model.entropy**2, 0))
    return model


def _verdicts(model: PerplexityModel, texts: Texts, langs: np.ndarray) -> dict[str, np.ndarray]:
    out = text_counts(texts)
    out["base_failed"] = base_failed(out)
    out["bits_per_byte"], in_band = model.score(texts, langs)
    out["kept"] = ~out["base_failed"] & in_band
    return out


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rules' counts, bits per byte and verdict for every row of ``docs``.

    Returns the id column and ``RULE_FIELDS``; other columns of the input are neither read nor
    returned. Null and empty texts have no words and fail the counting rules. Repeated rows are
    scored one by one, each with the same result. A null language is a language of its own.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_model(docs, text_col, lang_col))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(2).to_pylist(), object)
            for lo, hi, texts in text_slices(batch.column(1)):
                out = _verdicts(model.value, texts, langs[lo:hi])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], *(pa.array(out[f.name]) for f in RULE_FIELDS)], names=names)

    source = docs.select(id_col, F.col(text_col).cast("string").alias("_text"), F.col(lang_col).cast("string").alias("_lang"))
    schema = T.StructType([source.schema.fields[0], *RULE_FIELDS])
    names = schema.names
    return source.mapInArrow(score, schema)


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass the counting rules and lie in their language's band."""
    model = docs.sparkSession.sparkContext.broadcast(fit_model(docs, text_col, lang_col))
    text_at, lang_at = docs.columns.index(text_col), docs.columns.index(lang_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(lang_at).to_pylist(), object)
            kept = [_verdicts(model.value, texts, langs[lo:hi])["kept"] for lo, hi, texts in text_slices(batch.column(text_at))]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(keep, docs.schema)

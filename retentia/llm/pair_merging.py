"""Byte-pair encoding by segment trees, and decoding, from a tokenizer's JSON file.

The words of a text are merged one by one. A segment tree holds the rank of every pair of neighbours
in a word. Its root names the lowest rank, and of equal ones the leftmost pair. Merging that pair
changes up to three leaves, and each change climbs the tree no further than it matters. So a run of n
letters without a space takes n log n steps, not n * n. The word is done when the root is empty.

Short words, which most are, take these steps together: their trees are the rows of one array.

Normalising and splitting texts into words follow the file, by the tokenizers library. Each distinct
run of text between spaces is encoded once while a process remembers it.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_RUNS = 500_000
SLICE_BYTES = 4_000_000
PAGE_RUNS = 256          # runs that are normalised and split together
SHORT_PAIRS = 64         # words with no more pairs are merged together,
WORDS_AT_ONCE = 4096     # so many at a time
_NONE = 1 << 62
_OTHER_SPACE = re.compile(r"[^\S \t-\r]")
# How a run with these neighbours is split tells whether white space separates words for good.
_PROBE = "ab  Cd\n'll 12\té?! ...a"


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class PairTree:
    """The ranks of a word's neighbouring pairs. ``lowest`` is the rank and place of the best pair."""

    def __init__(self, ranks: list[int]):
        """``ranks`` holds one number per place, _NONE where no pair can be merged."""
        self.places = len(ranks)
        self.size = 1 << (self.places - 1).bit_length()
        tree = [_NONE] * (2 * self.size)
        tree[self.size:self.size + self.places] = [_NONE if r == _NONE else r * self.places + at for at, r in enumerate(ranks)]
        for node in range(self.size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        self.tree = tree

    def lowest(self) -> tuple[int, int] | None:
        best = self.tree[1]
        return None if best == _NONE else divmod(best, self.places)

    def update(self, at: int, rank: int) -> None:
        tree, node = self.tree, self.size + at
        value = _NONE if rank == _NONE else rank * self.places + at
        while node and tree[node] != value:
            tree[node] = value
            beside = tree[node ^ 1]
            if beside < value:
                value = beside
            node >>= 1


class PairCodec:
    """Encoder and decoder of a byte-pair tokenizer, given as the text of its JSON file."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        found = json.loads(spec)
        model = found["model"]
        unusual = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "fuse_unk", "byte_fallback", "ignore_merges") if model.get(k)]
        if model["type"] != "BPE" or unusual:
            raise ValueError(f"not a plain byte-pair model: {model['type']} with {unusual}")
        added = found["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
            raise ValueError("added tokens that match more or less than their exact text aren't supported")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.added = {t["content"]: np.array([t["id"]], np.int32).tobytes() for t in added}
        self.cut = re.compile("(" + ("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)") + ")")
        width = self.width = max(self.vocabulary.values()) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {self.vocabulary[a] * width + self.vocabulary[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.vocabulary[a + b] for a, b in pairs]
        library = Tokenizer.from_str(spec)
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.split_words = library.pre_tokenizer.pre_tokenize_str if library.pre_tokenizer else lambda x: [(x, None)]
        self.decoder = library.decoder
        self.pieces = dict(map(reversed, self.vocabulary.items())) | {t["id"]: t["content"] for t in added}
        # the same tables as arrays: ids of single characters, within and at the end of a word, and sorted pairs
        letters = [x for x in self.vocabulary if len(x) == 1]
        self.inner = np.full(max(map(ord, letters)) + 1, -1)
        self.inner[[ord(x) for x in letters]] = [self.vocabulary[x] for x in letters]
        self.last = np.full(len(self.inner), -1)
        self.last[[ord(x) for x in letters]] = [self.vocabulary.get(x + self.suffix, -1) for x in letters]
        pairs = np.array(list(self.ranks.items()) or [(-1, -1)])
        self.pair_keys, self.pair_ranks = pairs[np.argsort(pairs[:, 0])].T.copy()
        self.merged_ids = np.array(self.merged, np.int64)
        self.runs_of = re.compile(r"[^ \t-\r]+").findall
        self.by_run = self._words(_PROBE) == [w for run in self.runs_of(_PROBE) for w in self._words(run)]
        if not self.by_run:
            self.runs_of = lambda text: [text] if text else []   # white space belongs to words here
        self.runs: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        return [w for w, _ in self.split_words(self.normalize(text))]

    def merge(self, word: str) -> list[int]:
        """The ids of one word."""
        known = self.vocabulary
        ids = [known[x] for x in (*word[:-1], word[-1] + self.suffix) if x in known]
        if len(ids) < 2:
            return ids
        ranks, width = self.ranks, self.width
        tree = PairTree([ranks.get(a * width + b, _NONE) for a, b in zip(ids, ids[1:])])
        after, before, end = list(range(1, len(ids) + 1)), list(range(-1, len(ids))), len(ids)
        while (best := tree.lowest()) is not None:
            rank, at = best
            gone = after[at]
            ids[at], ids[gone] = self.merged[rank], -1
            following = after[at] = after[gone]
            before[following] = at
            if gone < end - 1:
                tree.update(gone, _NONE)
            tree.update(at, ranks.get(ids[at] * width + ids[following], _NONE) if following < end else _NONE)
            if (left := before[at]) >= 0:
                tree.update(left, ranks.get(ids[left] * width + ids[at], _NONE))
        return [x for x in ids if x >= 0]

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, shift: int) -> np.ndarray:
        """What a tree holds for the pairs of these ids at these places."""
        key = np.where((left < 0) | (right < 0), -2, left * self.width + right)
        found = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[found] == key, self.pair_ranks[found] << shift | at, _NONE)

    def _merge_short(self, words: list[str], size: int) -> list[bytes]:
        """The ids of words with up to ``size`` pairs, a power of two; each word has a row in every array."""
        counts = np.array(list(map(len, words)))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        places, every = np.arange(size + 2), np.arange(len(words))
        ids = np.full((len(words), size + 2), -1)
        ids[places < counts[:, None]] = self.inner[codes]
        ids[every, counts - 1] = self.last[codes[np.cumsum(counts) - 1]]
        shift = size.bit_length() - 1
        trees = np.full((len(words), 2 * size), _NONE)
        trees[:, size:] = self._leaves(ids[:, :size], ids[:, 1:size + 1], places[:size], shift)
        level = size
        while level > 1:
            trees[:, level // 2:level] = np.minimum(trees[:, level:2 * level:2], trees[:, level + 1:2 * level:2])
            level //= 2
        after, before = np.tile(np.minimum(places + 1, size + 1), (len(words), 1)), np.tile(places - 1, (len(words), 1))
        while True:
            best = trees[every, 1]
            every, best = every[best != _NONE], best[best != _NONE]
            if not len(every):
                break
            at = best & (size - 1)
            gone = after[every, at]
            following, left = after[every, gone], before[every, at]
            ids[every, at], ids[every, gone] = self.merged_ids[best >> shift], -1
            after[every, at], before[every, following] = following, at
            changed = np.concatenate([at, np.where(gone < size, gone, at), np.where(left >= 0, left, at)])
            rows = np.tile(every, 3)
            trees[rows, size + changed] = self._leaves(ids[rows, changed], ids[rows, after[rows, changed]], changed, shift)
            node = size + changed >> 1
            while node[0]:
                trees[rows, node] = np.minimum(trees[rows, 2 * node], trees[rows, 2 * node + 1])
                node >>= 1
        kept = ids >= 0
        data, ends = ids[kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def merge_all(self, words: list[str]) -> dict[str, bytes]:
        """The ids of distinct words as 32-bit integers."""
        out, short = {}, {}
        for word in words:
            pairs = max(len(word) - 1, 1)
            if pairs > SHORT_PAIRS or ord(max(word)) >= len(self.inner):
                out[word] = array("i", self.merge(word)).tobytes()
            else:
                short.setdefault(1 << (pairs - 1).bit_length(), []).append(word)
        for size, some in short.items():
            for lo in range(0, len(some), WORDS_AT_ONCE):
                part = some[lo:lo + WORDS_AT_ONCE]
                out.update(zip(part, self._merge_short(part, size)))
        return out

    def _learn(self, runs: list[str]) -> None:
        """Encode runs of text that aren't known yet."""
        words, owners = [], []
        for lo in range(0, len(runs), PAGE_RUNS):
            page = runs[lo:lo + PAGE_RUNS]
            text = " ".join(page)
            if self.by_run and not _OTHER_SPACE.search(text):
                text = self.normalize(text)
                starts = np.cumsum([0] + [len(x) + 1 for x in text.split(" ")])
                found = self.split_words(text)
                words += [w for w, _ in found]
                owners += (lo + np.searchsorted(starts, [at for _, (at, _) in found], "right") - 1).tolist()
            else:      # some run holds white space of its own
                for k, run in enumerate(page, lo):
                    found = self._words(run)
                    words += found
                    owners += [k] * len(found)
        ids, parts = self.merge_all(list(dict.fromkeys(words))), [b""] * len(runs)
        for word, owner in zip(words, owners):
            parts[owner] += ids[word]
        self.runs.update(zip(runs, parts))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit integers. Added tokens are found in the text as it stands."""
        if len(self.runs) > CACHED_RUNS:
            self.runs = dict(self.added)
        split = [[run for part in self.cut.split(text or "") if part for run in ([part] if part in self.added else self.runs_of(part))] for text in texts]
        known = self.runs
        known.update(self.added)
        if new := list(set().union(*split).difference(known)):
            self._learn(new)
        return [b"".join(map(known.__getitem__, runs)) for runs in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, added tokens included. Ids that the tokenizer lacks are left out."""
        pieces = [self.pieces[x] for x in ids if x in self.pieces]
        return self.decoder.decode(pieces) if self.decoder else " ".join(pieces)


_CODECS: dict[int, PairCodec] = {}


def _codec(spec: str) -> PairCodec:
    """One codec per process, with the runs it knows, for all tasks that the process works on."""
    name = hash(spec)
    if name not in _CODECS:
        _CODECS.clear()
        _CODECS[name] = PairCodec(spec)
    return _CODECS[name]


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of about SLICE_BYTES of the first column at a time, whole rows each."""
    rows = max(1, int(len(batch) * SLICE_BYTES / max(1, batch.column(0).nbytes)))
    return (batch.slice(lo, rows) for lo in range(0, len(batch), rows))


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ids (array of int) and n_tokens of every row's whole text.

    The tokenizer file is read on the driver and sent along. Null and empty texts, and those of white
    space only, have no ids. Repeated rows are encoded each. Other columns are neither read nor returned.
    """
    spec = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_path or default_tokenizer_path()))
    source = docs.select(F.col(text_col).cast("string").alias("_text"), *keep)
    schema = T.StructType([*source.schema.fields[1:], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType())])
    names = schema.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for part in (p for batch in batches for p in _parts(batch)):
            found = codec.encode(part.column(0).to_pylist())
            counts = np.array([len(x) // 4 for x in found], np.int64)
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*part.columns[1:], ids, pa.array(counts)], names=names)

    return source.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str | None = None, ids_col: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and text for rows of ids. Null gives null, no ids give an empty text."""
    spec = encoded.sparkSession.sparkContext.broadcast(_read(tokenizer_path or default_tokenizer_path()))
    source = encoded.select(F.col(ids_col).cast("array<int>").alias("_ids"), *keep)
    schema = T.StructType([*source.schema.fields[1:], T.StructField("text", T.StringType())])
    names = schema.names

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for part in (p for batch in batches for p in _parts(batch)):
            texts = [None if x is None else codec.decode(x) for x in part.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(texts, pa.string())], names=names)

    return source.mapInArrow(decode, schema)

"""SentencePiece models on the tokenizers library: encoding, decoding, and a check against the original.

The model file is read as a protobuf; its normaliser, white-space marker, pieces with their scores
(unigram) or merges (BPE) and byte fallback are rebuilt as a tokenizers model. In the usual models no
piece spans a space after another character, so a text is encoded run by run: a run is a marker with
the characters up to the next one. Every distinct run is encoded once per task, in multithreaded
batches, and compared with the sentencepiece library at the same time. Runs for which the two differ
(ties between pieces of equal score, mostly long rows of spaces) take the original's ids.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
UNIGRAM, BPE = 1, 2
CACHED_RUNS = 500_000
SLICE_ROWS = 256


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Codec:
    """A SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        from tokenizers import Tokenizer, decoders, models, normalizers

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.spec, trained = proto.normalizer_spec, proto.trainer_spec
        if trained.treat_whitespace_as_suffix or not self.spec.escape_whitespaces:
            raise ValueError("models that mark white space after words, or not at all, aren't supported")
        pieces = [(p.piece, p.score) for p in proto.pieces]
        if trained.model_type == UNIGRAM:
            built = models.Unigram(pieces, trained.unk_id, trained.byte_fallback)
        elif trained.model_type == BPE:
            built = models.BPE({p: i for i, (p, _) in enumerate(pieces)}, self._merges(proto), unk_token=pieces[trained.unk_id][0],
                               fuse_unk=True, byte_fallback=trained.byte_fallback)
        else:
            raise ValueError(f"model type {trained.model_type} isn't supported")
        self.tokenizer = Tokenizer(built)
        self.tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()])
        charsmap = self.spec.precompiled_charsmap
        self.mapped = normalizers.Precompiled(charsmap).normalize_str if charsmap else str
        self.by_run = not any(MARKER in p.lstrip(MARKER) for p, _ in pieces)
        self.original = SentencePieceProcessor(model_proto=model)
        self.begins = np.array([p.startswith(MARKER) for p, _ in pieces])
        self.runs: dict[str, bytes] = {}
        self.differing: set[str] = set()    # runs that take the original's ids
        self.lossy: set[str] = set()        # runs that don't decode to themselves

    @staticmethod
    def _merges(proto) -> list[tuple[str, str]]:
        """Every way to put a piece together from two others, best piece first."""
        usable = {p.piece for p in proto.pieces if p.type in (1, 4)}   # normal and user-defined
        ranked = sorted((p for p in proto.pieces if p.piece in usable and len(p.piece) > 1), key=lambda p: -p.score)
        return [(p.piece[:k], p.piece[k:]) for p in ranked for k in range(1, len(p.piece))
                if p.piece[:k] in usable and p.piece[k:] in usable]

    def normalized(self, text: str) -> str:
        text = self.mapped(text)
        if self.spec.remove_extra_whitespaces:
            text = " ".join(x for x in text.split(" ") if x)
        return (" " + text if self.spec.add_dummy_prefix else text) if text else ""

    def split(self, text: str) -> list[str]:
        """The runs of a normalized text. Joined by spaces they give the text back, but for the
        first space; a run's own marker is left out."""
        if not self.by_run or MARKER in text or text[:1] != " ":
            return [text[1:]] if text[:1] == " " else [text]
        parts = text[1:].split(" ")
        if "" in parts:
            out, spaces = [], ""
            for x in parts:
                if x:
                    out.append(spaces + x)
                    spaces = ""
                else:
                    spaces += " "
            parts = out + [spaces[1:]] * bool(spaces)
        return parts

    def _encode_runs(self, runs: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids by the tokenizers model and by the original, of runs without spaces of their own.

        Many runs make up one text; a piece that begins with the marker begins the next run.
        """
        pages = [" ".join(runs[k:k + 64]) for k in range(0, len(runs), 64)]
        own = self.tokenizer.encode_batch_fast([(" " + x).replace(" ", MARKER) for x in pages], add_special_tokens=False)
        out: tuple[list, list] = [], []
        for page, ids, expected in zip(pages, own, self.original.encode(pages)):
            for found, to in ((ids.ids, out[0]), (expected, out[1])):
                found = np.array(found, np.int32)
                starts = np.flatnonzero(self.begins[found])
                data, starts = found.tobytes(), (starts * 4).tolist()
                to.extend(data[a:b] for a, b in zip(starts, [*starts[1:], len(data)]))
        return out

    def _learn(self, runs: list[str]) -> None:
        prefix = " " if self.spec.add_dummy_prefix else ""
        simple = [x for x in runs if x and " " not in x and MARKER not in x] if prefix and self.by_run else []
        others = [x for x in runs if not x or " " in x or MARKER in x] if simple else runs
        own, expected = self._encode_runs(simple)
        own += [array("i", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(
            [(prefix + x).replace(" ", MARKER) for x in others], add_special_tokens=False)]
        expected += [array("i", x).tobytes() for x in self.original.encode(others)]
        runs = simple + others
        for run, ids, right in zip(runs, own, expected, strict=True):
            if ids != right and run:   # a marker alone is an empty text to the original
                self.differing.add(run)
                ids = right
            self.runs[run] = ids
        pages = [runs[k:k + 64] for k in range(0, len(runs), 64)]
        joined = self.tokenizer.decode_batch([np.frombuffer(b"".join(self.runs[x] for x in page), np.int32).tolist() for page in pages],
                                             skip_special_tokens=False)
        for page, text in zip(pages, joined):
            if text != "".join(prefix + x for x in page):
                each = self.tokenizer.decode_batch([np.frombuffer(self.runs[x], np.int32).tolist() for x in page], skip_special_tokens=False)
                self.lossy.update(x for x, back in zip(page, each) if back != prefix + x)

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bool, bool]]:
        """Per text: ids as 32-bit integers; whether both libraries gave the same ids; whether the
        ids decode to the normalized text."""
        if len(self.runs) > CACHED_RUNS:
            self.runs.clear()
            self.differing.clear()
            self.lossy.clear()
        split = [self.split(x) if (x := self.normalized(t or "")) else [] for t in texts]
        distinct = set().union(*split) if split else set()
        if new := [x for x in distinct if x not in self.runs]:
            self._learn(new)
        odd, lossy = self.differing & distinct, self.lossy & distinct
        get = self.runs.__getitem__
        return [(b"".join(map(get, runs)), not odd or odd.isdisjoint(runs), not lossy or lossy.isdisjoint(runs)) for runs in split]

    def decode(self, ids: list[list[int]]) -> list[str]:
        texts = self.tokenizer.decode_batch(ids, skip_special_tokens=True)
        return [x[1:] if self.spec.add_dummy_prefix and x[:1] == " " else x for x in texts]


_CODECS: dict[int, Codec] = {}


def _codec(model: bytes) -> Codec:
    """One codec per process, with the runs it knows, for all tasks that the process works on."""
    os.environ.setdefault("RAYON_NUM_THREADS", "2")   # other tasks use the other cores
    name = hash(model)
    if name not in _CODECS:
        _CODECS.clear()
        _CODECS[name] = Codec(model)
    return _CODECS[name]


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model_path: str | None = None, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ids (array of int), n_tokens, same_as_original and decodes_back per row.

    The model file is read on the driver and sent along. Null and empty texts have no ids. Repeated
    rows are encoded each. Other columns are neither read nor returned.
    """
    model = docs.sparkSession.sparkContext.broadcast(_read(model_path or default_model_path()))
    source = docs.select(F.col(text_col).cast("string").alias("_text"), *keep)
    schema = T.StructType([*source.schema.fields[1:], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType()),
                           T.StructField("same_as_original", T.BooleanType()), T.StructField("decodes_back", T.BooleanType())])
    names = schema.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for lo in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(lo, SLICE_ROWS)
                ids, same, back = zip(*codec.encode(part.column(0).to_pylist()))
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.ListArray.from_arrays(pa.array(offsets), flat), pa.array(counts),
                                                  pa.array(same), pa.array(back)], names=names)

    return source.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_path: str | None = None, ids_col: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and text for rows of ids. Null gives null, no ids give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(_read(model_path or default_model_path()))
    source = encoded.select(F.col(ids_col).cast("array<int>").alias("_ids"), *keep)
    schema = T.StructType([*source.schema.fields[1:], T.StructField("text", T.StringType())])
    names = schema.names

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for lo in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(lo, SLICE_ROWS)
                ids = part.column(0).to_pylist()
                texts = codec.decode([x or [] for x in ids])
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array([None if x is None else t for x, t in zip(ids, texts)], pa.string())], names=names)

    return source.mapInArrow(decode, schema)

"""Tokenised documents in binary files: one array of ids, and document boundaries in few bits.

A file holds the ids of consecutive documents, one after the other, in 2 or 4 bytes each. Where a
document ends, and which document it is, are ascending numbers; both lists are Elias-Fano coded: the
low bits of each number side by side, the high bits as gaps in a bit vector. That takes about two
bits more per document than the low bits, and any entry can be read without decoding the others.

    "TOKS1\\0" + id width (uint16) | ids | boundaries | document numbers | footer (4 uint64: number of
    documents, of those without a number, length of the boundaries, of the document numbers)

Each file is written under a name of its own and counts only once its task has reported it, so lost
or repeated tasks leave nothing wrong behind.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F, types as T

from retentia.session import materialize, run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
MAGIC, FOOTER = b"TOKS1\0", "<4Q"
CACHED_WORDS = 1_000_000
SLICE_ROWS = 256
READ_DOCS = 4096


@dataclass
class EliasFano:
    """Ascending non-negative integers; equal neighbours are allowed."""

    n: int
    low_bits: int
    low: np.ndarray       # uint8: low_bits of each number, packed
    high: np.ndarray      # uint8: a 1 for each number, after as many 0s as the high parts have grown by
    ranks: np.ndarray     # uint32: 1s before each BLOCK bytes of ``high``

    BLOCK = 64
    HEAD = struct.Struct("<QQQ")

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, int(int(values[-1]) + 1).bit_length() - int(n).bit_length()) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(-(-(int(places[-1]) + 1 if n else 0) // (8 * cls.BLOCK)) * 8 * cls.BLOCK, np.uint8)
        bits[places] = 1
        return cls._with_ranks(n, low_bits, low, np.packbits(bits, bitorder="little"))

    @classmethod
    def _with_ranks(cls, n: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> "EliasFano":
        ones = np.bitwise_count(high.reshape(-1, cls.BLOCK)).sum(1, dtype=np.int64)
        return cls(n, low_bits, low, high, (np.cumsum(ones) - ones).astype(np.uint32))

    def select(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given positions."""
        index = np.asarray(index, np.int64)
        if not len(index):
            return np.zeros(0, np.int64)
        block = np.searchsorted(self.ranks, index, "right") - 1
        used, which = np.unique(block, return_inverse=True)
        bits = np.unpackbits(self.high.reshape(-1, self.BLOCK)[used], axis=1, bitorder="little")
        row, place = np.nonzero(bits)
        first = np.searchsorted(row, np.arange(len(used)))
        place = place[first[which] + index - self.ranks[block]]
        high = block * 8 * self.BLOCK + place - index
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        low = ((self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(np.int64) if self.low_bits else np.zeros((len(index), 0), np.int64)
        return (high << self.low_bits) + (low << np.arange(self.low_bits)).sum(1)

    def to_bytes(self) -> bytes:
        return self.HEAD.pack(self.n, self.low_bits, len(self.low)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        n, low_bits, size = cls.HEAD.unpack_from(data)
        rest = np.frombuffer(data, np.uint8, offset=cls.HEAD.size)
        return cls._with_ranks(n, low_bits, rest[:size], rest[size:])


_LETTERS = r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]"
# Stretches of text that byte-level BPE encodes apart whatever stands around them: a word before an
# ASCII character that isn't a letter; ASCII punctuation before a space or line break; a single line
# break; and anything else up to a single space between two other characters.
_PARTS = re.compile(rf" ?{_LETTERS}+(?=[\x00-@\[-`{{-\x7F]|\Z)| ?[!-/:-@\[-`{{-~]+(?=[ \n]|\Z)|\n(?=\S)|(?s:.+?)(?:(?<=\S)(?= \S)|\Z)")


class WordwiseEncoder:
    """Byte-level BPE with each distinct word encoded once.

    Where a text spells a special token, it gets that token's id, as the tokenizers library does.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.width = "H" if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "I"
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}
        added = sorted((x.content for x in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(f"({'|'.join(map(re.escape, added))})") if added else None

    def _learn(self, parts: list[str]) -> None:
        """Parts without line breaks are encoded as lines of longer texts, which takes far less time."""
        lines = [x for x in parts if "\n" not in x and not x[-1].isspace() and not x[:2].isspace()] if len(self.line_break) == 1 else []
        others = set(parts).difference(lines)
        pages = [lines[k:k + 1000] for k in range(0, len(lines), 1000)]
        for page, found in zip(pages, self.tokenizer.encode_batch_fast(["\n".join(x) for x in pages], add_special_tokens=False)):
            ids = np.array(found.ids, self.width)
            cuts = np.flatnonzero(ids == self.line_break[0]) * ids.itemsize
            data = ids.tobytes()
            self.known.update(zip(page, (data[a:b] for a, b in zip([0, *(cuts + ids.itemsize).tolist()], [*cuts.tolist(), len(data)])), strict=True))
        for part, found in zip(others, self.tokenizer.encode_batch_fast(list(others), add_special_tokens=False)):
            self.known[part] = array(self.width, found.ids).tobytes()

    def _split(self, text: str) -> list[str]:
        """Parts that are encoded apart: special tokens first, since words end where one stands."""
        if self.added is None or not self.added.search(text):
            return _PARTS.findall(text)
        return [x for k, piece in enumerate(self.added.split(text)) for x in ([piece] if k % 2 else _PARTS.findall(piece))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, in the width of the vocabulary."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [self._split(text or "") for text in texts]
        if new := [x for x in set().union(*split) if x not in self.known]:
            self._learn(new)
        get = self.known.__getitem__
        return [b"".join(map(get, parts)) for parts in split]


_ENCODERS: dict[int, WordwiseEncoder] = {}


def _encoder(tokenizer_json: str) -> WordwiseEncoder:
    """One encoder per process, with the words it knows, for all tasks that the process works on."""
    os.environ.setdefault("RAYON_NUM_THREADS", "2")   # other tasks use the other cores
    name = hash(tokenizer_json)
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = WordwiseEncoder(tokenizer_json)
    return _ENCODERS[name]


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _open(folder: str):
    """The file system of a folder that all executors share, and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, folder: str | None = None, tokenizer_path: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Tokenise ``docs`` into files in ascending order of id, null first; return one row per file.

    ``folder`` must be reachable from all executors by a path that Arrow's file systems know (a
    mounted folder, S3, GCS, HDFS); by default it lies below the session's shared folder. The result
    has part, path, n_docs, n_ids and start (ids in all files before). Null and empty texts
    have the end id only. Rows with equal ids keep a place each, ordered by their text's hash.
    """
    folder = folder or run_folder(docs.sparkSession, "tokens")
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    ordered = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
               .withColumn("copy", F.xxhash64("text")).repartitionByRange("id", "copy").sortWithinPartitions("id", "copy"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes, names, missing, out = _encoder(tokenizer.value), [], [], 0, None
        end = array(encoder.width, [end_id]).tobytes()
        files, base = _open(folder)
        part = TaskContext.get().partitionId()
        path = f"{base}/part-{part:06d}-{uuid.uuid4().hex}.tok"
        for batch in batches:
            for lo in range(0, len(batch), SLICE_ROWS):
                if out is None:
                    files.create_dir(base, recursive=True)
                    out = files.open_output_stream(path)
                    out.write(MAGIC + struct.pack("<H", len(end)))
                rows = batch.slice(lo, SLICE_ROWS)
                ids = encoder.encode(rows.column(1).to_pylist())
                out.write(end.join([*ids, b""]))
                sizes.append(np.array([len(x) // len(end) + 1 for x in ids]))
                missing += rows.column(0).null_count
                names.append(rows.column(0).drop_null().to_numpy())
        if out is None:
            return
        ends, numbers = np.cumsum(np.concatenate(sizes)), np.concatenate(names)
        low = int(numbers[0]) if len(numbers) else 0
        boundaries, numbers = EliasFano.encode(ends).to_bytes(), struct.pack("<q", low) + EliasFano.encode(numbers - low).to_bytes()
        out.write(boundaries + numbers + struct.pack(FOOTER, len(ends), missing, len(boundaries), len(numbers)))
        out.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [len(ends)], "n_ids": [int(ends[-1])]})

    written = materialize(ordered.select("id", "text").mapInArrow(write, "part bigint, path string, n_docs bigint, n_ids bigint"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).withColumn("folder", F.lit(folder))


class TokenFile:
    """A token file opened for reading; documents are numbered from 0."""

    def __init__(self, files, path: str):
        self.file = files.open_input_file(path)
        size = self.file.size()
        self.n, self.missing, boundaries, numbers = struct.unpack(FOOTER, self.file.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER)))
        head = self.file.read_at(len(MAGIC) + 2, 0)
        if head[:len(MAGIC)] != MAGIC:
            raise ValueError(f"{path} isn't a token file")
        self.width = struct.unpack("<H", head[len(MAGIC):])[0]
        at = size - struct.calcsize(FOOTER) - numbers
        data = self.file.read_at(numbers, at)
        self.lowest = struct.unpack("<q", data[:8])[0]
        self.numbers = EliasFano.from_bytes(data[8:])
        self.ends = EliasFano.from_bytes(self.file.read_at(boundaries, at - boundaries))

    def offsets(self, first: int, last: int) -> np.ndarray:
        """Where the documents from ``first`` up to ``last`` start, and where the last of them ends."""
        ends = self.ends.select(np.arange(max(first - 1, 0), last))
        return ends if first else np.concatenate([[0], ends])

    def doc_ids(self, first: int, last: int) -> list[int | None]:
        known = self.numbers.select(np.arange(max(first - self.missing, 0), max(last - self.missing, 0))) + self.lowest
        return [None] * (last - first - len(known)) + known.tolist()

    def ids(self, start: int, end: int) -> np.ndarray:
        data = self.file.read_at((end - start) * self.width, len(MAGIC) + 2 + start * self.width)
        return np.frombuffer(data, np.uint16 if self.width == 2 else np.uint32)


def read_token_files(files: DataFrame, with_ids: bool = False) -> DataFrame:
    """One row per document of the listed files: doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32 (of the ids as little-endian 32-bit integers) and, if asked for, ids."""
    fields = [T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
              T.StructField("ids_crc32", T.LongType())] + [T.StructField("ids", T.ArrayType(T.LongType()))] * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            file = TokenFile(_open(row["folder"])[0], row["path"])
            for first in range(0, file.n, READ_DOCS):
                last = min(first + READ_DOCS, file.n)
                offsets = file.offsets(first, last)
                found = [file.ids(a, b) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
                columns = [file.doc_ids(first, last), pa.array(offsets[:-1] + row["start"]), pa.array(np.diff(offsets)),
                           pa.array([zlib.crc32(x.astype("<u4")) for x in found], pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *columns[1:], *([pa.array([x.tolist() for x in found], pa.list_(pa.int64()))] * with_ids)],
                                                 names=[f.name for f in fields])

    return files.repartition(max(1, files.count())).mapInArrow(read, T.StructType(fields))   # a task for each file

"""Token ids of a corpus in binary files, each id in as few bits as the vocabulary needs.

A file holds the documents of one range of ids as a row of blocks. A block has whole documents: their
ids and lengths, then all their token ids end to end, ``width`` bits each. The directory at the end of
the file gives the offset of every block and the number of its first token, so a reader finds any token
by two binary searches, fetches one block and unpacks it with a few numpy operations.

Writers sort the texts by document id over the cluster and write a file a task. A file counts only when
its task has reported it, so retried and duplicated tasks leave stray files but never a wrong result.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs as fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from promolens.llm.workspace import Workspace

BLOCK_IDS = 1 << 18
FILE_BYTES = 256 << 20  # text bytes behind one file
_REMEMBERED_WORDS, _REMEMBERED_LENGTH = 400_000, 48

# How byte-level tokenizers split text into words, for texts of the characters in ``_PLAIN`` only: among
# these, Python's classes of letters, digits and white space are those of Unicode.
_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_NOT_PLAIN = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-‧]")


def bits_needed(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids end to end with ``width`` bits each, lowest bit first."""
    if width in (8, 16, 32):  # the same bits without spreading them out
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    """The ``count`` ids that :func:`pack` stored, as little-endian unsigned 32-bit integers."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", count).astype("<u4")
    bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * width, bitorder="little").reshape(count, width)
    out = np.zeros(count, "<u4")
    for bit in range(width):
        out |= bits[:, bit].astype(np.uint32) << np.uint32(bit)
    return out


class _Encoder(dict):
    """A tokenizer that remembers the ids of the words it has met, as packed 32-bit integers.

    Words make up a text's ids only for byte-level tokenizers without a normalizer; others, texts with
    special tokens and texts of rare characters go through the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not spec.get("normalizer")
        )
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.older: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.whole(word)
        if len(word) <= _REMEMBERED_LENGTH:
            if len(self) >= _REMEMBERED_WORDS:  # words in use move over from the older half, others go
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self.by_word or _NOT_PLAIN.search(text) or any(s in text for s in self.special):
            return self.whole(text)
        return b"".join(map(self.__getitem__, _WORDS.findall(text)))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> _Encoder:
    """One encoder in each worker."""
    return _Encoder(tokenizer_json)


class _FileWriter:
    """Writes documents to one file, block by block."""

    def __init__(self, out: pa.NativeFile, width: int):
        self.out, self.width = out, width
        self.at = self.written = self.waiting = 0
        self.documents: list[tuple[int | None, int]] = []
        self.ids: list[bytes] = []
        self.blocks: list[tuple[int, int, int]] = []  # offset, first token, documents

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id, len(ids) // 4))
        self.ids.append(ids)
        self.waiting += len(ids) // 4
        if self.waiting >= BLOCK_IDS:
            self.flush()

    def flush(self) -> None:
        if not self.documents:
            return
        names, lengths = zip(*self.documents)
        parts = (
            np.array([n is not None for n in names], np.uint8).tobytes(), np.array([n or 0 for n in names], "<i8").tobytes(),
            np.array(lengths, "<i8").tobytes(), pack(np.frombuffer(b"".join(self.ids), np.uint32), self.width),
        )
        self.blocks.append((self.at, self.written, len(names)))
        for part in parts:
            self.out.write(part)
            self.at += len(part)
        self.written += self.waiting
        self.waiting = 0
        self.documents.clear()
        self.ids.clear()

    def close(self) -> None:
        """Ends the file with its directory, then the directory's offset, the number of tokens and the width."""
        self.flush()
        self.out.write(np.array(self.blocks, "<i8").tobytes())
        self.out.write(np.array([self.at, self.written, self.width], "<i8").tobytes())
        self.out.close()


class TokenFile:
    """Random access to one file of packed ids; memory holds its directory and one block at a time."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        self.end, self.n_tokens, self.width = np.frombuffer(source.read_at(24, size - 24), "<i8").tolist()
        self.blocks = np.frombuffer(source.read_at(size - 24 - self.end, self.end), "<i8").reshape(-1, 3)

    def block(self, number: int) -> tuple[list[int | None], np.ndarray, np.ndarray]:
        """Document ids of a block, where the tokens of each begin in it (one more entry than documents), its tokens."""
        at, first, n = self.blocks[number].tolist()
        last = number + 1 == len(self.blocks)
        stop, after = (self.end, self.n_tokens) if last else self.blocks[number + 1][:2].tolist()
        data = self.source.read_at(stop - at, at)
        known = np.frombuffer(data, np.uint8, n)
        names = np.frombuffer(data, "<i8", n, n)
        starts = np.concatenate([[0], np.cumsum(np.frombuffer(data, "<i8", n, 9 * n))])
        tokens = unpack(data[17 * n :], self.width, after - first)
        return [i if k else None for i, k in zip(names.tolist(), known.tolist())], starts, tokens

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The tokens from number ``start`` to before ``stop`` of this file."""
        start, stop = max(0, start), min(stop, self.n_tokens)
        if start >= stop:
            return np.zeros(0, "<u4")
        found, number = [], int(np.searchsorted(self.blocks[:, 1], start, "right")) - 1
        while number < len(self.blocks) and (first := int(self.blocks[number, 1])) < stop:
            found.append(self.block(number)[2][max(0, start - first) : stop - first])
            number += 1
        return np.concatenate(found)


@dataclass(frozen=True)
class TokenStore:
    """The files of a corpus in order, with the number of tokens before each; one entry more than files."""

    folder: str
    files: tuple[str, ...]
    starts: tuple[int, ...]

    def open(self, number: int) -> TokenFile:
        store, root = fs.FileSystem.from_uri(self.folder)
        return TokenFile(store.open_input_file(f"{root}/{self.files[number]}"))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The tokens from number ``start`` to before ``stop`` of the whole corpus."""
        stop = min(stop, self.starts[-1])
        found, number = [np.zeros(0, "<u4")], max(0, bisect_right(self.starts, start) - 1)
        while number < len(self.files) and self.starts[number] < stop:
            found.append(self.open(number).tokens(start - self.starts[number], stop - self.starts[number]))
            number += 1
        return np.concatenate(found)


def _writer(folder: str, tokenizer_json: str, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, name = _encoder(tokenizer_json), None, f"{uuid4().hex}.ids"
        end = b"" if end_id is None else np.uint32(end_id).tobytes()
        width = bits_needed(max(encoder.tokenizer.get_vocab().values()) + 1)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if out is None:
                    store, root = fs.FileSystem.from_uri(folder)
                    out = _FileWriter(store.open_output_stream(f"{root}/{name}", compression=None), width)
                out.add(doc_id.as_py(), encoder.encode(text.as_py() or "") + end)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [TaskContext.get().partitionId()], "file": [name], "n_tokens": [out.written]})

    return run


def write_tokens(
    docs: DataFrame, tokenizer_file: str, end_id: int | None = None, file_bytes: int = FILE_BYTES,
    work: Workspace | None = None,
) -> TokenStore:
    """Encode ``docs`` (``doc_id``, ``text``; other columns are ignored) and write their ids in ascending ``doc_id`` order.

    ``end_id`` follows each document. A null text has no ids of its own, a null ``doc_id`` comes first, rows
    that share one are ordered by their texts' hash, and an empty table gives a store without files. A file
    holds about ``file_bytes`` of text. Texts are sorted by (id, hash), so a repeated id spreads over tasks.
    """
    spark = docs.sparkSession
    work = work or Workspace(spark, "token-ids")
    folder = work.path("ids")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Small corpora give every core some work, large ones files of the wanted size.
    files = max(1, -(-size // file_bytes), min(4 * spark.sparkContext.defaultParallelism, size // (16 << 20)))
    order = ("doc_id", F.xxhash64("text"))
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    written = work.save(
        docs.repartitionByRange(files, *order).sortWithinPartitions(*order)
        .mapInArrow(_writer(folder, tokenizer_json, end_id), "part bigint, file string, n_tokens bigint"),
        "files",
    )
    listed = written.orderBy("part").collect()  # one row a file
    work.drop(written)
    return TokenStore(folder, tuple(r.file for r in listed), tuple(accumulate((r.n_tokens for r in listed), initial=0)))


def read_documents(spark, store: TokenStore) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, as ``numpy.frombuffer(ids, "<u4")`` reads them. A task
    reads one file and holds one block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch["id"].to_pylist():
                file, base = store.open(number), store.starts[number]
                for b, (_, first, _) in enumerate(file.blocks.tolist()):
                    names, starts, tokens = file.block(b)
                    offsets = pa.py_buffer((starts * 4).astype(np.int64))
                    ids = pa.Array.from_buffers(pa.large_binary(), len(names), [None, offsets, pa.py_buffer(tokens)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, pa.int64()), pa.array(base + first + starts[:-1]), pa.array(np.diff(starts)),
                         ids.cast(pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    numbers = spark.range(0, len(store.files), 1, max(1, len(store.files)))
    return numbers.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")

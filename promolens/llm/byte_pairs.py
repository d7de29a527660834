"""Byte-pair encoding and decoding with a public tokenizer's vocabulary file.

A word's bytes become a doubly linked list of symbols, and every mergeable neighbour pair enters a
priority queue under its merge rank. The lowest rank merges first; entries whose symbols have changed
since are stale and skipped, so a word of n bytes takes n log n steps however long it is. Words repeat,
so each task keeps the ids of the words it has seen, within a bound. Decoding joins vocabulary strings.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# How byte-level vocabularies of this kind split text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_REMEMBERED_WORDS, _REMEMBERED_LENGTH = 400_000, 48


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, as character to byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Words(dict):
    """Ids of each word as packed int32, computed when first asked for."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self._encode(word.encode())).tobytes()
        if len(word) <= _REMEMBERED_LENGTH:
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class BytePairs:
    """A byte-level vocabulary with its merges, from the text of a tokenizer's JSON file.

    Decoding needs no merges; ``decode_only`` leaves them out, which saves most of the memory.
    """

    def __init__(self, tokenizer_json: str, decode_only: bool = False):
        spec = json.loads(tokenizer_json)
        to_byte = _byte_characters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.strings = [b""] * size
        for token, i in vocab.items():
            self.strings[i] = bytes(to_byte[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        if decode_only:
            return
        self.first = [0] * 256
        for char, byte in to_byte.items():
            self.first[byte] = vocab[char]
        # A pair of neighbours is one number, left * size + right; ranks lead back to it and to what it makes.
        self.size, self.ranks, self.pairs, self.made = size, {}, [], []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.pairs.append(vocab[left] * size + vocab[right])
            self.made.append(vocab[left + right])
            self.ranks[self.pairs[-1]] = rank
        self.words = _Words(self.merge)
        self.split = regex.compile(WORD_PATTERN).findall
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        ids = [self.first[b] for b in word]
        n, size, rank_of = len(ids), self.size, self.ranks.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # An entry is rank * n + position, so the lowest rank comes first and the leftmost of equals.
        queue = [r * n + i for i in range(n - 1) if (r := rank_of(ids[i] * size + ids[i + 1])) is not None]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), n)
            j = after[i]
            if j == n or ids[i] < 0 or ids[i] * size + ids[j] != self.pairs[rank]:
                continue  # stale: one of the two symbols has merged with another
            ids[i] = merged = self.made[rank]
            ids[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank_of(merged * size + ids[k])) is not None:
                    heappush(queue, r * n + i)
            h = before[i]
            if h >= 0 and (r := rank_of(ids[h] * size + merged)) is not None:
                heappush(queue, r * n + h)
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed int32; the strings of special tokens get their own ids."""
        word = self.words.__getitem__
        if self.parts is None or not any(s in text for s in self.special):
            return b"".join(map(word, self.split(text)))
        return b"".join(
            np.int32(self.special[part]).tobytes() if part in self.special else b"".join(map(word, self.split(part)))
            for part in self.parts(text)
        )

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(tokenizer_json: str, decode_only: bool = False) -> BytePairs:
    """The vocabulary, built once in each worker."""
    return BytePairs(tokenizer_json, decode_only)


def tokenizer_functions(spark: SparkSession, tokenizer_file: str) -> tuple[Callable, Callable]:
    """``(encode, decode)``: column functions from text to ``array<int>`` ids and back.

    ``tokenizer_file`` is read here once and sent to the executors, which need no copy of it. Null and
    empty texts have no ids; null ids give an empty text.
    """
    shared = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _loaded(shared.value)
        for column in texts:
            packed, ends = bytearray(), [0]
            for text in column:
                packed += codec.encode(text.as_py() or "")
                ends.append(len(packed) // 4)
            yield pa.ListArray.from_arrays(np.array(ends, np.int32), np.frombuffer(packed, np.int32))

    @F.arrow_udf("string")
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _loaded(shared.value, decode_only=True)
        for column in ids:
            yield pa.array([
                "" if x.values is None else codec.decode(pc.fill_null(x.values, 0).to_numpy(zero_copy_only=False))
                for x in column
            ], pa.string())

    return encode, decode

"""Packed token files against the tokenizers library, and exact round trips."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from promolens.llm import packed_ids
from promolens.llm.jobs import stored_document_tokens
from promolens.llm.packed_ids import bits_needed, pack, read_documents, unpack, write_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 31, 32])
def test_packing_is_exact(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, np.uint32)
    for part in (ids, ids[:1], ids[:0], np.full(9, (1 << width) - 1, np.uint32)):
        packed = pack(part, width)
        assert len(packed) == -(-len(part) * width // 8)
        assert unpack(packed, width, len(part)).tolist() == part.tolist()


def test_bits():
    assert [bits_needed(n) for n in (1, 2, 3, 256, 257, 50257, 65537)] == [1, 1, 2, 8, 9, 16, 17]


def test_stored_corpus(spark, monkeypatch):
    monkeypatch.setattr(packed_ids, "BLOCK_IDS", 50)
    texts = [None, "", " ", "  two  spaces\n\n tabs\t\x1c\x85\xa0x_y __", "It's 42ème ½ année², naïve 中文 😀é", "we'll 'tis 'S",
             "<|endoftext|> a<|endoftext|>", "long " * 9000, "a" * 5000, "Ⅷ ٣ ʼn"]
    rows = [(i * 7 % 40, t, "x") for i, t in enumerate(texts * 4)] + [(3, "same", "x")] * 3 + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string").repartition(5)
    store = write_tokens(docs, FILE, end_id=2, file_bytes=40_000)
    assert len(store.files) > 2
    back = sorted(read_documents(spark, store).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(FILE)
    wanted = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for _, t, _ in rows]
    assert sorted((r.doc_id is not None, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in back) == sorted(
        (i is not None, i, w) for (i, _, _), w in zip(rows, wanted))
    assert [r.doc_id for r in back] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    everything, at = [], 0
    for r in back:
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        everything += np.frombuffer(r.ids, "<u4").tolist()
        at += r.n_tokens
    for start, stop in [(0, 1), (0, at), (49, 51), (at - 3, at + 9), (777, 9999), (5, 5)]:
        assert store.tokens(start, stop).tolist() == everything[start:stop]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    store = write_tokens(docs, FILE)
    assert store.files == () and store.tokens(0, 9).tolist() == []
    assert read_documents(spark, store).count() == 0


def test_job_matches_the_library(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = sorted(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    tokenizer, at = Tokenizer.from_file(FILE), 0
    got = {r.doc_id: r[1:] for r in stored_document_tokens(spark, folder).collect()}
    assert len(got) == len(docs)
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert got[doc_id] == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)

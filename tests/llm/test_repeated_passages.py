"""Repeated passages against a search for every string in smaller documents."""

import random

import numpy as np

from promolens.llm.repeated_passages import _dealt, cut_repeated_passages, phrases


def brute(rows, width=50):
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in texts:
        for k in range(len(t) - width + 1):
            s = t[k : k + width]
            first[s] = min(first.get(s, (1, 0)), (i is None, i or 0))
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - width + 1):
            if first[t[k : k + width]] < (i is None, i or 0):
                gone[k : k + width] = [True] * width
        spans = [k for k in range(len(t)) if gone[k] and (k == 0 or not gone[k - 1])]
        out.append((i, len(t), sum(gone), len(spans), bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


def result(df):
    return sorted(
        [(r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in df.collect()], key=str
    )


def test_equals_search(spark, monkeypatch):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randrange(1, 8)))
    passages = [" ".join(word() for _ in range(rng.randrange(8, 60))) for _ in range(15)]
    rows = []
    for i in range(150):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            parts += [p[a : a + rng.randrange(20, 200)], word()]
        rows.append((i, "".join(parts)))
    rows += [(200, "x" * 300), (201, "x" * 120), (202, "ab" * 100), (203, "ba" * 90), (204, "x" * 49), (205, None), (206, ""),
             (207, "x" * 50), (207, "x" * 60), (None, passages[0]), (None, "q" * 70), (3, rows[5][1]), (208, rows[5][1])]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, chunk int").repartition(5)
    assert result(cut_repeated_passages(df)) == brute(rows)


def test_empty_table(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_sample_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    got = result(cut_repeated_passages(docs))
    assert got == brute([tuple(r) for r in docs.collect()]) and any(g[2] for g in got)


def test_triggers_are_dealt_evenly():
    data = np.random.default_rng(3).integers(97, 123, 400_000, np.uint8)
    keys = np.unique(phrases(data, np.array([0, len(data)]), 50)[3])
    shares = [b - a for _, a, b in _dealt(keys, 12)]
    assert len(shares) == 12 and max(shares) < 1.2 * len(keys) / 12

"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

from promolens.llm import near_duplicates as module
from promolens.llm.near_duplicates import near_duplicates


def shingles(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def brute(rows, percent=85, width=3):
    sets = [(i, shingles(t, width)) for i, t in rows]
    parent = {i: i for i, _ in rows if i is not None}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if None not in (i, j) and a and b and 100 * len(a & b) >= percent * len(a | b):
                lo, hi = sorted((root(i), root(j)))
                parent[hi] = lo
    return {(i, len(s), None if i is None else root(i)) for i, s in sets}


def result(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id or r.doc_id is None) for r in rows)
    return rows


def test_equals_brute_force_on_edited_copies(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows, n = [], 0
    for _ in range(12):
        base = rng.choices(words, k=rng.choice((3, 40, 200)))
        for _ in range(12):  # a chain: each copy edits the one before
            base = list(base)
            for _ in range(rng.choice((0, 1, 2))):
                base[rng.randrange(len(base))] = rng.choice(words)
            rows.append((n := n + 1, " ".join(base)))
    rng.shuffle(rows)
    got = result(near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute(rows)


def test_wider_shingles(spark):
    rng = random.Random(8)
    rows = [(1, "a b c d e"), (2, "d b c a e"), (3, "a b c d")]
    for k in range(40):
        base = [f"w{rng.randrange(10**6)}" for _ in range(100)]
        rows += [(10 * k + 10, " ".join(base)), (10 * k + 11, " ".join(base + [f"x{i}" for i in range(15 + k % 16)]))]
    got = result(near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), percent=80, width=5))
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute(rows, 80, 5)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one\ttwo "), (6, "one"), (7, "a b c"), (7, "a b c"),
            (8, "a b c a b c"), (None, "a b c"), (9, "ÉÈ É x"), (10, "éè é x"), (11, "two one")]
    df = spark.createDataFrame([(i, t, "x", [1]) for i, t in rows], "doc_id bigint, text string, component_id string, bands array<int>")
    got = result(near_duplicates(df))
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_sample_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = result(near_duplicates(docs))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute(rows)


def test_groups_do_not_depend_on_the_broadcast_of_ids(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[: 60 - i % 4] + [f"end{i % 3}"])) for i in range(12)] + [(12, "alone here now"), (13, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {tuple(r) for r in near_duplicates(docs).collect()}
    monkeypatch.setattr(module, "BROADCAST_IDS", 0)
    assert {tuple(r) for r in near_duplicates(docs).collect()} == expected
    assert {r[:3] for r in expected} == brute(rows)


def test_small_tables_are_not_spread_over_a_file_for_each_partition(spark, monkeypatch):
    words = [f"w{i}" for i in range(3000)]
    rows = [(n, " ".join([*words[n // 2 * 30 :][:60], "end"][: 61 - n % 2])) for n in range(150)]
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    saved = {}

    class Counted(module.Workspace):
        def save(self, df, name, *args, **kwargs):
            out = super().save(df, name, *args, **kwargs)
            saved[name] = len(out.inputFiles())
            return out

    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
        got = result(near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), work=Counted(spark, "counted")))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute(rows)
    assert {"classes", "members", "pairs", "nodes", "links", "components"} <= saved.keys()
    assert max(n for name, n in saved.items() if name not in ("features", "sets", "bridges")) <= 4, saved

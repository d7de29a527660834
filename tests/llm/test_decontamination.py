"""Benchmark contamination against a word-by-word search."""

import random
import re

from promolens.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, width=13):
    out = []
    for doc_id, text in docs:
        w, hit, ids = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            for k in range(max(1, len(v) - width + 1)) if v else ():
                window = v[k : k + width]
                for i in range(len(w) - len(window) + 1):
                    if w[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        ids.add(item_id)
        out.append((doc_id, len(w), len(hit), sorted(str(i) for i in ids if i is not None), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def result(df):
    return sorted([(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in df.collect()], key=str)


def test_equals_search(spark):
    rng = random.Random(7)
    vocab = ["the", "of", "Straße", "a1", "x"] + [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocab, k=rng.choice((1, 2, 12, 13, 14, 40))))) for i in range(25)]
    items += [(3, "the the the the the the the the the the the the the the"), (None, "only one here"), (90, None), (91, "--")]
    docs = []
    for d in range(60):
        parts = []
        for _ in range(rng.randrange(6)):
            item = rng.choice(items[:26])[1].split()
            a = rng.randrange(len(item))
            parts += item[a : a + rng.randrange(1, 40)] + rng.choices(vocab, k=rng.randrange(9))
        docs.append((d, rng.choice((" ", ". ", "\n")).join(parts).upper() if d % 7 == 0 else " ".join(parts)))
    docs += [(1, "Only ONE, here"), (1, "Only ONE, here"), (None, "only one here"), (70, None), (71, ""), (72, "the " * 40)]
    got = contamination(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, item_id int"),
        spark.createDataFrame([(*i, 0) for i in items], "item_id bigint, text string, doc_id int"),
    )
    assert result(got) == brute(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert result(contamination(docs, items.limit(0))) == [(1, 2, 0, [], False)]


def test_sample_documents(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    got = result(contamination(docs, items))
    keep = {g[0] for g in got if g[2]} | set(range(40))
    rows = [(r.doc_id, r.text) for r in docs.collect() if r.doc_id in keep]
    expected = brute(rows, [(r.item_id, r.text) for r in items.collect()])
    assert [g for g in got if g[0] in keep] == expected and any(g[4] for g in got)

"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from promolens.llm import spelling_variants as module
from promolens.llm.spelling_variants import RUN, GramDictionary, one_edit_apart, spelling_variants


def distance_is_one(a, b):
    """Tries every edit, without the library's shortcut."""
    letters = set(a + b)
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))}
    edits |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
    edits |= {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    return a != b and b in edits


def plain_variants(texts, min_length=5, min_count=3):
    count = Counter(w for t in texts if t for w in RUN.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t)))
    words = {w: n for w, n in count.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and distance_is_one(w, v)] for w in words}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return sorted((w, forms[w], root(w), n, len(near[w]), words[forms[w]] if forms[w] else None) for w, n in words.items())


def rows(result):
    return sorted(tuple(r) for r in result.collect())


def crowded_words(seed, alphabet, size):
    r = random.Random(seed)
    words = {"".join(r.choice(alphabet) for _ in range(r.randint(4, 12))) for _ in range(size)}
    for w in list(words)[: size // 2]:
        i = r.randrange(len(w))
        words |= {w[:i] + w[i + 1 :], w[:i] + r.choice(alphabet) + w[i:], w[:i] + r.choice(alphabet) + w[i + 1 :], w + w[-1]}
    return sorted(words)


@pytest.mark.parametrize("seed,alphabet,longest", [(1, "ab", 500), (2, "abcdé", 500), (3, "ab", 5), (4, "abcdefghÿ", 5), (5, "abc", 40)])
def test_all_near_words_are_found(spark, monkeypatch, seed, alphabet, longest):
    """Small alphabets make every gram frequent, and low limits make the dictionary deep and split most lists."""
    monkeypatch.setattr(module, "LONG_LIST", longest)
    r = random.Random(seed)
    uses = [w for w in crowded_words(seed, alphabet, 250) for _ in range(int(3 * r.paretovariate(1)) % 200)]
    r.shuffle(uses)
    texts = [" ".join(uses[i : i + 50]) for i in range(0, len(uses), 50)]
    assert rows(spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"))) == plain_variants(texts)


def test_bound_holds_for_every_edit():
    """No edit alters more grams than the bound says: the others stand in the new word, counted from one end."""
    words = crowded_words(7, "abc", 150)
    counts = Counter(w[i : i + k] for w in words for k in (2, 3, 4) for i in range(len(w) - k + 1))
    grams = GramDictionary({g: n for g, n in counts.items() if len(g) == 2 or n > 9})
    places = lambda w: [(w[s:e], s, e) for s, e in grams.grams(w)]
    checked = 0
    for a in words:
        for b in words:
            if one_edit_apart(a, b):
                before = {(g, s) for g, s, _ in places(b)}, {(g, len(b) - e) for g, _, e in places(b)}
                kept = sum((g, s) in before[0] or (g, len(a) - e) in before[1] for g, s, e in places(a))
                assert kept >= len(places(a)) - grams.most_altered(a, grams.grams(a))
                checked += 1
    assert checked > 100


def test_odd_texts(spark):
    long = "ab" * 1_000
    texts = [None, "", "12 .", "École École École ECOLE écoles écoles écoles", f"{long} {long}c {long}", f"{long} {long}c {long}c",
             "apples apples apples applés applés applés appls"] + ["applexs"] * 7
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    assert rows(spelling_variants(docs)) == plain_variants(texts)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_real_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    got = rows(spelling_variants(docs))
    texts = [r.text for r in docs.select("text").collect()]
    count = Counter(w for t in texts if t for w in RUN.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t)))
    assert {(g[0], g[3]) for g in got} == {(w, n) for w, n in count.items() if len(w) >= 5 and n >= 3}
    words = [g[0] for g in got]
    r = random.Random(5)
    n_near = {g[0]: g[4] for g in got}
    for w in r.sample(words, 40):
        assert n_near[w] == sum(one_edit_apart(w, v) for v in words)

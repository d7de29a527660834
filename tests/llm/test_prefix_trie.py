"""The prefix trie against one built turn by turn in plain Python."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from promolens.llm.prefix_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, chars string"


def plain_trie(conversations):
    """Rows of every distinct prefix of ``conversations`` (id to list of (role, text))."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(set)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    below = defaultdict(lambda: [0, 0])
    for path, convs in members.items():
        saved = (len(convs) - 1) * len(path[-1][1]) if path else 0
        for depth in range(len(path) + 1):
            below[path[:depth]][0] += not children[path]
            below[path[:depth]][1] += saved
    return sorted(
        (min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]), *below[path],
         sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path)).encode()).hexdigest())
        for path, convs in members.items())


def built(spark, conversations, **how):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations] or [], "conv_id bigint")
    turns = spark.createDataFrame(rows, TURNS)
    return sorted(tuple(r) for r in prefix_trie(turns, ids).collect())


@pytest.mark.parametrize("seed,block", [(1, 10_000), (2, 3), (3, 1), (4, 7)])
def test_like_plain_trie(spark, seed, block):
    """Small blocks and several tasks cut nodes of every kind, identical conversations and long chains included."""
    r = random.Random(seed)
    conversations = {}
    for c in r.sample(range(10_000), 300):
        kind = r.random()
        if kind < 0.3:
            turns = [("user", "same"), ("assistant", "é same")]
        elif kind < 0.4:
            turns = [("user", "same")] * r.randint(0, 60)
        else:
            turns = [(r.choice(["user", ""]), r.choice(["a", "bb", ""])) for _ in range(r.randint(0, 7))]
        conversations[c] = turns
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert built(spark, conversations) == plain_trie(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "user", "b", "x"), (2, 5, "", "", "x"), (2, 6, "user", "b", "x"), (None, 0, "user", "b", "x"),
            (3, 0, "user", "b", "x"), (3, 0, "user", "b", "x"), (4, 0, "userb", "", "x"), (5, 0, "user", "long " * 100_000, "x")]
    got = sorted(tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect())
    same = [("", ""), ("user", "b")]
    assert got == plain_trie({1: same, 2: same, 3: [("user", "b")] * 2, 4: [("userb", "")], 5: [("user", "long " * 100_000)]})


def test_few_conversations(spark):
    assert built(spark, {}) == []
    assert built(spark, {7: [], 5: []}) == plain_trie({7: [], 5: []})

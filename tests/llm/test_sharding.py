"""Shards by histogram sort: nothing lost, sizes near equal, slots gapless."""

import random
from collections import defaultdict

from promolens.llm.sharding import balanced_shards


def shards_of(df):
    out = defaultdict(list)
    for r in df.collect():
        out[r.shard].append(r)
    for rows in out.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    return out


def test_sizes_are_near_equal_and_groups_stay_together(spark):
    rng = random.Random(3)
    rows = [(i, i // 2 if i >= 4000 else -1, rng.randrange(1, 200)) for i in range(12000)]  # a third is one group
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id bigint, grp bigint, bytes bigint")
    out = shards_of(balanced_shards(df, "bytes", "grp", "id", shards=10))
    assert sorted((r.id, r.grp, r.bytes) for rows_ in out.values() for r in rows_) == sorted(rows)
    sizes = [sum(r.bytes for r in out[s]) for s in range(10)]
    assert max(sizes) - min(sizes) <= 0.003 * sum(sizes) / 10 + 2 * 400
    homes = defaultdict(set)
    for s, members in out.items():
        for r in members:
            homes[r.grp].add(s)
    assert sum(len(h) > 1 for g, h in homes.items() if g != -1) <= 9


def test_only_large_groups_are_divided(spark):
    sizes = {"large": 900, "small": 40, **{f"g{k}": 2 + k % 30 for k in range(500)}}  # a shard holds some 960 rows
    rows = [(f"{g}-{k}", g, 10, k) for g, n in sizes.items() for k in range(n)]
    df = spark.createDataFrame(rows, "id string, grp string, bytes bigint, _key bigint")
    out = shards_of(balanced_shards(df, "bytes", "grp", "id", shards=9))
    assert sorted((r.id, r.grp, r.bytes, r._key) for members in out.values() for r in members) == sorted(rows)
    homes = defaultdict(set)
    for s, members in out.items():
        for r in members:
            homes[r.grp].add(s)
    assert {g for g, h in homes.items() if len(h) > 1} <= {"large"}
    counts = [len(out[s]) for s in range(9)]
    assert max(counts) - min(counts) <= 0.1 * len(rows) / 9


def test_odd_rows(spark):
    rows = [(1, "a", None), (1, "a", None), (None, None, 5), (2, None, 0), (3, "b", 10**12)]
    df = spark.createDataFrame([(*r, "old") for r in rows], "id bigint, grp string, bytes bigint, shard string")
    out = shards_of(balanced_shards(df, "bytes", "grp", "id", shards=4))
    assert sum(map(len, out.values())) == len(rows) and set(out) <= set(range(4))
    assert balanced_shards(df.limit(0), "bytes", "grp", "id").count() == 0

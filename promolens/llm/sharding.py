"""Shards of near-equal size by histogram sort.

Rows get a 63-bit sort key: the hash of their group in the high bits, that of their identity in the
low ones. Equal groups are therefore neighbours and share a shard. A boundary settles beside a group that
is small against a shard, and passes through a larger one so that shards stay near equal. Boundaries are found before any row moves: exact byte
counts below evenly spaced candidate keys come from one small aggregation, and only the intervals in
which a boundary lies are probed again, more finely, until every boundary meets the tolerance. The
rows are then exchanged once, in key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.workspace import Workspace

KEY_BITS, IDENTITY_BITS = 63, 24
GROUP_BITS = KEY_BITS - IDENTITY_BITS
FIRST_PROBE_BITS, MORE_PROBE_BITS = 12, 8


def sort_key(group: str, identity: str) -> F.Column:
    low = (1 << IDENTITY_BITS) - 1
    high = F.shiftrightunsigned(F.xxhash64(group), 1).bitwiseAND(F.lit(((1 << KEY_BITS) - 1) ^ low))
    return high.bitwiseOR(F.xxhash64(identity).bitwiseAND(F.lit(low)))


def find_boundaries(weights: DataFrame, shards: int, tolerance: float, whole_share: float) -> list[int]:
    """The first key of shards 1, 2 ...: ``weights`` holds ``key`` and ``size``.

    A boundary is settled once the bytes below it differ from its share by at most ``tolerance`` of a
    shard, or once its interval can't be divided: it holds one row, one key, or one group of at most
    ``whole_share`` of a shard. Each probe returns at most 2**12 counts, later ones 2**8 for each open boundary.
    """
    boundaries: dict[int, int] = {}
    # Boundary number -> (bytes below its interval, prefix of the interval)
    open_at = {i: (0, 0) for i in range(1, shards)}
    bits, total = 0, None
    while open_at:
        # One probe ends where the bits of the group do.
        step = FIRST_PROBE_BITS if bits == 0 else min(MORE_PROBE_BITS, (GROUP_BITS if bits < GROUP_BITS else KEY_BITS) - bits)
        rows = weights
        if bits:
            intervals = sorted({prefix for _, prefix in open_at.values()})
            rows = rows.filter(F.shiftright("key", KEY_BITS - bits).isin(intervals))
        bits += step
        counts = (
            rows.groupBy(F.shiftright("key", KEY_BITS - bits).alias("prefix"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
            .collect()
        )
        inside: dict[int, list] = {}
        for r in sorted(counts):
            inside.setdefault(r["prefix"] >> step, []).append(r)
        if total is None:
            total = sum(r["size"] for r in counts)
        still = {}
        for i, (below, prefix) in open_at.items():
            target = total * i / shards
            for r in inside.get(prefix, []):
                if below + r["size"] < target:
                    below += r["size"]
                    continue
                before, after = target - below, below + r["size"] - target
                is_near = min(before, after) <= tolerance * total / shards
                is_whole = bits == GROUP_BITS and r["size"] <= whole_share * total / shards
                if not is_near and not is_whole and r["n"] > 1 and bits < KEY_BITS:
                    still[i] = (below, r["prefix"])
                else:
                    boundaries[i] = (r["prefix"] + (after < before)) << (KEY_BITS - bits)
                break
            else:
                boundaries[i] = (prefix + 1) << (KEY_BITS - bits + step)
        open_at = still
    return [min(boundaries[i], (1 << KEY_BITS) - 1) for i in sorted(boundaries)]


def balanced_shards(
    rows: DataFrame,
    size: str,
    group: str,
    identity: str,
    shards: int = 40,
    tolerance: float = 0.001,
    whole_share: float = 0.05,
    work: Workspace | None = None,
) -> DataFrame:
    """All columns of ``rows`` plus ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, 2 ... in a shard).

    Shards hold near-equal sums of ``size``; they differ by about ``tolerance`` of a shard plus one row or one small
    group. Rows with equal ``group`` share a shard if they make up at most ``whole_share`` of one; larger groups may be
    divided. Null sizes count as 0
    and null groups as one group. Columns of ``rows`` named ``shard`` or ``slot`` are replaced. With
    fewer rows than shards some shards stay empty; an empty table gives an empty result.
    """
    work = work or Workspace(rows.sparkSession, "shards")
    key = sort_key(group, identity)
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    weights = work.save(rows.select(key.alias("key"), F.coalesce(size, F.lit(0)).cast("bigint").alias("size")), "weights")
    shard = sum((F.when(F.col("key") >= b, 1).otherwise(0) for b in find_boundaries(weights, shards, tolerance, whole_share)), F.lit(0))
    moved = work.save(
        # The row travels as one column, so its names can't clash with those used here.
        rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), key.alias("key")).withColumn("shard", shard.cast("int"))
        .repartitionByRange("shard", "key").sortWithinPartitions("shard", "key")
        .withColumn("at", F.monotonically_increasing_id()),
        "moved",
    )
    work.drop(weights)
    # A shard is a run of rows in each of a few partitions: one row a run, so this table is tiny.
    runs = (
        moved.groupBy("shard", F.shiftright("at", 33).alias("part"))
        .agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .selectExpr(
            "shard", "part",
            "first - coalesce(sum(n) OVER (PARTITION BY shard ORDER BY part"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS zero",
        )
    )
    return (
        moved.withColumn("part", F.shiftright("at", 33)).join(F.broadcast(runs), ["shard", "part"])
        .select("row.*", "shard", (F.col("at") - F.col("zero")).alias("slot"))
    )

"""The trie of shared prefixes over all conversations, for reusing what many conversations begin with.

A node is a distinct sequence of a conversation's first turns. Conversations are sorted by the digests of
their turns, so those below a node stand side by side, and two neighbours share as many turns as their
longest common prefix (LCP). Each task takes its stretch of the order in blocks and joins neighbours with
a union-find, deepest LCP first: every merge of components makes the branching node above them. Nodes
inside a block are final. Those on a block's first or last conversation may go on in the next block, so
their figures leave it as parts, which are added up by node; where two blocks meet, their LCP says what
both have counted. A node's figures are sums, so it doesn't matter over how many blocks it extends.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.workspace import Workspace

DIGEST = 16  # bytes of a turn's digest
_NO_ENDS = sha256(b"").hexdigest()
_FIGURES = ("n_convs", "n_children", "n_leaves", "chars_read", "chars_kept")
_FOREST = pa.schema([
    ("kind", pa.string()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), *((name, pa.int64()) for name in _FIGURES), ("ends_sha256", pa.string()),
    ("ends", pa.string()), ("first", pa.binary()), ("last", pa.binary()), ("part", pa.int64()), ("chars", pa.list_(pa.int64())),
])
_FOREST_DDL = (
    "kind string, node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, "
    + ", ".join(f"{name} bigint" for name in _FIGURES)
    + ", ends_sha256 string, ends string, first binary, last binary, part bigint, chars array<bigint>"
)


def _signatures(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row a conversation: the digests of its turns end to end, and the characters up to each turn."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.struct(
            "turn", role.alias("role"), F.md5(F.concat_ws(":", F.length(role), role, text)).alias("digest"),
            F.length(text).cast("bigint").alias("chars"),
        ).alias("t"),
    )
    if conversations is not None:
        known = conversations.filter("conv_id IS NOT NULL").select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t"))
        rows = rows.unionByName(known)
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return ordered.select(
        "conv_id", F.unhex(F.array_join("t.digest", "")).alias("sig"), F.col("t.chars").alias("chars"))


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two signatures have in common at their beginning."""
    if a == b:
        return len(a) // DIGEST
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:  # bisection: a slice comparison is far cheaper than a step for each turn
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * DIGEST] == b[: middle * DIGEST] else (low, middle - 1)
    return low


def _prefix_keys(sig: bytes) -> list[bytes]:
    """The key of each node on a conversation's path, the root's first."""
    state, keys = md5(), [md5().digest()]
    for at in range(0, len(sig), DIGEST):
        state.update(sig[at : at + DIGEST])
        keys.append(state.digest())
    return keys


def _branching_nodes(depths: list[int], shared: list[int], ids: list[int]) -> list[list]:
    """Nodes of one block as ``[first, last, depth, smallest id, children, parent node]``, made by a union-find.

    ``depths`` are the conversations' numbers of turns and ``shared`` the LCP of each with its successor.
    """
    count = len(depths)
    nodes = [[i, i, depths[i], ids[i], 0, -1] for i in range(count)]
    above = list(range(count))  # union-find over positions
    top = list(range(count))  # the topmost node of a component, kept at its root

    def find(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    for i in sorted(range(count - 1), key=shared.__getitem__, reverse=True):
        depth, left, right = shared[i], find(i), find(i + 1)
        a, b = top[left], top[right]
        if nodes[a][2] == depth:  # the left component's top is this node already
            into, other = a, b
        elif nodes[b][2] == depth:
            into, other = b, a
        else:
            into, other = len(nodes), b
            nodes.append([nodes[a][0], nodes[a][1], depth, nodes[a][3], 1, -1])
            nodes[a][5] = into
        node, joined = nodes[into], nodes[other]
        node[:2] = min(node[0], joined[0]), max(node[1], joined[1])
        node[3] = min(node[3], joined[3])
        if joined[2] == depth:  # the same node on both sides: its children move, and it is no node of its own
            node[4] += joined[4]
            joined[5], joined[2] = into, -1
        else:
            node[4] += 1
            joined[5] = into
        above[right], top[left] = left, into
    for node in nodes:
        while node[5] >= 0 and nodes[node[5]][2] < 0:
            node[5] = nodes[node[5]][5]
    return nodes


class _Block:
    """The part of the trie that one stretch of sorted conversations shows."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["conv_id"].to_pylist()
        self.sigs = batch["sig"].to_pylist()
        self.depths = [len(sig) // DIGEST for sig in self.sigs]
        self.upto = [[0, *np.cumsum(chars, dtype=np.int64).tolist()] for chars in batch["chars"].to_pylist()]
        self.shared = [_shared(a, b) for a, b in zip(self.sigs, self.sigs[1:])]

    def rows(self) -> Iterator[dict]:
        """Final nodes, parts of nodes that may go on outside the block, and the conversations that end at these."""
        last = len(self.ids) - 1
        total = [upto[-1] for upto in self.upto]
        new = [t - upto[s] for t, upto, s in zip(total[1:], self.upto[1:], self.shared)]
        leaves = [s < depth for s, depth in zip(self.shared, self.depths)] + [True]
        sums = lambda values: [0, *np.cumsum(values, dtype=np.int64).tolist()]
        total_upto, new_upto, leaves_upto = sums(total), sums([0, *new]), sums(leaves)
        nodes = _branching_nodes(self.depths, self.shared, self.ids)
        paths = {0: _prefix_keys(self.sigs[0]), last: _prefix_keys(self.sigs[last])}
        edge = lambda node: paths[0] if node[0] == 0 else paths[last] if node[1] == last else None
        for node in nodes:
            left, right, deepest, smallest, children, above = node
            if deepest < 0:
                continue
            parent = nodes[above] if above >= 0 else None
            upto, n, keys = self.upto[left], right - left + 1, edge(node)
            ends = left
            while ends <= right and self.depths[ends] == deepest:
                ends += 1
            ended = ",".join(map(str, self.ids[left:ends]))
            for depth in range(parent[2] + 1 if parent else 0, deepest + 1):
                before = upto[max(0, depth - 1)]
                row = {
                    "depth": depth, "conv_id": smallest, "n_convs": n, "n_children": children if depth == deepest else 1,
                    "n_leaves": leaves_upto[right + 1] - leaves_upto[left],
                    "chars_read": total_upto[right + 1] - total_upto[left] - n * before,
                    "chars_kept": new_upto[right + 1] - new_upto[left + 1] + total[left] - before,
                }
                if keys:
                    yield row | {"kind": "part", "node": keys[depth], "parent": keys[depth - 1] if depth else None}
                    continue
                row["kind"] = "node"
                row["ends_sha256"] = sha256(ended.encode()).hexdigest() if depth == deepest and ended else _NO_ENDS
                if depth > parent[2] + 1:
                    row["parent_conv_id"] = smallest
                elif outer := edge(parent):
                    row["parent"] = outer[depth - 1]
                else:
                    row["parent_conv_id"] = parent[3]
                yield row
            if keys and ended:
                yield {"kind": "ends", "node": keys[deepest], "conv_id": self.ids[left], "ends": ended}


def _counted_twice(last: bytes, first: bytes, upto: list[int]) -> Iterator[dict]:
    """Corrections for the nodes that the last conversation of one block and the first of the next share.

    ``upto`` are the characters of ``first`` up to each turn, from 0. Both blocks counted the shared nodes'
    characters and children, and the first block took ``last`` for a leaf even where ``first`` goes on from it.
    """
    shared, keys = _shared(last, first), _prefix_keys(first)
    for depth in range(shared + 1):
        yield {
            "kind": "part", "node": keys[depth], "parent": keys[depth - 1] if depth else None, "depth": depth,
            "n_convs": 0, "n_children": -int(depth < shared), "n_leaves": -int(shared * DIGEST == len(last)),
            "chars_read": 0, "chars_kept": upto[max(0, depth - 1)] - upto[shared],
        }


def _table(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: [row.get(name) for row in rows] for name in _FOREST.names}, _FOREST)


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The forest of one task's stretch, block by block, and the two conversations at its ends."""
    outermost, before = None, None
    for batch in batches:
        if not len(batch):
            continue
        block = _Block(batch)
        rows = list(block.rows())
        if before is not None:
            rows += _counted_twice(before, block.sigs[0], block.upto[0])
        yield _table(rows)
        outermost = outermost or (block.sigs[0], block.upto[0])
        before = block.sigs[-1]
    if outermost:
        part = TaskContext.get().partitionId()
        yield _table([{"kind": "seam", "part": part, "first": outermost[0], "chars": outermost[1], "last": before}])


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for last, first, upto in zip(*(batch[name].to_pylist() for name in ("before", "first", "chars"))):
            yield _table(list(_counted_twice(last, first, upto)))


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest a node over its ids, which arrive in order and in pieces; no more than a batch is held."""
    node, state = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if key == node:
                state.update(b"," + ends.encode())
                continue
            if node is not None:
                done.append((node, state.hexdigest()))
            node, state = key, sha256(ends.encode())
        yield pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, work: Workspace | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (``depth`` 0, the root).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns follow ``turn`` with
    null first, then role and digest; a null role or text is empty, rows that repeat are turns of their own, and
    rows without a ``conv_id`` are left out. Ids in ``conversations`` that have no turns belong to the root only.
    Without any conversation there is no row.

    ``conv_id`` and ``parent_conv_id`` are the smallest ids below a node and its parent, ``n_convs`` the conversations
    below it, ``n_children`` and ``n_leaves`` its children and the childless nodes of its subtree, ``saved_chars`` the
    characters that its subtree needn't read again when shared turns are read once. ``ends_sha256`` digests the ids
    of the conversations that end at the node. A task holds the digests of one conversation, 24 bytes a turn.
    """
    work = work or Workspace(turns.sparkSession, "prefix-trie")
    signatures = work.save(_signatures(turns, conversations), "signatures")
    ordered = signatures.repartitionByRange("sig", "conv_id").sortWithinPartitions("sig", "conv_id")
    forest = work.save(ordered.mapInArrow(_forests, _FOREST_DDL), "forest")
    work.drop(signatures)

    # One row a task: what its first conversation shares with the last one of the task before.
    seams = forest.filter("kind = 'seam'").select(
        F.lag("last").over(Window.orderBy("part")).alias("before"), "first", "chars"
    ).filter("before IS NOT NULL").mapInArrow(_seams, _FOREST_DDL)
    outer = work.save(
        forest.filter("kind = 'part'").unionByName(seams).groupBy("node").agg(
            F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in _FIGURES),
        ), "outer")
    ends = forest.filter("kind = 'ends'").select("node", "conv_id", "ends").repartition("node")
    digests = ends.sortWithinPartitions("node", "conv_id").select("node", "ends").mapInArrow(_end_digests, "node binary, ends_sha256 string")

    columns = ("conv_id", "depth", *_FIGURES, "ends_sha256")
    inner = forest.filter("kind = 'node'")
    open_above = inner.filter("parent IS NOT NULL").select(*columns, "parent").unionByName(
        outer.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))).select(*columns, "parent"))
    parents = outer.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = inner.filter("parent IS NULL").select(*columns, "parent_conv_id").unionByName(
        open_above.join(parents, "parent", "left").select(*columns, "parent_conv_id"))
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("chars_read") - F.col("chars_kept")).alias("saved_chars"), "ends_sha256")

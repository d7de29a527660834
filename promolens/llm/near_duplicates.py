"""Near-duplicate documents by MinHash and odd sketches.

The set of a document is its distinct shingles of a few words (three by default). MinHash samples of the
set are used twice:
groups of them (bands) bring similar documents into common buckets, and all of them folded into a
small parity bitmap (an odd sketch) estimate the similarity of a pair from the population count of
the XOR of two bitmaps. That estimate is precise where similarity is high, so it screens candidates
before the full sets are compared.

How large groups are kept linear: documents with equal sets become one class first. Within a bucket
each class is compared with the bucket's first class only, so a large group of near copies becomes a
star instead of all its pairs. Members of a bucket that are still in different components afterwards
are then compared all with all, inside tasks that return only links, so none is lost by comparing with
one member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.components import connected_components
from promolens.llm.textbytes import mix, slices, text_bytes, word_hashes
from promolens.llm.workspace import Workspace

SAMPLES = 120
SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
TILE = 512
BROADCAST_IDS = 4_000_000  # about 200 MB in each executor
_MULTIPLIERS = (mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_ORDER = [np.uint64(k) for k in (0xA24BAED4963EE407, 0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F)]


def band_rows(percent: int, miss: float = 1e-4) -> int:
    """Most samples in a band, up to six, with which the bands miss a pair at ``percent`` with chance ``miss``."""
    return next((n for n in (6, 5, 4, 3, 2) if (1 - (percent / 100) ** n) ** (SAMPLES // n) <= miss), 1)


def shingle_sets(column: pa.Array, width: int = 3) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text, a slice of documents at a time.

    A text of fewer than ``width`` words, but not none, has its whole sequence as one shingle.
    """
    data, offsets = text_bytes(column)
    order = [*_ORDER, *mix(np.arange(3, max(width, 3), dtype=np.uint64))]
    for first, last in slices(offsets):
        own = offsets[first : last + 1]
        words, counts = word_hashes(data[own[0] : own[-1]], own - own[0])
        tail = np.concatenate([words, np.zeros(width - 1, np.uint64)])
        shingles = np.zeros(len(words), np.uint64)
        for k in range(width):
            shingles += tail[k : k + len(words)] * order[k] + np.uint64(k)
        shingles = mix(shingles)
        ends = np.cumsum(counts)
        out = []
        for end, n in zip(ends.tolist(), counts.tolist()):
            if n >= width:
                part = np.sort(shingles[end - n : end - width + 1])
                keep = np.ones(len(part), bool)
                np.not_equal(part[1:], part[:-1], out=keep[1:])
                out.append(part[keep])
            elif n:
                whole = np.array([n], np.uint64)
                for k in range(end - n, end):
                    whole = mix(words[k : k + 1] + whole * _ORDER[1])
                out.append(whole)
            else:
                out.append(np.zeros(0, np.uint64))
        yield first, out


def _signatures(sets: list[np.ndarray], rows_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of bands of ``rows_each`` samples, and odd sketches, of non-empty sets."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    bands = np.zeros((len(sets), SAMPLES // rows_each), np.uint64)
    sketch = np.zeros((len(sets), SKETCH_WORDS), np.uint64)
    rows = np.arange(len(sets))
    for k in range(SAMPLES):
        least = np.minimum.reduceat(values * _MULTIPLIERS[k], starts).astype(np.uint64)
        bit = mix(least + (np.uint64(k + 1) << np.uint64(32)))
        bands[:, k // rows_each] = mix(bands[:, k // rows_each] + bit)
        at = (bit >> np.uint64(20)) % np.uint64(SKETCH_BITS)
        sketch[rows, (at >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (at & np.uint64(63))
    return bands.view(np.int64), sketch.view(np.int64)


def _lists(table: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, table.size + 1, table.shape[1], dtype=np.int32), pa.array(table.reshape(-1))
    )


_FEATURES = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch array<bigint>"


def _features(width: int, rows_each: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, sets in shingle_sets(batch.column(1), width):
                full = [s if len(s) else np.zeros(1, np.uint64) for s in sets]
                bands, sketch = _signatures(full, rows_each)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([mix(s).sum() for s in full], np.uint64).view(np.int64)),
                        pa.array(np.array([mix(s + _ORDER[0]).sum() for s in full], np.uint64).view(np.int64)),
                        _lists(bands),
                        _lists(sketch),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
                )

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["node", "shingles"],
                )

    return run


def _similar(percent: int):
    """Keeps the pairs whose full sets reach ``percent`` per cent similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                if len(x) > len(y):
                    x, y = y, x
                if 100 * len(x) < percent * len(y):
                    keep.append(False)
                    continue
                at = np.searchsorted(y, x)
                common = int((y[np.minimum(at, len(y) - 1)] == x).sum()) if len(y) else 0
                keep.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _tile_links(percent: int):
    """Links between different components among the members of a bucket's tile pair, one for each two components."""

    def run(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        node, component, tile = (group[c].to_numpy() for c in ("node", "component", "tile"))
        sizes = np.array([len(s) for s in sets])
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        member = np.repeat(np.arange(len(sets)), sizes)[count[column] > 1]
        column = (np.cumsum(count > 1) - 1)[column[count[column] > 1]]
        order = np.argsort(column, kind="stable")
        member, column = member[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, (start, start + 4096))
            has = np.zeros((len(sets), 4096), np.float32)
            has[member[a:b], column[a:b] - start] = 1
            common += has @ has.T
        linked = (common > 0) & (100 * common >= percent * (sizes[:, None] + sizes - common))
        linked &= (component[:, None] < component) & ((tile[:, None] != tile) | (group["first"][0] == group["second"][0]))
        x, y = np.nonzero(linked)
        _, one = np.unique(np.stack([component[x], component[y]]), axis=1, return_index=True)
        return pa.table({"a": node[x[one]], "b": node[y[one]]})

    return run


def _sketch_distance(x: str, y: str) -> F.Column:
    parts = [F.bit_count(F.get(x, F.lit(i)).bitwiseXOR(F.get(y, F.lit(i)))) for i in range(SKETCH_WORDS)]
    return sum(parts[1:], parts[0])


def widest_distance(percent: int) -> int:
    """Most differing sketch bits of a pair that may reach ``percent``: four deviations above the mean."""
    j = percent / 100
    differing = 2 * (SAMPLES * (1 - j) + 4 * (SAMPLES * j * (1 - j)) ** 0.5)
    return int(np.ceil(SKETCH_BITS / 2 * (1 - np.exp(-2 * differing / SKETCH_BITS)) + 8))


def near_duplicates(docs: DataFrame, percent: int = 85, work: Workspace | None = None, width: int = 3) -> DataFrame:
    """Groups of documents linked by ``100 * intersection >= percent * union`` of their sets of
    shingles of ``width`` words.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per row of
    ``docs``: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest ``doc_id``
    reachable over links, its own included) and ``kept`` (``doc_id = component_id``).

    Null, empty and blank texts have no shingles and link with nothing. Rows without ``doc_id`` are
    never linked and are kept, with a null component. Rows that repeat a ``doc_id`` count as one
    document that has the links of all its texts.
    """
    work = work or Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = work.save(texts.mapInArrow(_features(width, band_rows(percent)), _FEATURES), "features")
    rows = features.count()
    usable = features.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = work.save(
        usable.groupBy("set_a", "set_b", "n_shingles").agg(
            F.min("doc_id").alias("node"),
            F.min_by("bands", "doc_id").alias("bands"),
            F.min_by("sketch", "doc_id").alias("sketch"),
        ),
        "classes",
        rows=rows,
    )
    buckets = classes.select(F.explode("bands").alias("bucket"), "node")
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("size")).filter("size > 1")
    members = work.save(buckets.join(shared, "bucket").select("bucket", "node", "leader"), "members", rows=rows)

    sketches = classes.select("node", "sketch", "n_shingles")
    limit = widest_distance(percent)

    def ends(pairs: DataFrame) -> DataFrame:
        for end in "ab":
            pairs = pairs.join(sketches.select(F.col("node").alias(end), F.col("sketch").alias(f"s{end}")), end)
        return pairs.filter(_sketch_distance("sa", "sb") <= limit).select("a", "b").distinct()

    def pairs_of(rows: DataFrame, x: str, y: str) -> DataFrame:
        return rows.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()

    first_links = _confirmed(texts, ends(pairs_of(members.filter("node <> leader"), "node", "leader")), percent, width, work, rows)
    linked = work.save(first_links, "linked", rows=rows * (SAMPLES // band_rows(percent)))  # one a band at most, with full sets
    components = work.save(connected_components(linked, work, rows), "components", rows=rows)

    def open_rows() -> DataFrame:
        """Rows of the buckets whose members are not all connected yet."""
        placed = members.join(components, "node", "left").select(
            "bucket", "node", F.coalesce("component", "node").alias("component")
        )
        mixed = placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
        return work.save(placed.join(mixed.filter("lo <> hi"), "bucket", "left_semi"), "open", rows=rows)

    def merged(links: DataFrame) -> DataFrame:
        """The components after ``links`` have joined some of them."""
        bridges = work.save(links, "bridges")
        for end in "ab":
            at = components.select(F.col("node").alias(end), F.col("component").alias(f"c{end}"))
            bridges = bridges.join(at, end, "left").withColumn(end, F.coalesce(f"c{end}", end)).drop(f"c{end}")
        joined = connected_components(bridges, work, rows).select(F.col("node").alias("component"), F.col("component").alias("joined"))
        nodes = components.union(joined.select(F.col("component").alias("node"), "component")).distinct()
        return work.save(nodes.join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component")), "components", rows=rows)

    # What is still unconnected in a bucket is compared in full, all with all, in tiles of bounded size.
    # Buckets with the same members say the same, so one of them is enough.
    unplaced = open_rows()
    alike = unplaced.groupBy("bucket").agg(F.bit_xor(F.xxhash64("node")).alias("who"), F.count("*").alias("size"))
    alike = alike.groupBy("who", "size").agg(F.min("bucket").alias("bucket"))
    sets = work.save(_sets_of(texts, unplaced.select("node"), width, work, rows), "sets")
    tiles = (
        unplaced.join(alike.select("bucket", F.ceil(F.col("size") / TILE).cast("int").alias("tiles")), "bucket")
        .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("bucket", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"), "tile", "node", "component")
        .join(sets, "node")
    )
    components = merged(tiles.groupBy("bucket", "first", "second").applyInArrow(_tile_links(percent), "a bigint, b bigint"))
    work.drop(members)

    groups = (
        classes.select("set_a", "set_b", "n_shingles", "node")
        .join(components, "node", "left")
        .select("set_a", "set_b", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )
    out = features.select("doc_id", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _confirmed(texts: DataFrame, pairs: DataFrame, percent: int, width: int, work: Workspace, rows: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough. ``rows`` is the number of texts."""
    pairs = work.save(pairs, "pairs", rows=rows)
    sets = work.save(_sets_of(texts, pairs.select("a").union(pairs.select("b")), width, work, rows), "sets")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"
    )
    return both.select("a", "b", "x", "y").mapInArrow(_similar(percent), "a bigint, b bigint")


def _sets_of(texts: DataFrame, nodes: DataFrame, width: int, work: Workspace, rows: int) -> DataFrame:
    """``(node, shingles)`` of the listed documents.

    The distinct ids are stored first, so that their number is known: up to ``BROADCAST_IDS`` of them go to
    the texts. Only beyond that are the texts shuffled to meet them.
    """
    nodes = work.save(nodes.toDF("doc_id").distinct(), "nodes", rows=rows)
    if nodes.count() <= BROADCAST_IDS:
        nodes = F.broadcast(nodes)
    return texts.join(nodes, "doc_id", "left_semi").mapInArrow(_full_sets(width), "node bigint, shingles binary")

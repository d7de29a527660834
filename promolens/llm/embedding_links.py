"""Near-duplicate vectors by sorted projection passes.

In each pass every vector gets 64 random hashes, the signs of its projections on random directions, and
the vectors are sorted by these bits in turn. Similar vectors agree on most signs, so they tend to share a
run, the vectors with the same first bits. All vectors of a run are compared, however crowded it is, so the
chance to miss a pair depends on the number of bits and passes only. Both are set by how close together
the vectors lie. Passes use directions of their own, and verified links of all passes are united.

A run that is long or divided between tasks is compared in parts first. What is still unconnected in it
afterwards is compared in full, in tiles of bounded size.

Links found that way connect groups. How many vectors each one links with is then counted over its whole
group, in tiles too.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.components import connected_components
from promolens.llm.workspace import Workspace

TILE = 1024
SAMPLE = 2000
PAIRS_PER_ROW = 256  # comparisons that take as long as sorting one more row
_RUN = ["pass", "size", "run"]


def plan_passes(count: int, agreement: np.ndarray, least_cosine: float, miss: float = 1e-3) -> tuple[int, int]:
    """Leading bits of a run, and passes after which a pair at ``least_cosine`` is missed with chance ``miss``.

    ``agreement`` has the chance to agree on a sign for a sample of the pairs of all ``count`` vectors. More
    bits make runs shorter but take more passes; the cheapest choice is returned. No bits compare all pairs.
    """
    agree = 1 - math.acos(least_cosine) / math.pi
    choices = []
    together = np.ones_like(agreement)
    for bits in range(41):
        passes = math.ceil(math.log(miss) / math.log1p(-(agree**bits))) if bits else 1
        pairs = count * float(together.mean()) if len(together) else 0.0
        choices.append((passes * (1 + pairs / PAIRS_PER_ROW), bits, passes))
        together = together * agreement
    return min(choices)[1:]


def _sampled_agreement(classes: DataFrame, count: int) -> np.ndarray:
    """For pairs of sampled vectors, the chance that a random plane has both on one side; 0 if they never meet."""
    every = F.pmod(F.xxhash64("vector"), F.lit(-(-count // SAMPLE) or 1)) == 0
    sample = classes.filter(every).select("vector").toArrow()["vector"]
    sizes = np.array([len(v.as_buffer()) for v in sample])
    agreement = np.zeros((len(sizes), len(sizes)))
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        x = _units(sample.take(pa.array(at)))
        agreement[np.ix_(at, at)] = 1 - np.arccos(np.clip(x @ x.T, -1, 1)) / math.pi
    return agreement[np.triu_indices(len(sizes), 1)]


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles; those that can't link are left out."""
    for batch in batches:
        ids, vectors = [], []
        for vec_id, vector in zip(batch.column(0), batch.column(1)):
            if vec_id.is_valid and vector.is_valid and vector.values.null_count == 0:
                v = vector.values.to_numpy(zero_copy_only=False)
                if len(v) and np.isfinite(v).all() and v.any():
                    ids.append(vec_id)
                    vectors.append(v.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array([i.as_py() for i in ids], pa.int64()), pa.array(vectors, pa.binary())], ["vec_id", "vector"])


def _units(column) -> np.ndarray:
    """Rows of unit length, in double precision. All vectors of ``column`` have one size."""
    x = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _project(passes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)
        for batch in batches:
            sizes = np.array([len(v.as_buffer()) for v in batch["vector"]])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = _units(part["vector"])
                for k in range(passes):
                    directions = np.random.default_rng((k, x.shape[1])).standard_normal((x.shape[1], 64))
                    signs = ((x @ directions) > 0).astype(np.uint64) @ weights
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), k, np.int32)), pa.array(np.full(len(x), size, np.int32)),
                         pa.array((signs ^ (np.uint64(1) << np.uint64(63))).view(np.int64)), part["node"], part["vector"]],
                        ["pass", "size", "signs", "node", "vector"],
                    )

    return run


def _chains(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that a chain of links leads to."""
    np.fill_diagonal(links, True)
    label, old = np.arange(len(links)), None
    at = np.flatnonzero(links.sum(axis=1) > 1)
    links = links[np.ix_(at, at)]
    while len(at) and not np.array_equal(label, old):
        old = label.copy()
        label[at] = np.where(links, label[at], len(label)).min(axis=1)
    return label


def _run_links(least_cosine: float, bits: int):
    """Links inside runs of the sorted rows, as one link ``(a, b)`` from each vector to the first of its chain.

    Runs at either end of a task's rows may go on in another task, and long ones are compared in parts of
    ``TILE`` vectors. The members ``a`` of such runs are returned too, with the run they are in.
    """

    def compared(table: pa.Table, last: bool, parted: list) -> tuple[pa.RecordBatch, pa.Table]:
        """Links and members of parted runs in ``table``, and its rows that wait for the next batch."""
        table = table.combine_chunks()
        nodes, signs = table["node"].to_numpy(), table["signs"].to_numpy()
        runs = np.stack([table["pass"].to_numpy(), table["size"].to_numpy(), signs >> (64 - bits) if bits else signs * 0])
        starts = [0, *(np.flatnonzero((runs[:, 1:] != runs[:, :-1]).any(axis=0)) + 1).tolist(), len(nodes)]
        links, members, rest = [np.zeros((2, 0), np.int64)], [np.zeros(0, np.int64)], len(nodes)
        for start, end in itertools.pairwise(starts):
            name = runs[:, start].tolist()
            for a in range(start, end, TILE):
                b = min(a + TILE, end)
                if b == len(nodes) and b - a < TILE and not last:
                    rest = a
                    break
                if not parted or b - a == TILE or b == len(nodes):
                    parted[:] = name
                if parted == name:
                    members.append(np.arange(a, b))
                if b - a > 1:
                    x = _units(table["vector"].slice(a, b - a))
                    label = _chains(x @ x.T >= least_cosine)
                    at = np.flatnonzero(label != np.arange(b - a))
                    links.append(np.stack([nodes[a + label[at]], nodes[a + at]]))
        (a, b), at = np.concatenate(links, axis=1), np.concatenate(members)
        link = pa.table({"a": a, "b": b})
        member = pa.table({"a": nodes[at], "pass": runs[0, at], "size": runs[1, at], "run": runs[2, at]})
        return pa.concat_tables([link, member], promote_options="default"), table.slice(rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        parted: list = []  # the last run known to be parted; the first one of a task counts as such
        for batch in batches:
            table = pa.Table.from_batches([batch])
            found, held = compared(table if held is None else pa.concat_tables([held, table]), False, parted)
            yield from found.combine_chunks().to_batches()
        if held is not None and held.num_rows:
            yield from compared(held, True, parted)[0].combine_chunks().to_batches()

    return run


def _cross_links(least_cosine: float):
    """Links between different components in one tile pair of a run, one for each two components."""

    def run(group: pa.Table) -> pa.Table:
        x, node, component = _units(group["vector"]), group["node"].to_numpy(), group["component"].to_numpy()
        a, b = np.nonzero((x @ x.T >= least_cosine) & (component[:, None] < component))
        _, one = np.unique(np.stack([component[a], component[b]]), axis=1, return_index=True)
        return pa.table({"a": node[a[one]], "b": node[b[one]]})

    return run


def _links_across_parts(members: DataFrame, components: DataFrame, classes: DataFrame, least_cosine: float) -> DataFrame:
    """Links that are missing between the ``components`` of parted runs, whose ``members`` have ``node`` and run.

    A component of more than ``TILE`` vectors has tiles of its own, which are not compared with each other.
    """
    large = components.groupBy("component").count().filter(F.col("count") > TILE).select("component", F.lit(True).alias("large"))
    placed = (
        members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        .join(large, "component", "left")
        .withColumn("large", F.coalesce("large", F.lit(False)))
        .withColumn("owner", F.when(F.col("large"), F.col("component")).otherwise(0))
    )
    tiles = placed.groupBy(*_RUN, "large", "owner").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tile = F.xxhash64("large", "owner", "slot")
    each = tiles.withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(*_RUN, "large", "owner", tile.alias("tile"))
    others = each.select(*_RUN, F.col("large").alias("other_large"), F.col("owner").alias("other_owner"), F.col("tile").alias("other"))
    pairs = each.join(others, _RUN).filter("NOT (large AND other_large AND owner = other_owner)").select(
        *_RUN, "tile", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second")
    )
    return (
        placed.join(tiles, [*_RUN, "large", "owner"]).withColumn("slot", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
        .select(*_RUN, tile.alias("tile"), "node", "component").join(pairs, [*_RUN, "tile"])
        .join(classes.select("node", "vector"), "node")
        .groupBy(*_RUN, "first", "second").applyInArrow(_cross_links(least_cosine), "a bigint, b bigint")
    )


def _tile_links(least_cosine: float):
    """For the vectors of one tile pair, the members of vectors linked with each in the other tile."""

    def run(group: pa.Table) -> pa.Table:
        x, tile = _units(group["vector"]), group["tile"].to_numpy()
        members, nodes = group["members"].to_numpy(), group["node"].to_numpy()
        first, second = group["first"][0].as_py(), group["second"][0].as_py()
        left, right = np.flatnonzero(tile == first), np.flatnonzero(tile == second)
        links = (x[left] @ x[right].T) >= least_cosine
        if first == second:
            np.fill_diagonal(links, False)
            return pa.table({"node": nodes[left], "n": links @ members[right]})
        return pa.table({"node": np.concatenate([nodes[left], nodes[right]]), "n": np.concatenate([links @ members[right], links.T @ members[left]])})

    return run


def vector_links(vectors: DataFrame, least_cosine: float = 0.95, work: Workspace | None = None) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``least_cosine``, in double precision.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of floats); other columns are ignored. Returns
    one row per row: ``vec_id``, ``n_links`` (other vectors it links with), ``component_id`` (smallest
    ``vec_id`` reachable, its own included) and ``kept`` (``vec_id = component_id``).

    A vector that is null, empty, all zeros or holds a null, NaN or infinity links with nothing, and vectors
    of different sizes don't link. Equal vectors are compared once and count as many links as they are. Rows
    without ``vec_id`` are kept, with a null component.
    """
    work = work or Workspace(vectors.sparkSession, "vector-links")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = work.save(rows.mapInArrow(_usable, "vec_id bigint, vector binary").distinct(), "usable")
    classes = work.save(usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("members")), "classes")
    count = classes.count()
    bits, passes = plan_passes(count, _sampled_agreement(classes, count), least_cosine)
    projected = classes.select("node", "vector").mapInArrow(
        _project(passes), "pass int, size int, signs bigint, node bigint, vector binary"
    )
    ordered = projected.repartitionByRange("pass", "size", "signs", "node").sortWithinPartitions("pass", "size", "signs", "node")
    found = work.save(ordered.mapInArrow(_run_links(least_cosine, bits), "a bigint, b bigint, pass bigint, size bigint, run bigint"), "found")
    components = work.save(connected_components(found.filter("b IS NOT NULL").select("a", "b"), work), "components")
    members = found.filter("b IS NULL").select(*_RUN, F.col("a").alias("node"))
    across = work.save(_links_across_parts(members, components, classes, least_cosine), "across")
    if not across.isEmpty():
        links = components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(across)
        components = work.save(connected_components(links, work), "components")

    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = (
        components.join(sizes, "component").join(classes, "node")
        .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("component", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"),
                "tile", "node", "vector", "members")
    )
    counted = (
        placed.groupBy("component", "first", "second").applyInArrow(_tile_links(least_cosine), "node bigint, n bigint")
        .groupBy("node").agg(F.sum("n").alias("n"))
    )
    groups = work.save(
        classes.join(counted, "node", "left").join(components, "node", "left").select(
            "vector", (F.coalesce("n", F.lit(0)) + F.col("members") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
        ),
        "groups",
    )
    linked = usable.join(groups, "vector").groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )

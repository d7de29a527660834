"""Document quality by Bradley-Terry ranking.

Every good one of the labelled documents is compared with every poor one. The model gives each document a
strength, a weighted sum of features of its text, and the chance that one is preferred to the other is
the logistic function of the difference. Fitting that to the pairs ranks documents by quality; a
quantile of the strengths then sets the threshold, at the share of poor documents among the labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from promolens.llm.textbytes import slices, text_bytes, word_hashes
from promolens.llm.workspace import Workspace

THRESHOLD = 0.3
CELL, CELLS = 0.1, 1000  # width in strength and number of the cells that sum up documents; the outer ones are open
FEATURES = ("length", "capitals", "digits", "marks", "bars", "repeats", "distinct", "word_length", "stops", "lines", "wide")
_CLASSES = np.zeros(256, np.uint8)
for _class, _members in enumerate((range(65, 91), range(48, 58), b"!#$%&*+<=>@\\^_`{}~", b"|", b".,;:?", b"\n", range(128, 256)), 1):
    _CLASSES[list(_members)] = _class


def text_features(column: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` for each text, from the whole text; zeros for an empty one."""
    data, offsets = text_bytes(column)
    out = np.zeros((len(offsets) - 1, len(FEATURES)))
    for first, last in slices(offsets):
        own = offsets[first : last + 1]
        part, own = data[own[0] : own[-1]], own - own[0]
        words, counts = word_hashes(part, own)
        kinds = _CLASSES[part]
        sizes = np.maximum(np.diff(own), 1)
        shares = [
            np.diff(np.concatenate([[0], np.cumsum(kinds == k)])[own]) / sizes for k in range(1, 8)
        ]
        same = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[: len(words) + 1]
        ends = np.cumsum(counts)
        begins = ends - counts
        repeats = (same[ends] - same[np.minimum(begins + 1, ends)]) / np.maximum(counts - 1, 1)
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(begins.tolist(), ends.tolist())])
        rows = out[first:last]
        rows[:, 0] = np.log1p(counts)
        for k, i in enumerate((1, 2, 3, 4, 8, 9, 10)):
            rows[:, i] = np.sqrt(shares[k])
        rows[:, 5] = np.sqrt(np.clip(repeats, 0, 1))
        rows[:, 6] = np.log1p(distinct) / np.log1p(np.maximum(counts, 1))
        rows[:, 7] = np.log1p(sizes / np.maximum(counts, 1))
        rows[np.diff(own) == 0] = 0
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features, and the strength at which a document is just accepted."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1, with :data:`THRESHOLD` exactly at the cut."""
        shift = np.log(THRESHOLD / (1 - THRESHOLD)) - self.cut
        return 1 / (1 + np.exp(-np.clip(self.strength(features) + shift, -500, 500)))


def _cell_sums(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: number, sums and sums of products of the standardised features in each cell.

    A cell holds the good or the poor documents whose strengths are within :data:`CELL` of each other.
    """
    size = len(model.weights)
    left, right = np.triu_indices(size)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * CELLS, 1 + size + len(left)))
        for batch in batches:
            x = (_matrix(batch.column(1), size) - model.mean) / model.scale
            cell = np.clip(np.rint(x @ model.weights / CELL) + CELLS // 2, 0, CELLS - 1).astype(int)
            cell += CELLS * np.asarray(batch.column(0).to_numpy(zero_copy_only=False), int)
            order = np.argsort(cell, kind="stable")
            found, begins = np.unique(cell[order], return_index=True)
            if len(found):
                x = x[order]
                sums[found] += np.add.reduceat(np.hstack([np.ones((len(x), 1)), x, x[:, left] * x[:, right]]), begins)
        found = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), *(pa.array(c) for c in sums[found].T)], ["cell", *(f"s{i}" for i in range(sums.shape[1]))]
        )

    return cells


def _newton_step(model: QualityModel, cells: np.ndarray, penalty: float) -> np.ndarray:
    """Change of the weights, from every pair of a good and a poor cell, weighted by its pairs of documents."""
    size = len(model.weights)
    products = np.zeros((len(cells), size, size))
    left, right = np.triu_indices(size)
    products[:, left, right] = products[:, right, left] = cells[:, 2 + size :]
    is_good, n = cells[:, 0] >= CELLS, cells[:, 1]
    means = cells[:, 2 : 2 + size] / n[:, None]
    good, poor = means[is_good], means[~is_good]
    pairs = np.outer(n[is_good], n[~is_good])
    pairs /= pairs.sum()
    p = 1 / (1 + np.exp(-np.clip((good @ model.weights)[:, None] - poor @ model.weights, -500, 500)))
    missed, spread = pairs * (1 - p), pairs * p * (1 - p)
    gradient = missed.sum(1) @ good - missed.sum(0) @ poor - penalty * model.weights
    shares = np.empty(len(cells))
    shares[is_good], shares[~is_good] = spread.sum(1), spread.sum(0)
    crossed = good.T @ spread @ poor
    hessian = np.tensordot(shares / n, products, 1) - crossed - crossed.T + penalty * np.eye(size)
    return np.linalg.solve(hessian, gradient)


def _around(values: DataFrame, rank: int) -> tuple[float, float]:
    """The values at ``rank - 1`` and ``rank`` in ascending order, counted from 0.

    Each pass counts the values in a thousand parts of the range and goes on in the part that holds the rank.
    """
    value = F.col("value")
    low, high = values.agg(F.min(value), F.max(value)).first()
    below = low
    while low < high:
        part = F.floor((value - low) / (high - low) * 1000).alias("part")
        parts = values.filter(value.between(low, high)).groupBy(part).agg(F.count(value), F.min(value), F.max(value))
        for _, count, first, last in sorted(parts.collect()):
            if rank < count:
                low, high = first, last
                break
            rank, below = rank - count, last
    return (low if rank else below), low


def fit_ranking(labelled: DataFrame, penalty: float = 1e-3) -> QualityModel | None:
    """Bradley-Terry weights from all pairs of a good and a poor document, by Newton's method.

    ``labelled`` has ``good`` and ``features`` and is read once a step. Documents of nearly equal strength
    are summed up first, so the work grows with the documents and not with their pairs. The cut leaves as many
    documents below it as are poor. Returns None if either kind is missing.
    """
    columns = [F.col("features")[i] for i in range(len(FEATURES))]
    total, good, *moments = labelled.agg(
        F.count("good"), F.count_if("good"), *map(F.avg, columns), *map(F.stddev_pop, columns)
    ).first()
    if good in (0, total):
        return None
    mean, scale = np.array(moments).reshape(2, -1)
    model = QualityModel(mean, scale + 1e-9, np.zeros(len(FEATURES)), 0.0)
    sums = [f"s{i}" for i in range(1 + len(FEATURES) + len(FEATURES) * (len(FEATURES) + 1) // 2)]
    schema = "cell bigint, " + ", ".join(f"{s} double" for s in sums)
    for _ in range(30):
        cells = labelled.select("good", "features").mapInArrow(_cell_sums(model), schema)
        cells = cells.groupBy("cell").agg(*(F.sum(s).alias(s) for s in sums)).toPandas().sort_values("cell").to_numpy(float)
        step = _newton_step(model, cells, penalty)
        model = replace(model, weights=model.weights + step)
        if np.abs(step).max() < 1e-3:
            break
    model = replace(model, weights=np.round(model.weights, 9))  # sums differ in their last digits from run to run

    @F.arrow_udf("double")
    def strength(features: pa.Array) -> pa.Array:
        return pa.array(model.strength(_matrix(features, len(FEATURES))))

    below, above = _around(labelled.select(strength("features").alias("value")), total - good)
    cut = below + good / total * (above - below) - 1e-9  # documents right at the cut pass whatever the rounding
    return replace(model, cut=cut)


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_features(batch.column(1))
        lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.reshape(-1)))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "features"])


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model from all labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor); other values and nulls are ignored. Features
    are taken before labels are joined, so that no text is shuffled. Returns None if either kind is missing.
    """
    known = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    schema = StructType([docs.schema["doc_id"], StructField("features", ArrayType(DoubleType()))])
    features = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_feature_rows, schema)
    work = Workspace(docs.sparkSession, "quality-features")
    labelled = work.save(features.join(known, "doc_id").select((F.col("quality") == 1).alias("good"), "features"), "labelled")
    model = fit_ranking(labelled)
    work.drop(labelled)
    return model


def quality_score(model: QualityModel | None) -> Callable:
    """Column function from text to its score; 1.0 everywhere without a model, so nothing is rejected unseen."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.ones(len(texts)) if model is None else model.score(text_features(texts)))

    return score

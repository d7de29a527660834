"""Quality ranking: held-out accuracy, and odd texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from promolens.llm import jobs
from promolens.llm.quality import FEATURES, fit_ranking, quality_score, train_quality


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = jobs.document_quality(spark, folder)
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").collect()
    for quality in (0, 1):
        own = [r for r in rows if r.quality == quality]
        assert len(own) > 50 and sum(r.predicted == quality for r in own) >= 0.97 * len(own)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(i, t, 0) for i, t in enumerate(["a plain line of words, here.", "x | y | z", None, "", "é" * 100_000, "w " * 9])] + [(None, "a", 0)],
        "doc_id bigint, text string, good int",
    )
    labels = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (2, None), (None, 1), (3, 7), (99, 0)], "doc_id bigint, quality int")
    for known in (labels, labels.limit(0)):
        scores = [r.s for r in docs.select(quality_score(train_quality(docs, known))("text").alias("s")).collect()]
        assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(quality_score(None)("text")).count() == 0


def test_every_labelled_document_counts(spark):
    """The weights are those of all pairs, also of documents far beyond 20,000, and the cut leaves the poor ones below."""
    rng = np.random.default_rng(3)
    good = np.arange(30_000) % 6 > 0
    x = rng.normal(size=(len(good), len(FEATURES))) + 0.4 * good[:, None] * (np.arange(len(FEATURES)) % 3)
    rows = pa.table({"good": good, "features": list(x)})
    model = fit_ranking(spark.createDataFrame(rows).repartition(5))
    assert np.allclose(model.mean, x.mean(0)) and np.allclose(model.scale, x.std(0))
    assert (model.strength(x) < model.cut).sum() == (~good).sum()
    z = (x - model.mean) / model.scale
    missed = 1 / (1 + np.exp((z[good] @ model.weights)[:, None] - z[~good] @ model.weights))
    gradient = (missed.sum(1) @ z[good] - missed.sum(0) @ z[~good]) / missed.size - 1e-3 * model.weights
    assert np.abs(gradient).max() < 2e-4


def test_training_reads_all_labels(spark):
    """Features are standardised over all 25,000 labelled documents, not over some of them."""
    docs = spark.range(25_000).selectExpr("id AS doc_id", "if(id % 5 = 0, concat('x | ', id, ' | y'), concat('plain words, number ', id)) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 > 0) AS quality")
    model = train_quality(docs, labels)
    lengths = docs.selectExpr("avg(ln(1 + size(split(text, ' '))))").first()[0]
    assert abs(model.mean[0] - lengths) < 1e-9

"""Vector groups against all pairs."""

import numpy as np

from promolens.llm.embedding_links import vector_links


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for size in (1500, 40, 5, *[1] * 300, *[2] * 100):
        center = rng.standard_normal(24)
        for _ in range(size):
            rows.append((len(rows), [float(np.float32(v)) for v in center + rng.standard_normal(24) * 0.1]))
    rows += [(len(rows) + k, rows[k % 3][1]) for k in range(30)]  # exact copies
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = x @ x.T >= 0.95
    label = np.arange(len(rows))
    while not np.array_equal(label, new := np.where(links, label, len(rows)).min(1)):
        label = new
    bad = [(-1, None), (-2, []), (-3, [0.0] * 24), (-4, [float("nan")] * 24), (-5, [None] + [1.0] * 23), (-6, [1.0, 2.0]), (-7, [float("inf")] * 24)]
    got = {r.vec_id: r for r in vector_links(spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<float>")).collect()}
    assert len(got) == len(rows) + len(bad)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in bad)
    assert [got[i].component_id for i in range(len(rows))] == label.tolist()
    assert [got[i].n_links for i in range(len(rows))] == (links.sum(1) - 1).tolist()


def test_isolated_pairs_inside_a_crowd(spark):
    rng = np.random.default_rng(5)

    def near(x, cosine):
        """Vectors of unit length at about ``cosine`` to those of ``x``."""
        side = rng.standard_normal(x.shape)
        side -= (side * x).sum(1, keepdims=True) * x
        return cosine * x + (1 - cosine**2) ** 0.5 * side / np.linalg.norm(side, axis=1)[:, None]

    center = near(np.eye(1, 64), 0.5)
    crowd = near(np.repeat(center, 9000, axis=0), 0.9)  # at 0.81 to each other
    x = np.concatenate([crowd, near(crowd[:600], 0.951), near(np.repeat(center, 1500, axis=0), 0.99), near(np.eye(64), 0.1)])
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in vector_links(df).collect()}
    links = x @ x.T >= 0.95
    label = np.arange(len(x))
    while not np.array_equal(label, new := np.where(links, label, len(x)).min(1)):
        label = new
    assert (links.sum(1) == 2).sum() >= 1000
    missed = sum(got[k].component_id != label[k] for k in range(len(x)))
    assert missed <= 3  # a pair is missed with chance 1e-3
    assert sum(got[k].n_links != links[k].sum() - 1 for k in range(len(x))) <= 2 * missed


def test_empty_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (2, [1.0, 0.01])], "vec_id bigint, embedding array<float>")
    got = sorted((tuple(r) for r in vector_links(df).collect()), key=str)
    assert got == sorted([(1, 1, 1, True)] * 2 + [(2, 1, 1, False), (None, 0, None, True)], key=str)
    assert vector_links(df.limit(0)).count() == 0

"""Connected components of a link table by repeated contraction.

In each round every node moves to the first of itself and its neighbours in some order, and the
links between the places they moved to form the next, smaller graph. Orders alternate between the
ids themselves, which folds stars around their smallest member at once, and a fresh hash of the ids,
which shrinks any other shape by a constant share, so the number of rounds grows with the logarithm
of the longest chain. Nothing but the number of links reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace, rows: int | None = None) -> DataFrame:
    """``(node, component)`` for every node of a link; ``component`` is its smallest node id.

    ``links`` has the bigint columns ``a`` and ``b``; direction, repeats and self-links don't matter.
    ``rows`` is about how many links there are at most, if that is known.
    """
    edges = work.save(
        links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        "links",
        rows=rows,
    )
    moved = None
    round_no = 0
    most = n_links = edges.count()
    while n_links:
        def order(c: str) -> F.Column:
            return F.struct((F.col(c) if round_no % 2 == 0 else F.xxhash64(c, F.lit(round_no))).alias("o"),
                            F.col(c).alias("id"))

        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        step = work.save(
            both.groupBy("a").agg(F.min(order("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least(order("a"), "first")["id"].alias("to")),
            f"step{round_no}",
            rows=2 * n_links,
        )
        folded = (
            edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("ta")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("tb")), "b")
            .filter("ta <> tb")
            .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b"))
            .distinct()
        )
        old_edges, edges = edges, work.save(folded, f"links{round_no}", rows=n_links)
        if moved is None:
            moved = step
        else:
            follow = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
            old_moved, moved = moved, work.save(
                moved.join(follow, "to", "left").select("node", F.coalesce("next", "to").alias("to")),
                f"moved{round_no}",
                rows=2 * most,
            )
            work.drop(old_moved, step)
        work.drop(old_edges)
        n_links = edges.count()
        round_no += 1
    if moved is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = moved.groupBy("to").agg(F.min("node").alias("component"))
    return moved.join(smallest, "to").select("node", "component")

"""Broadcast of campaign bridges, behind a size check.

Campaign bridges (campaigns x SKUs x window days) are derived from the
catalog, so they are small; :class:`promolens.plans.analysis.PromoAnalysis`
counts them once per run and enables broadcasting only while they fit under
``PromoConfig.broadcast_max_rows``. Beyond that bound the join is planned
without a hint and Spark shuffles both sides (adaptive execution may still
pick a broadcast from runtime sizes).
"""

from __future__ import annotations

import contextlib
import contextvars

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BROADCAST_BRIDGES = contextvars.ContextVar("broadcast_bridges", default=True)


def small(df: DataFrame, fits: bool) -> DataFrame:
    """Broadcast ``df`` when its measured size passed the bound, else leave the join to shuffle."""
    return F.broadcast(df) if fits else df


def bridge(df: DataFrame) -> DataFrame:
    """Mark a campaign bridge for broadcast when the current run allows it."""
    return F.broadcast(df) if _BROADCAST_BRIDGES.get() else df


@contextlib.contextmanager
def broadcast_bridges(enabled: bool):
    token = _BROADCAST_BRIDGES.set(enabled)
    try:
        yield
    finally:
        _BROADCAST_BRIDGES.reset(token)


def assemble(parts: list[DataFrame], key: str = "campaign_id") -> DataFrame:
    """Side-by-side columns of several tables keyed by ``key``, in one shuffle.

    Instead of a chain of joins (one exchange each), the parts are unioned with
    their other columns null and grouped once by ``key``; every key has at most
    one non-null value per column. A key missing from a part gets nulls there.
    """
    names = list(dict.fromkeys(c for p in parts for c in p.columns if c != key))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    return union.groupBy(key).agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])

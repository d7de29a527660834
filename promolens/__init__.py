"""Promotion analytics on Spark.

Measures one-day retail discount campaigns for all campaigns at once: sales
impact and funding, incrementality, buyer segments and retention, baskets,
stock and lost sales, programme roll-ups and an incrementally refreshed export.
"""

from promolens.config import DEFAULT_CONFIG, PromoConfig

__all__ = ["DEFAULT_CONFIG", "PromoConfig"]

"""Business settings shared by every job.

The analysed country, the store-type token that marks the retailer's own
vertical, the funder token of the growth team, the business time zone and the
evaluation date are parameters rather than constants buried in queries, so one
code base serves other markets and reruns of past evaluations.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class PromoConfig:
    """Settings of one analysis run.

    Windows are inclusive day offsets from the campaign date ``T``.
    """

    as_of: dt.date = dt.date(2026, 10, 15)
    country: str = "MX"
    # Store types containing this token (any case) are the retailer's own vertical.
    vertical_token: str = "turbo"
    # Funders text containing this token (any case) marks growth-team money.
    growth_token: str = "GROWTH DESK"
    # Business time zone as a fixed offset from UTC, in minutes (UTC-06:00, no DST).
    utc_offset_minutes: int = -360

    # Campaign budget from its catalog rows: "max" or "first" (first non-zero in file order).
    budget_rule: str = "max"

    # Days of history behind buyer segments; None looks at the whole history.
    segment_lookback_days: int | None = 120
    segment_active_days: int = 30
    affinity_lookback_days: int = 120
    timeline_window: tuple[int, int] = (-30, 30)
    retention_horizons: tuple[int, ...] = (15, 30, 45, 60)
    retention_include_event_day: bool = False
    new_return_benchmark: float = 20.0
    repeat_horizon_days: int = 60
    cross_sell_lookback_days: int = 60
    top_categories: int = 8
    top_cities: int = 10
    stockpiling_control_size: int = 3000
    stockpiling_window_days: int = 7
    order_mix_lookback_days: int = 180
    lost_sales_lookback_days: int = 30
    freeze_days: int = 90
    force_refresh: bool = False

    # Largest number of rows a computed dimension may have and still be
    # broadcast; beyond it the join shuffles both sides.
    broadcast_max_rows: int = 2_000_000

    def with_(self, **changes) -> "PromoConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = PromoConfig()

# The nine per-campaign analysis sections the export stores.
SECTIONS = (
    "impact",
    "cannibalization",
    "demand_shift",
    "retention",
    "post_demand",
    "cross_basket",
    "stockout",
    "product_analysis",
    "repeat_purchase",
)

"""Event-day impact: sales KPIs, buyer mix, funding, basket and product affinity.

Every function returns one row per due campaign, including campaigns without
sales (zeros), by left-joining its aggregate to the due-campaign table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.joins import assemble, bridge, small
from promolens.functions.exprs import (
    count_where,
    instant_of_local_midnight,
    local_day_of_instant,
    money_sum,
    pct,
    ratio,
)
from promolens.operators.bases import sku_days
from promolens.sources.tables import DISCOUNT_COLUMNS, DISCOUNT_SOURCES


def _for_each_due(due: DataFrame, agg: DataFrame, zeros: dict) -> DataFrame:
    return due.select("campaign_id").join(agg, "campaign_id", "left").fillna(zeros)


def impact_kpis(due: DataFrame, lines: DataFrame) -> DataFrame:
    """GMV, units, discount, buyers, orders, acquisition cost and product ROI per campaign.

    Lines are first reduced to order grain (an order has one buyer), so the
    campaign aggregate needs a single distinct count.
    """
    per_order = lines.groupBy("campaign_id", "order_id").agg(
        F.sum("gmv").alias("gmv"),
        F.sum("units").alias("units"),
        F.sum("discount").alias("discount"),
        F.max("user_id").alias("user_id"),
    )
    agg = per_order.groupBy("campaign_id").agg(
        money_sum("gmv").alias("gmv_total"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units_sold"),
        money_sum("discount").alias("discount_spend"),
        F.countDistinct("user_id").alias("unique_users"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    out = due.select("campaign_id").join(agg, "campaign_id", "left")
    out = out.select(
        "campaign_id",
        F.coalesce("gmv_total", F.lit(0).cast("decimal(38,2)")).alias("gmv_total"),
        F.coalesce("units_sold", F.lit(0).cast("long")).alias("units_sold"),
        F.coalesce("discount_spend", F.lit(0).cast("decimal(38,2)")).alias("discount_spend"),
        F.coalesce("unique_users", F.lit(0).cast("long")).alias("unique_users"),
        F.coalesce("total_orders", F.lit(0).cast("long")).alias("total_orders"),
    )
    return out.withColumn("cac", ratio("discount_spend", "unique_users")).withColumn(
        "product_roi", ratio("gmv_total", "discount_spend")
    )


def user_mix(due: DataFrame, segments: DataFrame) -> DataFrame:
    """Count and share of NEW, EXISTING and REACTIVATED buyers per campaign."""
    seg = F.col("segment")
    agg = segments.groupBy("campaign_id").agg(
        count_where(seg == "NEW").alias("new_users"),
        count_where(seg == "EXISTING").alias("existing_users"),
        count_where(seg == "REACTIVATED").alias("reactivated_users"),
    )
    out = _for_each_due(due, agg, {"new_users": 0, "existing_users": 0, "reactivated_users": 0})
    buyers = F.col("new_users") + F.col("existing_users") + F.col("reactivated_users")
    return out.select(
        "campaign_id",
        buyers.cast("long").alias("buyers"),
        F.col("new_users").cast("long").alias("new_users"),
        F.col("existing_users").cast("long").alias("existing_users"),
        F.col("reactivated_users").cast("long").alias("reactivated_users"),
        pct("new_users", buyers).alias("pct_new"),
        pct("existing_users", buyers).alias("pct_existing"),
        pct("reactivated_users", buyers).alias("pct_reactivated"),
    )


def ledger_on_event_day(ledger: DataFrame, due_dates: DataFrame, offset_minutes: int, lo, hi) -> DataFrame:
    """Ledger rows booked on some campaign's local event day, with that ``local_day``.

    ``lo``/``hi`` are the first and last campaign dates; the instant bounds of
    those local days are pushed down to the ledger scan.
    """
    import datetime as dt

    start = instant_of_local_midnight(lo, offset_minutes)
    end = instant_of_local_midnight(hi + dt.timedelta(days=1), offset_minutes)
    booked = ledger.filter((F.col("discount_ts") >= start) & (F.col("discount_ts") < end)).withColumn(
        "local_day", local_day_of_instant(F.col("discount_ts"), offset_minutes)
    )
    return booked.join(bridge(due_dates), booked["local_day"] == due_dates["campaign_date"], "left_semi")


def funding_split(
    due: DataFrame,
    lines: DataFrame,
    event_ledger: DataFrame,
    growth_token: str,
) -> DataFrame:
    """Growth- and maker-funded spend from ledger bookings on the campaign's local day.

    The campaign's line keys are deduplicated first, so an entry counts once
    per campaign however many lines share its (order, product) key.
    """
    keys = lines.select("campaign_id", "campaign_date", "order_id", "product_ref").distinct()
    matched = event_ledger.join(
        keys,
        (event_ledger["order_id"] == keys["order_id"])
        & (event_ledger["product_ref"] == keys["product_ref"])
        & (event_ledger["local_day"] == keys["campaign_date"]),
    )
    funders = F.lower(F.col("funders"))
    is_growth = funders.contains(growth_token.lower())
    agg = matched.groupBy("campaign_id").agg(
        F.sum(F.when(is_growth, F.col("amount"))).alias("growth_spend"),
        F.sum(F.when(F.col("funders").isNotNull() & ~is_growth, F.col("amount"))).alias("maker_spend"),
    )
    out = due.select("campaign_id").join(agg, "campaign_id", "left")
    return out.select(
        "campaign_id",
        F.coalesce("growth_spend", F.lit(0)).cast("decimal(38,2)").alias("growth_spend"),
        F.coalesce("maker_spend", F.lit(0)).cast("decimal(38,2)").alias("maker_spend"),
    )


def discount_breakdown(due: DataFrame, lines: DataFrame) -> DataFrame:
    """Event-day discount per funding source column, and their total."""
    sums = [money_sum(F.coalesce(F.col(c), F.lit(0))).alias(s) for c, s in zip(DISCOUNT_COLUMNS, DISCOUNT_SOURCES)]
    agg = lines.groupBy("campaign_id").agg(*sums)
    out = due.select("campaign_id").join(agg, "campaign_id", "left")
    cols = [F.coalesce(F.col(s), F.lit(0)).cast("decimal(38,2)").alias(s) for s in DISCOUNT_SOURCES]
    out = out.select("campaign_id", *cols)
    total = None
    for s in DISCOUNT_SOURCES:
        total = F.col(s) if total is None else total + F.col(s)
    return out.withColumn("total", total.cast("decimal(38,2)"))


def funding_split_by_source(breakdown: DataFrame) -> DataFrame:
    """Column-based funding: growth is platform + shrinkage, maker the other five sources."""
    growth = F.col("platform") + F.col("shrinkage")
    maker = F.col("makers") + F.col("commercial") + F.col("partners") + F.col("blackbox") + F.col("monetization")
    return breakdown.select(
        "campaign_id",
        growth.cast("decimal(38,2)").alias("growth_spend"),
        maker.cast("decimal(38,2)").alias("maker_spend"),
        (growth + maker).cast("decimal(38,2)").alias("total"),
    )


def budget_burn(campaigns: DataFrame, funding: DataFrame, kpis: DataFrame) -> DataFrame:
    """Growth and maker spend as a share of their budgets and of total discount (uncapped)."""
    j = (
        kpis.select("campaign_id", "discount_spend")
        .join(funding, "campaign_id")
        .join(campaigns.select("campaign_id", "budget_growth", "budget_maker"), "campaign_id", "left")
    )
    return j.select(
        "campaign_id",
        pct("growth_spend", "budget_growth").alias("growth_budget_pct"),
        pct("maker_spend", "budget_maker").alias("maker_budget_pct"),
        pct("growth_spend", "discount_spend").alias("growth_share_pct"),
        pct("maker_spend", "discount_spend").alias("maker_share_pct"),
    )


def basket_lift(due: DataFrame, basket: DataFrame, kpis: DataFrame) -> DataFrame:
    """Companion and full-basket GMV of campaign orders, orders with a companion, basket ROI."""
    comp = F.col("is_companion")
    per_order = basket.groupBy("campaign_id", "order_id").agg(
        F.sum("gmv").alias("gmv"),
        F.sum(F.when(comp, F.col("gmv"))).alias("companion_gmv"),
        F.max(comp.cast("int")).alias("has_companion"),
    )
    agg = per_order.groupBy("campaign_id").agg(
        money_sum("gmv").alias("full_basket_gmv"),
        money_sum("companion_gmv").alias("companion_gmv"),
        F.sum("has_companion").cast("long").alias("orders_with_companion"),
    )
    j = kpis.join(agg, "campaign_id", "left").join(due.select("campaign_id"), "campaign_id", "left_semi")
    j = j.select(
        "campaign_id",
        "gmv_total",
        "discount_spend",
        "total_orders",
        "product_roi",
        F.coalesce("full_basket_gmv", F.lit(0)).cast("decimal(38,2)").alias("full_basket_gmv"),
        F.coalesce("companion_gmv", F.lit(0)).cast("decimal(38,2)").alias("companion_gmv"),
        F.coalesce("orders_with_companion", F.lit(0)).cast("long").alias("orders_with_companion"),
    )
    basket_roi = ratio("full_basket_gmv", "discount_spend")
    return j.select(
        "campaign_id",
        "full_basket_gmv",
        "companion_gmv",
        "orders_with_companion",
        pct("companion_gmv", "gmv_total").alias("basket_uplift_pct"),
        pct("orders_with_companion", "total_orders").alias("companion_order_pct"),
        basket_roi.alias("basket_roi"),
        pct(basket_roi - F.col("product_roi"), "product_roi").alias("roi_uplift_pct"),
    )


def product_affinity(
    due: DataFrame,
    buyers: DataFrame,
    sales: DataFrame,
    orders: DataFrame,
    due_skus: DataFrame,
    lookback: int,
    buyers_fit: bool = False,
) -> DataFrame:
    """Buyers by earlier orders of the campaign's SKUs: new to product, occasional, frequent.

    Earlier orders are distinct orders with a campaign-SKU sales line dated in
    ``[T-lookback, T-1]`` whose in-country header (any store type) belongs to
    the buyer and falls in the same window.
    """
    window = sku_days(due_skus, -lookback, -1)
    prior = (
        sales.join(
            bridge(window),
            (sales["sku"] == window["sku"]) & (sales["order_date"] == window["day"]),
        )
        .select("campaign_id", "campaign_date", "order_id")
        .distinct()
    )
    with_user = prior.join(orders, "order_id").filter(
        (F.col("order_day") >= F.date_sub("campaign_date", lookback)) & (F.col("order_day") < F.col("campaign_date"))
    )
    per_buyer = (
        with_user.join(small(buyers.select("campaign_id", "user_id"), buyers_fit), ["campaign_id", "user_id"], "left_semi")
        .groupBy("campaign_id", "user_id")
        .agg(F.count(F.lit(1)).alias("prior_orders"))
    )
    classified = buyers.select("campaign_id", "user_id").join(per_buyer, ["campaign_id", "user_id"], "left")
    n = F.coalesce(F.col("prior_orders"), F.lit(0))
    agg = classified.groupBy("campaign_id").agg(
        count_where(n == 0).alias("new_to_product"),
        count_where((n >= 1) & (n <= 2)).alias("occasional"),
        count_where(n >= 3).alias("frequent"),
    )
    out = _for_each_due(due, agg, {"new_to_product": 0, "occasional": 0, "frequent": 0})
    total = F.col("new_to_product") + F.col("occasional") + F.col("frequent")
    return out.select(
        "campaign_id",
        F.col("new_to_product").cast("long").alias("new_to_product"),
        F.col("occasional").cast("long").alias("occasional"),
        F.col("frequent").cast("long").alias("frequent"),
        pct("new_to_product", total).alias("pct_new_to_product"),
        pct("occasional", total).alias("pct_occasional"),
        pct("frequent", total).alias("pct_frequent"),
    )


IMPACT_SECTION_COLUMNS = (
    "campaign_id",
    "gmv_total",
    "units_sold",
    "discount_spend",
    "unique_users",
    "total_orders",
    "cac",
    "product_roi",
    "growth_spend",
    "maker_spend",
    "new_users",
    "existing_users",
    "reactivated_users",
    "companion_gmv",
    "full_basket_gmv",
    "basket_uplift_pct",
    "orders_with_companion",
    "companion_order_pct",
    "basket_roi",
    "new_to_product",
    "occasional",
    "frequent",
)


def impact_section(
    kpis: DataFrame, funding: DataFrame, mix: DataFrame, basket: DataFrame, affinity: DataFrame
) -> DataFrame:
    """The stored impact analysis: KPIs, funding, buyer mix, basket and affinity in one row."""
    parts = [
        kpis,
        funding.select("campaign_id", "growth_spend", "maker_spend"),
        mix.select("campaign_id", "new_users", "existing_users", "reactivated_users"),
        basket.select(
            "campaign_id", "companion_gmv", "full_basket_gmv", "basket_uplift_pct", "orders_with_companion",
            "companion_order_pct", "basket_roi",
        ),
        affinity.select("campaign_id", "new_to_product", "occasional", "frequent"),
    ]
    return assemble(parts).select(*IMPACT_SECTION_COLUMNS)

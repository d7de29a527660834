"""Shared bases: the fact scans that every analysis builds on.

* ``sales_lines``: in-country order lines that count to GMV, with total discount.
* ``order_directory``: one row per in-country order header (copies collapsed).
* ``user_days``: distinct orders per (user, local day), overall and in-vertical.
  Per user it has at most one row per day, so a user with thousands of orders
  cannot skew the joins on ``user_id`` that retention and segments need.
* ``campaign_lines``: event-day lines of each campaign's SKUs with their buyer.
* ``daily_timeline``: sales per campaign and day offset around the event.
* ``basket_lines``: every event-day line of a campaign order, flagged companion.

Campaign bridges are tiny; they are joined on (sku, day) equality after
exploding each campaign into the days of its window, so the planner never needs
a range join against a fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.joins import bridge
from promolens.functions.exprs import nz
from promolens.sources.tables import DISCOUNT_COLUMNS

SALES_COLUMNS = (
    "order_id",
    "sku",
    "product_ref",
    "warehouse_id",
    "order_date",
    "gmv",
    "units",
    "product_name",
    "brand",
    "category",
)


def total_discount() -> F.Column:
    total = None
    for c in DISCOUNT_COLUMNS:
        term = nz(F.col(c))
        total = term if total is None else total + term
    return total.cast("decimal(38,2)")


def sales_lines(order_lines: DataFrame, country: str, keep_sources: bool = True) -> DataFrame:
    """In-country lines counting to GMV, plus ``discount`` and ``is_discounted``.

    Nothing is deduplicated: repeated stored rows stay repeated. The seven
    discount source columns are kept unless ``keep_sources`` is false.
    """
    extra = list(DISCOUNT_COLUMNS) if keep_sources else []
    return (
        order_lines.filter((F.col("country") == country) & (F.col("counts_to_gmv") == F.lit(True)))
        .select(*SALES_COLUMNS, *extra, total_discount().alias("discount"))
        .withColumn("is_discounted", F.col("discount") > 0)
    )


def order_directory(order_headers: DataFrame, country: str, vertical_token: str) -> DataFrame:
    """One row per in-country order: ``order_id, user_id, order_day, in_vertical``.

    Header rows that share an ``order_id`` are copies, so keeping one per id is
    exact. ``in_vertical`` marks the retailer's own stores (store type
    containing the token in any case; a null store type is not).
    """
    return (
        order_headers.filter(F.col("country") == country)
        .select(
            "order_id",
            "user_id",
            F.to_date("order_ts").alias("order_day"),
            F.coalesce(F.lower(F.col("store_type")).contains(vertical_token.lower()), F.lit(False)).alias(
                "in_vertical"
            ),
            (F.col("order_ts") == F.to_date("order_ts").cast("timestamp_ntz")).alias("at_midnight"),
        )
        .dropDuplicates(["order_id"])
    )


def user_days(orders: DataFrame) -> DataFrame:
    """Distinct orders per known user and local day.

    ``n_orders`` counts all in-country orders, ``n_vertical`` the in-vertical
    ones and ``n_vertical_late`` the in-vertical ones placed after midnight.
    """
    vertical = F.col("in_vertical")
    return (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "order_day")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count(F.when(vertical, F.lit(1))).alias("n_vertical"),
            F.count(F.when(vertical & ~F.col("at_midnight"), F.lit(1))).alias("n_vertical_late"),
        )
    )


def sku_days(campaign_skus: DataFrame, lo: int, hi: int) -> DataFrame:
    """Each campaign SKU exploded into the days ``T+lo .. T+hi``: ``campaign_id, sku, day, day_index``."""
    return campaign_skus.select(
        "campaign_id",
        "campaign_date",
        "sku",
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day_index"),
    ).withColumn("day", F.date_add("campaign_date", F.col("day_index")))


def campaign_days(campaigns: DataFrame, lo: int, hi: int) -> DataFrame:
    """Each campaign exploded into the days ``T+lo .. T+hi``: ``campaign_id, day, day_index``."""
    return campaigns.select(
        "campaign_id",
        "campaign_date",
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day_index"),
    ).withColumn("day", F.date_add("campaign_date", F.col("day_index")))


def date_bounds(col: str, lo: dt.date, hi: dt.date) -> F.Column:
    """Literal bounds that Spark pushes down to the Parquet scan."""
    return F.col(col).between(F.lit(lo), F.lit(hi))


def campaign_lines(
    sales: DataFrame,
    orders: DataFrame,
    due_skus: DataFrame,
    due_dates: DataFrame,
) -> DataFrame:
    """Event-day lines of each due campaign's SKUs with the buyer of the same-day order.

    ``due_skus`` and ``due_dates`` are small broadcast bridges. A line in two
    campaigns appears under both; a line without a same-day header keeps a
    null user and still counts toward sales.
    """
    lines = sales.join(
        bridge(due_skus),
        (sales["sku"] == due_skus["sku"]) & (sales["order_date"] == due_skus["campaign_date"]),
    ).select(
        due_skus["campaign_id"],
        due_skus["campaign_date"],
        sales["order_id"],
        sales["sku"],
        "product_ref",
        "warehouse_id",
        "gmv",
        "units",
        "discount",
        "product_name",
        "brand",
        "category",
        *DISCOUNT_COLUMNS,
    )
    event_orders = orders.join(
        bridge(due_dates), orders["order_day"] == due_dates["campaign_date"], "left_semi"
    ).select("order_id", F.col("order_day").alias("header_day"), "user_id")
    joined = lines.join(
        event_orders,
        (lines["order_id"] == event_orders["order_id"]) & (lines["campaign_date"] == event_orders["header_day"]),
        "left",
    )
    return joined.select(
        "campaign_id",
        "campaign_date",
        lines["order_id"],
        "sku",
        "product_ref",
        "warehouse_id",
        "gmv",
        "units",
        "discount",
        "product_name",
        "brand",
        "category",
        "user_id",
        *DISCOUNT_COLUMNS,
    )


def campaign_buyers(lines: DataFrame) -> DataFrame:
    """Distinct known buyers per campaign: ``campaign_id, campaign_date, user_id``."""
    return (
        lines.filter(F.col("user_id").isNotNull()).select("campaign_id", "campaign_date", "user_id").distinct()
    )


def buyer_segments(buyers: DataFrame, days: DataFrame, lookback: int | None, active: int) -> DataFrame:
    """NEW, EXISTING or REACTIVATED per campaign buyer from in-vertical orders before ``T``.

    First and last in-vertical order day in ``[T-lookback, T-1]`` (all earlier
    days when ``lookback`` is None); NEW without any, EXISTING if the last is
    on or after ``T-active``, else REACTIVATED.
    """
    history = days.filter(F.col("n_vertical") > 0).select(
        F.col("user_id").alias("h_user"), F.col("order_day").alias("h_day")
    )
    cond = (F.col("user_id") == F.col("h_user")) & (F.col("h_day") < F.col("campaign_date"))
    if lookback is not None:
        cond = cond & (F.col("h_day") >= F.date_sub(F.col("campaign_date"), lookback))
    joined = buyers.select("campaign_id", "campaign_date", "user_id").join(history, cond, "left").select(
        "campaign_id", "campaign_date", "user_id", F.col("h_day").alias("order_day")
    )
    agg = joined.groupBy("campaign_id", "campaign_date", "user_id").agg(
        F.min("order_day").alias("first_order_date"), F.max("order_day").alias("last_order_date")
    )
    segment = (
        F.when(F.col("last_order_date").isNull(), F.lit("NEW"))
        .when(F.col("last_order_date") >= F.date_sub("campaign_date", active), F.lit("EXISTING"))
        .otherwise(F.lit("REACTIVATED"))
    )
    return agg.select(
        "campaign_id", "user_id", "first_order_date", "last_order_date", segment.alias("segment"), "campaign_date"
    )


def daily_timeline(
    sales: DataFrame,
    orders: DataFrame,
    window_days: DataFrame,
) -> DataFrame:
    """Sales per campaign and day offset over the window; days without sales have no row.

    ``window_days`` is :func:`sku_days` over the window. Lines are reduced to
    order grain before the header join, so only one distinct count (users)
    remains and no row expansion is needed.
    """
    per_order = (
        sales.join(
            bridge(window_days),
            (sales["sku"] == window_days["sku"]) & (sales["order_date"] == window_days["day"]),
        )
        .groupBy("campaign_id", "day_index", "day", "order_id")
        .agg(F.sum("gmv").alias("gmv"), F.sum("units").alias("units"))
    )
    with_user = per_order.join(orders.select("order_id", "user_id"), "order_id", "left")
    return with_user.groupBy("campaign_id", "day_index", "day").agg(
        F.sum("gmv").cast("decimal(38,2)").alias("gmv"),
        F.sum("units").cast("long").alias("units"),
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("user_id").alias("users"),
    ).select(
        "campaign_id",
        F.col("day_index").cast("int").alias("day_index"),
        "day",
        "gmv",
        "units",
        "orders",
        "users",
    )


def basket_lines(sales: DataFrame, lines: DataFrame, due_skus: DataFrame, due_dates: DataFrame) -> DataFrame:
    """All event-day sales lines of each campaign's orders, flagged ``is_companion``.

    A companion line is one whose SKU is not promoted by this campaign; a SKU
    promoted by another campaign still counts as companion here.
    """
    orders = lines.select("campaign_id", "campaign_date", "order_id").distinct()
    day_lines = sales.join(
        bridge(due_dates), sales["order_date"] == due_dates["campaign_date"], "left_semi"
    ).select(
        F.col("order_id").alias("l_order"), F.col("order_date").alias("l_date"), "sku", "gmv", "units", "category"
    )
    basket = orders.join(
        day_lines, (F.col("order_id") == F.col("l_order")) & (F.col("campaign_date") == F.col("l_date"))
    ).select("campaign_id", "campaign_date", "order_id", "sku", "gmv", "units", "category")
    promoted = due_skus.select("campaign_id", "sku", F.lit(True).alias("promoted"))
    return basket.join(bridge(promoted), ["campaign_id", "sku"], "left").select(
        "campaign_id",
        "campaign_date",
        "order_id",
        "sku",
        "gmv",
        "units",
        "category",
        F.col("promoted").isNull().alias("is_companion"),
    )


# 2^14 registers: a standard error of 0.8 % after any number of merges; small counts are nearly exact.
_SKETCH_LOG2 = 14


def sku_day_reach(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales of each SKU and day with HyperLogLog sketches of its orders and buyers.

    The sketches merge, so the reach of any set of SKUs and days comes from this table alone.
    """
    with_user = sales.select("sku", "order_date", "order_id", "gmv", "units").join(
        orders.select("order_id", "user_id"), "order_id", "left")
    return with_user.groupBy("sku", "order_date").agg(
        F.sum("gmv").alias("gmv"),
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("n_lines"),
        F.hll_sketch_agg("order_id", _SKETCH_LOG2).alias("order_sketch"),
        F.hll_sketch_agg("user_id", _SKETCH_LOG2).alias("user_sketch"),
    )


def approx_daily_reach(reach: DataFrame, window_days: DataFrame) -> DataFrame:
    """The daily timeline with estimates of distinct orders and users, merged from :func:`sku_day_reach`.

    Estimates are capped by the row count of the lines behind them.
    """
    days = reach.join(
        bridge(window_days), (reach["sku"] == window_days["sku"]) & (reach["order_date"] == window_days["day"]))
    agg = days.groupBy("campaign_id", "day_index").agg(
        F.sum("gmv").cast("decimal(38,2)").alias("gmv"),
        F.sum("units").cast("long").alias("units"),
        F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias("approx_users"),
        F.sum("n_lines").alias("n_lines"),
    )
    return agg.select(
        "campaign_id",
        F.col("day_index").cast("int").alias("day_index"),
        "gmv",
        "units",
        F.least("approx_orders", "n_lines").cast("long").alias("approx_orders"),
        F.least("approx_users", "n_lines").cast("long").alias("approx_users"),
    )

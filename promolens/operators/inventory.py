"""Products and inventory: product performance, stock positions, stockouts, lost sales.

Order capacity of a warehouse over a window (distinct orders) is computed from
a small warehouse-day count table plus an exact correction for the few orders
whose lines carry two dates, so a 180-day window per campaign never replicates
order rows once per overlapping campaign.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.joins import bridge
from promolens.functions.exprs import cents, count_where, dbl, div_round_half_up, floor_div, money_sum, nz, pct, ratio
from promolens.operators.bases import campaign_days, sku_days


def product_performance(lines: DataFrame) -> DataFrame:
    """Per campaign and sold SKU: attributes, sales, discount, warehouses, price, depth, rank."""
    disc = F.col("discount") > 0
    agg = lines.groupBy("campaign_id", "sku").agg(
        F.max("product_name").alias("product_name"),
        F.max("brand").alias("brand"),
        F.max("category").alias("category"),
        F.sum("gmv").cast("decimal(38,2)").alias("gmv"),
        F.sum("units").cast("long").alias("units"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("discount").cast("decimal(38,2)").alias("discount"),
        F.countDistinct("warehouse_id").alias("warehouses_sold"),
        F.countDistinct(F.when(disc, F.col("order_id"))).alias("discounted_orders"),
        F.sum(F.when(disc, F.col("discount"))).alias("disc_line_discount"),
        F.sum(F.when(disc, F.col("gmv"))).alias("disc_line_gmv"),
    )
    units = F.col("units")
    avg_price = F.when(units != 0, (div_round_half_up(cents("gmv"), units) / 100).cast("decimal(38,2)"))
    depth = F.when(
        F.col("disc_line_gmv") > 0,
        div_round_half_up(cents("disc_line_discount") * 1000, cents("disc_line_gmv")) / 10.0,
    ).otherwise(F.lit(0.0))
    rank = Window.partitionBy("campaign_id").orderBy(F.col("gmv").desc_nulls_last(), F.col("sku"))
    return agg.select(
        "campaign_id",
        "sku",
        "product_name",
        "brand",
        "category",
        "gmv",
        "units",
        "orders",
        "discount",
        "warehouses_sold",
        avg_price.alias("avg_price"),
        pct("discount", "gmv").alias("discount_pct"),
        "discounted_orders",
        depth.alias("discounted_depth_pct"),
        F.row_number().over(rank).cast("int").alias("gmv_rank"),
        (pct("discount", "gmv") > 40).alias("high_discount"),
    )


STOCK_DAYS = {"opening": -1, "closing": 0, "next_day": 1, "week_later": 7}


def stock_around_event(
    inventory: DataFrame, due_skus: DataFrame, country: str, lo: dt.date, hi: dt.date
) -> DataFrame:
    """Stock of each campaign SKU and warehouse on the days of ``STOCK_DAYS``, side by side, from one scan.

    Snapshots of one day add up (repeats included) and null stock counts as 0; a day without any
    snapshot is null. ``had_stock`` says whether a snapshot at ``T-1`` showed any. ``lo``/``hi`` bound the
    snapshot dates for the scan.
    """
    window = sku_days(due_skus, min(STOCK_DAYS.values()), max(STOCK_DAYS.values())).filter(
        F.col("day_index").isin(*STOCK_DAYS.values())
    )
    snaps = inventory.filter((F.col("country") == country) & F.col("snapshot_date").between(lo, hi))
    joined = snaps.join(
        bridge(window),
        (snaps["sku"] == window["sku"]) & (snaps["snapshot_date"] == window["day"]),
    ).select("campaign_id", "warehouse_id", window["sku"], "day_index", "on_hand")
    off = F.col("day_index")
    return joined.groupBy("campaign_id", "warehouse_id", "sku").agg(
        *[F.sum(F.when(off == day, nz("on_hand"))).cast("long").alias(name) for name, day in STOCK_DAYS.items()],
        (count_where((off == -1) & (F.col("on_hand") > 0)) > 0).alias("had_stock"),
    )


def stock_positions(stock: DataFrame, warehouses: DataFrame, broadcast_warehouses: bool = True) -> DataFrame:
    """Opening (``T-1``), closing (``T``) and next-day (``T+1``) stock per campaign, active warehouse and SKU.

    ``stock`` is :func:`stock_around_event`; missing days count as 0.
    """
    days = ("opening", "closing", "next_day")
    wh = warehouses.select("campaign_id", "warehouse_id")
    seen = stock.filter(F.coalesce(*days).isNotNull())
    return seen.join(bridge(wh) if broadcast_warehouses else wh, ["campaign_id", "warehouse_id"]).select(
        "campaign_id",
        "warehouse_id",
        "sku",
        *[nz(day).alias(day) for day in days],
        F.col("opening").isNotNull().alias("has_opening_row"),
        F.col("closing").isNotNull().alias("has_closing_row"),
    )


def product_stock(perf: DataFrame, positions: DataFrame) -> DataFrame:
    """Per sold SKU: opening and closing stock, stocked warehouses, sell-through and a risk band."""
    stock = positions.groupBy("campaign_id", "sku").agg(
        F.sum("opening").alias("opening"),
        F.sum("closing").alias("closing"),
        count_where(F.col("opening") > 0).alias("warehouses_with_stock"),
    )
    j = perf.select("campaign_id", "sku", "units").join(stock, ["campaign_id", "sku"], "left")
    j = j.fillna(0, ["opening", "closing", "warehouses_with_stock"])
    opening = F.col("opening")
    sell = (
        F.when(opening > 0, 100.0 * dbl("units") / dbl(opening))
        .when(F.col("units") > 0, F.lit(100.0))
        .otherwise(F.lit(0.0))
    )
    band = F.when(sell > 80, F.lit("stockout_risk")).when(sell <= 40, F.lit("surplus")).otherwise(F.lit("balanced"))
    return j.select(
        "campaign_id",
        "sku",
        "units",
        F.col("opening").cast("long").alias("opening"),
        F.col("closing").cast("long").alias("closing"),
        F.col("warehouses_with_stock").cast("long").alias("warehouses_with_stock"),
        sell.alias("sell_through_pct"),
        band.alias("band"),
    )


def product_summary(due: DataFrame, perf: DataFrame) -> DataFrame:
    """Products sold, GMV, units and the GMV-weighted discount percentage (rounded, exact)."""
    positive = F.col("gmv") > 0
    agg = perf.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("products"),
        money_sum("gmv").alias("gmv"),
        F.sum("units").alias("units"),
        F.sum(F.when(positive, F.col("discount"))).alias("weighted_discount"),
    )
    out = due.select("campaign_id").join(agg, "campaign_id", "left")
    gmv = F.coalesce(F.col("gmv"), F.lit(0)).cast("decimal(38,2)")
    weighted = F.when(
        gmv > 0,
        div_round_half_up(cents(F.coalesce(F.col("weighted_discount"), F.lit(0))) * 100, cents(gmv)),
    ).otherwise(F.lit(0))
    return out.select(
        "campaign_id",
        F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products"),
        gmv.alias("gmv"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
        weighted.cast("int").alias("weighted_discount_pct"),
    )


def stockout_summary(due: DataFrame, positions: DataFrame, kpis: DataFrame) -> DataFrame:
    """Stocked and sold-out pairs, next-day empties and sell-through per campaign."""
    stocked = F.col("opening") > 0
    sold_out = stocked & (F.col("closing") <= 0)
    agg = positions.groupBy("campaign_id").agg(
        F.countDistinct("warehouse_id").alias("warehouses"),
        F.countDistinct(F.when(stocked, F.col("warehouse_id"))).alias("warehouses_with_stock"),
        F.sum("opening").alias("total_opening"),
        F.sum("closing").alias("total_closing"),
        count_where(stocked).alias("stocked_pairs"),
        count_where(sold_out).alias("sold_out_pairs"),
        F.countDistinct(F.when(sold_out, F.col("warehouse_id"))).alias("warehouses_with_stockout"),
        F.countDistinct("sku").alias("products"),
        F.countDistinct(F.when(stocked & (F.col("next_day") <= 0), F.col("sku"))).alias("soldout_skus_next_day"),
    )
    counts = [
        "warehouses",
        "warehouses_with_stock",
        "total_opening",
        "total_closing",
        "stocked_pairs",
        "sold_out_pairs",
        "warehouses_with_stockout",
        "products",
        "soldout_skus_next_day",
    ]
    out = (
        due.select("campaign_id")
        .join(agg, "campaign_id", "left")
        .fillna(0, counts)
        .join(kpis.select("campaign_id", "units_sold"), "campaign_id", "left")
    )
    sell = pct("units_sold", "total_opening")
    band = F.when(sell > 50, F.lit("high")).when(sell > 25, F.lit("moderate")).otherwise(F.lit("low"))
    return out.select(
        "campaign_id",
        *[F.col(c).cast("long").alias(c) for c in counts],
        F.coalesce(F.col("units_sold"), F.lit(0)).cast("long").alias("units_sold"),
        sell.alias("sell_through_pct"),
        band.alias("band"),
    )


def warehouse_order_days(sales: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Orders per warehouse by line date and the order's previous date there.

    Returns ``warehouse_id, day, previous, n``. Most orders have one date and a
    null ``previous``; one whose lines carry several dates is counted under each
    of them. This small table answers any window exactly, see
    :func:`window_capacity`, after one aggregation over the lines.
    """
    per_order = (
        sales.filter(F.col("order_date").between(lo, hi))
        .groupBy("warehouse_id", "order_id")
        .agg(F.sort_array(F.collect_set("order_date")).alias("dates"))
    )
    steps = F.transform("dates", lambda day, i: F.struct(day.alias("day"), F.get("dates", i - 1).alias("previous")))
    return (
        per_order.select("warehouse_id", F.inline(steps))
        .groupBy("warehouse_id", "day", "previous")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def window_capacity(due: DataFrame, order_days: DataFrame, lo: int, hi: int) -> DataFrame:
    """Exact distinct orders per campaign and warehouse with a date in ``[T+lo, T+hi]``.

    An order counts at its first date inside the window: the one whose previous
    date is missing or lies before the window.
    """
    days = campaign_days(due, lo, hi).select("campaign_id", "campaign_date", "day")
    first_inside = F.col("previous").isNull() | (F.col("previous") < F.date_add("campaign_date", lo))
    return (
        order_days.join(bridge(days), "day")
        .filter(first_inside)
        .groupBy("campaign_id", "warehouse_id")
        .agg(F.sum("n").alias("capacity"))
    )


def stockout_order_mix(due: DataFrame, positions: DataFrame, weights: DataFrame) -> DataFrame:
    """Share of recent order volume in warehouses that sold out a campaign SKU, and in fully covered ones.

    ``weights`` is :func:`window_capacity` over ``[T-180, T-1]`` for every
    warehouse; ``positions`` are nationwide stock positions.
    """
    considered = positions.filter(F.col("has_opening_row") | F.col("has_closing_row"))
    status = considered.groupBy("campaign_id", "warehouse_id").agg(
        F.max(((F.col("opening") > 0) & (F.col("closing") <= 0)).cast("int")).alias("affected")
    )
    w = weights.join(status, ["campaign_id", "warehouse_id"], "left")
    agg = w.groupBy("campaign_id").agg(
        F.sum("capacity").alias("total"),
        F.coalesce(F.sum(F.when(F.col("affected") == 1, F.col("capacity"))), F.lit(0)).alias("affected_w"),
        F.coalesce(F.sum(F.when(F.col("affected") == 0, F.col("capacity"))), F.lit(0)).alias("covered_w"),
    )
    out = due.select("campaign_id").join(agg, "campaign_id", "left").fillna(0)
    total = F.col("total")

    def share(col: str) -> F.Column:
        return F.when(total > 0, div_round_half_up(F.col(col) * 10000, total) / 100.0).otherwise(F.lit(0.0))

    return out.select("campaign_id", share("affected_w").alias("affected_pct"), share("covered_w").alias(
        "full_coverage_pct"
    ))


def city_stock(positions: DataFrame, warehouses: DataFrame, k: int) -> DataFrame:
    """Top ``k`` cities by opening stock of campaign SKUs, with change and band."""
    j = positions.join(warehouses.select("campaign_id", "warehouse_id", "city"), ["campaign_id", "warehouse_id"])
    agg = j.groupBy("campaign_id", "city").agg(
        F.countDistinct("warehouse_id").alias("warehouses"),
        F.sum("opening").cast("long").alias("stock_before"),
        F.sum("closing").cast("long").alias("stock_after"),
        F.sum("next_day").cast("long").alias("stock_day_after"),
    )
    rank = Window.partitionBy("campaign_id").orderBy(F.col("stock_before").desc(), F.col("city"))
    top = agg.filter(F.col("stock_before") > 0).withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= k)
    change = 100.0 * (dbl("stock_after") - dbl("stock_before")) / dbl("stock_before")
    band = F.when(change < -20, F.lit("critical")).when(change < 0, F.lit("declining")).otherwise(F.lit("stable"))
    return top.select(
        "campaign_id",
        F.col("rank").cast("int").alias("rank"),
        "city",
        F.col("warehouses").cast("long").alias("warehouses"),
        "stock_before",
        "stock_after",
        "stock_day_after",
        change.alias("change_pct"),
        band.alias("band"),
    )


def live_stock(due: DataFrame, lots: DataFrame, due_skus: DataFrame, as_of: dt.date) -> DataFrame:
    """Sellable stock of the campaign's SKUs in undeleted, unexpired lots (stock - reserved, unclamped)."""
    cutoff = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    live = lots.filter(
        ~F.coalesce(F.col("is_deleted"), F.lit(False)) & (F.col("expires_at").isNull() | (F.col("expires_at") > cutoff))
    )
    j = live.join(bridge(due_skus.select("campaign_id", "sku")), "sku")
    agg = j.groupBy("campaign_id").agg(
        F.sum(F.coalesce(F.col("stock"), F.lit(0)) - F.coalesce(F.col("reserved"), F.lit(0))).alias("live_stock"),
        F.count(F.lit(1)).alias("lots"),
    )
    out = due.select("campaign_id").join(agg, "campaign_id", "left").fillna(0)
    return out.select(
        "campaign_id", F.col("live_stock").cast("long").alias("live_stock"), F.col("lots").cast("long").alias("lots")
    )


def operational_coverage(due: DataFrame, perf: DataFrame, stockout: DataFrame) -> DataFrame:
    """The most warehouses any one SKU sold from, as a share of warehouses with opening stock."""
    top = perf.groupBy("campaign_id").agg(F.max("warehouses_sold").alias("max_warehouses_sold"))
    out = (
        due.select("campaign_id")
        .join(top, "campaign_id", "left")
        .fillna(0)
        .join(stockout.select("campaign_id", "warehouses_with_stock"), "campaign_id", "left")
    )
    return out.select(
        "campaign_id",
        F.col("max_warehouses_sold").cast("long").alias("max_warehouses_sold"),
        pct("max_warehouses_sold", "warehouses_with_stock").alias("coverage_pct"),
    )


def lost_sales(
    due: DataFrame,
    capacity: DataFrame,
    warehouses: DataFrame,
    opening_stock: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """GMV lost in active warehouses without campaign stock the day before.

    ``capacity`` is :func:`window_capacity` over ``[T-30, T-1]``;
    ``opening_stock`` lists (campaign, warehouse) with a campaign-SKU snapshot
    at ``T-1`` holding stock. Conversion is campaign orders over stocked
    capacity; lost GMV applies it and the mean order value to unstocked capacity.
    """
    considered = capacity.join(warehouses.select("campaign_id", "warehouse_id"), ["campaign_id", "warehouse_id"])
    flagged = considered.join(
        opening_stock.withColumn("stocked", F.lit(True)), ["campaign_id", "warehouse_id"], "left"
    ).withColumn("stocked", F.coalesce(F.col("stocked"), F.lit(False)))
    sold = lines.groupBy("campaign_id", "warehouse_id").agg(
        F.countDistinct("order_id").alias("orders"), F.sum("gmv").alias("gmv")
    )
    j = flagged.join(sold, ["campaign_id", "warehouse_id"], "left")
    st = F.col("stocked")
    agg = j.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("active_warehouses"),
        count_where(st).alias("stocked_warehouses"),
        count_where(~st).alias("unstocked_warehouses"),
        F.coalesce(F.sum(F.when(st, F.col("capacity"))), F.lit(0)).alias("stocked_capacity"),
        F.coalesce(F.sum(F.when(~st, F.col("capacity"))), F.lit(0)).alias("unstocked_capacity"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("campaign_orders"),
        money_sum("gmv").alias("campaign_gmv"),
    )
    counts = [
        "active_warehouses",
        "stocked_warehouses",
        "unstocked_warehouses",
        "stocked_capacity",
        "unstocked_capacity",
        "campaign_orders",
    ]
    out = due.select("campaign_id").join(agg, "campaign_id", "left").fillna(0, counts)
    conversion = ratio("campaign_orders", "stocked_capacity")
    aov = ratio("campaign_gmv", "campaign_orders")
    return out.select(
        "campaign_id",
        *[F.col(c).cast("long").alias(c) for c in counts],
        F.coalesce(F.col("campaign_gmv"), F.lit(0)).cast("decimal(38,2)").alias("campaign_gmv"),
        (conversion * 100.0).alias("conversion_pct"),
        (dbl("unstocked_capacity") * conversion * aov).alias("lost_gmv"),
    )


def opening_stock_warehouses(stock: DataFrame) -> DataFrame:
    """(campaign, warehouse) pairs with a campaign-SKU snapshot at ``T-1`` holding stock."""
    return stock.filter("had_stock").select("campaign_id", "warehouse_id").distinct()


def days_of_inventory(due: DataFrame, stock: DataFrame, timeline: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Days of stock cover at ``T-1`` and ``T+7`` at the ``[-14,-2]`` daily sales rate.

    ``stock`` is :func:`stock_around_event`. The rate and both results are rounded half up to one decimal
    exactly, in integers (tenths of a unit).
    """
    stock = (
        stock.join(warehouses.select("campaign_id", "warehouse_id"), ["campaign_id", "warehouse_id"])
        .groupBy("campaign_id")
        .agg(F.sum("opening").alias("stock_pre"), F.sum("week_later").alias("stock_post"))
    )
    rate = (
        timeline.filter(F.col("day_index").between(-14, -2))
        .groupBy("campaign_id")
        .agg(F.sum("units").alias("u"), F.count(F.lit(1)).alias("d"))
        .select("campaign_id", div_round_half_up(F.col("u") * 10, F.col("d")).alias("tenths"))
    )
    out = due.select("campaign_id").join(stock, "campaign_id", "left").join(rate, "campaign_id", "left")
    tenths = F.col("tenths")

    def cover(col: str) -> F.Column:
        return F.when(tenths != 0, div_round_half_up(F.col(col) * 100, tenths) / 10.0)

    return out.select(
        "campaign_id",
        F.col("stock_pre").cast("long").alias("stock_pre"),
        F.col("stock_post").cast("long").alias("stock_post"),
        (tenths / 10.0).alias("avg_daily_units"),
        cover("stock_pre").alias("doi_pre"),
        cover("stock_post").alias("doi_post"),
        F.coalesce(cover("stock_post") < 14, F.lit(False)).alias("at_risk"),
    )


def campaign_readiness(
    upcoming: DataFrame,
    upcoming_skus: DataFrame,
    warehouses: DataFrame,
    recent_sales: DataFrame,
    lots: DataFrame,
    past: DataFrame,
) -> DataFrame:
    """Whether live stock covers the orders to expect at each warehouse of an upcoming campaign.

    ``recent_sales`` are the sales lines of the days that measure a warehouse's usual orders, ``past`` the
    result of :func:`lost_sales`, which gives the share of orders that campaigns win and their mean value.
    """
    capacity = (
        recent_sales.select("warehouse_id", "order_id").distinct().groupBy("warehouse_id").agg(
            F.count(F.lit(1)).alias("capacity")
        )
    )
    usable = lots.filter(~F.coalesce(F.col("is_deleted"), F.lit(False))).join(bridge(upcoming_skus), "sku").filter(
        F.col("expires_at").isNull() | (F.col("expires_at") > F.col("campaign_date").cast("timestamp_ntz"))
    )
    stock = usable.groupBy("campaign_id", "warehouse_id").agg(F.sum(nz("stock") - nz("reserved")).alias("live_stock"))
    conversion = past.select(ratio(F.sum("campaign_orders"), F.sum("stocked_capacity"))).scalar()
    order_value = past.select(ratio(F.sum("campaign_gmv"), F.sum("campaign_orders"))).scalar()
    return (
        upcoming.select("campaign_id")
        .join(warehouses.select("campaign_id", "warehouse_id"), "campaign_id")
        .join(capacity, "warehouse_id", "left")
        .join(stock, ["campaign_id", "warehouse_id"], "left")
        .select(
            "campaign_id",
            "warehouse_id",
            nz("capacity").cast("long").alias("capacity"),
            nz("live_stock").cast("long").alias("live_stock"),
        )
        .withColumn("expected_orders", dbl("capacity") * conversion)
        .withColumn("unmet_orders", F.greatest(F.lit(0.0), F.col("expected_orders") - F.greatest(F.lit(0), "live_stock")))
        .withColumn("gmv_at_risk", F.col("unmet_orders") * order_value)
    )


def transfer_plan(readiness: DataFrame, warehouses: DataFrame, past: DataFrame) -> DataFrame:
    """Units to move between the warehouses of a city before an upcoming campaign.

    Takes the results of :func:`campaign_readiness` and :func:`lost_sales` and each warehouse's city. The spare units
    of a city stand in line, those of the warehouse with most of them first, and so do its missing units; units at the
    same place in both lines are a transfer. Only the ends of each warehouse's stretch are compared, never single units.
    """
    rate = past.agg(nz(F.sum("campaign_orders")).cast("long").alias("won"), nz(F.sum("stocked_capacity")).cast("long").alias("of"))
    won, of = rate.first()
    wanted = floor_div(F.col("capacity") * won + (of - 1), F.lit(of)) if of > 0 else F.lit(0)
    left_over = F.greatest(F.lit(0), "live_stock") - wanted
    needs = readiness.join(warehouses.select("campaign_id", "warehouse_id", "city"), ["campaign_id", "warehouse_id"]).select(
        "campaign_id", "city", "warehouse_id", left_over.cast("long").alias("left_over")
    )

    def line_up(rows: DataFrame, side: str) -> DataFrame:
        line = Window.partitionBy("campaign_id", "city").orderBy(F.col("n").desc(), "warehouse_id")
        last = F.sum("n").over(line.rowsBetween(Window.unboundedPreceding, 0))
        return rows.select(
            "campaign_id", "city", F.col("warehouse_id").alias(f"{side}_warehouse_id"),
            (last - F.col("n")).alias(f"{side}_start"), last.alias(f"{side}_end"),
        )

    spare = line_up(needs.filter("left_over > 0").withColumn("n", F.col("left_over")), "from")
    missing = line_up(needs.filter("left_over < 0").withColumn("n", -F.col("left_over")), "to")
    units = F.least("from_end", "to_end") - F.greatest("from_start", "to_start")
    return (
        spare.join(missing, ["campaign_id", "city"])
        .select("campaign_id", "city", "from_warehouse_id", "to_warehouse_id", units.alias("units"))
        .filter("units > 0")
    )

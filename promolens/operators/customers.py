"""Customers and baskets: retention by segment, repeat purchase, cross-sell.

Per-user history joins go through ``user_days`` (at most one row per user and
day), so a user with hundreds of orders adds at most one row per day to any
join, and the joins on ``user_id`` stay balanced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.joins import bridge, small
from promolens.functions.exprs import count_where, div_round_half_up, money_sum, nz, pct, ratio
from promolens.operators.bases import campaign_days, sku_days

SEGMENTS = ("NEW", "EXISTING", "REACTIVATED")


def retention_by_segment(
    segments: DataFrame,
    days: DataFrame,
    horizons: tuple[int, ...] = (15, 30, 45, 60),
    include_event_day: bool = False,
) -> DataFrame:
    """Cumulative return to the vertical per campaign and buyer segment.

    A return is an in-vertical order from ``T+1`` (or, with
    ``include_event_day``, after midnight of ``T``) up to the end of
    ``T+max(horizons)``. ``avg_orders_60d`` is the mean number of distinct
    return orders per member, zeros included, rounded half up to one decimal.
    """
    last = max(horizons)
    first = 0 if include_event_day else 1
    members = segments.select("campaign_id", "campaign_date", "user_id", "segment")
    returns = days.filter(F.col("n_vertical") > 0).select(
        F.col("user_id").alias("r_user"),
        F.col("order_day").alias("r_day"),
        F.col("n_vertical").alias("r_n"),
        F.col("n_vertical_late").alias("r_late"),
    )
    offset = F.datediff(F.col("r_day"), F.col("campaign_date"))
    joined = members.join(
        returns,
        (F.col("user_id") == F.col("r_user")) & offset.between(first, last),
        "left",
    ).select(
        "campaign_id",
        "segment",
        "user_id",
        offset.alias("off"),
        F.when(offset == 0, F.col("r_late")).otherwise(F.col("r_n")).alias("n"),
    )
    # On the event day only orders after midnight count, which may leave none.
    joined = joined.withColumn("off", F.when(F.col("n") > 0, F.col("off")))
    per_member = joined.groupBy("campaign_id", "segment", "user_id").agg(
        F.min("off").alias("first_return"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_returns"),
    )
    first_return = F.col("first_return")
    aggs = [F.count(F.lit(1)).alias("cohort_size")]
    aggs += [count_where(first_return <= h).alias(f"ret_{h}") for h in horizons]
    aggs += [F.sum("n_returns").alias("returns")]
    per_segment = per_member.groupBy("campaign_id", "segment").agg(*aggs)
    size = F.col("cohort_size")
    cols = ["campaign_id", "segment", size.cast("long").alias("cohort_size")]
    cols += [F.col(f"ret_{h}").cast("long").alias(f"ret_{h}") for h in horizons]
    cols += [pct(f"ret_{h}", size).alias(f"ret_{h}_pct") for h in horizons]
    cols += [(div_round_half_up(F.col("returns") * 10, size) / 10.0).alias(f"avg_orders_{last}d")]
    return per_segment.select(*cols)


def retention_summary(
    due: DataFrame, retention: DataFrame, as_of: dt.date, benchmark: float = 20.0
) -> DataFrame:
    """Headline per campaign: cohort, NEW count, EXISTING share, quality gap, maturity flags."""
    seg = F.col("segment")
    agg = retention.groupBy("campaign_id").agg(
        F.sum("cohort_size").alias("total_cohort"),
        F.sum(F.when(seg == "NEW", F.col("cohort_size"))).alias("new_count"),
        F.sum(F.when(seg == "EXISTING", F.col("cohort_size"))).alias("existing_count"),
        F.max(F.when(seg == "NEW", F.col("ret_30_pct"))).alias("new_ret_30_pct"),
    )
    out = due.select("campaign_id", "campaign_date").join(agg, "campaign_id", "left").fillna(
        0, ["total_cohort", "new_count", "existing_count"]
    )
    days_since = F.datediff(F.lit(as_of), F.col("campaign_date"))
    return out.select(
        "campaign_id",
        F.col("total_cohort").cast("long").alias("total_cohort"),
        F.col("new_count").cast("long").alias("new_count"),
        pct("existing_count", "total_cohort").alias("existing_pct"),
        (F.coalesce(F.col("new_ret_30_pct"), F.lit(0.0)) - F.lit(benchmark)).alias("quality_gap"),
        days_since.cast("int").alias("days_since"),
        *[(days_since >= h).alias(f"mature_{h}") for h in (15, 30, 45, 60)],
    )


def retained_cac(due: DataFrame, retention: DataFrame, kpis: DataFrame) -> DataFrame:
    """Discount spent per NEW buyer who returned within 30 days."""
    new = retention.filter(F.col("segment") == "NEW").select("campaign_id", F.col("ret_30").alias("retained_new"))
    out = (
        due.select("campaign_id")
        .join(new, "campaign_id", "left")
        .join(kpis.select("campaign_id", "discount_spend"), "campaign_id", "left")
    )
    retained = F.coalesce(F.col("retained_new"), F.lit(0)).cast("long")
    return out.select(
        "campaign_id",
        retained.alias("retained_new"),
        F.when(retained > 0, F.col("discount_spend").cast("double") / retained)
        .otherwise(F.lit(0.0))
        .alias("retained_cac"),
    )


def repeat_lines(
    buyers: DataFrame,
    sales: DataFrame,
    orders: DataFrame,
    due_skus: DataFrame,
    horizon: int,
    buyers_fit: bool = False,
) -> DataFrame:
    """Lines of campaign SKUs that campaign buyers bought again in ``[T+1, T+horizon]``.

    ``known_day`` is the day from which both the line and its order are on record.
    """
    window = sku_days(due_skus, 1, horizon)
    later = sales.join(
        bridge(window),
        (sales["sku"] == window["sku"]) & (sales["order_date"] == window["day"]),
    ).select("campaign_id", "campaign_date", "order_id", "order_date", "gmv", "discount")
    headers = orders.select(F.col("order_id").alias("h_order"), "user_id", "order_day")
    with_user = later.join(headers, F.col("order_id") == F.col("h_order")).drop("h_order").filter(
        F.datediff("order_day", "campaign_date").between(1, horizon)
    )
    # With the buyer set broadcast, a very active user never lands in a single shuffle partition.
    return with_user.join(
        small(buyers.select("campaign_id", "user_id"), buyers_fit), ["campaign_id", "user_id"], "left_semi"
    ).select("campaign_id", "user_id", "order_id", F.greatest("order_date", "order_day").alias("known_day"), "gmv", "discount")


def repeat_purchase(due: DataFrame, buyers: DataFrame, repeat: DataFrame) -> DataFrame:
    """Buyers who bought any campaign SKU again, with order and GMV split; ``repeat`` holds :func:`repeat_lines`.

    Repeat lines are reduced to order grain (with full-price and discounted
    flags) before counting, so the campaign aggregate has one distinct count.
    """
    disc = F.col("discount") > 0
    per_order = repeat.groupBy("campaign_id", "order_id", "user_id").agg(
        F.sum("gmv").alias("gmv"),
        F.sum(F.when(~disc, F.col("gmv"))).alias("full_price_gmv"),
        F.sum(F.when(disc, F.col("gmv"))).alias("discounted_gmv"),
        F.max((~disc).cast("int")).alias("has_full"),
        F.max(disc.cast("int")).alias("has_disc"),
    )
    agg = per_order.groupBy("campaign_id").agg(
        F.countDistinct("user_id").alias("repeat_buyers"),
        F.count(F.lit(1)).alias("repeat_orders"),
        money_sum("gmv").alias("repeat_gmv"),
        F.sum("has_full").alias("full_price_orders"),
        F.sum("has_disc").alias("discounted_orders"),
        money_sum("full_price_gmv").alias("full_price_gmv"),
        money_sum("discounted_gmv").alias("discounted_gmv"),
    )
    n_buyers = buyers.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("buyers"))
    out = due.select("campaign_id").join(n_buyers, "campaign_id", "left").join(agg, "campaign_id", "left")
    out = out.fillna(0, ["buyers", "repeat_buyers", "repeat_orders", "full_price_orders", "discounted_orders"])
    money = ["repeat_gmv", "full_price_gmv", "discounted_gmv"]
    return out.select(
        "campaign_id",
        F.col("buyers").cast("long").alias("buyers"),
        F.col("repeat_buyers").cast("long").alias("repeat_buyers"),
        pct("repeat_buyers", "buyers").alias("repeat_rate"),
        F.col("repeat_orders").cast("long").alias("repeat_orders"),
        F.coalesce(F.col("repeat_gmv"), F.lit(0)).cast("decimal(38,2)").alias("repeat_gmv"),
        F.col("full_price_orders").cast("long").alias("full_price_orders"),
        F.col("discounted_orders").cast("long").alias("discounted_orders"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("decimal(38,2)").alias(m) for m in money[1:]],
        pct("full_price_orders", "repeat_orders").alias("full_price_pct"),
    )


def buyer_category_history(
    order_lines: DataFrame,
    orders: DataFrame,
    buyers: DataFrame,
    country: str,
    lo: dt.date,
    hi: dt.date,
    lookback: int,
    buyers_fit: bool = False,
) -> DataFrame:
    """Distinct (user, category, line day, header day) of raw in-country lines of campaign buyers.

    Reads the raw lines (``counts_to_gmv`` ignored) between the literal bounds
    ``lo``/``hi``, which Spark pushes to the scan, of orders placed up to
    ``lookback`` days before a campaign that the same user bought in. The
    headers are cut to these orders before the lines are joined.
    """
    raw = order_lines.filter(
        (F.col("country") == country) & F.col("category").isNotNull() & F.col("order_date").between(lo, hi)
    ).select("order_id", "category", "order_date")
    bought = buyers.select(F.col("user_id").alias("b_user"), "campaign_date").distinct()
    before = (F.col("user_id") == F.col("b_user")) & F.datediff("campaign_date", "order_day").between(1, lookback)
    headers = orders.join(small(bought, buyers_fit), before, "left_semi")
    return (
        raw.join(headers.select("order_id", "user_id", "order_day"), "order_id")
        .select("user_id", "category", "order_date", "order_day")
        .distinct()
    )


def cross_sell(
    due: DataFrame,
    lines: DataFrame,
    basket: DataFrame,
    history: DataFrame,
    lookback: int,
) -> DataFrame:
    """Companion-category spend of known buyers, split into habitual and new categories.

    A (buyer, category) is habitual when the buyer bought the category on a
    raw in-country line dated in ``[T-lookback, T-1]`` of an order placed in
    the same window.
    """
    buyer_orders = lines.filter(F.col("user_id").isNotNull()).select(
        "campaign_id", "campaign_date", "order_id", "user_id"
    ).distinct()
    companion = basket.filter(F.col("is_companion") & F.col("category").isNotNull())
    spend = (
        companion.join(buyer_orders, ["campaign_id", "campaign_date", "order_id"])
        .groupBy("campaign_id", "campaign_date", "user_id", "category")
        .agg(F.sum("gmv").alias("gmv"))
    )
    past = history.select(
        F.col("user_id").alias("h_user"),
        F.col("category").alias("h_category"),
        F.col("order_date").alias("h_line_day"),
        F.col("order_day").alias("h_order_day"),
    )
    cond = (
        (F.col("user_id") == F.col("h_user"))
        & (F.col("category") == F.col("h_category"))
        & F.datediff(F.col("campaign_date"), F.col("h_line_day")).between(1, lookback)
        & F.datediff(F.col("campaign_date"), F.col("h_order_day")).between(1, lookback)
    )
    habitual_keys = spend.join(past, cond, "left_semi").select(
        "campaign_id", "user_id", "category", F.lit(True).alias("habitual")
    )
    flagged = spend.join(habitual_keys, ["campaign_id", "user_id", "category"], "left").withColumn(
        "habitual", F.coalesce(F.col("habitual"), F.lit(False))
    )
    hab = F.col("habitual")
    agg = flagged.groupBy("campaign_id").agg(
        F.countDistinct("user_id").alias("buyers_with_companion"),
        money_sum("gmv").alias("companion_gmv"),
        money_sum(F.when(hab, F.col("gmv"))).alias("habitual_gmv"),
        money_sum(F.when(~hab, F.col("gmv"))).alias("new_category_gmv"),
        F.countDistinct("category").alias("categories"),
        F.countDistinct(F.when(~hab, F.col("category"))).alias("new_categories"),
    )
    n_buyers = buyer_orders.groupBy("campaign_id").agg(F.countDistinct("user_id").alias("buyers"))
    out = due.select("campaign_id").join(n_buyers, "campaign_id", "left").join(agg, "campaign_id", "left")
    out = out.fillna(0, ["buyers", "buyers_with_companion", "categories", "new_categories"])
    money = ["companion_gmv", "habitual_gmv", "new_category_gmv"]
    out = out.select(
        "campaign_id",
        F.col("buyers").cast("long").alias("buyers"),
        F.col("buyers_with_companion").cast("long").alias("buyers_with_companion"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("decimal(38,2)").alias(m) for m in money],
        F.col("categories").cast("long").alias("categories"),
        F.col("new_categories").cast("long").alias("new_categories"),
    )
    return out.select(
        "campaign_id",
        "buyers",
        "buyers_with_companion",
        pct("buyers_with_companion", "buyers").alias("penetration_pct"),
        "companion_gmv",
        "habitual_gmv",
        "new_category_gmv",
        pct("new_category_gmv", "companion_gmv").alias("new_category_pct"),
        pct("habitual_gmv", "companion_gmv").alias("habitual_pct"),
        "categories",
        "new_categories",
    )


def top_companion_categories(basket: DataFrame, k: int) -> DataFrame:
    """The ``k`` companion categories with most event-day GMV in each campaign's orders."""
    companion = basket.filter(F.col("is_companion") & F.col("category").isNotNull())
    per_cat = companion.groupBy("campaign_id", "category").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.floor(F.sum("gmv") + F.lit(0.5)).cast("decimal(38,0)").alias("gmv"),
    )
    rank = Window.partitionBy("campaign_id").orderBy(F.col("gmv").desc_nulls_last(), F.col("category"))
    return (
        per_cat.withColumn("rank", F.row_number().over(rank))
        .filter(F.col("rank") <= k)
        .select("campaign_id", F.col("rank").cast("int").alias("rank"), "category", "orders", "units", "gmv")
    )


def deal_buyer_profile(lines: DataFrame, segments: DataFrame, due_skus: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per campaign buyer over all campaigns, and whether they ever order without a deal.

    An order line that several campaigns of a day share counts for the first of them alone. Regular orders are
    in-vertical orders after the buyer's first campaign day without any campaign line; they are reduced to one
    row per user and day before they meet the buyers.
    """
    buyers = segments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.min("campaign_date").alias("first_date"),
        F.max("campaign_date").alias("last_date"),
        F.min_by("segment", "campaign_date").alias("first_segment"),
    )
    owner = due_skus.groupBy("sku", "campaign_date").agg(F.min("campaign_id").alias("campaign_id"))
    spend = (
        lines.join(bridge(owner), ["sku", "campaign_date", "campaign_id"], "left_semi")
        .groupBy("user_id")
        .agg(money_sum("gmv").alias("gmv"), money_sum("discount").alias("discount"))
    )
    regular_days = (
        orders.filter("in_vertical AND user_id IS NOT NULL")
        .join(lines.select("order_id"), "order_id", "left_anti")
        .groupBy("user_id", "order_day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    regular = (
        regular_days.join(buyers.select("user_id", "first_date"), "user_id")
        .filter(F.col("order_day") > F.col("first_date"))
        .groupBy("user_id")
        .agg(F.sum("n").alias("regular_orders"))
    )
    return (
        buyers.join(spend, "user_id")
        .join(regular, "user_id", "left")
        .fillna(0, ["regular_orders"])
        .select(*buyers.columns, "gmv", "discount", "regular_orders", (F.col("regular_orders") == 0).alias("deal_only"))
    )


def first_returns(members: DataFrame, days: DataFrame, last: int) -> DataFrame:
    """``campaign_id``, ``user_id`` and the first in-vertical order day in ``[T+1, T+last]`` of members who came back."""
    later = days.filter(F.col("n_vertical") > 0).select(F.col("user_id").alias("r_user"), "order_day")
    within = F.datediff("order_day", "campaign_date").between(1, last)
    return (
        members.join(later, (F.col("user_id") == F.col("r_user")) & within)
        .groupBy("campaign_id", "user_id")
        .agg(F.min("order_day").alias("first_return"))
    )


def buyer_lifetime_value(
    segments: DataFrame, lines: DataFrame, orders: DataFrame, sales: DataFrame, horizon: int = 60, buyers_fit: bool = False
) -> DataFrame:
    """What the members of each buyer segment spend in ``[T+1, T+horizon]``, against the discount that won them.

    ``orders`` must cover that window. Spending is reduced to one row per user and day before it meets the campaigns, so
    a customer with very many orders, or in many campaigns, adds few rows.
    """
    buyers = segments.select("user_id").distinct()
    visits = orders.filter("in_vertical").join(small(buyers, buyers_fit), "user_id", "left_semi")
    spend = (
        sales.groupBy("order_id").agg(money_sum("gmv").alias("gmv"))
        .join(visits.select("order_id", "user_id", "order_day"), "order_id")
        .groupBy(F.col("user_id").alias("s_user"), "order_day")
        .agg(F.sum("gmv").alias("gmv"))
    )
    within = F.datediff("order_day", "campaign_date").between(1, horizon)
    members = (
        segments.join(spend, (F.col("user_id") == F.col("s_user")) & within, "left")
        .groupBy("campaign_id", "segment", "user_id")
        .agg(money_sum("gmv").alias("gmv"), F.count("s_user").alias("days"))
    )
    paid = lines.groupBy("campaign_id", "user_id").agg(money_sum("discount").alias("discount"))
    return (
        members.join(paid, ["campaign_id", "user_id"])
        .groupBy("campaign_id", "segment")
        .agg(
            F.count(F.lit(1)).alias("members"),
            count_where(F.col("days") > 0).alias("spenders"),
            money_sum("gmv").alias(f"gmv_{horizon}d"),
            money_sum("discount").alias("discount"),
        )
        .select(
            "campaign_id", "segment", "members", "spenders", f"gmv_{horizon}d",
            ratio(f"gmv_{horizon}d", "members").alias(f"avg_ltv_{horizon}d"),
            "discount",
            ratio(f"gmv_{horizon}d", "discount").alias("payback"),
        )
    )


NEWCOMER_DAYS = (-28, -8)
RETURN_DAYS = 30


def acquisition_quality(
    due: DataFrame, buyers: DataFrame, days: DataFrame, retention: DataFrame, as_of: dt.date, lookback: int | None
) -> DataFrame:
    """Whether buyers won by a campaign come back as often as newcomers of the ordinary days before it.

    A newcomer's day is one with an in-vertical order and none in the ``lookback`` days before (None: ever), on which
    the user took part in no campaign. Newcomers are counted per day first; campaigns then add up the days of
    ``NEWCOMER_DAYS``, which can't hold two such days of one user. ``days`` must reach back ``lookback`` days before them
    and ``RETURN_DAYS`` beyond.
    """
    per_user = Window.partitionBy("user_id").orderBy("order_day")
    visits = days.filter(F.col("n_vertical") > 0).select(
        "user_id", "order_day", F.lag("order_day").over(per_user).alias("before"), F.lead("order_day").over(per_user).alias("after")
    )
    is_new = F.col("before").isNull()
    if lookback is not None:
        is_new = is_new | (F.datediff("order_day", "before") > lookback)
    per_day = (
        visits.filter(is_new)
        .join(buyers.select("user_id", F.col("campaign_date").alias("order_day")).distinct(), ["user_id", "order_day"], "left_anti")
        .groupBy(F.col("order_day").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), count_where(F.datediff("after", "order_day") <= RETURN_DAYS).alias("returned"))
    )
    ordinary = (
        campaign_days(due, *NEWCOMER_DAYS).join(per_day, "day")
        .groupBy("campaign_id")
        .agg(F.sum("n").alias("ordinary_new"), F.sum("returned").alias("ordinary_returned"))
    )
    won = retention.filter(F.col("segment") == "NEW").select(
        "campaign_id", F.col("cohort_size").alias("campaign_new"), F.col("ret_30_pct").alias("campaign_ret_30_pct")
    )
    ordinary_pct = F.lit(100.0) * F.col("ordinary_returned") / F.col("ordinary_new")
    return (
        due.select("campaign_id", "campaign_date")
        .join(won, "campaign_id", "left")
        .join(ordinary, "campaign_id", "left")
        .select(
            "campaign_id",
            nz("campaign_new").alias("campaign_new"),
            "campaign_ret_30_pct",
            nz("ordinary_new").alias("ordinary_new"),
            ordinary_pct.alias("ordinary_ret_30_pct"),
            (F.col("campaign_ret_30_pct") - ordinary_pct).alias("quality_gap"),
            (F.datediff(F.lit(as_of), "campaign_date") >= RETURN_DAYS).alias("is_mature"),
        )
    )

"""Demand and incrementality: baselines, cannibalization, demand shift, stockpiling.

All daily means divide by the days that had sales (timeline rows present),
never by calendar days, and missing days are never filled with zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.joins import bridge
from promolens.functions.exprs import cents, chg, count_where, dbl, div_round_half_up, money_sum, nz
from promolens.operators.bases import campaign_days, sku_days


def _between(lo: int, hi: int) -> F.Column:
    return F.col("day_index").between(lo, hi)


def _mean(col: str, lo: int, hi: int) -> F.Column:
    return F.coalesce(F.avg(F.when(_between(lo, hi), dbl(col))), F.lit(0.0))


def _day0(col: str) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("day_index") == 0, dbl(col))), F.lit(0.0))


def cannibalization(due: DataFrame, timeline: DataFrame) -> DataFrame:
    """Event GMV against the ``[-28,-8]`` baseline, multiplier and ``[1,6]`` post change."""
    agg = timeline.groupBy("campaign_id").agg(
        _mean("gmv", -28, -8).alias("baseline_gmv"),
        _mean("units", -28, -8).alias("baseline_units"),
        _day0("gmv").alias("event_gmv"),
        _mean("gmv", 1, 6).alias("post_avg_gmv"),
    )
    out = due.select("campaign_id").join(agg, "campaign_id", "left").fillna(
        0.0, ["baseline_gmv", "baseline_units", "event_gmv", "post_avg_gmv"]
    )
    base = F.col("baseline_gmv")
    return out.select(
        "campaign_id",
        "baseline_gmv",
        "baseline_units",
        "event_gmv",
        (F.col("event_gmv") - base).alias("incremental_gmv"),
        F.when(base != 0, F.col("event_gmv") / base).otherwise(F.lit(0.0)).alias("multiplier"),
        "post_avg_gmv",
        F.when(base != 0, 100.0 * (F.col("post_avg_gmv") - base) / base).otherwise(F.lit(0.0)).alias(
            "post_change_pct"
        ),
    ).withColumn("is_cannibalizing", F.col("post_change_pct") < -5)


def _period_sums(timeline: DataFrame, periods: dict[str, tuple[int, int]]) -> DataFrame:
    aggs = []
    for name, (lo, hi) in periods.items():
        inside = _between(lo, hi)
        aggs += [
            count_where(inside).alias(f"{name}_rows"),
            F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0)).cast("long").alias(f"{name}_units"),
            F.coalesce(F.sum(F.when(inside, F.col("gmv"))), F.lit(0)).cast("decimal(38,2)").alias(f"{name}_gmv"),
        ]
    return timeline.groupBy("campaign_id").agg(*aggs)


def _balance(pre: str, pre_days, post_days, default_pre: int, default_post: int):
    """Expected units and GMV at the pre-period rate over all days, rounded half up exactly."""
    pd_ = F.when(pre_days > 0, pre_days).otherwise(F.lit(default_pre)).cast("long")
    qd = F.when(post_days > 0, post_days).otherwise(F.lit(default_post)).cast("long")
    total = pd_ + 1 + qd
    expected_units = div_round_half_up(F.col(f"{pre}_units") * total, pd_)
    expected_gmv = div_round_half_up(cents(F.col(f"{pre}_gmv")) * total, pd_ * 100)
    return pd_, qd, total, expected_units, expected_gmv


def demand_shift(due: DataFrame, timeline: DataFrame, kpis: DataFrame) -> DataFrame:
    """Actual versus expected units and GMV over ``[-30, 30]``, with a verdict.

    Expected is the pre-period daily mean times all days, rounded half up
    exactly in integers (cents for GMV), so it does not drift with float sums.
    """
    sums = _period_sums(timeline, {"pre": (-30, -1), "event": (0, 0), "post": (1, 30)})
    j = due.select("campaign_id").join(sums, "campaign_id", "left").fillna(0)
    pre_days, post_days, total, exp_u, exp_g = _balance("pre", F.col("pre_rows"), F.col("post_rows"), 30, 30)
    j = j.select(
        "*",
        pre_days.cast("int").alias("pre_days"),
        post_days.cast("int").alias("post_days"),
        exp_u.alias("expected_units"),
        exp_g.alias("expected_gmv"),
    )
    net_units = F.col("pre_units") + F.col("event_units") + F.col("post_units") - F.col("expected_units")
    net_gmv = (F.col("pre_gmv") + F.col("event_gmv") + F.col("post_gmv") - F.col("expected_gmv")).cast(
        "decimal(38,2)"
    )
    j = j.select(
        "*",
        (dbl("pre_units") / F.col("pre_days")).alias("pre_avg_units"),
        (dbl("post_units") / F.col("post_days")).alias("post_avg_units"),
        (dbl("pre_gmv") / F.col("pre_days")).alias("pre_avg_gmv"),
        (dbl("post_gmv") / F.col("post_days")).alias("post_avg_gmv"),
        net_units.cast("long").alias("net_units"),
        net_gmv.alias("net_gmv"),
    )
    exp_u_col, exp_g_col = F.col("expected_units"), F.col("expected_gmv")
    verdict = (
        F.when(F.col("net_units") > 0.05 * exp_u_col, F.lit("GENERATION"))
        .when(F.col("net_units") < -0.05 * exp_u_col, F.lit("DESTRUCTION"))
        .otherwise(F.lit("NEUTRAL"))
    )
    pre_avg = F.col("pre_avg_units")
    return j.select(
        "campaign_id",
        "pre_days",
        "post_days",
        "pre_units",
        "event_units",
        "post_units",
        "pre_gmv",
        "event_gmv",
        "post_gmv",
        "pre_avg_units",
        "post_avg_units",
        "pre_avg_gmv",
        "post_avg_gmv",
        "expected_units",
        "expected_gmv",
        "net_units",
        "net_gmv",
        F.when(exp_u_col != 0, 100.0 * dbl("net_units") / dbl(exp_u_col)).otherwise(F.lit(0.0)).alias(
            "net_units_pct"
        ),
        F.when(exp_g_col != 0, 100.0 * dbl("net_gmv") / dbl(exp_g_col)).otherwise(F.lit(0.0)).alias(
            "net_gmv_pct"
        ),
        F.when(pre_avg != 0, 100.0 * (F.col("post_avg_units") - pre_avg) / pre_avg)
        .otherwise(F.lit(0.0))
        .alias("post_decline_pct"),
        verdict.alias("verdict"),
    ).select(
        "*",
        (F.col("post_decline_pct") < -10).alias("decline_flag"),
    ).join(kpis.select("campaign_id", "discount_spend"), "campaign_id", "left").select(
        "*",
        ((F.coalesce(F.col("discount_spend"), F.lit(0)) > 0) & (F.col("net_units") <= 0)).alias(
            "wasted_discount_flag"
        ),
    ).drop("discount_spend")


def post_demand(due: DataFrame, timeline: DataFrame) -> DataFrame:
    """Two-week post-event curve: baseline ``[-14,-2]``, post ``[1,14]``, uplift, days to normal.

    The position of the first normal post day is counted among observed post
    days (a row number over at most 14 rows per campaign).
    """
    agg = timeline.groupBy("campaign_id").agg(
        _mean("gmv", -14, -2).alias("baseline_gmv"),
        _mean("units", -14, -2).alias("baseline_units"),
        _mean("users", -14, -2).alias("baseline_users"),
        _mean("gmv", 1, 14).alias("post_avg_gmv"),
        _mean("units", 1, 14).alias("post_avg_units"),
        _mean("users", 1, 14).alias("post_avg_users"),
        _day0("gmv").alias("event_gmv"),
    )
    post_rows = timeline.filter(_between(1, 14)).withColumn(
        "position", F.row_number().over(Window.partitionBy("campaign_id").orderBy("day_index"))
    )
    normal = (
        post_rows.join(agg.select("campaign_id", "baseline_gmv"), "campaign_id")
        .filter(dbl("gmv") <= 1.2 * F.col("baseline_gmv"))
        .groupBy("campaign_id")
        .agg(
            F.min("position").cast("int").alias("days_to_normalize"),
            F.min("day_index").cast("int").alias("first_normal_day_index"),
        )
    )
    out = (
        due.select("campaign_id")
        .join(agg, "campaign_id", "left")
        .fillna(0.0)
        .join(normal, "campaign_id", "left")
    )
    base = F.col("baseline_gmv")
    uplift = F.when(base != 0, 100.0 * (F.col("post_avg_gmv") - base) / base).otherwise(F.lit(0.0))
    return out.select(
        "campaign_id",
        "baseline_gmv",
        "baseline_units",
        "baseline_users",
        "post_avg_gmv",
        "post_avg_units",
        "post_avg_users",
        (F.col("event_gmv") - base).alias("incremental_gmv"),
        uplift.alias("sustained_uplift_pct"),
        (uplift < 5).alias("is_just_a_peak"),
        "days_to_normalize",
        "first_normal_day_index",
    )


def baseline_index(timeline: DataFrame, cannib: DataFrame, post: DataFrame) -> DataFrame:
    """Daily series as a percentage of baseline for the cannibalization and post-demand curves."""

    def curve(name: str, lo: int, hi: int, value: str, base_df: DataFrame, base_col: str) -> DataFrame:
        rows = timeline.filter(_between(lo, hi)).join(
            base_df.select("campaign_id", F.col(base_col).alias("base")), "campaign_id"
        )
        base = F.col("base")
        return rows.select(
            "campaign_id",
            F.lit(name).alias("curve"),
            "day_index",
            F.when(base != 0, 100.0 * dbl(value) / base).otherwise(F.lit(0.0)).alias("value"),
        )

    return (
        curve("cannibalization_gmv", -28, 6, "gmv", cannib, "baseline_gmv")
        .unionByName(curve("post_demand_gmv", -14, 14, "gmv", post, "baseline_gmv"))
        .unionByName(curve("post_demand_users", -14, 14, "users", post, "baseline_users"))
    )


# Hex digits of the MD5 prefix used to bucket candidates before ranking them.
_PREFIX_DIGITS = 3


def smallest_by_hash(candidates: DataFrame, k: int) -> DataFrame:
    """Per campaign, the ``k`` candidates with the smallest MD5 of ``campaign_id|user_id`` (ties by user).

    Candidates are first counted per (campaign, hash-prefix bucket); a window
    over at most 4,096 bucket counts per campaign finds the bucket where the
    running count reaches ``k``. Only candidates at or below that bucket are
    ranked, so no task ever sorts a whole campaign's candidates, and the
    result is exact: every candidate beyond the cut-off bucket has a larger
    hash than at least ``k`` others.
    """
    draw = F.md5(F.concat(F.col("campaign_id"), F.lit("|"), F.col("user_id").cast("string")))
    hashed = candidates.withColumn("h", draw).withColumn(
        "bucket", F.conv(F.substring("h", 1, _PREFIX_DIGITS), 16, 10).cast("int")
    )
    counts = hashed.groupBy("campaign_id", "bucket").agg(F.count(F.lit(1)).alias("n"))
    running = F.sum("n").over(
        Window.partitionBy("campaign_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    )
    cutoff = (
        counts.withColumn("running", running)
        .withColumn("before", F.col("running") - F.col("n"))
        .filter(F.col("before") < k)
        .groupBy("campaign_id")
        .agg(F.max("bucket").alias("cutoff"))
    )
    kept = hashed.join(cutoff, "campaign_id").filter(F.col("bucket") <= F.col("cutoff"))
    rank = Window.partitionBy("campaign_id").orderBy("h", "user_id")
    return (
        kept.withColumn("rn", F.row_number().over(rank))
        .filter(F.col("rn") <= k)
        .select("campaign_id", "campaign_date", "user_id")
    )


def stockpiling_test(
    due: DataFrame,
    buyers: DataFrame,
    days: DataFrame,
    control_size: int,
    window: int,
) -> DataFrame:
    """Difference in differences of distinct orders, buyers against a hashed control group.

    Candidates are non-buyers with an order in ``[T-window, T-1]``; the control
    is the ``control_size`` candidates with the smallest MD5 of
    ``campaign_id|user_id`` (ties by user), a repeatable draw; see
    :func:`smallest_by_hash`. Order counts come from ``user_days``, so a very
    active user adds at most one row per day.
    """
    before_days = campaign_days(due, -window, -1).select("campaign_id", "campaign_date", "day")
    history = days.select(
        F.col("user_id").alias("h_user"), F.col("order_day").alias("h_day"), F.col("n_orders").alias("h_n")
    )
    active = history.join(bridge(before_days), F.col("h_day") == F.col("day")).select(
        "campaign_id", "campaign_date", F.col("h_user").alias("user_id")
    ).distinct()
    candidates = active.join(buyers.select("campaign_id", "user_id"), ["campaign_id", "user_id"], "left_anti")
    control = smallest_by_hash(candidates, control_size)
    members = buyers.select("campaign_id", "campaign_date", "user_id", F.lit("buyer").alias("cohort")).unionByName(
        control.withColumn("cohort", F.lit("control"))
    )
    offset = F.datediff(F.col("h_day"), F.col("campaign_date"))
    joined = members.join(
        history,
        (F.col("user_id") == F.col("h_user")) & offset.between(-window, window),
        "left",
    ).select("campaign_id", "cohort", "user_id", offset.alias("off"), F.col("h_n").alias("n_orders"))
    off = F.col("off")
    per_cohort = joined.groupBy("campaign_id", "cohort").agg(
        F.countDistinct("user_id").alias("size"),
        F.coalesce(F.sum(F.when(off.between(-window, -1), F.col("n_orders"))), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.when(off.between(1, window), F.col("n_orders"))), F.lit(0)).alias("after"),
    )

    def cohort(name: str, prefix: str) -> DataFrame:
        c = per_cohort.filter(F.col("cohort") == name)
        return c.select(
            "campaign_id",
            F.col("size").cast("long").alias(f"{prefix}_size"),
            F.col("before").cast("long").alias(f"{prefix}_before"),
            F.col("after").cast("long").alias(f"{prefix}_after"),
        )

    out = (
        due.select("campaign_id")
        .join(cohort("buyer", "buyer"), "campaign_id", "left")
        .join(cohort("control", "control"), "campaign_id", "left")
        .fillna(0)
    )
    b_chg = chg("buyer_after", "buyer_before")
    c_chg = chg("control_after", "control_before")
    return out.select(
        "campaign_id",
        F.col("buyer_size").alias("buyers"),
        F.col("control_size").alias("control_size"),
        "buyer_before",
        "buyer_after",
        b_chg.alias("buyer_change_pct"),
        "control_before",
        "control_after",
        c_chg.alias("control_change_pct"),
        (b_chg - c_chg).alias("did_gap"),
        ((b_chg - c_chg) < -10).alias("is_stockpiling"),
    )


def category_substitution(
    due: DataFrame, lines: DataFrame, sales: DataFrame, sku_sales: DataFrame, due_skus: DataFrame, cannib: DataFrame
) -> DataFrame:
    """Sales of other products in a campaign's categories on ``T`` against their ``[-28,-8]`` daily mean.

    All sales are first summed per category and day, once for all campaigns. What the campaign's own SKUs
    sold is then taken off, so no order line is repeated for each campaign that shares its category.
    """
    categories = lines.filter("category IS NOT NULL").select("campaign_id", "category").distinct()
    in_window = (F.col("day_index") == 0) | _between(-28, -8)
    amounts = [F.sum(nz("gmv")).alias("gmv"), F.count(F.lit(1)).alias("n")]
    per_category_day = sales.groupBy("category", F.col("order_date").alias("day")).agg(*amounts)
    days = campaign_days(due, -28, 0).filter(in_window).select("campaign_id", "day", "day_index")
    all_products = days.join(categories, "campaign_id").join(per_category_day, ["category", "day"])
    own_days = sku_days(due_skus, -28, 0).filter(in_window).select(
        "campaign_id", "day_index", "sku", F.col("day").alias("order_date")
    )
    own_products = (
        sku_sales.join(bridge(own_days), ["sku", "order_date"])
        .groupBy("campaign_id", "category", "day_index")
        .agg(*amounts)
        .join(categories, ["campaign_id", "category"])
    )
    columns = ["campaign_id", "day_index", "gmv", "n"]
    siblings = (
        all_products.select(*columns)
        .unionByName(own_products.select("campaign_id", "day_index", (-F.col("gmv")).alias("gmv"), (-F.col("n")).alias("n")))
        .groupBy("campaign_id", "day_index")
        .agg(F.sum("gmv").alias("gmv"), F.sum("n").alias("n"))
        .filter("n > 0")
    )
    before = F.col("day_index") < 0
    sums = siblings.groupBy("campaign_id").agg(
        (dbl(F.sum(F.when(before, F.col("gmv")))) / F.nullif(count_where(before), F.lit(0))).alias("baseline"),
        money_sum(F.when(~before, F.col("gmv"))).alias("event"),
    )
    n_categories = categories.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("categories"))
    baseline, event = nz("baseline", 0.0), nz("event").cast("decimal(38,2)")
    out = (
        due.select("campaign_id")
        .join(n_categories, "campaign_id", "left")
        .join(sums, "campaign_id", "left")
        .join(cannib.select("campaign_id", "incremental_gmv"), "campaign_id", "left")
    )
    return out.select(
        "campaign_id",
        nz("categories").cast("long").alias("categories"),
        baseline.alias("sibling_baseline_gmv"),
        event.alias("sibling_event_gmv"),
        (dbl(event) - baseline).alias("sibling_change_gmv"),
        chg(event, baseline).alias("sibling_change_pct"),
        (nz("incremental_gmv", 0.0) + dbl(event) - baseline).alias("category_growth_gmv"),
        (chg(event, baseline) < -5).alias("is_substituting"),
    )


def _orders_around_event(due: DataFrame, buyers: DataFrame, days: DataFrame, first_days: DataFrame, window: int) -> DataFrame:
    """Per due campaign, the orders of its buyers (``b_`` columns) and of all customers around its date.

    A user's orders are summed once per campaign date, not per campaign. ``before`` and ``after`` are totals
    over ``window`` days, ``*_after`` those of the customers who are active (ordered in the days before) or open
    (ordered at any time before). ``bb``, ``ab`` and ``aa`` sum the products of each user's two counts.
    """
    dates = due.select("campaign_date").distinct()
    near = dates.select(
        "campaign_date", F.explode(F.sequence(F.lit(-window), F.lit(window))).alias("off")
    ).select("campaign_date", "off", F.date_add("campaign_date", F.col("off")).alias("order_day"))
    off, n = F.col("off"), F.col("n_orders")
    per_user = (
        days.join(bridge(near), "order_day")
        .groupBy("user_id", "campaign_date")
        .agg(
            F.sum(F.when(off < 0, n).otherwise(0)).alias("before"),
            F.sum(F.when(off > 0, n).otherwise(0)).alias("after"),
        )
        .join(first_days, "user_id")
    )
    is_active, is_open = F.col("before") > 0, F.col("first_day") < F.col("campaign_date")
    squared_after = F.col("after") * F.col("after")
    sums = [
        count_where(is_active).alias("active_size"),
        nz(F.sum("before")).alias("before"),
        nz(F.sum(F.when(is_active, F.col("after")))).alias("active_after"),
        nz(F.sum(F.when(is_open, F.col("after")))).alias("open_after"),
        nz(F.sum(F.col("before") * F.col("before"))).alias("bb"),
        nz(F.sum(F.col("before") * F.col("after"))).alias("ab"),
        nz(F.sum(F.when(is_active, squared_after))).alias("active_aa"),
    ]
    everyone = per_user.groupBy("campaign_date").agg(*sums).join(
        _customers_before(dates, first_days), "campaign_date", "right"
    )
    members = buyers.select("campaign_id", "campaign_date", "user_id")
    bought = members.join(per_user, ["user_id", "campaign_date"]).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("buyers"), count_where(is_open).alias("open_size"), nz(F.sum("after")).alias("after"),
        nz(F.sum(squared_after)).alias("aa"), *sums,
    )
    b = bought.select("campaign_id", *[F.col(c).alias(f"b_{c}") for c in bought.columns if c != "campaign_id"])
    j = due.select("campaign_id", "campaign_date").join(everyone, "campaign_date", "left").join(b, "campaign_id", "left")
    return j.fillna(0)


def _control(c: str) -> F.Column:
    """A sum over all customers less the campaign's buyers among them."""
    return F.col(c) - F.col(f"b_{c}")


def control_group_sensitivity(
    due: DataFrame, buyers: DataFrame, days: DataFrame, first_days: DataFrame, window: int
) -> DataFrame:
    """The stockpiling test against two complete controls: recent customers, and all earlier customers.

    ``first_days`` holds each user's first order day. Each control is everyone who qualifies on that date less
    the campaign's buyers who do.
    """
    changes = _orders_around_event(due, buyers, days, first_days, window).select(
        "campaign_id",
        F.col("b_buyers").cast("long").alias("buyers"),
        _control("active_size").cast("long").alias("active_size"),
        _control("open_size").cast("long").alias("open_size"),
        chg("b_after", "b_before").alias("buyer_change_pct"),
        chg(_control("active_after"), _control("before")).alias("active_change_pct"),
        chg(_control("open_after"), _control("before")).alias("open_change_pct"),
    )
    active_gap = F.col("buyer_change_pct") - F.col("active_change_pct")
    open_gap = F.col("buyer_change_pct") - F.col("open_change_pct")
    return changes.select(
        "*",
        active_gap.alias("active_gap"),
        open_gap.alias("open_gap"),
        (F.col("open_change_pct") - F.col("active_change_pct")).alias("bias_points"),
        (active_gap < -10).alias("stockpiling_active"),
        (open_gap < -10).alias("stockpiling_open"),
    )


def _change_error(before, after, bb, ab, aa) -> F.Column:
    """Standard error of ``100 * after / before`` when a group's users are drawn afresh; null without orders before.

    The squared deviations of each user's later orders from what the group's ratio lets expect, summed. Totals are
    enough for that: the sum is worked out exactly, so that a group without any deviation gets 0.
    """
    b, a, bb, ab, aa = (x.cast("decimal(38,0)") for x in (before, after, bb, ab, aa))
    squares = b * b * aa - F.lit(2) * a * b * ab + a * a * bb
    return F.when(before > 0, 100.0 * F.sqrt(squares.cast("double")) / (before.cast("double") * before.cast("double")))


def stockpiling_interval(
    due: DataFrame, buyers: DataFrame, days: DataFrame, first_days: DataFrame, window: int, fewest_buyers: int = 30
) -> DataFrame:
    """A 95 % interval for the stockpiling gap: does it hold beyond the chance of who happened to buy?

    The gap is that of :func:`control_group_sensitivity` against recent customers. The interval allows for
    drawing the users of both groups afresh. With fewer than ``fewest_buyers``, or a group without orders
    before the event, the verdict is unclear.
    """
    col = F.col
    j = _orders_around_event(due, buyers, days, first_days, window).select(
        "campaign_id",
        col("b_buyers").cast("long").alias("buyers"),
        (chg("b_after", "b_before") - chg(_control("active_after"), _control("before"))).alias("gap"),
        _change_error(col("b_before"), col("b_after"), col("b_bb"), col("b_ab"), col("b_aa")).alias("buyer_se"),
        _change_error(*map(_control, ("before", "active_after", "bb", "ab", "active_aa"))).alias("control_se"),
    )
    reach = 1.96 * col("gap_se")
    return (
        j.withColumn("gap_se", F.sqrt(col("buyer_se") * col("buyer_se") + col("control_se") * col("control_se")))
        .select("campaign_id", "buyers", "gap", "gap_se", (col("gap") - reach).alias("low"), (col("gap") + reach).alias("high"))
        .withColumn(
            "verdict",
            F.when((col("buyers") < fewest_buyers) | col("gap_se").isNull(), "unclear")
            .when(col("high") < -10, "stockpiling").when(col("low") >= -10, "no_stockpiling").otherwise("unclear"),
        )
    )


def _customers_before(dates: DataFrame, first_days: DataFrame) -> DataFrame:
    """Per date, how many users had ordered earlier: a running count over one row per calendar day."""
    starts = first_days.groupBy(F.col("first_day").alias("campaign_date")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("campaign_date").rowsBetween(Window.unboundedPreceding, -1)
    per_day = starts.unionByName(dates.withColumn("n", F.lit(0).cast("long"))).groupBy("campaign_date").agg(
        F.sum("n").alias("n")
    )
    return per_day.select("campaign_date", nz(F.sum("n").over(earlier)).alias("open_size")).join(
        bridge(dates), "campaign_date", "left_semi"
    )

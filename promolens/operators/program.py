"""Programme roll-ups: scorecards, programme KPIs, trends, rankings.

The inputs are per-campaign tables (one row per due campaign), whose size is
bounded by the catalog, not by the facts. Global aggregates over them are a
single small group by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.exprs import cents, count_where, dbl, div_round_half_up, pct, ratio
from promolens.sources.tables import DISCOUNT_SOURCES


def campaign_scorecard(due: DataFrame, kpis: DataFrame, cannib: DataFrame, shift: DataFrame) -> DataFrame:
    """Impact, cannibalization and demand shift per campaign; missing values 0 and NEUTRAL."""
    j = (
        due.select("campaign_id", "campaign_date")
        .join(kpis, "campaign_id", "left")
        .join(cannib.select("campaign_id", "incremental_gmv", "multiplier", "baseline_gmv"), "campaign_id", "left")
        .join(
            shift.select(
                "campaign_id",
                F.col("post_avg_gmv").alias("shift_post_avg_gmv"),
                "post_decline_pct",
                "net_units",
                "net_units_pct",
                "net_gmv",
                "verdict",
            ),
            "campaign_id",
            "left",
        )
    )
    decline = F.coalesce(F.col("post_decline_pct"), F.lit(0.0))
    base = F.coalesce(F.col("baseline_gmv"), F.lit(0.0))
    post_dip = F.when(decline < 0, F.abs(decline) / 100.0 * base * 7).otherwise(F.lit(0.0))
    net_units = F.coalesce(F.col("net_units"), F.lit(0)).cast("long")
    return j.select(
        "campaign_id",
        "campaign_date",
        F.coalesce(dbl("gmv_total"), F.lit(0.0)).alias("gmv"),
        F.coalesce(dbl("discount_spend"), F.lit(0.0)).alias("discount"),
        F.coalesce(F.col("product_roi"), F.lit(0.0)).alias("roi"),
        F.coalesce(F.col("incremental_gmv"), F.lit(0.0)).alias("incremental_gmv"),
        F.coalesce(F.col("multiplier"), F.lit(0.0)).alias("multiplier"),
        base.alias("baseline_gmv"),
        F.coalesce(F.col("shift_post_avg_gmv"), F.lit(0.0)).alias("post_avg_gmv"),
        decline.alias("post_decline_pct"),
        post_dip.alias("post_dip"),
        net_units.alias("net_units"),
        F.coalesce(F.col("net_units_pct"), F.lit(0.0)).alias("net_units_pct"),
        F.coalesce(dbl("net_gmv"), F.lit(0.0)).alias("net_gmv"),
        F.coalesce(dbl("net_gmv"), F.lit(0.0)).alias("net_incremental"),
        (net_units > 0).alias("is_net_positive"),
        F.coalesce(F.col("verdict"), F.lit("NEUTRAL")).alias("verdict"),
    )


def net_incremental(due: DataFrame, timeline: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Short-window scorecard: baseline ``[-14,-2]``, post ``[1,7]``, post dip and a demand verdict."""
    idx = F.col("day_index")

    def period(name: str, lo: int, hi: int) -> list:
        inside = idx.between(lo, hi)
        return [
            count_where(inside).alias(f"{name}_days"),
            F.coalesce(F.sum(F.when(inside, F.col("gmv"))), F.lit(0)).cast("decimal(38,2)").alias(f"{name}_gmv"),
            F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0)).cast("long").alias(f"{name}_units"),
        ]

    agg = timeline.groupBy("campaign_id").agg(*period("base", -14, -2), *period("event", 0, 0), *period("post", 1, 7))
    j = (
        due.select("campaign_id")
        .join(agg, "campaign_id", "left")
        .fillna(0)
        .join(breakdown.select("campaign_id", F.col("total").alias("event_discount")), "campaign_id", "left")
    )
    base_days, post_days = F.col("base_days"), F.col("post_days")
    base_avg = F.when(base_days > 0, dbl("base_gmv") / base_days).otherwise(F.lit(0.0))
    post_avg = F.when(post_days > 0, dbl("post_gmv") / post_days).otherwise(F.lit(0.0))
    post_n = F.when(post_days > 0, post_days).otherwise(F.lit(7))
    base_n = F.when(base_days > 0, base_days).otherwise(F.lit(13)).cast("long")
    event_gmv = dbl("event_gmv")
    incremental = event_gmv - base_avg
    post_dip = F.greatest((base_avg - post_avg) * post_n, F.lit(0.0))
    net = incremental - post_dip
    total_days = base_n + 1 + post_n.cast("long")
    expected_units = div_round_half_up(F.col("base_units") * total_days, base_n)
    expected_gmv = div_round_half_up(cents("base_gmv") * total_days, base_n * 100)
    actual_units = F.col("base_units") + F.col("event_units") + F.col("post_units")
    actual_gmv = F.col("base_gmv") + F.col("event_gmv") + F.col("post_gmv")
    net_units = (actual_units - expected_units).cast("long")
    net_units_pct = F.when(expected_units != 0, 100.0 * dbl(net_units) / dbl(expected_units)).otherwise(F.lit(0.0))
    verdict = (
        F.when(net_units_pct > 5, F.lit("GENERATION"))
        .when(net_units_pct < -5, F.lit("DESTRUCTION"))
        .otherwise(F.lit("NEUTRAL"))
    )
    disc = F.coalesce(dbl("event_discount"), F.lit(0.0))
    return j.select(
        "campaign_id",
        event_gmv.alias("gmv"),
        disc.alias("discount"),
        F.when(disc > 0, event_gmv / disc).otherwise(F.lit(0.0)).alias("roi"),
        base_avg.alias("baseline_avg_gmv"),
        post_avg.alias("post_avg_gmv"),
        incremental.alias("incremental_gmv"),
        post_dip.alias("post_dip"),
        net.alias("net_incremental"),
        (net > 0).alias("is_net_positive"),
        F.when(base_avg != 0, event_gmv / base_avg).otherwise(F.lit(0.0)).alias("multiplier"),
        net_units.alias("net_units"),
        net_units_pct.alias("net_units_pct"),
        dbl(actual_gmv - expected_gmv).alias("net_gmv"),
        verdict.alias("verdict"),
    )


def demand_quadrants(scorecard: DataFrame) -> DataFrame:
    """Demand quadrant by event multiplier and post-event change, for campaigns with a baseline."""
    base = F.col("baseline_gmv")
    q = scorecard.filter(base > 0).select(
        "campaign_id",
        F.col("multiplier").alias("x"),
        (100.0 * (F.col("post_avg_gmv") - base) / base).alias("y"),
    )
    quadrant = (
        F.when((F.col("x") > 3) & (F.col("y") >= -10), F.lit("pure_generation"))
        .when(F.col("x") > 3, F.lit("mixed"))
        .otherwise(F.lit("low_impact"))
    )
    q = q.withColumn("quadrant", quadrant)
    counts = q.groupBy("quadrant").agg(F.count(F.lit(1)).alias("class_count"))
    return q.join(counts, "quadrant").select("campaign_id", "x", "y", "quadrant", "class_count")


def program_kpis(scorecard: DataFrame, lost: DataFrame) -> DataFrame:
    """One programme row: totals, ROI of sums, net-positive share, verdict counts, lost sales."""
    v = F.col("verdict")
    s = scorecard.join(lost.select("campaign_id", "lost_gmv"), "campaign_id", "left").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.coalesce(F.sum("gmv"), F.lit(0.0)).alias("total_gmv"),
        F.coalesce(F.sum("discount"), F.lit(0.0)).alias("total_discount"),
        F.coalesce(F.sum("net_incremental"), F.lit(0.0)).alias("total_net_incremental"),
        count_where(F.col("is_net_positive")).alias("net_positive_count"),
        F.coalesce(F.avg("multiplier"), F.lit(0.0)).alias("avg_multiplier"),
        F.coalesce(F.sum("net_units"), F.lit(0)).cast("long").alias("total_net_units"),
        F.coalesce(F.sum("net_gmv"), F.lit(0.0)).alias("total_net_gmv"),
        count_where(v == "GENERATION").alias("generation_count"),
        count_where(v == "NEUTRAL").alias("neutral_count"),
        count_where(v == "DESTRUCTION").alias("destruction_count"),
        F.coalesce(F.sum("post_dip"), F.lit(0.0)).alias("total_post_dip"),
        F.coalesce(F.sum("lost_gmv"), F.lit(0.0)).alias("total_lost_sales_gmv"),
    )
    j = s
    net_pct = pct("net_positive_count", "campaigns")
    return j.select(
        F.col("campaigns").cast("long").alias("campaigns"),
        "total_gmv",
        "total_discount",
        ratio("total_gmv", "total_discount").alias("avg_roi"),
        "total_net_incremental",
        F.col("net_positive_count").cast("long").alias("net_positive_count"),
        net_pct.alias("net_positive_pct"),
        "avg_multiplier",
        "total_net_units",
        "total_net_gmv",
        F.col("generation_count").cast("long").alias("generation_count"),
        F.col("neutral_count").cast("long").alias("neutral_count"),
        F.col("destruction_count").cast("long").alias("destruction_count"),
        "total_post_dip",
        pct("total_post_dip", "total_gmv").alias("post_dip_pct"),
        "total_lost_sales_gmv",
        pct("total_lost_sales_gmv", "total_gmv").alias("lost_sales_pct"),
        (F.col("total_gmv") + F.col("total_lost_sales_gmv")).alias("potential_gmv"),
        F.when(net_pct >= 70, F.lit("good")).when(net_pct >= 40, F.lit("mixed")).otherwise(F.lit("poor")).alias(
            "value_verdict"
        ),
    )


def program_operations(stockout: DataFrame, coverage: DataFrame, funding: DataFrame) -> DataFrame:
    """Means over positive values of sell-through, coverage and next-day sold-out share; total funding."""

    def positive_mean(col) -> F.Column:
        return F.coalesce(F.avg(F.when(col > 0, col)), F.lit(0.0))

    soldout = pct("soldout_skus_next_day", "stocked_pairs")
    per_campaign = stockout.join(coverage.select("campaign_id", "coverage_pct"), "campaign_id", "left").join(
        funding.select("campaign_id", "growth_spend", "maker_spend"), "campaign_id", "full"
    )
    return per_campaign.agg(
        positive_mean(F.col("sell_through_pct")).alias("avg_sell_through_pct"),
        positive_mean(F.col("coverage_pct")).alias("avg_coverage_pct"),
        positive_mean(soldout).alias("avg_soldout_pct"),
        F.coalesce(F.sum("growth_spend"), F.lit(0)).cast("decimal(38,2)").alias("total_growth_spend"),
        F.coalesce(F.sum("maker_spend"), F.lit(0)).cast("decimal(38,2)").alias("total_maker_spend"),
    )


def monthly_trend(scorecard: DataFrame) -> DataFrame:
    """Per month of campaign dates: campaigns, GMV, discount, net incremental, ROI of sums, net-positive share."""
    agg = scorecard.groupBy(F.date_format("campaign_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("gmv").alias("gmv"),
        F.sum("discount").alias("discount"),
        F.sum("net_incremental").alias("net_incremental"),
        count_where(F.col("is_net_positive")).alias("net_positive"),
    )
    return agg.select(
        "month",
        F.col("campaigns").cast("long").alias("campaigns"),
        "gmv",
        "discount",
        "net_incremental",
        ratio("gmv", "discount").alias("roi"),
        pct("net_positive", "campaigns").alias("net_positive_pct"),
    )


def program_discounts(breakdown: DataFrame) -> DataFrame:
    """Programme discount per funding source and its share; positive sources only, ranked."""
    totals = breakdown.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("decimal(38,2)").alias(s) for s in DISCOUNT_SOURCES])
    stack = ", ".join(f"'{s}', `{s}`" for s in DISCOUNT_SOURCES)
    long = totals.selectExpr(f"stack({len(DISCOUNT_SOURCES)}, {stack}) as (source, total)")
    all_discount = F.sum("total").over(Window.partitionBy())
    ranked = long.withColumn("all_discount", all_discount).filter(F.col("total") > 0)
    rank = Window.orderBy(F.col("total").desc(), F.col("source"))
    return ranked.select(
        "source",
        F.row_number().over(rank).cast("int").alias("rank"),
        F.col("total").cast("decimal(38,2)").alias("total"),
        pct("total", "all_discount").alias("share_pct"),
    )


def program_users(retention: DataFrame, benchmark: float = 20.0) -> DataFrame:
    """Segment totals and shares (a user counts once per campaign) and the NEW 30-day return rate."""
    seg = F.col("segment")

    def total(name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(seg == name, F.col("cohort_size"))), F.lit(0)).cast("long")

    s = retention.agg(
        total("NEW").alias("total_new"),
        total("EXISTING").alias("total_existing"),
        total("REACTIVATED").alias("total_reactivated"),
        F.coalesce(F.sum(F.when(seg == "NEW", F.col("ret_30"))), F.lit(0)).cast("long").alias("new_returned_30"),
    )
    buyers = F.col("total_new") + F.col("total_existing") + F.col("total_reactivated")
    rate = pct("new_returned_30", "total_new")
    return s.select(
        buyers.cast("long").alias("total_buyers"),
        "total_new",
        "total_existing",
        "total_reactivated",
        pct("total_new", buyers).alias("pct_new"),
        pct("total_existing", buyers).alias("pct_existing"),
        pct("total_reactivated", buyers).alias("pct_reactivated"),
        "new_returned_30",
        rate.alias("new_return_rate_pct"),
        (rate - F.lit(benchmark)).alias("gap_to_benchmark"),
    )


def program_doi(doi: DataFrame) -> DataFrame:
    """Mean days of inventory before and after, over campaigns where both are non-null and non-zero."""
    measured = doi.filter(
        F.col("doi_pre").isNotNull() & F.col("doi_post").isNotNull() & (F.col("doi_pre") != 0) & (F.col("doi_post") != 0)
    )
    s = measured.agg(
        F.count(F.lit(1)).cast("long").alias("campaigns_measured"),
        F.coalesce(F.avg("doi_pre"), F.lit(0.0)).alias("avg_doi_pre"),
        F.coalesce(F.avg("doi_post"), F.lit(0.0)).alias("avg_doi_post"),
        count_where(F.col("doi_post") < 14).cast("long").alias("campaigns_at_risk"),
    )
    return s.select(
        "campaigns_measured",
        "avg_doi_pre",
        "avg_doi_post",
        (F.col("avg_doi_post") - F.col("avg_doi_pre")).alias("doi_delta"),
        "campaigns_at_risk",
    )


def program_waterfall(scorecard: DataFrame) -> DataFrame:
    """GMV, minus discount, minus post dip, and net value (the summed net incremental)."""
    s = scorecard.agg(
        F.coalesce(F.sum("gmv"), F.lit(0.0)).alias("gmv"),
        F.coalesce(F.sum("discount"), F.lit(0.0)).alias("discount"),
        F.coalesce(F.sum("post_dip"), F.lit(0.0)).alias("post_dip"),
        F.coalesce(F.sum("net_incremental"), F.lit(0.0)).alias("net_value"),
    )
    return s.selectExpr(
        "stack(4, 1, 'gmv', gmv, 2, 'discount', -discount, 3, 'post_dip', -post_dip, 4, 'net_value', net_value)"
        " as (step_no, step, value)"
    ).select(F.col("step_no").cast("int").alias("step_no"), "step", dbl("value").alias("value"))


def roi_trend(scorecard: DataFrame, n: int = 10) -> DataFrame:
    """Mean ROI of the ``n`` latest minus the ``n`` earliest campaigns with positive ROI."""
    pos = scorecard.filter(F.col("roi") > 0)
    asc = Window.orderBy("campaign_date", "campaign_id")
    desc = Window.orderBy(F.col("campaign_date").desc(), F.col("campaign_id").desc())
    ranked = pos.withColumn("a", F.row_number().over(asc)).withColumn("d", F.row_number().over(desc))
    s = ranked.agg(
        F.count(F.lit(1)).cast("long").alias("campaigns_with_roi"),
        F.coalesce(F.avg(F.when(F.col("a") <= n, F.col("roi"))), F.lit(0.0)).alias("early_avg_roi"),
        F.coalesce(F.avg(F.when(F.col("d") <= n, F.col("roi"))), F.lit(0.0)).alias("recent_avg_roi"),
    )
    return s.withColumn("roi_trend", F.col("recent_avg_roi") - F.col("early_avg_roi"))


def campaign_roi_series(scorecard: DataFrame, n: int = 10) -> DataFrame:
    """ROI of every campaign in date order; flags mark the campaigns behind :func:`roi_trend`'s two means."""
    positive = F.col("roi") > 0
    order = Window.orderBy("campaign_date", "campaign_id")
    so_far = F.sum(positive.cast("int")).over(order)
    return scorecard.select(
        F.row_number().over(order).cast("long").alias("position"), "campaign_id", "campaign_date", "roi",
        so_far.alias("so_far"), F.sum(positive.cast("int")).over(Window.partitionBy()).alias("in_all"),
    ).select(
        "position", "campaign_id", "campaign_date", "roi",
        F.coalesce(positive & (F.col("so_far") <= n), F.lit(False)).alias("is_early"),
        F.coalesce(positive & (F.col("so_far") > F.col("in_all") - n), F.lit(False)).alias("is_recent"),
    )


def run_rate_projection(monthly: DataFrame, months: int = 3) -> DataFrame:
    """GMV, discount and net incremental per active month times ``months``, with break-even."""
    s = monthly.agg(
        F.count(F.lit(1)).cast("long").alias("active_months"),
        F.coalesce(F.sum("gmv"), F.lit(0.0)).alias("gmv"),
        F.coalesce(F.sum("discount"), F.lit(0.0)).alias("discount"),
        F.coalesce(F.sum("net_incremental"), F.lit(0.0)).alias("net_incremental"),
    )
    m = F.col("active_months")

    def proj(c: str) -> F.Column:
        return F.when(m > 0, F.col(c) / m * months).otherwise(F.lit(0.0))

    return s.select(
        "active_months",
        proj("gmv").alias("projected_gmv"),
        proj("discount").alias("projected_discount"),
        proj("net_incremental").alias("projected_net_incremental"),
        F.when(F.col("discount") > 0, F.col("gmv") / F.col("discount") >= 1).otherwise(F.lit(False)).alias(
            "break_even"
        ),
    )


RANKING_LISTS = (
    # (list name, metric, descending, k, only campaigns with discount)
    ("highest5_net_incremental", "net_incremental", True, 5, True),
    ("highest15_net_incremental", "net_incremental", True, 15, True),
    ("lowest5_net_incremental", "net_incremental", False, 5, True),
    ("highest20_net_units_pct", "net_units_pct", True, 20, True),
    ("best3_roi", "roi", True, 3, False),
    ("worst3_roi", "roi", False, 3, False),
)


def campaign_rankings(scorecard: DataFrame, lists=RANKING_LISTS) -> DataFrame:
    """Ranked campaign lists, ties by campaign id; each list is a top-k over the scorecard."""
    out = None
    for name, metric, descending, k, needs_discount in lists:
        rows = scorecard.filter(F.col("discount") > 0) if needs_discount else scorecard
        order = F.col(metric).desc() if descending else F.col(metric).asc()
        ranked = rows.withColumn("rank", F.row_number().over(Window.orderBy(order, F.col("campaign_id"))))
        part = ranked.filter(F.col("rank") <= k).select(
            F.lit(name).alias("list"),
            F.col("rank").cast("int").alias("rank"),
            "campaign_id",
            dbl(metric).alias("value"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def event_timing(due: DataFrame, lines: DataFrame, headers: DataFrame, cannib: DataFrame) -> DataFrame:
    """Sales of all campaigns by weekday (1 is Monday) and by local hour of the order: always 31 rows.

    ``headers`` holds ``order_id`` and ``order_ts`` of orders on campaign days, copies included. Lines whose order has no
    header on its campaign's day count for the weekday only.
    """
    hours = headers.select(
        F.col("order_id").alias("h_order"), F.to_date("order_ts").alias("h_day"), F.hour("order_ts").alias("bucket")
    ).dropDuplicates(["h_order"])
    by_hour = (
        lines.join(hours, (F.col("order_id") == F.col("h_order")) & (F.col("campaign_date") == F.col("h_day")))
        .groupBy("bucket", "campaign_id")
        .agg(F.sum("gmv").alias("gmv"))
        .select(F.lit("hour").alias("dimension"), "bucket", "gmv", F.lit(None).cast("double").alias("multiplier"))
    )
    by_day = (
        due.select("campaign_id", (F.weekday("campaign_date") + 1).alias("bucket"))
        .join(lines.groupBy("campaign_id").agg(F.sum("gmv").alias("gmv")), "campaign_id", "left")
        .join(cannib.filter("baseline_gmv > 0").select("campaign_id", "multiplier"), "campaign_id", "left")
        .select(F.lit("weekday").alias("dimension"), "bucket", "gmv", "multiplier")
    )
    sums = by_hour.unionByName(by_day).groupBy("dimension", "bucket").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("gmv").alias("gmv"), F.avg("multiplier").alias("avg_multiplier")
    )
    grid = due.sparkSession.range(31).select(
        F.when(F.col("id") < 7, "weekday").otherwise("hour").alias("dimension"),
        F.when(F.col("id") < 7, F.col("id") + 1).otherwise(F.col("id") - 7).cast("int").alias("bucket"),
    )
    return (
        grid.join(sums, ["dimension", "bucket"], "left")
        .withColumn("gmv", F.coalesce("gmv", F.lit(0)).cast("decimal(38,2)"))
        .select(
            "dimension",
            "bucket",
            F.coalesce("campaigns", F.lit(0)).alias("campaigns"),
            "gmv",
            pct("gmv", F.sum("gmv").over(Window.partitionBy("dimension"))).alias("share_pct"),
            ratio("gmv", F.coalesce("campaigns", F.lit(0))).alias("avg_gmv"),
            "avg_multiplier",
        )
    )

"""Promotion days found in the sales history, matched with the catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.exprs import dbl, money_sum, nz, pct

BASELINE_DAYS = (-28, -8)
LEAST_MULTIPLIER, LEAST_DISCOUNT_PCT = 3, 10


def promotion_discovery(sales: DataFrame, catalog: DataFrame, as_of: dt.date) -> DataFrame:
    """SKU days up to ``as_of`` that are promotions by their sales, by the catalog, or both.

    Sales show a promotion when a day brings more than three times the baseline at a discount of ten percent or more.
    The baseline is the mean of the days with sales among ``BASELINE_DAYS``. One aggregation reduces the lines to a row
    per SKU and day before anything else moves, so a best-seller weighs no more than its days.
    """
    daily = sales.filter(F.col("order_date") <= as_of).groupBy("sku", F.col("order_date").alias("day")).agg(
        money_sum("gmv").alias("gmv"), F.sum("units").alias("units"), money_sum("discount").alias("discount"), F.lit(1).alias("sold")
    )
    listed = catalog.filter(F.col("campaign_date") <= as_of).select("sku", F.col("campaign_date").alias("day")).distinct()
    days = daily.join(listed.withColumn("listed", F.lit(True)), ["sku", "day"], "full")
    before = Window.partitionBy("sku").orderBy(F.unix_date("day")).rangeBetween(*BASELINE_DAYS)
    days = days.select(
        "sku",
        "day",
        nz("listed", False).alias("listed"),
        nz("gmv").cast("decimal(38,2)").alias("gmv"),
        nz("units").cast("long").alias("units"),
        nz("discount").cast("decimal(38,2)").alias("discount"),
        F.sum("gmv").over(before).alias("base_gmv"),
        F.sum("sold").over(before).alias("base_days"),
    )
    # Products instead of ratios keep both comparisons exact.
    above = (F.col("base_gmv") > 0) & (F.col("gmv") * F.col("base_days") > F.col("base_gmv") * LEAST_MULTIPLIER)
    cut = F.col("discount") * 100 >= F.col("gmv") * LEAST_DISCOUNT_PCT
    baseline = dbl("base_gmv") / F.col("base_days")
    return (
        days.withColumn("promoted", nz(above & cut & (F.col("gmv") > 0), False))
        .filter("promoted OR listed")
        .select(
            "sku",
            "day",
            F.when(~F.col("listed"), "unlisted").when(F.col("promoted"), "confirmed").otherwise("not_visible").alias("status"),
            "gmv",
            "units",
            baseline.alias("baseline_gmv"),
            F.when(F.col("base_gmv") > 0, dbl("gmv") / baseline).alias("multiplier"),
            pct("discount", "gmv").alias("discount_pct"),
        )
    )

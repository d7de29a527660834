"""Campaigns as a table: grouping, status, cities and active warehouses.

A campaign is a set of SKUs promoted on one day. Every later job joins to the
small tables built here (campaigns, their SKUs, their cities and warehouses)
instead of looping over campaigns, so the fact tables are scanned once for all
campaigns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.joins import bridge

_EXECUTED = "Ejecutado"
# Separators between cities in the catalog's free-text city list.
_CITY_SEPARATORS = r"[,·/]"
_AUDIENCE_NOTE = r"(?i)solo pro users"
_NATIONWIDE_WORD = "nacional"
# Join key that matches every warehouse, used for nationwide campaigns.
_ALL_CITIES = "\u0000*"

CAMPAIGN_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "campaign_date",
    "skus",
    "product_names",
    "cities",
    "budget_maker",
    "budget_growth",
)


def campaign_id_of(name, day) -> F.Column:
    return F.concat(name, F.lit("_"), F.date_format(day, "yyyy-MM-dd"))


def _budget(col: str, rule: str) -> F.Column:
    """Campaign budget from its rows: the maximum, or the first non-zero in file order."""
    if rule == "max":
        return F.max(col)
    if rule == "first":
        value = F.col(col)
        return F.coalesce(F.min_by(value, F.when(value != 0, F.col("line_no"))), F.lit(0.0))
    raise ValueError(f"unknown budget rule {rule!r}; use 'max' or 'first'")


def campaign_groups(catalog_rows: DataFrame, budget_rule: str = "max") -> DataFrame:
    """Campaigns with the catalog columns and whether every row says executed."""
    cities = F.col("cities")
    return (
        catalog_rows.groupBy("campaign_name", "campaign_date")
        .agg(
            F.sort_array(F.collect_set("sku")).alias("skus"),
            F.sort_array(F.collect_set(F.when(F.col("product_name") != "", F.col("product_name")))).alias(
                "product_names"
            ),
            F.min_by(cities, F.when(cities != "", F.col("line_no"))).alias("first_cities"),
            _budget("budget_maker", budget_rule).alias("budget_maker"),
            _budget("budget_growth", budget_rule).alias("budget_growth"),
            F.bool_and(F.coalesce(F.trim(F.col("status")) == _EXECUTED, F.lit(False))).alias("all_executed"),
        )
        .select(
            campaign_id_of(F.col("campaign_name"), F.col("campaign_date")).alias("campaign_id"),
            "campaign_name",
            "campaign_date",
            "skus",
            "product_names",
            F.coalesce(F.col("first_cities"), F.lit("")).alias("cities"),
            "budget_maker",
            "budget_growth",
            "all_executed",
        )
    )


def campaign_build(catalog_rows: DataFrame, budget_rule: str = "max") -> DataFrame:
    """One row per (campaign_name, campaign_date) with SKU set, names, first city text and budgets."""
    return campaign_groups(catalog_rows, budget_rule).select(*CAMPAIGN_COLUMNS)


def with_status(groups: DataFrame, as_of: dt.date) -> DataFrame:
    """Adds ``status`` (executed/pending) and ``is_due`` (dated on or before ``as_of``)."""
    due = F.col("campaign_date") <= F.lit(as_of)
    return groups.withColumn(
        "status", F.when(due | F.col("all_executed"), F.lit("executed")).otherwise(F.lit("pending"))
    ).withColumn("is_due", due)


def campaign_status(groups: DataFrame, as_of: dt.date, search: str | None = None) -> DataFrame:
    """Executed or pending, and due or not, per campaign; optionally filtered by a name search."""
    out = with_status(groups, as_of)
    if search:
        out = out.filter(F.lower(F.col("campaign_name")).contains(search.lower()))
    return out.select("campaign_id", "campaign_name", "campaign_date", "status", "is_due")


def campaign_skus(campaigns: DataFrame) -> DataFrame:
    """Bridge table (campaign_id, campaign_date, sku)."""
    return campaigns.select("campaign_id", "campaign_date", F.explode("skus").alias("sku"))


def _city_words(campaigns: DataFrame) -> DataFrame:
    """The cleaned parts of each campaign's city text as ``alias``; none for campaigns that are nationwide by text."""
    text = F.col("cities")
    listed = campaigns.filter((text != "") & ~F.lower(text).contains(_NATIONWIDE_WORD))
    return listed.select(
        "campaign_id",
        F.explode(F.split(text, _CITY_SEPARATORS, -1)).alias("part"),
    ).select("campaign_id", F.lower(F.trim(F.regexp_replace("part", _AUDIENCE_NOTE, ""))).alias("alias"))


def city_word_check(campaigns: DataFrame, city_aliases: DataFrame) -> DataFrame:
    """City words of the catalog that match no alias, each with the nearest alias and its city.

    A misspelt city is otherwise ignored, and a campaign without any known city silently counts as nationwide
    (``is_nationwide``). ``distance`` counts inserted, deleted and replaced characters; of equally near aliases
    the first in code-point order is taken. Without aliases there is nothing to suggest.
    """
    words = _city_words(campaigns).distinct()
    known = city_aliases.select("alias", F.lit(True).alias("is_known")).distinct()
    flagged = words.join(bridge(known), "alias", "left").withColumn("is_known", F.col("is_known").isNotNull())
    placed = flagged.groupBy("campaign_id").agg(F.bool_or("is_known").alias("is_placed"))
    unknown = flagged.filter(~F.col("is_known") & (F.col("alias") != "")).join(placed, "campaign_id")
    # The hand-kept aliases fit one array, which every word is measured against.
    aliases = city_aliases.filter("alias IS NOT NULL").agg(F.collect_list(F.struct("alias", "city"))).scalar()
    nearest = F.array_min(F.transform("aliases", lambda a: F.struct(
        F.levenshtein("alias", a["alias"]).alias("distance"), a["alias"].alias("alias"), a["city"].alias("city"))))
    return unknown.withColumn("aliases", aliases).withColumn("nearest", nearest).select(
        "campaign_id",
        F.col("alias").alias("word"),
        F.col("nearest.distance").alias("distance"),
        F.col("nearest.alias").alias("nearest_alias"),
        F.col("nearest.city").alias("suggested_city"),
        (~F.col("is_placed")).alias("is_nationwide"),
    )


def campaign_cities(campaigns: DataFrame, city_aliases: DataFrame) -> DataFrame:
    """Canonical cities per campaign; a nationwide campaign gets one row with a null city.

    Empty city text or text mentioning "nacional" is nationwide; otherwise the
    parts separated by comma, middle dot or slash are cleaned of the audience
    note, trimmed, lower-cased and matched exactly against the aliases. A
    campaign whose parts match nothing is nationwide too.
    """
    matched = _city_words(campaigns).join(bridge(city_aliases), "alias").select("campaign_id", "city").distinct()
    nationwide = campaigns.select("campaign_id").join(matched, "campaign_id", "left_anti")
    return matched.unionByName(nationwide.withColumn("city", F.lit(None).cast("string")))


def qualifying_warehouses(warehouses: DataFrame, country: str) -> DataFrame:
    """Warehouse versions that may serve campaigns: in country, a store and not marked inactive."""
    return warehouses.filter(
        (F.col("country") == country)
        & (F.col("is_dc") == F.lit(False))
        & ~F.col("warehouse_name").contains("INACTIVE")
    )


def active_warehouses(
    warehouses: DataFrame,
    cities: DataFrame,
    country: str,
    by_city: bool = True,
) -> DataFrame:
    """Active warehouses per campaign, keeping the latest qualifying version of each.

    Versions are filtered first and the newest ``synced_at`` (nulls last) is
    kept per warehouse within the campaign's cities, so a warehouse whose
    newest version is inactive still appears through an older active one.
    Each version is keyed by its city and by a wildcard that nationwide
    campaigns join on, so the join is an equi-join on a small dimension.
    """
    versions = qualifying_warehouses(warehouses, country).select(
        "warehouse_id",
        "warehouse_name",
        "city",
        "synced_at",
        F.explode(F.array(F.col("city"), F.lit(_ALL_CITIES))).alias("scope"),
    )
    latest = Window.partitionBy("scope", "warehouse_id").orderBy(
        F.col("synced_at").desc_nulls_last(), F.col("city"), F.col("warehouse_name")
    )
    newest = versions.withColumn("rn", F.row_number().over(latest)).filter(F.col("rn") == 1).drop("rn")
    if by_city:
        scopes = cities.select("campaign_id", F.coalesce(F.col("city"), F.lit(_ALL_CITIES)).alias("scope"))
    else:
        scopes = cities.select("campaign_id").distinct().withColumn("scope", F.lit(_ALL_CITIES))
    # A warehouse listed under two of a campaign's cities keeps its newest version.
    per_campaign = Window.partitionBy("campaign_id", "warehouse_id").orderBy(
        F.col("synced_at").desc_nulls_last(), F.col("city"), F.col("warehouse_name")
    )
    return (
        scopes.join(newest, "scope")
        .withColumn("rn", F.row_number().over(per_campaign))
        .filter(F.col("rn") == 1)
        .select("campaign_id", "warehouse_id", "warehouse_name", "city")
    )

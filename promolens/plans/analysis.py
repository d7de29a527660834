"""One analysis run over all due campaigns.

:class:`PromoAnalysis` wires the operators into one Spark plan per result.
The shared bases (campaign-SKU sales, order directory, user days, campaign
lines, timeline, buyer segments, baskets, stock positions, warehouse-day
orders) are written once per run as Parquet tables in the session's
checkpoint folder and read back, so every analysis of every campaign reads the
facts through the same few scans and plans against short lineages; small
per-campaign results are kept in memory. No loop runs over campaigns on the
driver; the only values collected there are the campaign dates (literal scan bounds
and day lists, bounded by the catalog) and row counts of small tables
(broadcast size checks).
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.config import DEFAULT_CONFIG, PromoConfig
from promolens.functions.joins import bridge, broadcast_bridges
from promolens.operators import bases, campaigns, customers, demand, discovery, impact, inventory, program
from promolens.sources.catalog import catalog_ingest
from promolens.session import checkpoint_dir
from promolens.sources.tables import PromoTables, load_tables

# Widest window, in days, that any analysis explodes a campaign SKU into.
_WIDEST_WINDOW = 181


def _planned(method: Callable) -> Callable:
    """Build the plan with campaign bridges broadcast only when they passed the size check."""

    @functools.wraps(method)
    def wrapper(self: "PromoAnalysis", *args, **kwargs):
        with broadcast_bridges(self.bridges_fit):
            return method(self, *args, **kwargs)

    return wrapper


def _cached(method: Callable) -> Callable:
    """Compute a small per-run table once and keep it in memory (spilling to disk)."""
    name = method.__name__

    @functools.wraps(method)
    def wrapper(self: "PromoAnalysis"):
        if name not in self._cache:
            with broadcast_bridges(self.bridges_fit):
                self._cache[name] = method(self).persist(StorageLevel.MEMORY_AND_DISK)
        return self._cache[name]

    return wrapper


def _base(bucket: str | None = None, sort: str | None = None) -> Callable:
    """Materialise a shared base once per run as a Parquet table in the checkpoint folder.

    The table lives in the session's shared checkpoint folder, so the base
    survives the loss of executors, and reading it back cuts the lineage:
    every analysis built on it plans against a short Parquet scan instead of
    the whole fact pipeline. With ``bucket``, the table is bucketed on that
    key (one file per bucket), so later joins on the key shuffle only their
    other side and the large base is shuffled once, when it is written. With
    ``sort``, rows are sorted on that column inside each file (no shuffle), so
    readers filtering it skip row groups by their min/max statistics.
    """

    def decorate(method: Callable) -> Callable:
        name = method.__name__

        @functools.wraps(method)
        def wrapper(self: "PromoAnalysis"):
            fits = self.bridges_fit  # measured first: it reads the catalog, itself a base
            if name not in self._cache:
                attempt = uuid.uuid4().hex[:8]  # a retry never meets the remains of a failed write
                path = f"{self.base_dir}/{name}-{attempt}"
                with broadcast_bridges(fits):
                    df = method(self)
                if bucket is None:
                    if sort is not None:
                        df = df.sortWithinPartitions(sort)
                    self._written.append((path, None))
                    df.write.mode("errorifexists").parquet(path)
                    self._cache[name] = self.spark.read.parquet(path)
                else:
                    n = self.buckets
                    table = f"promolens_{self.run_id}_{name}_{attempt}"
                    self._written.append((path, table))
                    (
                        df.repartition(n, bucket)
                        .write.mode("errorifexists")
                        .option("path", path)
                        .bucketBy(n, bucket)
                        .sortBy(bucket)
                        .saveAsTable(table)
                    )
                    self._cache[name] = self.spark.table(table)
            return self._cache[name]

        return wrapper

    return decorate


class PromoAnalysis:
    """All analyses of one run, over the tables in ``tables``.

    ``campaign_table`` replaces the catalog's campaigns (for ad hoc lookups);
    it needs the columns of :func:`campaigns.campaign_build`. With ``lookup``,
    the run serves one campaign: it reads only the order headers that this
    campaign needs instead of storing a directory of all orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: PromoTables,
        config: PromoConfig = DEFAULT_CONFIG,
        campaign_table: DataFrame | None = None,
        lookup: bool = False,
    ):
        self.spark = spark
        self.t = tables
        self.cfg = config
        self._campaign_table = campaign_table
        self._cache: dict[str, DataFrame] = {}
        self._borrowed: set[str] = set()
        self._lookup = lookup
        self._written: list[tuple[str, str | None]] = []  # folder and table name of each base
        self._derived: list[PromoAnalysis] = []
        self._bounds: tuple[dt.date, dt.date] | None = None
        self._bridges_fit: bool | None = None
        self._base_dir: str | None = None
        self._buyers_fit: bool | None = None
        self._event_days: list[dt.date] | None = None
        self.run_id = uuid.uuid4().hex[:12]
        self.source: str | None = None  # the data folder, when the tables come from one

    @property
    def base_dir(self) -> str:
        """This run's folder of materialised bases, under the session's checkpoint folder."""
        if self._base_dir is None:
            self._base_dir = f"{checkpoint_dir(self.spark)}/promolens-bases/{self.run_id}"
        return self._base_dir

    @property
    def buckets(self) -> int:
        """Buckets of the large bases: the session's shuffle partition count."""
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    @classmethod
    def from_path(cls, spark: SparkSession, data_dir: str, config: PromoConfig = DEFAULT_CONFIG) -> "PromoAnalysis":
        run = cls(spark, load_tables(spark, data_dir), config)
        run.source = data_dir.rstrip("/")
        return run

    def close(self) -> None:
        """Release the in-memory tables and delete the bases of this run and of those derived from it.

        Tables borrowed from a parent run stay. Results that were not yet computed can't be any more.
        """
        for run in self._derived:
            run.close()
        self._derived.clear()
        for name, df in self._cache.items():
            if name not in self._borrowed:
                df.unpersist()
        self._cache.clear()
        sc = self.spark.sparkContext
        while self._written:
            path, table = self._written.pop()
            if table is not None:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            folder = sc._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)

    def derive(self, campaign_table: DataFrame, lookup: bool = False) -> "PromoAnalysis":
        """A run over other campaigns on the same tables, reusing this run's bases where valid.

        The order directory does not depend on campaigns and is always shared.
        User-day and warehouse-day tables are shared only when already
        materialised here and the new campaigns' dates lie within this run's
        date span, since they are built over that span.
        """
        sub = PromoAnalysis(self.spark, self.t, self.cfg, campaign_table=campaign_table, lookup=lookup)
        self._derived.append(sub)
        shared = ["orders"]
        first, last = self.bounds
        sub_first, sub_last = sub.bounds
        if first <= sub_first and sub_last <= last and self.cfg.segment_lookback_days is not None:
            shared += ["user_days", "warehouse_orders"]
        for name in shared:
            if name in self._cache:
                sub._cache[name] = self._cache[name]
                sub._borrowed.add(name)
        return sub

    # ------------------------------------------------------------------ catalog
    @_base()
    def catalog_rows(self) -> DataFrame:
        """Parsed catalog, stored in this run's own folder: every later table of the run is read
        through it, so closing one run never drops a table that another run over the same data uses."""
        return catalog_ingest(self.t.catalog_lines)

    @_cached
    def campaign_table(self) -> DataFrame:
        """Campaigns with status and due flag (catalog or the supplied table)."""
        if self._campaign_table is not None:
            # A supplied campaign is analysed whatever its date.
            groups = self._campaign_table.withColumn("all_executed", F.lit(True))
            return campaigns.with_status(groups, self.cfg.as_of).withColumn("is_due", F.lit(True))
        groups = campaigns.campaign_groups(self.catalog_rows(), self.cfg.budget_rule)
        return campaigns.with_status(groups, self.cfg.as_of)

    def campaigns(self) -> DataFrame:
        return self.campaign_table().select(*campaigns.CAMPAIGN_COLUMNS)

    def campaign_status(self, search: str | None = None) -> DataFrame:
        return campaigns.campaign_status(self.campaign_table(), self.cfg.as_of, search)

    @_cached
    def due(self) -> DataFrame:
        """Due campaigns (dated on or before ``as_of``), the only ones analysed."""
        return self.campaign_table().filter(F.col("is_due"))

    @_cached
    def due_skus(self) -> DataFrame:
        return campaigns.campaign_skus(self.due())

    @_cached
    def due_dates(self) -> DataFrame:
        return self.due().select("campaign_date").distinct()

    @property
    def bounds(self) -> tuple[dt.date, dt.date]:
        """First and last due campaign date, used as literal scan bounds."""
        if self._bounds is None:
            row = self.due().agg(F.min("campaign_date"), F.max("campaign_date")).first()
            lo, hi = row[0], row[1]
            if lo is None:
                lo = hi = self.cfg.as_of
            self._bounds = (lo, hi)
        return self._bounds

    @property
    def event_days(self) -> list[dt.date]:
        """The distinct due campaign dates: a short list bounded by the catalog."""
        if self._event_days is None:
            self._event_days = sorted(r[0] for r in self.due_dates().collect())
        return self._event_days

    def sales_on_event_days(self) -> DataFrame:
        """Sales lines dated on a campaign day; the literal day list is pushed to the scan."""
        return self.sales().filter(F.col("order_date").isin(self.event_days))

    def span(self, lo: int, hi: int) -> tuple[dt.date, dt.date]:
        first, last = self.bounds
        return first + dt.timedelta(days=lo), last + dt.timedelta(days=hi)

    @property
    def bridges_fit(self) -> bool:
        """Whether the widest campaign-SKU-day bridge fits the broadcast bound."""
        if self._bridges_fit is None:
            self._bridges_fit = True  # the count below plans tiny tables only
            n = self.due_skus().count()
            self._bridges_fit = n * _WIDEST_WINDOW <= self.cfg.broadcast_max_rows
        return self._bridges_fit

    @_cached
    def cities(self) -> DataFrame:
        return campaigns.campaign_cities(self.campaign_table(), self.t.city_aliases)

    @_planned
    def city_word_check(self) -> DataFrame:
        return campaigns.city_word_check(self.campaign_table(), self.t.city_aliases)

    @_base()
    def warehouses_by_city(self) -> DataFrame:
        return campaigns.active_warehouses(self.t.warehouses, self.cities(), self.cfg.country, by_city=True)

    @_base()
    def warehouses_nationwide(self) -> DataFrame:
        return campaigns.active_warehouses(self.t.warehouses, self.cities(), self.cfg.country, by_city=False)

    def active_warehouses(self, by_city: bool = True) -> DataFrame:
        return self.warehouses_by_city() if by_city else self.warehouses_nationwide()

    @_planned
    def budget_rule_first(self) -> DataFrame:
        groups = campaigns.campaign_groups(self.catalog_rows(), "first")
        return groups.select("campaign_id", "budget_maker", "budget_growth")

    # ------------------------------------------------------------------ bases
    def sales(self) -> DataFrame:
        return bases.sales_lines(self.t.order_lines, self.cfg.country)

    def sales_within(self, lo: int, hi: int) -> DataFrame:
        first, last = self.span(lo, hi)
        return self.sales().filter(F.col("order_date").between(first, last))

    @_base(sort="order_date")
    def sku_sales(self) -> DataFrame:
        """In-country sales lines of any due campaign SKU over the widest window any analysis needs.

        One scan of the order lines, bounded by literal dates and filtered to the
        campaign SKUs through a broadcast semi join, replaces a separate scan per
        analysis; the campaign lines, timeline, affinity, repeat purchase and
        reach read this smaller table instead.
        """
        c = self.cfg
        lo = min(c.timeline_window[0], -c.affinity_lookback_days, 0)
        hi = max(c.timeline_window[1], c.repeat_horizon_days, 0)
        skus = self.due_skus().select("sku").distinct()
        return self.sales_within(lo, hi).join(bridge(skus), "sku", "left_semi")

    def sku_sales_within(self, lo: int, hi: int) -> DataFrame:
        first, last = self.span(lo, hi)
        return self.sku_sales().filter(F.col("order_date").between(first, last))

    @_base(bucket="order_id")
    def orders(self) -> DataFrame:
        return self._directory(self.t.order_headers)

    def _directory(self, headers: DataFrame) -> DataFrame:
        return bases.order_directory(headers, self.cfg.country, self.cfg.vertical_token)

    @property
    def _stores_orders(self) -> bool:
        return not self._lookup or "orders" in self._cache

    def orders_of(self, sales: DataFrame) -> DataFrame:
        """Directory entries that ``sales`` can match; a lookup reads the headers of these orders only."""
        if self._stores_orders:
            return self.orders()
        return self._directory(self.t.order_headers.join(sales.select("order_id"), "order_id", "left_semi"))

    def orders_between(self, first: dt.date | None, last: dt.date, of_buyers: bool = False) -> DataFrame:
        """Directory entries of orders placed on the days from ``first`` (None: any) to ``last``.

        A lookup pushes the bounds to the scan of the headers and, with ``of_buyers``, drops the orders
        of everyone else before anything is shuffled.
        """
        if self._stores_orders:
            day = F.col("order_day")
            return self.orders().filter(day <= last if first is None else day.between(first, last))
        headers = self.t.order_headers.filter(
            F.col("order_ts") < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")
        )
        if first is not None:
            headers = headers.filter(F.col("order_ts") >= F.lit(first).cast("timestamp_ntz"))
        if of_buyers:
            headers = headers.join(self.buyers().select("user_id"), "user_id", "left_semi")
        return self._directory(headers)

    def _history_span(self) -> tuple[dt.date | None, dt.date]:
        c = self.cfg
        if c.segment_lookback_days is None:
            return None, self.span(0, 61)[1]  # segments look at the whole history
        return self.span(-max(c.segment_lookback_days, c.stockpiling_window_days), 61)

    @_base(bucket="user_id")
    def user_days(self) -> DataFrame:
        return bases.user_days(self.orders_between(*self._history_span()))

    @_base()
    def _days_of_buyers(self) -> DataFrame:
        return bases.user_days(self.orders_between(*self._history_span(), of_buyers=True))

    def buyer_days(self) -> DataFrame:
        """Days of at least all campaign buyers: the shared table, or in a lookup theirs alone."""
        stored = self._stores_orders or "user_days" in self._cache
        return self.user_days() if stored else self._days_of_buyers()

    @_base()
    def lines(self) -> DataFrame:
        sales = self.sku_sales_within(0, 0)
        return bases.campaign_lines(sales, self.orders_of(sales), self.due_skus(), self.due_dates())

    @_base()
    def buyers(self) -> DataFrame:
        return bases.campaign_buyers(self.lines())

    @property
    def buyers_fit(self) -> bool:
        """Whether the (materialised) buyer set fits the broadcast bound."""
        if self._buyers_fit is None:
            self._buyers_fit = self.buyers().count() <= self.cfg.broadcast_max_rows
        return self._buyers_fit

    @_base()
    def segments(self) -> DataFrame:
        c = self.cfg
        return bases.buyer_segments(self.buyers(), self.buyer_days(), c.segment_lookback_days, c.segment_active_days)

    @_base()
    def timeline(self) -> DataFrame:
        lo, hi = self.cfg.timeline_window
        window = bases.sku_days(self.due_skus(), lo, hi)
        sales = self.sku_sales_within(lo, hi)
        return bases.daily_timeline(sales, self.orders_of(sales), window)

    @_base()
    def reach_sketches(self) -> DataFrame:
        sales = self.sku_sales_within(*self.cfg.timeline_window)
        return bases.sku_day_reach(sales, self.orders_of(sales))

    @_base()
    def basket(self) -> DataFrame:
        return bases.basket_lines(self.sales_on_event_days(), self.lines(), self.due_skus(), self.due_dates())

    # ------------------------------------------------------------------ impact
    @_planned
    def campaign_lines(self) -> DataFrame:
        return self.lines().drop(*[c for c in self.lines().columns if c.startswith("disc_")])

    @_planned
    def buyer_segments(self) -> DataFrame:
        return self.segments().drop("campaign_date")

    @_cached
    def impact_kpis(self) -> DataFrame:
        return impact.impact_kpis(self.due(), self.lines())

    @_planned
    def user_mix(self) -> DataFrame:
        return impact.user_mix(self.due(), self.segments())

    @_cached
    def funding_split(self) -> DataFrame:
        lo, hi = self.bounds
        ledger = impact.ledger_on_event_day(
            self.t.discount_ledger, self.due_dates(), self.cfg.utc_offset_minutes, lo, hi
        )
        return impact.funding_split(self.due(), self.lines(), ledger, self.cfg.growth_token)

    @_cached
    def discount_breakdown(self) -> DataFrame:
        return impact.discount_breakdown(self.due(), self.lines())

    @_planned
    def funding_split_by_source(self) -> DataFrame:
        return impact.funding_split_by_source(self.discount_breakdown())

    @_planned
    def budget_burn(self) -> DataFrame:
        return impact.budget_burn(self.due(), self.funding_split(), self.impact_kpis())

    @_cached
    def basket_lift(self) -> DataFrame:
        return impact.basket_lift(self.due(), self.basket(), self.impact_kpis())

    @_cached
    def product_affinity(self) -> DataFrame:
        lb = self.cfg.affinity_lookback_days
        sales = self.sku_sales_within(-lb, -1)
        return impact.product_affinity(
            self.due(), self.buyers(), sales, self.orders_of(sales), self.due_skus(), lb, self.buyers_fit
        )

    @_planned
    def impact_section(self) -> DataFrame:
        return impact.impact_section(
            self.impact_kpis(), self.funding_split(), self.user_mix(), self.basket_lift(), self.product_affinity()
        )

    # ------------------------------------------------------------------ demand
    @_planned
    def daily_timeline(self) -> DataFrame:
        return self.timeline()

    @_cached
    def cannibalization(self) -> DataFrame:
        return demand.cannibalization(self.due(), self.timeline())

    @_cached
    def demand_shift(self) -> DataFrame:
        return demand.demand_shift(self.due(), self.timeline(), self.impact_kpis())

    @_cached
    def post_demand(self) -> DataFrame:
        return demand.post_demand(self.due(), self.timeline())

    @_planned
    def baseline_index(self) -> DataFrame:
        return demand.baseline_index(self.timeline(), self.cannibalization(), self.post_demand())

    @_planned
    def stockpiling_test(self) -> DataFrame:
        c = self.cfg
        return demand.stockpiling_test(
            self.due(), self.buyers(), self.user_days(), c.stockpiling_control_size, c.stockpiling_window_days
        )

    @_planned
    def category_substitution(self) -> DataFrame:
        return demand.category_substitution(
            self.due(), self.lines(), self.sales_within(-28, 0), self.sku_sales_within(-28, 0), self.due_skus(),
            self.cannibalization(),
        )

    def _first_days(self) -> DataFrame:
        return self.orders().filter("user_id IS NOT NULL").groupBy("user_id").agg(F.min("order_day").alias("first_day"))

    @_planned
    def control_group_sensitivity(self) -> DataFrame:
        return demand.control_group_sensitivity(
            self.due(), self.buyers(), self.user_days(), self._first_days(), self.cfg.stockpiling_window_days
        )

    @_planned
    def stockpiling_interval(self) -> DataFrame:
        return demand.stockpiling_interval(
            self.due(), self.buyers(), self.user_days(), self._first_days(), self.cfg.stockpiling_window_days
        )

    @_planned
    def approx_campaign_reach(self) -> DataFrame:
        """Estimated reach per campaign day; once its sketches are stored, no order is read again."""
        return bases.approx_daily_reach(self.reach_sketches(), bases.sku_days(self.due_skus(), *self.cfg.timeline_window))

    # ------------------------------------------------------------------ customers
    def retention_by_segment(self, include_event_day: bool | None = None) -> DataFrame:
        c = self.cfg
        flag = c.retention_include_event_day if include_event_day is None else include_event_day
        name = f"retention_by_segment_{flag}"
        if name not in self._cache:
            with broadcast_bridges(self.bridges_fit):
                self._cache[name] = customers.retention_by_segment(
                    self.segments(), self.buyer_days(), c.retention_horizons, flag
                ).persist(StorageLevel.MEMORY_AND_DISK)
        return self._cache[name]

    @_planned
    def retention_summary(self) -> DataFrame:
        return customers.retention_summary(
            self.due(), self.retention_by_segment(False), self.cfg.as_of, self.cfg.new_return_benchmark
        )

    @_planned
    def retained_cac(self) -> DataFrame:
        return customers.retained_cac(self.due(), self.retention_by_segment(False), self.impact_kpis())

    @_planned
    def repeat_lines(self) -> DataFrame:
        h = self.cfg.repeat_horizon_days
        sales = self.sku_sales_within(1, h)
        return customers.repeat_lines(self.buyers(), sales, self.orders_of(sales), self.due_skus(), h, self.buyers_fit)

    @_cached
    def repeat_purchase(self) -> DataFrame:
        return customers.repeat_purchase(self.due(), self.buyers(), self.repeat_lines())

    @_planned
    def buyer_lifetime_value(self) -> DataFrame:
        orders = self.orders_between(*self.span(1, 60), of_buyers=True)
        return customers.buyer_lifetime_value(self.segments(), self.lines(), orders, self.sales(), 60, self.buyers_fit)

    @_planned
    def acquisition_quality(self) -> DataFrame:
        lookback = self.cfg.segment_lookback_days
        first, last = self.span(customers.NEWCOMER_DAYS[0] - (lookback or 0), customers.NEWCOMER_DAYS[1] + customers.RETURN_DAYS)
        days = bases.user_days(self.orders_between(None if lookback is None else first, last))
        return customers.acquisition_quality(
            self.due(), self.buyers(), days, self.retention_by_segment(False), self.cfg.as_of, lookback
        )

    @_cached
    def cross_sell(self) -> DataFrame:
        lb = self.cfg.cross_sell_lookback_days
        lo, hi = self.span(-lb, -1)
        history = customers.buyer_category_history(
            self.t.order_lines, self.orders_between(lo, hi, of_buyers=True), self.buyers(), self.cfg.country, lo, hi, lb,
            self.buyers_fit,
        )
        return customers.cross_sell(self.due(), self.lines(), self.basket(), history, lb)

    @_cached
    def top_companion_categories(self) -> DataFrame:
        return customers.top_companion_categories(self.basket(), self.cfg.top_categories)

    @_planned
    def deal_buyer_profile(self) -> DataFrame:
        return customers.deal_buyer_profile(self.lines(), self.segments(), self.due_skus(), self.orders())

    @_planned
    def program_users(self) -> DataFrame:
        return program.program_users(self.retention_by_segment(False), self.cfg.new_return_benchmark)

    # ------------------------------------------------------------------ inventory
    @_base()
    def stock(self) -> DataFrame:
        """Stock around every campaign: the only scan of the daily snapshots in a run."""
        days = inventory.STOCK_DAYS.values()
        return inventory.stock_around_event(
            self.t.inventory_daily, self.due_skus(), self.cfg.country, *self.span(min(days), max(days))
        )

    def _positions(self, warehouses: DataFrame) -> DataFrame:
        # The campaign-warehouse bridge is checkpointed, so counting it is cheap.
        wh_fit = self.bridges_fit and warehouses.count() <= self.cfg.broadcast_max_rows
        return inventory.stock_positions(self.stock(), warehouses, wh_fit)

    @_base()
    def positions_by_city(self) -> DataFrame:
        return self._positions(self.warehouses_by_city())

    @_base()
    def positions_nationwide(self) -> DataFrame:
        return self._positions(self.warehouses_nationwide())

    def stock_positions(self, by_city: bool = True) -> DataFrame:
        return self.positions_by_city() if by_city else self.positions_nationwide()

    @_cached
    def product_performance(self) -> DataFrame:
        return inventory.product_performance(self.lines())

    @_planned
    def product_stock(self) -> DataFrame:
        return inventory.product_stock(self.product_performance(), self.positions_by_city())

    @_cached
    def product_summary(self) -> DataFrame:
        return inventory.product_summary(self.due(), self.product_performance())

    @_cached
    def stockout_summary(self) -> DataFrame:
        return inventory.stockout_summary(self.due(), self.positions_by_city(), self.impact_kpis())

    @_base()
    def warehouse_orders(self) -> DataFrame:
        lb = max(self.cfg.order_mix_lookback_days, self.cfg.lost_sales_lookback_days)
        return inventory.warehouse_order_days(self.sales(), *self.span(-lb, -1))

    def _capacity(self, lookback: int) -> DataFrame:
        return inventory.window_capacity(self.due(), self.warehouse_orders(), -lookback, -1)

    @_cached
    def stockout_order_mix(self) -> DataFrame:
        weights = self._capacity(self.cfg.order_mix_lookback_days)
        return inventory.stockout_order_mix(self.due(), self.positions_nationwide(), weights)

    @_planned
    def city_stock(self) -> DataFrame:
        return inventory.city_stock(self.positions_by_city(), self.warehouses_by_city(), self.cfg.top_cities)

    @_planned
    def live_stock(self) -> DataFrame:
        return inventory.live_stock(self.due(), self.t.inventory_lots, self.due_skus(), self.cfg.as_of)

    @_cached
    def operational_coverage(self) -> DataFrame:
        return inventory.operational_coverage(self.due(), self.product_performance(), self.stockout_summary())

    @_cached
    def lost_sales(self) -> DataFrame:
        return inventory.lost_sales(
            self.due(),
            self._capacity(self.cfg.lost_sales_lookback_days),
            self.warehouses_nationwide(),
            inventory.opening_stock_warehouses(self.stock()),
            self.lines(),
        )

    @_cached
    def days_of_inventory(self) -> DataFrame:
        return inventory.days_of_inventory(self.due(), self.stock(), self.timeline(), self.warehouses_nationwide())

    @_planned
    def campaign_readiness(self) -> DataFrame:
        upcoming = self.campaign_table().filter(~F.col("is_due"))
        as_of = self.cfg.as_of
        first = as_of - dt.timedelta(days=self.cfg.lost_sales_lookback_days)
        recent = self.sales().filter(F.col("order_date").between(first, as_of - dt.timedelta(days=1)))
        return inventory.campaign_readiness(
            upcoming, campaigns.campaign_skus(upcoming), self.warehouses_by_city(), recent, self.t.inventory_lots,
            self.lost_sales(),
        )

    @_planned
    def transfer_plan(self) -> DataFrame:
        return inventory.transfer_plan(self.campaign_readiness(), self.warehouses_by_city(), self.lost_sales())

    # ------------------------------------------------------------------ programme
    @_cached
    def campaign_scorecard(self) -> DataFrame:
        return program.campaign_scorecard(self.due(), self.impact_kpis(), self.cannibalization(), self.demand_shift())

    @_cached
    def net_incremental(self) -> DataFrame:
        return program.net_incremental(self.due(), self.timeline(), self.discount_breakdown())

    @_planned
    def demand_quadrants(self) -> DataFrame:
        return program.demand_quadrants(self.campaign_scorecard())

    @_planned
    def program_kpis(self) -> DataFrame:
        return program.program_kpis(self.campaign_scorecard(), self.lost_sales())

    @_planned
    def program_operations(self) -> DataFrame:
        return program.program_operations(self.stockout_summary(), self.operational_coverage(), self.funding_split())

    @_cached
    def monthly_trend(self) -> DataFrame:
        return program.monthly_trend(self.campaign_scorecard())

    @_planned
    def program_discounts(self) -> DataFrame:
        return program.program_discounts(self.discount_breakdown())

    @_planned
    def program_doi(self) -> DataFrame:
        return program.program_doi(self.days_of_inventory())

    @_planned
    def program_waterfall(self) -> DataFrame:
        return program.program_waterfall(self.campaign_scorecard())

    @_planned
    def roi_trend(self) -> DataFrame:
        return program.roi_trend(self.campaign_scorecard())

    @_planned
    def campaign_roi_series(self) -> DataFrame:
        return program.campaign_roi_series(self.campaign_scorecard())

    @_planned
    def event_timing(self) -> DataFrame:
        headers = self.t.order_headers.filter(
            (F.col("country") == self.cfg.country) & F.to_date("order_ts").isin(self.event_days)
        )
        return program.event_timing(self.due(), self.lines(), headers, self.cannibalization())

    @_planned
    def promotion_discovery(self) -> DataFrame:
        return discovery.promotion_discovery(self.sales(), self.catalog_rows(), self.cfg.as_of)

    @_planned
    def run_rate_projection(self) -> DataFrame:
        return program.run_rate_projection(self.monthly_trend())

    @_planned
    def campaign_rankings(self) -> DataFrame:
        return program.campaign_rankings(self.campaign_scorecard())

    def results(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: getattr(self, name)() for name in names}

"""Runnable jobs: one function per result, each taking ``(spark, data_dir)``.

``data_dir`` holds one Parquet file per input table. Jobs of the same session
and folder share one :class:`PromoAnalysis`, so the persisted bases are built
once however many results are asked for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from promolens.config import DEFAULT_CONFIG, PromoConfig
from promolens.plans.analysis import PromoAnalysis
from promolens.sources.tables import load_tables, read_table

_RUNS: dict[tuple, PromoAnalysis] = {}


def _input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Name, size and time of change of each table in ``data_dir``, so that changed input starts a new analysis."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    tables = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return tuple(sorted((t.getPath().getName(), t.getLen(), t.getModificationTime()) for t in tables))


def analysis(spark: SparkSession, data_dir: str, config: PromoConfig = DEFAULT_CONFIG) -> PromoAnalysis:
    """The shared analysis of ``data_dir`` for this session and configuration."""
    key = (spark.sparkContext.applicationId, id(spark), os.path.abspath(data_dir), _input_state(spark, data_dir), config)
    run = _RUNS.get(key)
    if run is None:
        run = _RUNS[key] = PromoAnalysis.from_path(spark, data_dir, config)
    return run


def release(spark: SparkSession) -> None:
    """Unpersist and forget every analysis of ``spark``."""
    for key in [k for k in _RUNS if k[:2] == (spark.sparkContext.applicationId, id(spark))]:
        _RUNS.pop(key).close()


# ---------------------------------------------------------------- catalog and bases
def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).catalog_rows()


def campaign_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).campaigns()


def campaign_status(spark: SparkSession, data_dir: str, search: str | None = None) -> DataFrame:
    return analysis(spark, data_dir).campaign_status(search)


def campaign_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).cities()


def city_word_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misspelt city words of the catalog with the city each probably means."""
    return analysis(spark, data_dir).city_word_check()


def active_warehouses(spark: SparkSession, data_dir: str, by_city: bool = True) -> DataFrame:
    return analysis(spark, data_dir).active_warehouses(by_city)


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from promolens.operators.bases import sales_lines as scan

    return scan(read_table(spark, data_dir, "order_lines"), DEFAULT_CONFIG.country, keep_sources=False)


def campaign_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).campaign_lines()


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).buyer_segments()


def budget_rule_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budgets of all campaigns when the first non-zero catalog row counts instead of the maximum."""
    return analysis(spark, data_dir).budget_rule_first()


def discount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of orders whose discount in the ledger and on the order lines disagree."""
    from promolens.operators import audit

    lines, ledger = (read_table(spark, data_dir, name) for name in ("order_lines", "discount_ledger"))
    return audit.discount_reconciliation(lines, ledger, DEFAULT_CONFIG.growth_token)


def input_audit(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Faults of the input per rule. The faulty rows go to the new Parquet table ``quarantine``.

    Without a path, that table gets a folder of its own in the session's checkpoint folder.
    """
    import uuid

    from promolens.operators import audit
    from promolens.session import checkpoint_dir

    tables = load_tables(spark, data_dir)
    path = quarantine or f"{checkpoint_dir(spark)}/promolens-quarantine/{uuid.uuid4().hex}"
    audit.faulty_rows(tables).write.mode("errorifexists").parquet(path)
    return audit.input_audit(tables, spark.read.parquet(path))


# ---------------------------------------------------------------- impact
def impact_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).impact_kpis()


def user_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).user_mix()


def funding_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).funding_split()


def discount_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).discount_breakdown()


def funding_split_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).funding_split_by_source()


def budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).budget_burn()


def basket_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).basket_lift()


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).product_affinity()


def impact_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).impact_section()


# ---------------------------------------------------------------- demand
def daily_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).daily_timeline()


def cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).cannibalization()


def demand_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).demand_shift()


def post_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).post_demand()


def baseline_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).baseline_index()


def stockpiling_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).stockpiling_test()


def category_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether campaigns took sales from other products of their categories."""
    return analysis(spark, data_dir).category_substitution()


def control_group_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the choice of control group moves the stockpiling test."""
    return analysis(spark, data_dir).control_group_sensitivity()


def stockpiling_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stockpiling gap of every due campaign with the range that chance allows."""
    return analysis(spark, data_dir).stockpiling_interval()


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).approx_campaign_reach()


# ---------------------------------------------------------------- customers
def retention_by_segment(spark: SparkSession, data_dir: str, include_event_day: bool = False) -> DataFrame:
    return analysis(spark, data_dir).retention_by_segment(include_event_day)


def include_event_day_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention that also counts orders after midnight of the campaign day, the campaign order included."""
    return analysis(spark, data_dir).retention_by_segment(include_event_day=True)


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).retention_summary()


def retained_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).retained_cac()


def repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).repeat_purchase()


def cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).cross_sell()


def top_companion_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).top_companion_categories()


def deal_buyer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns, spend and regular orders of every campaign buyer."""
    return analysis(spark, data_dir).deal_buyer_profile()


def program_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).program_users()


# ---------------------------------------------------------------- inventory
def stock_positions(spark: SparkSession, data_dir: str, by_city: bool = True) -> DataFrame:
    return analysis(spark, data_dir).stock_positions(by_city)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).product_performance()


def product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).product_stock()


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).product_summary()


def stockout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).stockout_summary()


def stockout_order_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).stockout_order_mix()


def city_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).city_stock()


def live_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).live_stock()


def operational_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).operational_coverage()


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).lost_sales()


def days_of_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).days_of_inventory()


def campaign_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock against expected orders for every warehouse of every upcoming campaign."""
    return analysis(spark, data_dir).campaign_readiness()


# ---------------------------------------------------------------- programme
def transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to move between the warehouses of a city before each upcoming campaign."""
    return analysis(spark, data_dir).transfer_plan()


def buyer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending in the 60 days after each campaign by buyer segment, against the discount."""
    return analysis(spark, data_dir).buyer_lifetime_value()


def acquisition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate of buyers won by each campaign against newcomers of ordinary days."""
    return analysis(spark, data_dir).acquisition_quality()


def event_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign sales by weekday and by hour."""
    return analysis(spark, data_dir).event_timing()


def promotion_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion days that sales show, matched with the catalog."""
    return analysis(spark, data_dir).promotion_discovery()


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).campaign_scorecard()


def net_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).net_incremental()


def demand_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).demand_quadrants()


def program_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).program_kpis()


def program_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).program_operations()


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).monthly_trend()


def program_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).program_discounts()


def program_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).program_doi()


def program_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).program_waterfall()


def roi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).roi_trend()


def campaign_roi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).campaign_roi_series()


def program_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete programme record, read back from the export snapshot that this call writes."""
    from promolens.plans import export

    return export.program_record(analysis(spark, data_dir))


def run_rate_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).run_rate_projection()


def campaign_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).campaign_rankings()


# ---------------------------------------------------------------- refresh, export and lookups
def refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    from promolens.plans import export

    run = analysis(spark, data_dir)
    cfg = run.cfg
    return export.refresh_plan(run.due(), run.t.stored_sections, cfg.as_of, cfg.freeze_days, cfg.force_refresh)


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of stored campaigns then and now; frozen ones that changed are outdated."""
    from promolens.plans import export

    return export.refresh_changes(analysis(spark, data_dir))


def batch_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    from promolens.plans import export

    return export.batch_export(analysis(spark, data_dir), root)


def incremental_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The programme record rebuilt from frozen and fresh campaign results."""
    from promolens.plans import export

    return export.incremental_refresh(analysis(spark, data_dir), root)[export.PROGRAMME]


def campaign_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    from promolens.plans import export

    return export.campaign_report(analysis(spark, data_dir), root)


def executive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from promolens.plans import export

    return export.executive_report(analysis(spark, data_dir))


def _lookup_args(run, skus, day):
    from promolens.plans import export

    if skus is None or day is None:
        default_skus, default_day = export.latest_due_campaign(run)
        skus = default_skus if skus is None else skus
        day = default_day if day is None else day
    return skus, day


def adhoc_campaign_impact(spark: SparkSession, data_dir: str, skus=None, day=None) -> DataFrame:
    """Impact of a SKU list on a date as one nationwide campaign ``adhoc_<date>``.

    Without arguments it looks up the SKUs and date of the latest due catalog campaign.
    """
    from promolens.plans import export

    run = analysis(spark, data_dir)
    skus, day = _lookup_args(run, skus, day)
    return export.adhoc_analysis(run, skus, day).impact_section()


def live_campaign_lookup(spark: SparkSession, data_dir: str, skus=None, day=None) -> DataFrame:
    """All nine sections for a SKU list and date, as one nested record."""
    from promolens.plans import export

    run = analysis(spark, data_dir)
    skus, day = _lookup_args(run, skus, day)
    return export.live_campaign_lookup(run, skus, day)


# ---------------------------------------------------------------- streams
def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str, str]:
    import uuid

    from promolens.session import checkpoint_dir

    base = f"{checkpoint_dir(spark)}/promolens-stream/{name}-{uuid.uuid4().hex[:8]}"
    return f"{base}/state", f"{base}/result", f"{base}/checkpoint"


def stream_event_day_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads order lines and headers as streams to the end and returns the live KPI table."""
    from promolens.streaming.event_day import EventDayKpiStream

    run = analysis(spark, data_dir)
    state, out, ckpt = _stream_dirs(spark, "event-day-kpis")
    job = EventDayKpiStream(spark, run.due(), state, out, ckpt, run.cfg, spark.sparkContext.defaultParallelism)
    q = job.start(os.path.join(data_dir, "order_lines.parquet"), os.path.join(data_dir, "order_headers.parquet"))
    q.awaitTermination()
    job.refresh()
    return job.result()


def stream_funding_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the discount ledger as a stream to the end and returns per-campaign funding."""
    from promolens.streaming.funding import FundingLedgerStream

    run = analysis(spark, data_dir)
    state, out, ckpt = _stream_dirs(spark, "funding-ledger")
    job = FundingLedgerStream(spark, run.due(), run.lines(), state, out, ckpt, run.cfg)
    q = job.start(os.path.join(data_dir, "discount_ledger.parquet"))
    q.awaitTermination()
    job.refresh()
    return job.result()

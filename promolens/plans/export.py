"""Refresh plan, snapshot export and nested reports.

The export recomputes only campaigns whose results are not frozen, in one pass
over the facts, keeps frozen campaigns' results from the previous snapshot and
writes everything to a new snapshot folder. A snapshot counts as complete only
once its manifest is written (last), so readers and reruns never see a partial
write and a stopped run simply starts over in a fresh folder.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import operator
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.config import SECTIONS
from promolens.functions.exprs import count_where, money_sum
from promolens.functions.joins import assemble, small
from promolens.operators import campaigns, customers, demand, program
from promolens.plans.analysis import PromoAnalysis
from promolens.session import checkpoint_dir
from promolens.sources.tables import DISCOUNT_SOURCES

# Per-campaign inputs of the programme roll-ups, stored in each record so frozen campaigns still count.
ROLLUP_PARTS = ("scorecard", "lost_sales", "funding", "discounts")
CAMPAIGNS = "campaigns"
MANIFEST = "manifest"
PROGRAMME = "programme"


def refresh_plan(
    due: DataFrame,
    stored_sections: DataFrame,
    as_of: dt.date,
    freeze_days: int = 90,
    force: bool = False,
) -> DataFrame:
    """FROZEN, UPDATE or NEW per due campaign from the stored-section manifest.

    Stored means an ``impact`` section with data exists for the exact
    campaign id. Stored campaigns older than ``freeze_days`` stay frozen
    unless ``force``; campaigns no longer in the catalog get no row.
    """
    stored = (
        stored_sections.filter((F.col("section") == "impact") & F.col("has_data"))
        .select("campaign_id", F.lit(True).alias("has_stored"))
        .distinct()
    )
    age = F.datediff(F.lit(as_of), F.col("campaign_date"))
    j = due.select("campaign_id", "campaign_date").join(stored, "campaign_id", "left")
    has = F.coalesce(F.col("has_stored"), F.lit(False))
    frozen = has & (age > freeze_days) & F.lit(not force)
    return j.select(
        "campaign_id",
        "campaign_date",
        age.cast("int").alias("age_days"),
        has.alias("has_stored"),
        F.when(frozen, F.lit("FROZEN")).when(has, F.lit("UPDATE")).otherwise(F.lit("NEW")).alias("action"),
    )


def refresh_changes(run: PromoAnalysis) -> DataFrame:
    """What changed in each stored campaign since it was stored; frozen ones that changed are outdated.

    Results are computed twice: from everything, and from what was on record when the day of storing began. Each
    campaign has its own such day. It cuts the shared bases by their days, so the facts are not read again.
    """
    cfg = run.cfg
    plan = refresh_plan(run.due(), run.t.stored_sections, cfg.as_of, cfg.freeze_days, cfg.force_refresh)
    stamps = run.t.stored_sections.filter((F.col("section") == "impact") & F.col("has_data")).groupBy("campaign_id").agg(
        F.max("stored_at").alias("stored_at")
    )
    stored = plan.filter("has_stored").select("campaign_id", "action").join(stamps, "campaign_id")
    days = small(stored.select("campaign_id", F.to_date("stored_at").alias("stored_day")), run.bridges_fit)
    earlier = run.timeline().join(days, "campaign_id").filter("day < stored_day").drop("stored_day")
    shifts = [
        shift.select("campaign_id", F.col("verdict").alias(f"verdict_{when}"), F.col("net_units").alias(f"net_units_{when}"))
        for when, shift in (("then", demand.demand_shift(run.due(), earlier, run.impact_kpis())), ("now", run.demand_shift()))
    ]
    repeats = run.repeat_lines().join(days, "campaign_id").groupBy("campaign_id").agg(
        money_sum(F.when(F.col("known_day") < F.col("stored_day"), F.col("gmv"))).alias("repeat_gmv_then"),
        money_sum("gmv").alias("repeat_gmv_now"),
    )
    returns = customers.first_returns(run.buyers(), run.buyer_days(), 60).join(days, "campaign_id").groupBy("campaign_id").agg(
        count_where(F.col("first_return") < F.col("stored_day")).alias("returned_60_then"),
        F.count(F.lit(1)).alias("returned_60_now"),
    )
    pairs = ["verdict", "net_units", "repeat_gmv", "returned_60"]
    out = stored.join(assemble([*shifts, repeats, returns]), "campaign_id").fillna(0, ["returned_60_then", "returned_60_now"])
    out = out.withColumns({c: F.coalesce(c, F.lit(0)).cast("decimal(38,2)") for c in repeats.columns[1:]})
    changed = functools.reduce(operator.or_, [F.col(f"{p}_then") != F.col(f"{p}_now") for p in pairs])
    return out.select(
        "campaign_id", "action", "stored_at", *[f"{p}_{when}" for p in pairs for when in ("then", "now")],
        ((F.col("action") == "FROZEN") & changed).alias("is_outdated"),
    )


def adhoc_campaign(spark: SparkSession, skus: list[int], day: dt.date) -> DataFrame:
    """A one-row nationwide campaign table for a SKU list and date, id ``adhoc_<date>``."""
    unique = sorted({int(s) for s in skus})
    if not unique:
        raise ValueError("an ad hoc campaign needs at least one SKU")
    schema = (
        "campaign_id string, campaign_name string, campaign_date date, skus array<bigint>, "
        "product_names array<string>, cities string, budget_maker double, budget_growth double"
    )
    row = (f"adhoc_{day.isoformat()}", f"adhoc_{day.isoformat()}", day, unique, [], "", 0.0, 0.0)
    return spark.createDataFrame([row], schema)


def adhoc_analysis(run: PromoAnalysis, skus: list[int], day: dt.date) -> PromoAnalysis:
    """An analysis of one ad hoc campaign over the same tables and settings."""
    return run.derive(adhoc_campaign(run.spark, skus, day), lookup=True)


def latest_due_campaign(run: PromoAnalysis) -> tuple[list[int], dt.date]:
    """SKUs and date of the most recent due catalog campaign (ties by id), a default lookup."""
    row = run.due().orderBy(F.col("campaign_date").desc(), F.col("campaign_id")).select("skus", "campaign_date").first()
    if row is None:
        raise ValueError("no due campaign to look up")
    return list(row["skus"]), row["campaign_date"]


# ---------------------------------------------------------------- storage helpers
def export_root(run: PromoAnalysis, root: str | None = None) -> str:
    """Folder for snapshots and reports: ``root``, else one for the run's data folder.

    The default lies beside the checkpoint folders of single applications and is named after the data
    folder, so later applications find the last snapshot and data sets never mix. A run over tables that
    did not come from a folder has nothing to carry forward and gets a folder of its own.
    """
    if root:
        return root
    if run.source is None:
        return f"{run.base_dir}/export"
    own = checkpoint_dir(run.spark)
    shared = run.spark.conf.get("spark.checkpoint.dir", None) or own.rsplit("/", 1)[0]
    return f"{shared.rstrip('/')}/promolens-export/{hashlib.sha1(run.source.encode()).hexdigest()[:16]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def complete_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Snapshot folders under ``root`` whose manifest was fully written, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("snapshot-"):
            continue
        marker_fs, marker = _fs(spark, f"{root}/{name}/{MANIFEST}/_SUCCESS")
        if marker_fs.exists(marker):
            out.append(f"{root}/{name}")
    return sorted(out)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    snaps = complete_snapshots(spark, root)
    return snaps[-1] if snaps else None


# ---------------------------------------------------------------- export
USER_TOTALS = ("total_buyers", "total_new", "total_existing", "total_reactivated", "new_returned_30", "new_return_rate_pct")


def _programme(records: DataFrame, stamp: dt.datetime, benchmark: float) -> DataFrame:
    """The programme record (one row) from stored campaign records, frozen and fresh alike."""
    scorecard = records.select("campaign_id", "scorecard.*")
    stock = records.select("campaign_id", "stockout.*")
    operations = program.program_operations(
        stock.drop("coverage_pct"), stock.select("campaign_id", "coverage_pct"), records.select("campaign_id", "funding.*")
    )
    discounts = records.agg(*[
        F.coalesce(F.sum(F.col("discounts")[s]), F.lit(0)).cast("decimal(38,2)").alias(f"disc_{s}") for s in DISCOUNT_SOURCES
    ])
    users = program.program_users(records.select(F.explode("retention_segments").alias("s")).select("s.*"), benchmark)
    monthly = program.monthly_trend(scorecard)
    parts = [
        program.program_kpis(scorecard, records.select("campaign_id", "lost_sales.*")),
        operations,
        discounts,
        users.select(*USER_TOTALS),
        monthly.agg(F.sort_array(F.collect_list(F.struct(*monthly.columns))).alias("monthly")),
        scorecard.agg(F.sort_array(F.collect_list(F.struct(*scorecard.columns))).alias("scorecards")),
    ]
    return assemble([p.withColumn("_record", F.lit(1)) for p in parts], key="_record").drop("_record").withColumn(
        "generated_at", F.lit(stamp).cast("timestamp_ntz")
    )


def export_records(run: PromoAnalysis) -> DataFrame:
    """Nested campaign records plus the per-campaign inputs of the programme roll-ups."""
    return campaign_records(
        run,
        [
            _nested(run.campaign_scorecard(), "scorecard"),
            _nested(run.lost_sales(), "lost_sales"),
            _nested(run.funding_split(), "funding"),
            _nested(run.discount_breakdown(), "discounts"),
        ],
    )


def batch_export(
    run: PromoAnalysis,
    root: str | None = None,
    force: bool | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Run the export and return its section manifest, read back from the new snapshot."""
    return run.spark.read.parquet(f"{write_snapshot(run, root, force, now)}/{MANIFEST}")


def write_snapshot(
    run: PromoAnalysis,
    root: str | None = None,
    force: bool | None = None,
    now: dt.datetime | None = None,
) -> str:
    """Run the export and return the folder of the new snapshot.

    A frozen campaign keeps its record of the previous snapshot. All others, and frozen ones that the
    previous snapshot lacks, are analysed together in one sub-run, so the facts are read once for all of
    them and only over their windows, and every due campaign is in every snapshot. The records are written
    partitioned by ``campaign_id``, then the programme record, then the manifest, which marks the snapshot
    complete.
    """
    spark = run.spark
    cfg = run.cfg
    force = cfg.force_refresh if force is None else force
    now = now or dt.datetime.now().replace(microsecond=0)
    root = export_root(run, root)
    previous = latest_snapshot(spark, root)
    target = f"{root}/snapshot-{now:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"

    plan = refresh_plan(run.due(), run.t.stored_sections, cfg.as_of, cfg.freeze_days, force).persist()
    kept = None if previous is None else _read_existing(spark, f"{previous}/{CAMPAIGNS}")
    if kept is not None and {*ROLLUP_PARTS, "generated_at"} <= set(kept.columns):
        kept = kept.join(plan.filter(F.col("action") == "FROZEN").select("campaign_id"), "campaign_id", "left_semi")
    else:
        kept = None  # nothing stored, or stored without what the programme record needs
    due = run.due().select(*campaigns.CAMPAIGN_COLUMNS)
    fresh = run.derive(due if kept is None else due.join(kept.select("campaign_id"), "campaign_id", "left_anti"))
    records = export_records(fresh).withColumns(
        {"computed_as_of": F.lit(cfg.as_of), "generated_at": F.lit(now).cast("timestamp_ntz")}
    )
    if kept is not None:
        records = records.unionByName(kept, allowMissingColumns=True)
    records.repartition("campaign_id").write.mode("errorifexists").partitionBy("campaign_id").parquet(
        f"{target}/{CAMPAIGNS}"
    )
    fresh.close()

    stored_records = spark.read.schema(records.schema).parquet(f"{target}/{CAMPAIGNS}")
    _programme(stored_records, now, cfg.new_return_benchmark).write.mode("errorifexists").json(f"{target}/{PROGRAMME}")
    section_manifest(plan, run.t.stored_sections, now).write.mode("errorifexists").parquet(f"{target}/{MANIFEST}")
    plan.unpersist()
    return target


# Columns of the stored programme record, apart from its lists of months and scorecards.
PROGRAM_RECORD = """campaigns bigint, total_gmv double, total_discount double, avg_roi double, total_net_incremental double,
    net_positive_count bigint, net_positive_pct double, avg_multiplier double, total_net_units bigint, total_net_gmv double,
    generation_count bigint, neutral_count bigint, destruction_count bigint, total_post_dip double, post_dip_pct double,
    total_lost_sales_gmv double, lost_sales_pct double, potential_gmv double, value_verdict string,
    avg_sell_through_pct double, avg_coverage_pct double, avg_soldout_pct double,
    total_growth_spend decimal(38,2), total_maker_spend decimal(38,2), disc_platform decimal(38,2),
    disc_makers decimal(38,2), disc_commercial decimal(38,2), disc_partners decimal(38,2), disc_shrinkage decimal(38,2),
    disc_blackbox decimal(38,2), disc_monetization decimal(38,2), total_buyers bigint, total_new bigint,
    total_existing bigint, total_reactivated bigint, new_returned_30 bigint, new_return_rate_pct double"""


def program_record(run: PromoAnalysis, root: str | None = None, force: bool | None = None) -> DataFrame:
    """Run the export and read the programme record back from the snapshot it wrote: one row."""
    return run.spark.read.schema(PROGRAM_RECORD).json(f"{write_snapshot(run, root, force)}/{PROGRAMME}")


def _read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    fs, p = _fs(spark, path)
    return spark.read.parquet(path) if fs.exists(p) else None


def section_manifest(plan: DataFrame, stored_sections: DataFrame, stamp: dt.datetime) -> DataFrame:
    """One row per (due campaign, section): action, has_data and when it was stored."""
    stored = stored_sections.groupBy("campaign_id", "section").agg(
        F.bool_or("has_data").alias("stored_has_data"), F.max("stored_at").alias("stored_stored_at")
    )
    grid = plan.select("campaign_id", "action", F.explode(F.array(*[F.lit(s) for s in SECTIONS])).alias("section"))
    j = grid.join(stored, ["campaign_id", "section"], "left")
    frozen = F.col("action") == "FROZEN"
    return j.select(
        "campaign_id",
        "section",
        "action",
        F.when(frozen, F.coalesce(F.col("stored_has_data"), F.lit(False))).otherwise(F.lit(True)).alias("has_data"),
        F.when(frozen, F.col("stored_stored_at")).otherwise(F.lit(stamp).cast("timestamp_ntz")).alias("stored_at"),
    )


def incremental_refresh(run: PromoAnalysis, root: str | None = None, force: bool | None = None) -> dict[str, DataFrame]:
    """Run the export; return the new snapshot's campaign records, programme record and manifest."""
    snap = write_snapshot(run, root, force)
    return {
        CAMPAIGNS: run.spark.read.parquet(f"{snap}/{CAMPAIGNS}"),
        PROGRAMME: run.spark.read.json(f"{snap}/{PROGRAMME}"),
        MANIFEST: run.spark.read.parquet(f"{snap}/{MANIFEST}"),
    }


# ---------------------------------------------------------------- nested reports
def _nested(df: DataFrame, name: str, key: str = "campaign_id") -> DataFrame:
    cols = [c for c in df.columns if c != key]
    return df.select(key, F.struct(*cols).alias(name))


def _listed(df: DataFrame, name: str, order: str, key: str = "campaign_id") -> DataFrame:
    cols = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("_order"), *cols))).alias(name)
    ).select(key, F.transform(name, lambda s: s.dropFields("_order")).alias(name))


def campaign_records(run: PromoAnalysis, extra: list[DataFrame] = ()) -> DataFrame:
    """One nested record per due campaign: metadata and the nine analysis sections.

    Multi-row sections (segments, categories, cities, products) become arrays
    ordered by their rank or key; each array is bounded by that section's own
    top-k or by the campaign's SKUs and segments.
    """
    meta = run.due().select("campaign_id", "campaign_name", "campaign_date", "skus", "product_names", "cities",
                            "budget_maker", "budget_growth", "status")
    parts = [
        _nested(run.impact_section().join(run.budget_burn(), "campaign_id"), "impact"),
        _nested(run.cannibalization(), "cannibalization"),
        _nested(run.demand_shift(), "demand_shift"),
        _nested(run.retention_summary(), "retention"),
        _listed(run.retention_by_segment(False), "retention_segments", "segment"),
        _nested(run.post_demand(), "post_demand"),
        _nested(run.cross_sell(), "cross_basket"),
        _listed(run.top_companion_categories(), "top_categories", "rank"),
        _nested(
            run.stockout_summary().join(run.live_stock(), "campaign_id").join(run.operational_coverage(), "campaign_id"),
            "stockout",
        ),
        _listed(run.city_stock(), "city_stock", "rank"),
        _listed(run.product_performance().join(run.product_stock().drop("units"), ["campaign_id", "sku"]),
                "products", "gmv_rank"),
        _nested(run.product_summary(), "product_summary"),
        _nested(run.repeat_purchase(), "repeat_purchase"),
        *extra,
    ]
    return meta.join(assemble(parts), "campaign_id", "left")


def campaign_report(run: PromoAnalysis, root: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Write the nested campaign records and the programme record as JSON; read them back.

    Returns the campaign records read back with the schema they were written
    with, so the JSON round trip is exact.
    """
    spark = run.spark
    now = now or dt.datetime.now().replace(microsecond=0)
    target = f"{export_root(run, root)}/report-{now:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    records = export_records(run).withColumn("generated_at", F.lit(now).cast("timestamp_ntz"))
    records.write.mode("errorifexists").json(f"{target}/{CAMPAIGNS}")
    stored_records = spark.read.schema(records.schema).json(f"{target}/{CAMPAIGNS}")
    _programme(stored_records, now, run.cfg.new_return_benchmark).write.mode("errorifexists").json(f"{target}/{PROGRAMME}")
    return spark.read.schema(records.schema).json(f"{target}/{CAMPAIGNS}")


def executive_report(run: PromoAnalysis) -> DataFrame:
    """The executive document in one row: short-window programme figures and their detail.

    Uses the short-window scorecard for the totals, and adds days of
    inventory, cohort returns, the monthly trend, discount sources, lost sales
    and the ranked lists. Per-campaign arrays are bounded by the number of campaigns.
    """
    ni = run.net_incremental().join(run.due().select("campaign_id", "campaign_date"), "campaign_id")
    ni_card = ni.select(
        "campaign_id", "campaign_date", "gmv", "discount", "roi", "incremental_gmv", "multiplier",
        F.col("baseline_avg_gmv").alias("baseline_gmv"), "post_avg_gmv", "post_dip", "net_units", "net_units_pct",
        "net_gmv", "net_incremental", "is_net_positive", "verdict",
        F.lit(0.0).alias("post_decline_pct"),
    )
    kpis = program.program_kpis(ni_card, run.lost_sales())
    parts = [
        kpis.select(F.struct(*kpis.columns).alias("programme")),
        run.program_doi().select(F.struct(*run.program_doi().columns).alias("inventory_cover")),
        run.program_users().select(F.struct(*run.program_users().columns).alias("cohort_returns")),
        program.monthly_trend(ni_card).agg(
            F.sort_array(F.collect_list(F.struct(*program.monthly_trend(ni_card).columns))).alias("monthly_trend")
        ),
        run.program_discounts().agg(
            F.sort_array(F.collect_list(F.struct("rank", "source", "total", "share_pct"))).alias("discount_sources")
        ),
        run.lost_sales().agg(
            F.sort_array(F.collect_list(F.struct(*run.lost_sales().columns))).alias("lost_sales")
        ),
        program.campaign_rankings(ni_card).agg(
            F.sort_array(F.collect_list(F.struct("list", "rank", "campaign_id", "value"))).alias("rankings")
        ),
        ni.agg(F.sort_array(F.collect_list(F.struct(*ni.columns))).alias("scorecards")),
    ]
    keyed = [p.withColumn("_document", F.lit(1)) for p in parts]
    return assemble(keyed, key="_document").drop("_document")


def live_campaign_lookup(run: PromoAnalysis, skus: list[int], day: dt.date) -> DataFrame:
    """All nine sections for a SKU list and date outside the stored results, as one nested record."""
    return campaign_records(adhoc_analysis(run, skus, day))

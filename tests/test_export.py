"""Refresh plan, snapshot export with frozen reuse, nested report round trip."""

import datetime as dt
import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from builders import build, catalog, header, line, worked_example
from promolens.config import PromoConfig
from promolens.plans import export
from promolens.plans.analysis import PromoAnalysis


def _stored(cid, section="impact", has_data=True):
    return (cid, section, has_data, dt.datetime(2026, 9, 1, 3, 0))


def test_refresh_plan_ages(spark):
    as_of = dt.date(2026, 10, 15)
    d90, d91 = as_of - dt.timedelta(days=90), as_of - dt.timedelta(days=91)
    cat = catalog(f"P,1,A,,,,{d90},Ejecutado", f"P,1,B,,,,{d91},Ejecutado", f"P,1,C,,,,{d91},Ejecutado",
                  f"P,1,D,,,,{d91},Ejecutado")
    stored = [_stored(f"A_{d90}"), _stored(f"B_{d91}"), _stored(f"C_{d91}", has_data=False),
              _stored("Gone_2026-01-01"), _stored(f"D_{d91}", section="retention")]
    tables = build(spark, cat, stored=stored)
    run = PromoAnalysis(spark, tables)

    def plan(force):
        return {r["campaign_id"]: (r["age_days"], r["action"])
                for r in export.refresh_plan(run.due(), tables.stored_sections, as_of, 90, force).collect()}

    assert plan(False) == {f"A_{d90}": (90, "UPDATE"), f"B_{d91}": (91, "FROZEN"), f"C_{d91}": (91, "NEW"),
                           f"D_{d91}": (91, "NEW")}
    assert plan(True)[f"B_{d91}"] == (91, "UPDATE")


def test_export_reuses_frozen_results(spark, scratch):
    t1, t2 = dt.date(2026, 3, 15), dt.date(2026, 9, 20)
    cat = catalog(f"Old,1,Old,,,,{t1},Ejecutado", f"New,2,New,,,,{t2},Ejecutado")
    lines = [line(1, 1, 0, 10, "Drinks", 100, 1, 10), line(2, 2, 189, 10, "Drinks", 50, 1, 5)]
    tables = build(spark, cat, lines, [header(1, 1, 0), header(2, 2, 189)])
    run = PromoAnalysis(spark, tables, PromoConfig())
    first = export.batch_export(run, scratch, now=dt.datetime(2026, 10, 15, 1, 0))
    assert {r["action"] for r in first.collect()} == {"NEW"}
    assert first.count() == 2 * 9

    # The old campaign is now stored and older than the freeze age; its line data changes.
    stored = [_stored(f"Old_{t1}", s) for s in ("impact", "cannibalization")]
    changed = build(spark, cat, [line(1, 1, 0, 10, "Drinks", 999, 1, 10), lines[1]],
                    [header(1, 1, 0), header(2, 2, 189)], stored=stored)
    rerun = PromoAnalysis(spark, changed, PromoConfig())
    second = export.batch_export(rerun, scratch, now=dt.datetime(2026, 10, 15, 2, 0))
    manifest = {(r["campaign_id"], r["section"]): r for r in second.collect()}
    assert manifest[(f"Old_{t1}", "impact")]["action"] == "FROZEN"
    assert manifest[(f"Old_{t1}", "impact")]["has_data"] is True
    assert manifest[(f"Old_{t1}", "retention")]["has_data"] is False
    assert manifest[(f"New_{t2}", "impact")]["action"] == "NEW"
    snap = export.latest_snapshot(spark, scratch)
    records = {r["campaign_id"]: r for r in spark.read.parquet(f"{snap}/campaigns").collect()}
    assert float(records[f"Old_{t1}"]["impact"]["gmv_total"]) == 100.0  # kept, not recomputed
    assert float(records[f"New_{t2}"]["impact"]["gmv_total"]) == 50.0
    programme = spark.read.json(f"{snap}/programme").collect()[0]
    assert programme["campaigns"] == 2 and programme["total_gmv"] == pytest.approx(150.0)


def test_every_due_campaign_is_in_every_snapshot(spark, sf001, scratch):
    """Campaigns that the manifest calls stored are computed when the previous snapshot lacks them."""
    from promolens import jobs

    run = jobs.analysis(spark, sf001)
    first = export.program_record(run, scratch).collect()[0]
    kpis = run.program_kpis().collect()[0]
    assert first["campaigns"] == run.due().count()
    expected = kpis.asDict() | run.program_operations().collect()[0].asDict() | run.program_users().collect()[0].asDict()
    for name, value in first.asDict().items():
        if name in expected:
            assert value == (pytest.approx(expected[name]) if isinstance(value, float) else expected[name]), name
    assert float(sum(first[c] for c in first.asDict() if c.startswith("disc_"))) == pytest.approx(first["total_discount"])
    second = export.program_record(run, scratch).collect()[0]
    assert [pytest.approx(v) if isinstance(v, float) else v for v in first] == list(second)
    snap = export.latest_snapshot(spark, scratch)
    stamps = spark.read.parquet(f"{snap}/campaigns").groupBy("generated_at").count().count()
    assert stamps == 2  # frozen records were reused, the others computed again


def test_roi_series_gives_the_trend(spark, sf001):
    from promolens import jobs

    run = jobs.analysis(spark, sf001)
    series, trend = run.campaign_roi_series().collect(), run.roi_trend().collect()[0]
    assert sorted(r["position"] for r in series) == list(range(1, run.due().count() + 1))
    for flag, mean in (("is_early", "early_avg_roi"), ("is_recent", "recent_avg_roi")):
        rois = [r["roi"] for r in series if r[flag]]
        assert sum(rois) / len(rois) == pytest.approx(trend[mean])


def test_incomplete_snapshot_is_ignored(spark, scratch):
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/snapshot-29990101000000-partial/campaigns")
    assert export.latest_snapshot(spark, scratch) is None


def test_campaign_report_round_trip(spark, scratch):
    run = PromoAnalysis(spark, worked_example(spark))
    back = export.campaign_report(run, scratch)
    direct = export.export_records(run)
    cols = [c for c in direct.columns]
    assert sorted(back.select(*cols).collect()) == sorted(direct.collect())
    rec = back.collect()[0]
    assert [s["segment"] for s in rec["retention_segments"]] == ["EXISTING", "NEW", "REACTIVATED"]
    assert rec["products"][0]["gmv_rank"] == 1


def test_executive_report_is_one_document(spark):
    run = PromoAnalysis(spark, worked_example(spark))
    doc = export.executive_report(run).collect()
    assert len(doc) == 1
    assert doc[0]["programme"]["campaigns"] == 1
    assert {r["list"] for r in doc[0]["rankings"]} >= {"best3_roi", "worst3_roi"}
    assert [tuple(r) for r in doc[0]["discount_sources"]] == [
        (r["rank"], r["source"], r["total"], r["share_pct"]) for r in sorted(run.program_discounts().collect(), key=lambda r: r["rank"])]
    assert doc[0]["discount_sources"]


def test_live_lookup_equals_catalog_campaign(spark):
    run = PromoAnalysis(spark, worked_example(spark))
    rec = export.live_campaign_lookup(run, [2, 1, 1], dt.date(2026, 3, 15)).collect()
    assert len(rec) == 1 and rec[0]["campaign_id"] == "adhoc_2026-03-15"
    catalog_rec = export.campaign_records(run).filter(F.col("campaign_id") == "Cola_2026-03-15").collect()[0]
    assert rec[0]["impact"] == catalog_rec["impact"]
    assert rec[0]["demand_shift"] == catalog_rec["demand_shift"]


def test_lookup_stores_no_order_directory_and_equals_the_catalog_campaign(spark):
    run = PromoAnalysis(spark, worked_example(spark))
    lookup = export.adhoc_analysis(run, [2, 1], dt.date(2026, 3, 15))
    names = ["impact_section", "daily_timeline", "retention_by_segment", "repeat_purchase", "cross_sell"]
    found = {name: getattr(lookup, name)().drop("campaign_id").collect() for name in names}
    assert not {"orders", "user_days"} & set(lookup._cache)
    for name in names:
        same = getattr(run, name)().filter(F.col("campaign_id") == "Cola_2026-03-15").drop("campaign_id").collect()
        assert sorted(map(str, found[name])) == sorted(map(str, same)), name


def test_closing_a_run_deletes_its_own_tables_only(spark):
    tables = worked_example(spark)
    run, other = PromoAnalysis(spark, tables), PromoAnalysis(spark, tables)
    for r in (run, other):
        r.segments()
    folders = [Path(path.removeprefix("file:")) for path, _ in run._written]
    names = [table for _, table in run._written if table]
    assert names and all(f.exists() for f in folders)
    run.close()
    assert not any(f.exists() for f in folders) and not any(map(spark.catalog.tableExists, names))
    assert other.user_mix().count() == other.due().count()
    assert run.user_mix().collect() == other.user_mix().collect()  # a closed run builds its tables anew


def test_changed_input_starts_a_new_analysis(spark, sf001, tmp_path):
    from promolens import jobs

    for table in Path(sf001).glob("*.parquet"):
        shutil.copy(table, tmp_path / table.name)
    first = jobs.analysis(spark, str(tmp_path))
    assert jobs.analysis(spark, str(tmp_path)) is first
    lines = tmp_path / "order_lines.parquet"
    lines.chmod(0o644)
    os.utime(lines, (1, 1))
    assert jobs.analysis(spark, str(tmp_path)) is not first


def test_executive_totals_follow_short_window_scorecards(spark, sf001):
    from promolens import jobs

    run = jobs.analysis(spark, sf001)
    doc = export.executive_report(run).collect()[0]
    cards = run.net_incremental().collect()
    assert doc["programme"]["campaigns"] == len(cards) == len(doc["scorecards"])
    assert doc["programme"]["total_gmv"] == pytest.approx(sum(c["gmv"] for c in cards))
    assert doc["programme"]["total_net_incremental"] == pytest.approx(sum(c["net_incremental"] for c in cards))
    lost = sum(r["lost_gmv"] for r in run.lost_sales().collect())
    assert doc["programme"]["total_lost_sales_gmv"] == pytest.approx(lost)
    assert doc["cohort_returns"] == run.program_users().collect()[0]

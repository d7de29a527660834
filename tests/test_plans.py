"""Physical plans: built-in expressions only, no nested loops over facts, pushed-down bounds."""

import pytest

from promolens import jobs

FACT_RESULTS = (
    "impact_section", "daily_timeline", "stockpiling_test", "retention_by_segment", "repeat_purchase",
    "cross_sell", "stockout_order_mix", "lost_sales", "days_of_inventory", "approx_campaign_reach",
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_RESULTS)
def test_no_python_and_no_nested_loops(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_fact_scans_get_date_bounds(spark, sf001):
    run = jobs.analysis(spark, sf001)
    plan = run.sales_within(-30, 30).select("order_id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "order_date" in plan.split("PushedFilters")[1][:400]
    assert "ReadSchema: struct<order_id:bigint" in plan


def test_bases_are_materialised(spark, sf001):
    run = jobs.analysis(spark, sf001)
    text = plan_text(run.lines())
    # Read back as one scan of the materialised table, not recomputed from the facts.
    assert text.count("FileScan") == 1 and "Join" not in text and "Exchange" not in text


def test_reach_reads_stored_sketches_only(spark, sf001):
    run = jobs.analysis(spark, sf001)
    run.approx_campaign_reach().collect()
    files = run.approx_campaign_reach().inputFiles()
    assert files and {f.split("/")[-2].split("-")[0] for f in files} <= {"reach_sketches", "catalog_rows"}


def test_daily_snapshots_are_read_once(spark, sf001):
    """Every stock analysis starts from the shared table of stock around the events."""
    run = jobs.analysis(spark, sf001)
    for name in ("stock_positions", "lost_sales", "days_of_inventory", "city_stock", "stockout_order_mix"):
        assert not any("inventory_daily" in f for f in getattr(run, name)().inputFiles()), name

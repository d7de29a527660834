"""Laws that hold between results, on the sample tables."""

import os

import pytest
from pyspark.sql import functions as F

from promolens import jobs
from promolens.plans.analysis import PromoAnalysis


@pytest.fixture(scope="module")
def run(spark, sf001):
    return jobs.analysis(spark, sf001)


def by_id(df):
    return {r["campaign_id"]: r.asDict() for r in df.collect()}


def test_buyer_counts_agree(run):
    kpis, mix, aff = by_id(run.impact_kpis()), by_id(run.user_mix()), by_id(run.product_affinity())
    for cid, k in kpis.items():
        assert mix[cid]["buyers"] == k["unique_users"]
        assert aff[cid]["new_to_product"] + aff[cid]["occasional"] + aff[cid]["frequent"] == k["unique_users"]


def test_basket_adds_up(run):
    kpis, basket = by_id(run.impact_kpis()), by_id(run.basket_lift())
    for cid, b in basket.items():
        assert b["full_basket_gmv"] == kpis[cid]["gmv_total"] + b["companion_gmv"]


def test_discount_totals_agree(run):
    kpis, br, src = by_id(run.impact_kpis()), by_id(run.discount_breakdown()), by_id(run.funding_split_by_source())
    for cid, b in br.items():
        assert b["total"] == kpis[cid]["discount_spend"] == src[cid]["total"]


def test_retention_is_monotone_and_event_day_never_lowers(run):
    default = {(r["campaign_id"], r["segment"]): r for r in run.retention_by_segment(False).collect()}
    literal = {(r["campaign_id"], r["segment"]): r for r in run.retention_by_segment(True).collect()}
    assert default.keys() == literal.keys()
    for key, r in default.items():
        assert r["ret_15"] <= r["ret_30"] <= r["ret_45"] <= r["ret_60"] <= r["cohort_size"]
        for h in (15, 30, 45, 60):
            assert literal[key][f"ret_{h}"] >= r[f"ret_{h}"]


def test_habitual_plus_new_is_companion(run):
    for c in run.cross_sell().collect():
        assert c["habitual_gmv"] + c["new_category_gmv"] == c["companion_gmv"]


def test_campaign_alone_equals_with_others(spark, run):
    """A campaign's results do not depend on the other campaigns in the run."""
    cid = (
        run.impact_kpis().orderBy(F.col("unique_users").desc(), "campaign_id").select("campaign_id").first()[0]
    )
    alone = run.derive(run.campaigns().filter(F.col("campaign_id") == cid))
    for name in ("impact_kpis", "funding_split", "basket_lift", "demand_shift", "repeat_purchase", "cross_sell",
                 "stockpiling_test"):
        together = [r for r in getattr(run, name)().collect() if r["campaign_id"] == cid]
        single = getattr(alone, name)().collect()
        assert together == single, name
    alone.close()


def test_approximate_reach_bounds(run):
    exact = {(r["campaign_id"], r["day_index"]): r for r in run.daily_timeline().collect()}
    approx = run.approx_campaign_reach().collect()
    assert len(approx) == len(exact)
    for a in approx:
        e = exact[(a["campaign_id"], a["day_index"])]
        assert a["gmv"] == e["gmv"] and a["units"] == e["units"]
        for est, true in ((a["approx_orders"], e["orders"]), (a["approx_users"], e["users"])):
            assert abs(est - true) <= (1 if true <= 20 else 0.05 * true)


def test_segments_sum_to_buyers(run):
    seg = run.buyer_segments().groupBy("campaign_id").count()
    kpis = by_id(run.impact_kpis())
    for r in seg.collect():
        assert r["count"] == kpis[r["campaign_id"]]["unique_users"]


def test_skewed_inputs_stay_exact(spark, data_root):
    """The odd tables (nulls, repeats, repeated keys) give the same scorecard twice."""
    a = PromoAnalysis.from_path(spark, os.path.join(data_root, "odd"))
    first = sorted(a.campaign_scorecard().collect())
    b = PromoAnalysis.from_path(spark, os.path.join(data_root, "odd"))
    assert sorted(b.campaign_scorecard().collect()) == first
    a.close()
    b.close()


def test_results_do_not_depend_on_broadcasting(spark, data_root):
    """With the broadcast bound at one row, bridges and buyer sets are shuffled instead; results stay the same."""
    from promolens.config import PromoConfig

    folder = os.path.join(data_root, "sf0.001")
    small = PromoAnalysis.from_path(spark, folder, PromoConfig(broadcast_max_rows=1))
    assert not small.bridges_fit and not small.buyers_fit
    default = jobs.analysis(spark, folder)
    for name in ("impact_section", "daily_timeline", "repeat_purchase", "cross_sell", "stock_positions",
                 "stockout_order_mix", "lost_sales", "stockpiling_test"):
        assert sorted(getattr(small, name)().collect()) == sorted(getattr(default, name)().collect()), name
    small.close()

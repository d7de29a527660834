"""A hand-computed campaign: each analysis against answers worked out by hand."""

import pytest

from builders import worked_example
from promolens.plans.analysis import PromoAnalysis

CID = "Cola_2026-03-15"


@pytest.fixture(scope="module")
def run(spark):
    r = PromoAnalysis(spark, worked_example(spark))
    yield r
    r.close()


def one(df, **where):
    rows = [r.asDict() for r in df.collect()]
    for k, v in where.items():
        rows = [r for r in rows if r[k] == v]
    assert len(rows) == 1, rows
    return rows[0]


def test_segments(run):
    seg = {r["user_id"]: r["segment"] for r in run.buyer_segments().collect()}
    assert seg == {1: "NEW", 2: "EXISTING", 3: "REACTIVATED"}


def test_impact_kpis(run):
    k = one(run.impact_kpis())
    assert (float(k["gmv_total"]), k["units_sold"], float(k["discount_spend"])) == (200.0, 20, 80.0)
    assert (k["unique_users"], k["total_orders"]) == (3, 4)
    assert k["cac"] == pytest.approx(26.6667, rel=1e-4)
    assert k["product_roi"] == pytest.approx(2.5)


def test_basket_lift(run):
    b = one(run.basket_lift())
    assert float(b["companion_gmv"]) == 50 and float(b["full_basket_gmv"]) == 250
    assert b["orders_with_companion"] == 2
    assert b["basket_uplift_pct"] == pytest.approx(25.0)
    assert b["basket_roi"] == pytest.approx(3.125)


def test_product_affinity(run):
    a = one(run.product_affinity())
    assert (a["new_to_product"], a["occasional"], a["frequent"]) == (2, 1, 0)


def test_timeline_days(run):
    assert sorted(r["day_index"] for r in run.daily_timeline().collect()) == [-30, -10, 0, 3, 15, 16]


def test_cannibalization(run):
    c = one(run.cannibalization())
    assert c["baseline_gmv"] == pytest.approx(40)
    assert c["incremental_gmv"] == pytest.approx(160)
    assert c["multiplier"] == pytest.approx(5)
    assert c["post_change_pct"] == pytest.approx(-75)
    assert c["is_cannibalizing"]


def test_demand_shift(run):
    d = one(run.demand_shift())
    assert (d["pre_days"], d["post_days"]) == (2, 3)
    assert (d["pre_units"] + d["event_units"] + d["post_units"], d["expected_units"]) == (30, 18)
    assert (float(d["pre_gmv"] + d["event_gmv"] + d["post_gmv"]), d["expected_gmv"]) == (300.0, 180)
    assert d["post_decline_pct"] == pytest.approx(-55.5556, rel=1e-5)
    assert d["verdict"] == "GENERATION"


def test_post_demand(run):
    p = one(run.post_demand())
    assert p["sustained_uplift_pct"] == pytest.approx(-75)
    assert p["is_just_a_peak"]
    assert (p["days_to_normalize"], p["first_normal_day_index"]) == (1, 3)


def test_retention_modes(run):
    default = {r["segment"]: r for r in run.retention_by_segment(False).collect()}
    assert (default["NEW"]["ret_15"], default["EXISTING"]["ret_15"], default["EXISTING"]["ret_30"]) == (1, 0, 1)
    assert default["REACTIVATED"]["ret_60"] == 0
    literal = {r["segment"]: r for r in run.retention_by_segment(True).collect()}
    assert all(literal[s]["ret_15"] == 1 for s in ("NEW", "EXISTING", "REACTIVATED"))


def test_repeat_purchase(run):
    r = one(run.repeat_purchase())
    assert (r["buyers"], r["repeat_buyers"], r["repeat_orders"]) == (3, 2, 2)
    assert float(r["repeat_gmv"]) == 30
    assert (float(r["full_price_gmv"]), float(r["discounted_gmv"])) == (20, 10)


def test_cross_sell(run):
    c = one(run.cross_sell())
    assert (c["buyers"], c["buyers_with_companion"]) == (3, 2)
    assert (float(c["habitual_gmv"]), float(c["new_category_gmv"])) == (20, 30)
    assert (c["categories"], c["new_categories"]) == (2, 1)


def test_stockout_and_coverage(run):
    s = one(run.stockout_summary())
    assert (s["total_opening"], s["total_closing"]) == (40, 15)
    assert (s["stocked_pairs"], s["sold_out_pairs"], s["warehouses_with_stockout"]) == (3, 2, 1)
    assert s["soldout_skus_next_day"] == 1
    assert s["sell_through_pct"] == pytest.approx(50)
    assert one(run.operational_coverage())["coverage_pct"] == pytest.approx(50)


def test_scorecard(run):
    s = one(run.campaign_scorecard())
    assert s["post_dip"] == pytest.approx(155.556, rel=1e-4)
    assert s["net_incremental"] == pytest.approx(120)
    assert s["is_net_positive"]

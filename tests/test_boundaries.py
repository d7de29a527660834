"""Window edges, half-up rounding, ties and stock gaps on rows built here."""

from decimal import Decimal

from builders import T, build, catalog, header, line, snapshot, warehouse
from promolens.plans.analysis import PromoAnalysis

CAT = catalog(f"P,1,Camp,,,,{T},Ejecutado")


def test_segment_lookback_edges(spark):
    orders = [header(100 + u, u, 0) for u in (1, 2, 3, 4)]
    lines = [line(100 + u, 1, 0, 10, "Drinks", 10, 1) for u in (1, 2, 3, 4)]
    history = [header(1, 1, -121), header(2, 2, -120), header(3, 3, -31), header(4, 4, -30)]
    run = PromoAnalysis(spark, build(spark, CAT, lines, orders + history))
    seg = {r["user_id"]: r["segment"] for r in run.buyer_segments().collect()}
    assert seg == {1: "NEW", 2: "REACTIVATED", 3: "REACTIVATED", 4: "EXISTING"}


def test_retention_day_ends(spark):
    orders = [header(100 + u, u, 0) for u in (1, 2, 3, 4)]
    lines = [line(100 + u, 1, 0, 10, "Drinks", 10, 1) for u in (1, 2, 3, 4)]
    later = [header(1, 1, 15, hour=23, minute=59), header(2, 2, 16, hour=0), header(3, 3, 60, hour=23, minute=59),
             header(4, 4, 61, hour=0)]
    run = PromoAnalysis(spark, build(spark, CAT, lines, orders + later))
    r = run.retention_by_segment(False).collect()[0]
    assert (r["cohort_size"], r["ret_15"], r["ret_30"], r["ret_60"]) == (4, 1, 2, 3)
    assert r["avg_orders_60d"] == 0.8  # 3 returns over 4 members, 0.75 rounded half up


def test_expected_value_rounds_half_up(spark):
    lines = [line(1, 1, -2, 10, "Drinks", 0.05, 1), line(2, 1, -1, 10, "Drinks", 0.05, 2),
             line(3, 1, 0, 10, "Drinks", 10, 1)]
    run = PromoAnalysis(spark, build(spark, CAT, lines, [header(3, 1, 0)]))
    d = run.demand_shift().collect()[0]
    # 3 units over 2 days, times 2 + 1 + 30 days = 49.5; 0.10 pesos the same way = 1.65 -> 2.
    assert (d["pre_days"], d["post_days"], d["expected_units"], d["expected_gmv"]) == (2, 30, 50, 2)


def test_top_categories_ties_and_gmv_rounding(spark):
    lines = [line(1, 1, 0, 10, "Drinks", 10, 1)]
    lines += [line(1, 10 + i, 0, 10, cat, gmv, 1) for i, (cat, gmv) in
              enumerate([("Zeta", 20.5), ("Alfa", 20.49), ("Beta", 20.5), ("Gamma", 5), (None, 99)])]
    run = PromoAnalysis(spark, build(spark, CAT, lines, [header(1, 1, 0)]))
    top = [(r["rank"], r["category"], r["gmv"]) for r in run.top_companion_categories().orderBy("rank").collect()]
    assert top == [(1, "Beta", Decimal(21)), (2, "Zeta", Decimal(21)), (3, "Alfa", Decimal(20)),
                   (4, "Gamma", Decimal(5))]


def test_stock_gaps_repeats_and_negatives(spark):
    inv = [snapshot(10, 1, -1, 5), snapshot(10, 1, -1, 5), snapshot(10, 1, 1, 3),  # no closing row
           snapshot(20, 1, -1, -2), snapshot(20, 1, 0, None), snapshot(20, 1, 1, 4)]
    whs = [warehouse(10), warehouse(20)]
    run = PromoAnalysis(spark, build(spark, CAT, [line(1, 1, 0, 10, "Drinks", 10, 1)], [header(1, 1, 0)], whs, inv))
    pos = {r["warehouse_id"]: r for r in run.stock_positions().collect()}
    assert (pos[10]["opening"], pos[10]["closing"], pos[10]["next_day"], pos[10]["has_closing_row"]) == (10, 0, 3, False)
    assert (pos[20]["opening"], pos[20]["closing"], pos[20]["has_closing_row"]) == (-2, 0, True)
    s = run.stockout_summary().collect()[0]
    assert (s["stocked_pairs"], s["sold_out_pairs"], s["warehouses_with_stockout"]) == (1, 1, 1)


def test_repeat_order_with_both_kinds_of_line(spark):
    lines = [line(1, 1, 0, 10, "Drinks", 10, 1, 2), line(2, 1, 5, 10, "Drinks", 7, 1),
             line(2, 1, 5, 10, "Drinks", 3, 1, 1)]
    run = PromoAnalysis(spark, build(spark, CAT, lines, [header(1, 1, 0), header(2, 1, 5)]))
    r = run.repeat_purchase().collect()[0]
    assert (r["repeat_orders"], r["full_price_orders"], r["discounted_orders"]) == (1, 1, 1)
    assert (r["full_price_gmv"], r["discounted_gmv"], r["full_price_pct"]) == (Decimal("7.00"), Decimal("3.00"), 100.0)


def test_no_due_campaigns(spark, scratch):
    from promolens.plans import export

    future = catalog("P,1,Future,,,,2027-05-01,Pendiente")
    run = PromoAnalysis(spark, build(spark, future, [line(1, 1, 0, 10, "Drinks", 1, 1)], [header(1, 1, 0)]))
    assert run.impact_section().count() == 0
    assert run.program_kpis().collect()[0]["campaigns"] == 0
    assert export.batch_export(run, scratch).count() == 0
    assert export.latest_snapshot(spark, scratch) is not None


def test_unbounded_segment_history(spark):
    from promolens.config import PromoConfig

    orders = [header(101, 1, 0), header(1, 1, -400)]
    lines = [line(101, 1, 0, 10, "Drinks", 10, 1)]
    tables = build(spark, CAT, lines, orders)
    bounded = PromoAnalysis(spark, tables).buyer_segments().collect()[0]
    unbounded = PromoAnalysis(spark, tables, PromoConfig(segment_lookback_days=None)).buyer_segments().collect()[0]
    assert (bounded["segment"], unbounded["segment"]) == ("NEW", "REACTIVATED")

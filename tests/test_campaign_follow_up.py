"""Hand-worked cases: changed results, value of buyers, newcomers, timing, unlisted promotions and stock transfers."""

import dataclasses
from decimal import Decimal

import pytest
from builders import T, at, build, catalog, day, line, worked_example

from promolens.operators.inventory import transfer_plan
from promolens.plans import export
from promolens.plans.analysis import PromoAnalysis
from promolens.sources.tables import SCHEMAS

ID = f"Cola_{T}"


@pytest.fixture(scope="module")
def run(spark):
    run = PromoAnalysis(spark, worked_example(spark))
    yield run
    run.close()


@pytest.mark.parametrize("stored_on, then", [(16, (14, 20, 1)), (0, (0, 0, 0)), (61, (12, 30, 2))])
def test_changes_since_storing(spark, stored_on, then):
    stored = [(ID, "impact", True, at(stored_on)), (ID, "retention", True, at(99)), ("Gone_2026-01-01", "impact", True, at(0))]
    tables = dataclasses.replace(worked_example(spark), stored_sections=spark.createDataFrame(stored, SCHEMAS["stored_sections"]))
    run = PromoAnalysis(spark, tables)
    (row,) = export.refresh_changes(run).collect()
    run.close()
    assert (row.campaign_id, row.action, row.stored_at) == (ID, "FROZEN", at(stored_on))
    assert (row.net_units_now, row.repeat_gmv_now, row.returned_60_now) == (12, 30, 2)
    assert row.is_outdated == (stored_on < 61)
    if stored_on:
        assert (row.net_units_then, row.repeat_gmv_then, row.returned_60_then) == then
    else:  # six units on two days before the event, and nothing since: 31 missing days count at that rate
        assert (row.verdict_then, row.net_units_then, row.returned_60_then) == ("DESTRUCTION", 6 - 3 * 33, 0)


def test_value_of_buyers(run):
    rows = {r.segment: r[2:] for r in run.buyer_lifetime_value().collect()}
    assert rows == {
        "NEW": (1, 1, Decimal(20), 20.0, Decimal(40), 0.5),
        "EXISTING": (1, 1, Decimal(10), 10.0, Decimal(20), 0.5),
        "REACTIVATED": (1, 0, Decimal(0), 0.0, Decimal(10), 0.0),
    }


def test_newcomers_of_ordinary_days(run):
    assert [tuple(r) for r in run.acquisition_quality().collect()] == [(ID, 1, 100.0, 1, 100.0, 0.0, True)]


def test_timing(run):
    rows = run.event_timing().collect()
    assert len({(r.dimension, r.bucket) for r in rows}) == len(rows) == 31
    assert {tuple(r) for r in rows if r.campaigns} == {
        ("weekday", 7, 1, Decimal(200), 100.0, 200.0, 5.0),
        ("hour", 10, 1, Decimal(190), 100.0, 190.0, None),  # one order has no header
    }


def test_promotions_by_sales_and_catalog(spark, run):
    assert {r.sku: (r.day, r.status, r.multiplier, r.discount_pct) for r in run.promotion_discovery().collect()} == {
        1: (T, "confirmed", 4.0, 37.5), 2: (T, "not_visible", None, 50.0)
    }
    lines = [
        line(sku * 10 + i, sku, offset, 10, "Drinks", gmv, 1, discount)
        for sku, event, cut in ((1, "30.01", "3.01"), (2, "30.00", "9"), (3, "30.01", "3.00"), (4, "30.01", "3.01"))
        for i, (offset, gmv, discount) in enumerate([(-29, 99, None), (-28, 5, None), (-8, 15, None), (-7, 99, None), (0, event, cut)])
        if sku != 4 or offset not in (-28, -8)
    ]
    other = PromoAnalysis(spark, build(spark, catalog(f"P,9,C,,,,{T},Ejecutado", f"P,9,C,,,,{T},Ejecutado"), lines))
    got = sorted((r.sku, r.day, r.status, r.gmv, r.baseline_gmv) for r in other.promotion_discovery().collect())
    other.close()
    assert got == [(1, day(0), "unlisted", Decimal("30.01"), 10.0), (9, day(0), "not_visible", Decimal(0), None)]


def test_transfers(spark):
    # A campaign wins a third of a warehouse's orders: 10 orders ask for 4 units, 3 for exactly 1.
    stock = [(1, 3, 6), (2, 3, 9), (3, 10, -2), (4, 10, 1), (5, 30, 0), (6, 3, 1), (7, 0, 50)]
    ready = spark.createDataFrame([("A", *s) for s in stock], "campaign_id string, warehouse_id bigint, capacity bigint, live_stock bigint")
    homes = spark.createDataFrame([("A", w, "Elsewhere" if w == 7 else "Here") for w, *_ in stock], "campaign_id string, warehouse_id bigint, city string")
    past = spark.createDataFrame([(1, 2), (1, 4)], "campaign_orders bigint, stocked_capacity bigint")
    got = {r[2:] for r in transfer_plan(ready, homes, past).collect()}
    assert got == {(2, 5, 8), (1, 5, 2), (1, 3, 3)}  # 13 spare, 17 missing
    assert {r[2:] for r in transfer_plan(ready, homes, past.limit(0)).collect()} == set()

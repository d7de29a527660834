"""Funding rules, ledger day boundaries and warehouse selection."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import T, build, catalog, header, line, money, warehouse
from promolens.operators.impact import funding_split_by_source
from promolens.plans.analysis import PromoAnalysis


def test_funding_by_source_cases(spark):
    cols = "campaign_id string, platform decimal(38,2), makers decimal(38,2), commercial decimal(38,2), " \
           "partners decimal(38,2), shrinkage decimal(38,2), blackbox decimal(38,2), monetization decimal(38,2)"
    rows = [("a", *map(money, (1000, 500, 800, 200, 50, 30, 100))),
            ("b", *map(money, (2500, 1200, 3000, 400, 75, 150, 600))),
            ("c", *map(money, (0, 0, 0, 0, 0, 0, 0)))]
    out = {r["campaign_id"]: r for r in funding_split_by_source(spark.createDataFrame(rows, cols)).collect()}
    assert (out["a"]["growth_spend"], out["a"]["maker_spend"], out["a"]["total"]) == (
        Decimal("1050.00"), Decimal("1630.00"), Decimal("2680.00"))
    assert out["b"]["total"] == Decimal("7925.00")
    assert (out["c"]["growth_spend"], out["c"]["maker_spend"], out["c"]["total"]) == (0, 0, 0)


def _ledger(order_id, product_ref, ts_utc, amount, funders):
    return (order_id, product_ref, ts_utc.replace(tzinfo=dt.timezone.utc), money(amount), funders)


def test_ledger_matching(spark):
    cat = catalog(f"P,1,Camp,,,,{T},Ejecutado")
    lines = [
        line(1, 1, 0, 10, "Drinks", 10, 1, 5, product_ref=501),
        line(1, 1, 0, 10, "Drinks", 10, 1, 5, product_ref=501),  # second line of the same product
        line(2, 1, 0, 10, "Drinks", 10, 1, 5, product_ref=502),
    ]
    day_start = dt.datetime.combine(T, dt.time(6, 0))  # local midnight is 06:00 UTC
    ledger = [
        _ledger(1, 501, day_start, 7, "Growth Desk, Maker A"),  # counts once despite two lines
        _ledger(1, 501, day_start, 7, "Growth Desk, Maker A"),  # a stored repeat counts again
        _ledger(1, 501, day_start - dt.timedelta(seconds=1), 100, "Maker B"),  # previous local day
        _ledger(2, 502, day_start + dt.timedelta(hours=23, minutes=59), 3, "maker c"),
        _ledger(2, 502, day_start + dt.timedelta(hours=24), 50, "maker c"),  # next local day
        _ledger(2, 502, day_start + dt.timedelta(hours=2), 11, None),  # no funder: neither side
        _ledger(2, 999, day_start + dt.timedelta(hours=2), 13, "maker d"),  # product not in the order
    ]
    tables = build(spark, cat, lines, [header(1, 1, 0), header(2, 2, 0)], ledger=ledger)
    run = PromoAnalysis(spark, tables)
    f = run.funding_split().collect()[0]
    assert (f["growth_spend"], f["maker_spend"]) == (Decimal("14.00"), Decimal("3.00"))


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_local_day_does_not_depend_on_session_zone(spark, session_zone):
    from pyspark.sql import functions as F

    from promolens.functions.exprs import local_day_of_instant

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2026, 3, 15, 5, 59, 59, tzinfo=dt.timezone.utc),),
             (dt.datetime(2026, 3, 15, 6, 0, 0, tzinfo=dt.timezone.utc),)],
            "ts timestamp",
        )
        days = [r[0] for r in df.select(local_day_of_instant(F.col("ts"), -360)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert days == [dt.date(2026, 3, 14), dt.date(2026, 3, 15)]


def test_warehouse_versions(spark):
    cat = catalog(f"P,1,Camp,GDL,,,{T},Ejecutado", f"P,1,Nat,,,,{T},Ejecutado")
    whs = [
        warehouse(1, "QC-GDL-1", "Guadalajara", synced=dt.datetime(2026, 1, 1)),
        warehouse(1, "QC-GDL-1 INACTIVE", "Guadalajara", synced=dt.datetime(2026, 2, 1)),  # newest inactive
        warehouse(2, "QC-GDL-2 inactive", "Guadalajara", synced=None),  # lower case still qualifies
        warehouse(2, "QC-GDL-2 old", "Guadalajara", synced=dt.datetime(2025, 1, 1)),
        warehouse(3, "DC-GDL", "Guadalajara", is_dc=True),
        warehouse(4, "QC-BOG", "Guadalajara", country="CO"),
        warehouse(5, "QC-CMX-5", "Ciudad de México"),
        warehouse(5, "QC-CMX-5", "Ciudad de México"),  # loaded twice
        warehouse(6, "QC-GDL-6", "Guadalajara", is_dc=None),  # unknown DC flag does not qualify
    ]
    run = PromoAnalysis(spark, build(spark, cat, warehouses=whs))
    by_city = {(r["campaign_id"], r["warehouse_id"]): r["warehouse_name"] for r in run.active_warehouses().collect()}
    assert by_city == {
        (f"Camp_{T}", 1): "QC-GDL-1", (f"Camp_{T}", 2): "QC-GDL-2 old",
        (f"Nat_{T}", 1): "QC-GDL-1", (f"Nat_{T}", 2): "QC-GDL-2 old", (f"Nat_{T}", 5): "QC-CMX-5",
    }
    nationwide = {(r["campaign_id"], r["warehouse_id"]) for r in run.active_warehouses(False).collect()}
    assert (f"Camp_{T}", 5) in nationwide and len(nationwide) == 6

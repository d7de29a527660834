"""Operators checked against brute-force versions on rows built here."""

import datetime as dt
import hashlib

import pytest

from promolens.operators.demand import smallest_by_hash
from promolens.operators.inventory import warehouse_order_days, window_capacity


@pytest.mark.parametrize("k", [1, 5, 300, 5000])
@pytest.mark.parametrize("partitions", [1, 7])
def test_smallest_by_hash_is_exact(spark, k, partitions):
    day = dt.date(2026, 3, 15)
    rows = [(f"c{c}", day, u) for c in range(3) for u in range(1, 1500 + 500 * c)]
    df = spark.createDataFrame(rows, "campaign_id string, campaign_date date, user_id bigint").repartition(partitions)
    got = {(r["campaign_id"], r["user_id"]) for r in smallest_by_hash(df, k).collect()}
    expected = set()
    for c in range(3):
        users = [u for cc, _, u in rows if cc == f"c{c}"]
        ranked = sorted(users, key=lambda u: (hashlib.md5(f"c{c}|{u}".encode()).hexdigest(), u))
        expected |= {(f"c{c}", u) for u in ranked[:k]}
    assert got == expected


def test_window_capacity_counts_multi_date_orders_once(spark):
    t = dt.date(2026, 3, 15)

    def d(o):
        return t + dt.timedelta(days=o)

    # (warehouse, order, line date): order 2 has lines on two dates, order 3 on a date outside the window.
    lines = [(1, 1, d(-3)), (1, 1, d(-3)), (1, 2, d(-2)), (1, 2, d(-1)), (1, 3, d(0)), (2, 4, d(-30)),
             (2, 5, d(-31)), (2, 6, d(-31)), (2, 6, d(-30)),
             (3, 7, d(-40)), (3, 7, d(-20)), (3, 7, d(-10)), (3, 7, d(2))]
    sales = spark.createDataFrame(lines, "warehouse_id bigint, order_id bigint, order_date date")
    due = spark.createDataFrame([("c", t)], "campaign_id string, campaign_date date")
    counts = warehouse_order_days(sales, d(-60), d(5))
    got = {(r["warehouse_id"], r["capacity"]) for r in window_capacity(due, counts, -30, -1).collect()}
    brute = {}
    for w, o, day in lines:
        if d(-30) <= day <= d(-1):
            brute.setdefault(w, set()).add(o)
    assert got == {(w, len(v)) for w, v in brute.items()}

"""Skewed and odd inputs built here: every result still equals its reference SQL."""

import datetime as dt
import os
import random

import duckdb
import pytest

from builders import T, catalog, header, line, money, snapshot, warehouse
from promolens import jobs
from promolens.compare import diff_rows
from promolens.reference_sql import reference_names, reference_sql
from promolens.sources.tables import SCHEMAS, TABLE_NAMES

HOT_USER = 42
HOT_SKU = 7


def _rows():
    rnd = random.Random(7)
    t2 = T + dt.timedelta(days=5)
    cat = catalog(
        f"Hot,{HOT_SKU},Alpha,,1000,500,{T},Ejecutado",
        f"Cold,8,Alpha,CDMX,1000,500,{T},Ejecutado",
        f"Hot,{HOT_SKU},Beta,gdl,2000,100,{t2},Ejecutado",
        f"Other,9,Beta,gdl,2000,100,{t2},Ejecutado",
    )
    headers, lines, ledger, inventory = [], [], [], []
    order = 0
    for offset in range(-130, 70):
        for _ in range(rnd.randint(3, 6)):
            order += 1
            # A third or more of all orders belong to one user; some are guests.
            user = HOT_USER if rnd.random() < 0.4 else (None if rnd.random() < 0.1 else rnd.randint(1, 30))
            store = rnd.choice(["turbo", "Turbo ", "restaurant", None])
            headers.append(header(order, user, offset, store_type=store, hour=rnd.choice([0, 10, 23]),
                                  minute=rnd.choice([0, 59])))
            if rnd.random() < 0.05:
                headers.append(headers[-1])  # repeated header row
            for _ in range(rnd.randint(1, 3)):
                sku = HOT_SKU if rnd.random() < 0.5 else rnd.choice([8, 9, 10, 11])
                wh = rnd.choice([1, 1, 1, 2, 3])
                day = offset + (1 if rnd.random() < 0.05 else 0)  # some lines carry the next day
                disc = rnd.choice([None, 0, 5, -1])
                gmv = rnd.choice([None, 10, 25, 40])
                row = line(order, sku, day, wh, rnd.choice(["Drinks", "Snacks", None]), gmv, rnd.randint(1, 4),
                           disc, country=rnd.choice(["MX", "MX", "MX", "mx"]), counts=rnd.choice([True, True, None]))
                lines.append(row)
                if rnd.random() < 0.05:
                    lines.append(row)  # repeated line row
                if disc and day in (0, 5):
                    utc = dt.datetime.combine(T + dt.timedelta(days=day), dt.time(6), tzinfo=dt.timezone.utc)
                    ledger.append((order, row[2], utc + dt.timedelta(hours=rnd.randint(0, 23)), money(disc),
                                   rnd.choice(["GROWTH DESK", "Maker", None])))
    for wh in (1, 2, 3):
        for sku in (HOT_SKU, 8, 9):
            for offset in range(-2, 13):
                inventory.append(snapshot(wh, sku, offset, rnd.choice([None, 0, 3, 12])))
    warehouses = [warehouse(1, "QC-1"), warehouse(2, "QC-2", "Guadalajara"), warehouse(3, "QC-3 INACTIVE")]
    aliases = [("cdmx", "Ciudad de México"), ("gdl", "Guadalajara")]
    return {
        "catalog_lines": cat, "city_aliases": aliases, "warehouses": warehouses, "order_headers": headers,
        "order_lines": lines, "discount_ledger": ledger, "inventory_daily": inventory, "inventory_lots": [],
        "stored_sections": [],
    }


@pytest.fixture(scope="module")
def skewed(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="promolens-skew-")
    for name, rows in _rows().items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


def test_hot_user_holds_a_third_of_orders(spark, skewed):
    folder, con = skewed
    share = con.execute(
        f"SELECT avg(CASE WHEN user_id = {HOT_USER} THEN 1.0 ELSE 0 END) FROM order_headers"
    ).fetchone()[0]
    assert share > 0.33


@pytest.mark.parametrize("name", reference_names())
def test_skewed_matches_reference(spark, skewed, name):
    folder, con = skewed
    expected = con.execute(reference_sql(name)).fetchall()
    actual = getattr(jobs, name)(spark, folder).collect()
    assert diff_rows(actual, expected) == []

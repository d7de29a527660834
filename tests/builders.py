"""Small input tables built in the tests, typed with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from promolens.sources.tables import DISCOUNT_COLUMNS, SCHEMAS, PromoTables

T = dt.date(2026, 3, 15)
HEADER = "producto,sku,campania,ciudades,presupuesto_marca,presupuesto_crecimiento,fecha,estado"


def day(offset: int) -> dt.date:
    return T + dt.timedelta(days=offset)


def at(offset: int, hour: int = 10, minute: int = 0) -> dt.datetime:
    return dt.datetime.combine(day(offset), dt.time(hour, minute))


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def line(order_id, sku, offset, warehouse, category, gmv, units, disc_makers=None, country="MX", counts=True,
         product_ref=None, name=None, brand="Brand"):
    discounts = {c: None for c in DISCOUNT_COLUMNS}
    discounts["disc_makers"] = money(disc_makers)
    return (
        order_id, sku, product_ref if product_ref is not None else sku + 1_000_000, warehouse, day(offset), country,
        counts, money(gmv), units, name or f"Product {sku}", brand, category,
        *[discounts[c] for c in DISCOUNT_COLUMNS],
    )


def header(order_id, user_id, offset, store_type="turbo", country="MX", hour=10, minute=0):
    return (order_id, user_id, at(offset, hour, minute), country, store_type)


_SYNCED = dt.datetime(2026, 1, 1)


def warehouse(wid, name="QC-CMX-01", city="Ciudad de México", country="MX", is_dc=False, synced=_SYNCED):
    return (wid, name, city, country, is_dc, synced)


def snapshot(wid, sku, offset, on_hand, country="MX"):
    return (wid, sku, day(offset), country, on_hand)


def catalog(*rows: str) -> list[tuple]:
    return [(i + 1, text) for i, text in enumerate([HEADER, *rows])]


def build(spark, catalog_lines, order_lines=(), order_headers=(), warehouses=(), inventory=(), ledger=(),
          lots=(), stored=(), aliases=None) -> PromoTables:
    aliases = aliases if aliases is not None else [
        ("cdmx", "Ciudad de México"), ("gdl", "Guadalajara"), ("guadalajara", "Guadalajara"),
        ("mty", "Monterrey"), ("pue", "Puebla"), ("qro", "Querétaro"), ("queretaro", "Querétaro"),
        ("querétaro", "Querétaro"),
    ]

    def df(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    return PromoTables(
        catalog_lines=df("catalog_lines", catalog_lines),
        city_aliases=df("city_aliases", aliases),
        warehouses=df("warehouses", warehouses),
        order_headers=df("order_headers", order_headers),
        order_lines=df("order_lines", order_lines),
        discount_ledger=df("discount_ledger", ledger),
        inventory_daily=df("inventory_daily", inventory),
        inventory_lots=df("inventory_lots", lots),
        stored_sections=df("stored_sections", stored),
    )


def worked_example(spark) -> PromoTables:
    """One nationwide campaign on SKUs 1 and 2 with hand-computed answers."""
    cat = catalog(f"Cola uno,1,Cola,,,,{T},Ejecutado", f"Cola dos,2,Cola,,,,{T},Ejecutado")
    orders = [
        header(1, 1, 0), header(2, 2, 0), header(3, 3, 0), header(4, 2, -30), header(5, 3, -31),
        header(6, 1, -10, store_type="restaurant"), header(7, 1, 15), header(8, 2, 16), header(9, 9, -10),
        header(10, 9, 3),
    ]
    lines = [
        line(1, 1, 0, 10, "Drinks", 100, 10, 40), line(1, 7, 0, 10, "Snacks", 30, 1),
        line(2, 1, 0, 10, "Drinks", 60, 6, 20), line(2, 8, 0, 10, "Dairy", 20, 1),
        line(3, 2, 0, 20, "Drinks", 30, 3, 10), line(11, 2, 0, 20, "Drinks", 10, 1, 10),
        line(4, 1, -30, 10, "Drinks", 20, 2), line(4, 8, -30, 10, "Dairy", 15, 1),
        line(5, 7, -31, 20, "Snacks", 5, 1), line(9, 1, -10, 10, "Drinks", 40, 4),
        line(10, 1, 3, 10, "Drinks", 10, 1), line(7, 1, 15, 10, "Drinks", 20, 2),
        line(8, 2, 16, 10, "Drinks", 10, 1, 5),
    ]
    whs = [warehouse(10, "QC-CMX-10"), warehouse(20, "QC-CMX-20")]
    inv = [
        snapshot(10, 1, -1, 16), snapshot(10, 1, 0, 0), snapshot(10, 1, 1, 0),
        snapshot(10, 2, -1, 5), snapshot(10, 2, 0, 0), snapshot(10, 2, 1, 5),
        snapshot(20, 2, -1, 19), snapshot(20, 2, 0, 15), snapshot(20, 2, 1, 15),
    ]
    return build(spark, cat, lines, orders, whs, inv)

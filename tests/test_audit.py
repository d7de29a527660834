"""Reconciliation and input audit against cases worked out by hand."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from builders import T, at, build, catalog, header, line, money, snapshot
from promolens.operators.audit import discount_reconciliation, faulty_rows, input_audit
from promolens.sources.tables import SchemaError, conform


def test_reconciliation_names_the_first_difference(spark):
    lines = [
        line(1, 1, 0, 10, "Drinks", 10, 1, disc_makers=5, product_ref=1),
        line(2, 1, 0, 10, "Drinks", 10, 1, disc_makers=5, product_ref=1),
        line(3, 1, 0, 10, "Drinks", 10, 1, disc_makers=5, product_ref=1),
        line(4, 1, 0, 10, "Drinks", 10, 1, disc_makers=5, product_ref=1, country="BR"),
        line(5, 1, 0, 10, "Drinks", 10, 1, product_ref=1),
    ]
    bookings = [(1, 5, "maker"), (2, 5, "growth desk"), (3, 5, "maker"), (3, 5, "maker"), (6, 1, None)]
    ledger = [(order, 1, at(0), money(amount), funders) for order, amount, funders in bookings]
    t = build(spark, catalog(), lines, ledger=ledger)
    found = discount_reconciliation(t.order_lines, t.discount_ledger, "GROWTH DESK").collect()
    assert {r.order_id: (r.status, r.difference) for r in found} == {
        2: ("funder_differs", money(0)),
        3: ("amount_differs", money(5)),
        4: ("not_booked", money(-5)),
        6: ("no_line", money(1)),
    }


def test_audit_counts_faults_and_keeps_the_rows(spark, scratch):
    repeated = line(1, 1, 0, 10, None, 10, 1)
    t = build(
        spark,
        catalog(f"Cola,1,Cola,,,,{T},Ejecutado", "  ", "Cola,no sku,Cola,,,,today,"),
        [repeated, repeated, repeated, line(2, 1, 0, 10, "Drinks", 10, 1)],
        [header(1, 1, 0)],
        inventory=[snapshot(10, 1, 0, 5), snapshot(10, 1, 0, 5), snapshot(10, 1, 0, 7), snapshot(10, 1, 1, 5)],
        ledger=[(9, 9, at(0), money(1), None)],
    )
    path = os.path.join(scratch, "quarantine")
    faulty_rows(t).write.parquet(path)
    faulty = spark.read.parquet(path)
    assert {r.rule: (r.rows_checked, r.rows_failed, r.failed_pct) for r in input_audit(t, faulty).collect()} == {
        "catalog_unusable": (2, 1, 50.0),
        "line_without_header": (4, 1, 25.0),
        "line_repeated": (4, 2, 50.0),
        "booking_without_line": (1, 1, 100.0),
        "stock_counted_twice": (4, 2, 50.0),
    }
    assert '"order_id":2' in faulty.filter("rule = 'line_without_header'").first()["row"]


def test_audit_of_empty_tables(spark):
    t = build(spark, catalog())
    rows = input_audit(t, faulty_rows(t)).collect()
    assert len(rows) == 5 and all((r.rows_checked, r.rows_failed, r.failed_pct) == (0, 0, 0.0) for r in rows)


def test_missing_column_stops_the_audit(spark):
    t = build(spark, catalog())
    with pytest.raises(SchemaError, match="on_hand"):
        conform(t.inventory_daily.drop("on_hand"), "inventory_daily")


_AUDIT = """
import sys
from pyspark.sql import SparkSession
from promolens.operators.audit import faulty_rows
from promolens.sources.tables import TABLE_NAMES, PromoTables

folder, events = sys.argv[1:]
conf = {
    "spark.master": "local[2]", "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{events}",
    "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false",
}
spark = SparkSession.builder.config(map=conf).getOrCreate()
tables = PromoTables(**{name: spark.read.parquet(f"{folder}/{name}") for name in TABLE_NAMES})
print("copies", faulty_rows(tables).selectExpr("sum(copies)").first()[0])
spark.stop()
"""


def test_sound_lines_are_not_shuffled_whole(spark, scratch):
    """20,000 lines with product names of 640 random characters, all sound but one that is repeated and has no header."""
    t = build(spark, catalog(), [line(1, 1, 0, 10, "Drinks", 10, 1)], [header(1, 1, 0)])
    name = "concat_ws('', transform(sequence(1, 10), i -> sha2(concat(id, '-', i), 256))) AS product_name"
    ids = spark.range(20_000)
    tables = {n: getattr(t, n) for n in t.__dataclass_fields__}
    lines = t.order_lines.drop("order_id", "product_name").join(ids.selectExpr("id AS order_id", name))
    tables["order_lines"] = lines.union(lines.filter("order_id = 7")).select(*t.order_lines.columns)
    tables["order_headers"] = t.order_headers.drop("order_id").join(ids.filter("id != 7").selectExpr("id AS order_id")).select(*t.order_headers.columns)
    for n, table in tables.items():
        table.write.parquet(f"{scratch}/tables/{n}")
    events = Path(scratch, "events")
    events.mkdir()
    env = os.environ | {"PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    run = subprocess.run([sys.executable, "-c", _AUDIT, f"{scratch}/tables", str(events)], env=env, capture_output=True, text=True, timeout=300)
    assert "copies 3" in run.stdout, run.stderr
    ended = [json.loads(e) for log in events.iterdir() if log.suffix != ".crc" for e in log.open() if "SparkListenerTaskEnd" in e]
    shuffled = sum(e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"] for e in ended)
    assert 0 < shuffled < 2_000_000  # the names alone take more than 6 million

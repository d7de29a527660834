"""Checks of the input tables: discounts booked against discounts on order lines, and faults that distort an export.

Both jobs look at whole tables, of any country and date, and change nothing in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.exprs import count_where, money_sum, nz, pct
from promolens.sources.catalog import catalog_ingest
from promolens.sources.tables import DISCOUNT_COLUMNS, PromoTables

# Discount sources that the growth team pays; the makers pay the others.
_GROWTH_COLUMNS = ("disc_platform", "disc_shrinkage")

# Audit rules and the table whose rows each of them checks.
RULES = {
    "catalog_unusable": "catalog_lines",
    "line_without_header": "order_lines",
    "line_repeated": "order_lines",
    "booking_without_line": "discount_ledger",
    "stock_counted_twice": "inventory_daily",
}

# The table that marks suspect keys has up to 2 ** 18 words of 64 bits.
_WORD_BITS = 18


def discount_reconciliation(order_lines: DataFrame, ledger: DataFrame, growth_token: str) -> DataFrame:
    """Products of orders whose booked discount differs from the order lines in amount or funder.

    Lines and bookings are stacked and summed in one aggregation per (order, product), so a side that is
    absent counts as 0 and only partial sums are shuffled. Repeated rows count each time: a table loaded
    twice shows as a difference.
    """
    key = ["order_id", "product_ref"]
    is_growth = F.lower("funders").contains(growth_token.lower())
    amount = F.col("amount")
    lines = order_lines.select(
        *key,
        F.lit(True).alias("is_line"),
        sum(nz(c) for c in _GROWTH_COLUMNS).alias("line_growth"),
        sum(nz(c) for c in DISCOUNT_COLUMNS if c not in _GROWTH_COLUMNS).alias("line_maker"),
    )
    bookings = ledger.select(
        *key,
        F.lit(False).alias("is_line"),
        F.when(is_growth, amount).alias("booked_growth"),
        F.when(~is_growth, amount).alias("booked_maker"),
        F.when(F.col("funders").isNull(), amount).alias("booked_unknown"),
    )
    sums = ["line_growth", "line_maker", "booked_growth", "booked_maker", "booked_unknown"]
    pairs = (
        lines.unionByName(bookings, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            count_where(F.col("is_line")).alias("lines"),
            count_where(~F.col("is_line")).alias("bookings"),
            *[money_sum(c).alias(c) for c in sums],
        )
    )
    on_lines = F.col("line_growth") + F.col("line_maker")
    booked = F.col("booked_growth") + F.col("booked_maker") + F.col("booked_unknown")
    other_funder = (F.col("booked_growth") != F.col("line_growth")) | (F.col("booked_maker") != F.col("line_maker"))
    status = (
        F.when(F.col("lines") == 0, "no_line")
        .when((F.col("bookings") == 0) & (on_lines != 0), "not_booked")
        .when((F.col("bookings") > 0) & (booked != on_lines), "amount_differs")
        .when((F.col("bookings") > 0) & other_funder, "funder_differs")
    )
    difference = (booked - on_lines).cast("decimal(38,2)").alias("difference")
    return pairs.select(*key, status.alias("status"), *sums, difference).filter("status IS NOT NULL")


def _checked_catalog(catalog_lines: DataFrame) -> DataFrame:
    return catalog_lines.filter((F.col("line_no") != 1) & (F.trim("line") != ""))


def _suspects(rows: DataFrame, key: list[str], hashes: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` has its ``xxhash64`` in ``hashes``, and a few more that an exact check has to drop.

    Each hash sets one bit of a table of at most ``2 ** _WORD_BITS`` words. Every task holds that table, so other rows
    are dropped where they are read, however many hashes there are.
    """

    def word(hashed):
        return F.shiftrightunsigned(hashed, 64 - _WORD_BITS).alias("_word")

    def bit(hashed):
        return hashed.bitwiseAND(63).cast("int")

    given, own = F.col(hashes.columns[0]), F.xxhash64(*key)
    mask = F.expr("shiftleft(1L, _bit)")
    words = hashes.select(word(given), bit(given).alias("_bit")).groupBy("_word").agg(F.bit_or(mask).alias("_bits"))
    marked = rows.select("*", word(own), bit(own).alias("_bit")).join(F.broadcast(words), "_word")
    return marked.filter(F.bit_get("_bits", F.col("_bit")) == 1).select(*rows.columns)


def _beyond_first(rows: DataFrame, key: list[str]) -> DataFrame:
    """Stored rows beyond the first per ``key``, equal ones as one row with their number in ``copies``.

    Only hashes of the keys are shuffled to find the keys that occur again; whole rows move for those alone.
    Equal rows are counted before the rows of a key are numbered, so a row stored very often stays small.
    """
    hashes = rows.groupBy(F.xxhash64(*key).alias("hash")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    rows = _suspects(rows, key, hashes.select("hash"))
    variants = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    if set(key) != set(rows.columns):
        others = [c for c in rows.columns if c not in key]
        position = F.row_number().over(Window.partitionBy(*key).orderBy(*others))
        kept = F.when(position == 1, 1).otherwise(0)
    else:
        kept = F.lit(1)
    return variants.withColumn("copies", F.col("copies") - kept).filter("copies > 0")


def _without_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The ``lines`` of orders that have no header; order ids are compared first, then whole lines of such orders."""
    missing = lines.select("order_id").distinct().join(headers.select("order_id"), "order_id", "left_anti")
    suspects = _suspects(lines, ["order_id"], missing.select(F.xxhash64("order_id")))
    # No anti join here: Spark would move it in front of the cheap check and shuffle all lines.
    known = headers.select(F.col("order_id").alias("_known"))
    return suspects.join(known, F.col("order_id") == F.col("_known"), "left").filter("_known IS NULL").drop("_known")


def faulty_rows(tables: PromoTables) -> DataFrame:
    """Rows that break a rule: ``rule``, ``copies`` (stored rows it stands for) and ``row``, the row as JSON."""
    lines, ledger, stock = tables.order_lines, tables.discount_ledger, tables.inventory_daily
    usable = catalog_ingest(tables.catalog_lines).select("line_no")
    pair = ["order_id", "product_ref"]
    found = {
        "catalog_unusable": _checked_catalog(tables.catalog_lines).join(usable, "line_no", "left_anti"),
        "line_without_header": _without_header(lines, tables.order_headers),
        "line_repeated": _beyond_first(lines, lines.columns),
        "booking_without_line": ledger.join(lines.select(*pair), pair, "left_anti"),
        "stock_counted_twice": _beyond_first(stock, ["warehouse_id", "sku", "snapshot_date"]),
    }
    parts = []
    for rule, rows in found.items():
        stored = [c for c in rows.columns if c != "copies"]
        copies = F.col("copies") if "copies" in rows.columns else F.lit(1)
        as_json = F.to_json(F.struct(*stored), {"ignoreNullFields": "false"})
        parts.append(rows.select(F.lit(rule).alias("rule"), copies.cast("long").alias("copies"), as_json.alias("row")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def input_audit(tables: PromoTables, faulty: DataFrame) -> DataFrame:
    """Rows checked and failed per rule; ``faulty`` is the stored result of :func:`faulty_rows`."""
    checked = None
    for rule, name in RULES.items():
        table = getattr(tables, name)
        rows = _checked_catalog(table) if name == "catalog_lines" else table
        count = rows.agg(F.count(F.lit(1)).alias("rows_checked")).select(F.lit(rule).alias("rule"), "rows_checked")
        checked = count if checked is None else checked.unionByName(count)
    failed = faulty.groupBy("rule").agg(F.sum("copies").alias("rows_failed"))
    return (
        checked.join(failed, "rule", "left")
        .fillna(0, ["rows_failed"])
        .select("rule", "rows_checked", "rows_failed", pct("rows_failed", "rows_checked").alias("failed_pct"))
    )

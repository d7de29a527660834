"""Declared schemas of the input tables and a checked Parquet reader.

Every job reads its inputs through :func:`read_table`, which fails early when a
declared column is missing and casts the others to the declared types, so a
drifted upstream export stops the run instead of silently producing zeros.
Only the declared columns are selected, which lets Spark prune the rest at the
Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
DISCOUNT_SOURCES = (
    "platform",
    "makers",
    "commercial",
    "partners",
    "shrinkage",
    "blackbox",
    "monetization",
)
DISCOUNT_COLUMNS = tuple(f"disc_{s}" for s in DISCOUNT_SOURCES)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "catalog_lines": _schema(("line_no", LongType()), ("line", StringType())),
    "city_aliases": _schema(("alias", StringType()), ("city", StringType())),
    "warehouses": _schema(
        ("warehouse_id", LongType()),
        ("warehouse_name", StringType()),
        ("city", StringType()),
        ("country", StringType()),
        ("is_dc", BooleanType()),
        ("synced_at", TimestampNTZType()),
    ),
    "order_headers": _schema(
        ("order_id", LongType()),
        ("user_id", LongType()),
        ("order_ts", TimestampNTZType()),
        ("country", StringType()),
        ("store_type", StringType()),
    ),
    "order_lines": _schema(
        ("order_id", LongType()),
        ("sku", LongType()),
        ("product_ref", LongType()),
        ("warehouse_id", LongType()),
        ("order_date", DateType()),
        ("country", StringType()),
        ("counts_to_gmv", BooleanType()),
        ("gmv", MONEY),
        ("units", LongType()),
        ("product_name", StringType()),
        ("brand", StringType()),
        ("category", StringType()),
        *[(c, MONEY) for c in DISCOUNT_COLUMNS],
    ),
    "discount_ledger": _schema(
        ("order_id", LongType()),
        ("product_ref", LongType()),
        ("discount_ts", TimestampType()),
        ("amount", MONEY),
        ("funders", StringType()),
    ),
    "inventory_daily": _schema(
        ("warehouse_id", LongType()),
        ("sku", LongType()),
        ("snapshot_date", DateType()),
        ("country", StringType()),
        ("on_hand", LongType()),
    ),
    "inventory_lots": _schema(
        ("lot_id", LongType()),
        ("sku", LongType()),
        ("warehouse_id", LongType()),
        ("stock", LongType()),
        ("reserved", LongType()),
        ("expires_at", TimestampNTZType()),
        ("is_deleted", BooleanType()),
        ("updated_at", TimestampNTZType()),
    ),
    "stored_sections": _schema(
        ("campaign_id", StringType()),
        ("section", StringType()),
        ("has_data", BooleanType()),
        ("stored_at", TimestampNTZType()),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


class SchemaError(ValueError):
    """An input lacks a declared column."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and project it.

    Raises :class:`SchemaError` naming every missing column. Columns present
    with another type are cast to the declared one.
    """
    schema = SCHEMAS[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"{name}: missing declared column(s) {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if present[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<data_dir>/<name>.parquet`` and conform it."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


@dataclass(frozen=True)
class PromoTables:
    """The input tables of one run; any of them may come from another source."""

    catalog_lines: DataFrame
    city_aliases: DataFrame
    warehouses: DataFrame
    order_headers: DataFrame
    order_lines: DataFrame
    discount_ledger: DataFrame
    inventory_daily: DataFrame
    inventory_lots: DataFrame
    stored_sections: DataFrame

    @classmethod
    def from_dataframes(cls, **frames: DataFrame) -> "PromoTables":
        return cls(**{name: conform(frames[name], name) for name in TABLE_NAMES})


def load_tables(spark: SparkSession, data_dir: str) -> PromoTables:
    """Read all input tables of a folder holding one Parquet file per table."""
    return PromoTables(**{name: read_table(spark, data_dir, name) for name in TABLE_NAMES})

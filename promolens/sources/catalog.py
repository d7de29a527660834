"""Campaign catalog ingestion.

The catalog arrives as the raw lines of a CSV file maintained by hand, so it is
dirty: blank lines, a repeated header, quoted fields with commas, rows of an
older five-field layout, SKUs with stray letters and budgets written as
currency text. This job turns the lines into typed catalog rows with Spark
string functions only; the layout is chosen per row from its field count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comma splits fields only when an even number of quote characters follows it,
# that is, when it is outside a quoted span.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_LEADING_INT = r"^([0-9]+)"
_LEADING_NUMBER = r"^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+))"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

CATALOG_COLUMNS = (
    "line_no",
    "product_name",
    "sku",
    "campaign_name",
    "cities",
    "budget_maker",
    "budget_growth",
    "campaign_date",
    "status",
)


def parse_budget(text) -> F.Column:
    """Budget text to a number: drop ``$``, commas and blanks, read the leading number.

    ``$20,000`` gives 20000, ``$ 6,000 MXN`` 6000; ``MXN 5000``, ``-`` or empty give 0.
    """
    cleaned = F.regexp_replace(F.coalesce(text, F.lit("")), r"[$,\s]", "")
    number = F.regexp_extract(cleaned, _LEADING_NUMBER, 1)
    return F.coalesce(F.when(number != "", number.try_cast("double")), F.lit(0.0))


def catalog_ingest(catalog_lines: DataFrame) -> DataFrame:
    """Typed catalog rows, one per usable line; repeated lines stay repeated.

    Skips line 1 (the header) and blank lines, drops lines with an unbalanced
    quote or fewer than five fields, and drops rows without a leading-integer
    SKU, a campaign name or a valid ``yyyy-mm-dd`` date. Rows with eight or
    more fields use the current layout; five to seven fields the legacy one,
    which has no cities and zero budgets.
    """
    line = F.col("line")
    quotes = F.length(line) - F.length(F.regexp_replace(line, '"', ""))
    fields = F.transform(
        F.split(line, _FIELD_SPLIT, -1),
        lambda f: F.trim(F.regexp_replace(f, '"', "")),
    )
    rows = (
        catalog_lines.filter((F.col("line_no") != 1) & (F.trim(line) != ""))
        .filter(quotes % 2 == 0)
        .select("line_no", fields.alias("f"))
        .withColumn("n", F.size("f"))
        .filter(F.col("n") >= 5)
    )
    f = F.col("f")
    current = F.col("n") >= 8

    def field(i: int) -> F.Column:
        # Null past the end: filters of a later plan may be evaluated before the field count is checked.
        return F.get(f, F.lit(i - 1))

    sku_text = field(2)
    date_text = F.when(current, field(7)).otherwise(field(4))
    typed = rows.select(
        "line_no",
        field(1).alias("product_name"),
        F.regexp_extract(sku_text, _LEADING_INT, 1).alias("sku_digits"),
        field(3).alias("campaign_name"),
        F.when(current, field(4)).otherwise(F.lit("")).alias("cities"),
        F.when(current, parse_budget(field(5))).otherwise(F.lit(0.0)).alias("budget_maker"),
        F.when(current, parse_budget(field(6))).otherwise(F.lit(0.0)).alias("budget_growth"),
        F.when(date_text.rlike(_ISO_DATE), F.try_to_date(date_text, "yyyy-MM-dd")).alias(
            "campaign_date"
        ),
        F.when(current, field(8)).otherwise(field(5)).alias("status"),
    )
    return (
        typed.withColumn("sku", F.col("sku_digits").try_cast("bigint"))
        .filter(F.col("sku").isNotNull() & (F.col("campaign_name") != "") & F.col("campaign_date").isNotNull())
        .select(*CATALOG_COLUMNS)
    )

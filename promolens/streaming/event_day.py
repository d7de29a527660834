"""Live event-day KPIs from streams of order lines and order headers.

Lines and headers arrive as file streams in any order; a header may land long after its lines. Spark's state
store keeps what later rows must meet, keyed by order or buyer:

* the campaign orders and the headers seen so far, so that each finds its counterpart whenever that comes;
* the orders and the buyers that a campaign has counted already.

A micro-batch looks up only its own orders and buyers there and yields changes: sales of its lines, orders and
buyers that are new. ``foreachBatch`` adds these to one row of totals per campaign. State holds only orders of
campaign days, so it grows with the campaigns, not with the history of the streams.

The checkpoint records which batches committed and the state they left, so a stopped query resumes where it left
off, and the final table equals the batch job on the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.config import DEFAULT_CONFIG, PromoConfig
from promolens.functions.exprs import ratio
from promolens.operators import bases
from promolens.sources.tables import SCHEMAS
from promolens.streaming.totals import CampaignTotals
from promolens.streaming.versions import VersionedTable

_SUMS = {
    "gmv_total": "decimal(38,2)", "units_sold": "bigint", "discount_spend": "decimal(38,2)",
    "unique_users": "bigint", "total_orders": "bigint",
}


def stream_source(path: str) -> str:
    """A stream source path: folders are used as they are; a single file becomes a one-file glob."""
    if path.endswith("/") or "." not in path.rsplit("/", 1)[-1]:
        return path
    return f"{path[:-1]}[{path[-1]}]"


class EventDayKpiStream:
    """Maintains ``impact_kpis`` for due campaigns from line and header streams.

    ``due`` is the static due-campaign table (with ``campaign_id``, ``campaign_date`` and ``skus``). Totals are
    kept in ``state_dir``, the table for readers in ``output_dir``, and ``checkpoint_dir`` is the checkpoint of
    the Structured Streaming query, with its keyed state. ``state_partitions`` splits that state; it is fixed by
    the first start and defaults to the session's shuffle partitions. A catalog with other campaigns needs a
    stream of its own, since rows that met no campaign aren't kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        due: DataFrame,
        state_dir: str,
        output_dir: str,
        checkpoint_dir: str,
        config: PromoConfig = DEFAULT_CONFIG,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.due_skus = due.select("campaign_id", "campaign_date", F.explode("skus").alias("sku")).distinct()
        self.due_dates = due.select("campaign_date").distinct()
        self.totals = CampaignTotals(spark, due, state_dir, _SUMS)
        self.output = VersionedTable(spark, output_dir)
        self.checkpoint_dir = checkpoint_dir
        self.cfg = config
        self.state_partitions = state_partitions

    def changes(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        """What each row adds to its campaign's totals, given all rows before it."""
        sales = bases.sales_lines(lines, self.cfg.country)
        event = sales.join(
            F.broadcast(self.due_skus),
            (sales["sku"] == self.due_skus["sku"]) & (sales["order_date"] == self.due_skus["campaign_date"]),
        ).select("campaign_id", "campaign_date", "order_id", "gmv", "units", "discount")
        buyers = (
            headers.filter((F.col("country") == self.cfg.country) & F.col("user_id").isNotNull())
            .select(F.col("order_id").alias("header_order"), "user_id", F.to_date("order_ts").alias("order_day"))
            .join(F.broadcast(self.due_dates), F.col("order_day") == F.col("campaign_date"), "left_semi")
            .dropDuplicates(["header_order"])
        )
        orders = event.select("campaign_id", "campaign_date", "order_id").dropDuplicates()
        same_day_order = (F.col("order_id") == F.col("header_order")) & (F.col("campaign_date") == F.col("order_day"))
        users = orders.join(buyers, same_day_order).select("campaign_id", "user_id").dropDuplicates()

        def adding(rows: DataFrame, **values) -> DataFrame:
            return rows.select("campaign_id", *(values.get(c, F.lit(0)).cast(kind).alias(c) for c, kind in _SUMS.items()))

        return (
            adding(event, gmv_total=F.col("gmv"), units_sold=F.col("units"), discount_spend=F.col("discount"))
            .unionAll(adding(orders, total_orders=F.lit(1)))
            .unionAll(adding(users, unique_users=F.lit(1)))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.add(batch, batch_id)
        self.refresh()

    def refresh(self) -> None:
        """Replace the result table by the newest totals with their ratios."""
        totals = self.totals.read().select("campaign_id", *_SUMS)
        self.output.write(totals.withColumns({
            "cac": ratio("discount_spend", "unique_users"), "product_roi": ratio("gmv_total", "discount_spend")}))

    def start(self, lines_path: str, headers_path: str, available_now: bool = True, max_files: int | None = None):
        def stream(table: str, path: str) -> DataFrame:
            reader = self.spark.readStream.schema(SCHEMAS[table])
            return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(stream_source(path))

        changes = self.changes(stream("order_lines", lines_path), stream("order_headers", headers_path))
        writer = changes.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        partitions = self.spark.conf.get("spark.sql.shuffle.partitions")
        try:
            if self.state_partitions:
                self.spark.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
            return writer.start()  # the query keeps the settings it starts with
        finally:
            self.spark.conf.set("spark.sql.shuffle.partitions", partitions)

    def result(self) -> DataFrame:
        """The newest complete version of the KPI table."""
        return self.output.read()

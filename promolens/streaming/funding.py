"""Growth and maker funding maintained from the discount ledger read as a stream.

Bookings may arrive days after the event. Each micro-batch matches its ledger rows to the static campaign line
keys on (order, product, local event day), sums them per campaign and adds the sums to the totals so far. Work
and storage depend on the batch and the number of campaigns, not on how many batches came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.config import DEFAULT_CONFIG, PromoConfig
from promolens.functions.exprs import local_day_of_instant
from promolens.sources.tables import SCHEMAS
from promolens.streaming.event_day import stream_source
from promolens.streaming.totals import CampaignTotals
from promolens.streaming.versions import VersionedTable

_SUMS = {"growth_spend": "decimal(38,2)", "maker_spend": "decimal(38,2)"}


class FundingLedgerStream:
    """Per-campaign growth and maker spend from a ledger stream.

    ``line_keys`` holds the distinct ``(campaign_id, campaign_date, order_id,
    product_ref)`` of the campaign lines; ``due`` the due campaign ids. Totals are kept in ``state_dir``,
    the table for readers in ``output_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        due: DataFrame,
        line_keys: DataFrame,
        state_dir: str,
        output_dir: str,
        checkpoint_dir: str,
        config: PromoConfig = DEFAULT_CONFIG,
    ):
        self.spark = spark
        self.keys = line_keys.select("campaign_id", "campaign_date", "order_id", "product_ref").distinct()
        self.totals = CampaignTotals(spark, due, state_dir, _SUMS)
        self.output = VersionedTable(spark, output_dir)
        self.checkpoint_dir = checkpoint_dir
        self.cfg = config

    def partials(self, ledger: DataFrame) -> DataFrame:
        """Growth and maker sums per campaign of one batch of ledger rows."""
        booked = ledger.withColumn("local_day", local_day_of_instant(F.col("discount_ts"), self.cfg.utc_offset_minutes))
        k = self.keys
        matched = booked.join(
            k,
            (booked["order_id"] == k["order_id"])
            & (booked["product_ref"] == k["product_ref"])
            & (booked["local_day"] == k["campaign_date"]),
        )
        is_growth = F.lower(F.col("funders")).contains(self.cfg.growth_token.lower())
        return matched.groupBy("campaign_id").agg(
            F.coalesce(F.sum(F.when(is_growth, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("growth_spend"),
            F.coalesce(
                F.sum(F.when(F.col("funders").isNotNull() & ~is_growth, F.col("amount"))), F.lit(0)
            ).cast("decimal(38,2)").alias("maker_spend"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.add(self.partials(batch), batch_id)
        self.refresh()

    def refresh(self) -> None:
        """Replace the result table by the newest totals."""
        self.output.write(self.totals.read())

    def start(self, ledger_path: str, available_now: bool = True, max_files: int | None = None):
        reader = self.spark.readStream
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        ledger = reader.schema(SCHEMAS["discount_ledger"]).parquet(stream_source(ledger_path))
        writer = ledger.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self) -> DataFrame:
        """The newest complete version of the funding table."""
        return self.output.read()

"""Running totals per campaign, moved on by each micro-batch of a stream."""

from __future__ import annotations

import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.streaming.versions import VersionedTable


class CampaignTotals:
    """One row of sums per due campaign, whatever the number of batches behind it.

    A batch reads the totals before it and its own changes, nothing older. ``columns`` names the sums and
    their types; campaigns without any change stand at zero.
    """

    def __init__(self, spark: SparkSession, due: DataFrame, root: str, columns: dict[str, str]):
        self.due = due.select("campaign_id")
        self.columns = columns
        self.table = VersionedTable(spark, root)
        self._lock = threading.Lock()

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Totals after batch ``batch_id``. Running it again gives the same totals."""
        with self._lock:
            # Batches count from 0; version 0 is what stands before the first one.
            before = self.table.read(before=batch_id + 1)
            parts = [p.select("campaign_id", *self.columns) for p in (before, changes) if p is not None]
            self.table.write(self._summed(reduce(DataFrame.unionAll, parts)), batch_id + 1)

    def _summed(self, rows: DataFrame) -> DataFrame:
        sums = rows.groupBy("campaign_id").agg(*(F.sum(c).alias(c) for c in self.columns))
        return self.due.join(sums, "campaign_id", "left").select(
            "campaign_id", *(F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in self.columns.items())
        ).coalesce(1)

    def read(self) -> DataFrame:
        """The newest totals; zeros before the first batch."""
        found = self.table.read()
        if found is None:
            found = self.due.select("campaign_id", *(F.lit(0).cast(kind).alias(c) for c, kind in self.columns.items()))
        return found

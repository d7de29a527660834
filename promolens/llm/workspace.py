"""Intermediate tables of one operator run, kept in the session's shared checkpoint folder.

A table is written as Parquet and read back, which cuts its lineage and survives lost executors.
Every run writes below a folder name of its own, and only tables saved here are ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from promolens.session import checkpoint_dir

ROWS_PER_FILE = 20_000
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Named intermediate tables under ``<checkpoint folder>/<purpose>-<random>``.

    With ``free_shuffles``, the shuffle files behind a table go as soon as it is written. That halves the disk
    that large texts take, but a step that runs again has to shuffle again.
    """

    def __init__(self, spark: SparkSession, purpose: str, free_shuffles: bool = False):
        self.spark = spark
        self.free_shuffles = free_shuffles
        self.root = f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
        self._made: dict[int, str] = {}

    def path(self, name: str) -> str:
        """A fresh path for ``name``; a retried step never meets the remains of a failed one."""
        return f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"

    def save(self, df: DataFrame, name: str, partition_by: str | None = None, rows: int | None = None) -> DataFrame:
        """Write ``df`` and return the table read back.

        ``rows`` is for tables of short rows: about how many there are at most. Their partitions are gathered into a
        file for each :data:`ROWS_PER_FILE` of them, but one for each core at least. Otherwise every shuffle partition
        writes a file however little it holds, and on a local disk an executor starts several processes for each.
        """
        if rows is not None:
            df = df.coalesce(max(self.spark.sparkContext.defaultParallelism, rows // ROWS_PER_FILE))
        path = self.path(name)
        writer = df.write.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        before = self.spark.conf.get(_FREE_SHUFFLES)
        if self.free_shuffles:
            self.spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            writer.parquet(path)
        finally:
            self.spark.conf.set(_FREE_SHUFFLES, before)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(out)] = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this workspace saved and that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = self._made.pop(id(table), None)
            if path is not None:
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(conf).delete(target, True)

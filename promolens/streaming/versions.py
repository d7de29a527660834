"""Small tables that a stream replaces as a whole: one folder a version, of which the newest complete one counts.

A version is complete once Spark has written its ``_SUCCESS`` marker, so readers never see half a table. Each
is named after the micro-batch it includes. A batch that runs again after a restart starts from the version
before it, and so replaces what it wrote the first time instead of adding to it.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

KEPT = 3  # newest versions that stay for readers that have just opened one
_NAME = re.compile(r"version=(\d+)-\d+-\w+$")


class VersionedTable:
    """The versions of one table under ``root``. Only versions that this object wrote are ever removed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[str] = []

    def _at(self, path: str):
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), target

    def write(self, df: DataFrame, batch_id: int = 0) -> None:
        """A new version of the table; older ones of this run make room for it."""
        path = f"{self.root}/version={batch_id:012d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self._written.append(path)
        while len(self._written) > KEPT:
            store, target = self._at(self._written.pop(0))
            store.delete(target, True)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version, or that of the batches before number ``before``; none if there is none."""
        store, root = self._at(self.root)
        names = sorted(s.getPath().getName() for s in store.listStatus(root)) if store.exists(root) else []
        for name in reversed(names):
            found = _NAME.match(name)
            if not found or (before is not None and int(found[1]) >= before):
                continue
            store, marker = self._at(f"{self.root}/{name}/_SUCCESS")
            if store.exists(marker):
                return self.spark.read.parquet(f"{self.root}/{name}")
        return None

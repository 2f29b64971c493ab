"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A stored table cuts the lineage: executors lost later cost a re-read, not a recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens.session import checkpoint_dir


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A fresh folder for the tables of one run; only what this object wrote is ever removed."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
        self._kept: dict[int, tuple[DataFrame, str]] = {}

    def path(self) -> str:
        """A new path below the folder."""
        return f"{self.root}/{uuid.uuid4().hex[:12]}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return it as read back."""
        path = self.path()
        # once the table is written nothing reads the shuffles that led to it
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._kept[id(stored)] = stored, path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Remove a table written by ``keep`` that nothing needs any more."""
        self._remove(self._kept.pop(id(stored))[1])

    def clear(self) -> None:
        """Remove all tables written by ``keep``."""
        for _, path in self._kept.values():
            self._remove(path)
        self._kept.clear()

    def _remove(self, path: str) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

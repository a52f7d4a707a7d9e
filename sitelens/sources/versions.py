"""A table that is replaced as a whole, kept as numbered versions in one folder.

A version counts once Spark has marked it complete, so a write that fails or runs at the
same time as another never changes what readers see.  Old versions stay until their owner
removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _complete(self) -> list[int]:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        done = fs.globStatus(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version-*/_SUCCESS"))
        return sorted(int(x.getPath().getParent().getName().removeprefix("version-")) for x in done or [])

    def current(self) -> DataFrame | None:
        """The rows of the latest complete version; None before the first one."""
        versions = self._complete()
        return self.spark.read.parquet(f"{self.path}/version-{versions[-1]:08d}") if versions else None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as the next version, which may be computed from the current one, and read it back."""
        versions = self._complete()
        rows.write.parquet(f"{self.path}/version-{versions[-1] + 1 if versions else 1:08d}")
        return self.current()

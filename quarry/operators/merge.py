"""Keyed tables maintained by latest-wins merges.

A merge appends its batch, reduced to the greatest row per key, as an immutable
version (``versions/v=<n>``) and then commits it (``commits/v=<n>``), so it
costs what the batch costs.  Reading reduces the versions since the last
compaction again; every ``compact_every`` merges the whole table is written as
one version.  Because "greatest by a fixed total order" is associative,
commutative and idempotent, merging batches in any order, or the same batch
twice, gives the same table, and readers never see a half-written version (a
version counts once its commit exists).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import latest_per_key


class LatestWinsTable:
    """A table keyed by ``keys`` holding, per key, the row greatest by
    ``order`` (then by the remaining columns)."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 order: Sequence[Column | str], schema: str, compact_every: int = 20):
        self.spark, self.path = spark, path.rstrip("/")
        self.keys, self.order, self.schema = list(keys), list(order), schema
        self.compact_every = compact_every

    def versions(self) -> tuple[int, int]:
        """The first version to read and the latest one; zeros if there is none."""
        try:
            last = (self.spark.read.parquet(f"{self.path}/commits")
                    .agg(F.max(F.struct("version", "base"))).first()[0])
        except AnalysisException:
            last = None
        return (last.base, last.version) if last else (0, 0)

    def _rows(self) -> DataFrame:
        base, version = self.versions()
        if version == 0:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/versions/v={v}" for v in range(base, version + 1)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self) -> DataFrame:
        return latest_per_key(self._rows(), self.keys, self.order)

    def merge(self, updates: DataFrame) -> int:
        """Merge rows in and commit the next version; returns its number.

        The data is written first and the one-row commit record after it, so
        a failed write leaves no commit and the next merge simply rewrites
        that version.
        """
        base, version = self.versions()
        stored = self._rows()
        rows, following = updates.select(*stored.columns), version + 1
        if following - base >= self.compact_every:
            rows, base = stored.unionByName(rows), following
        latest_per_key(rows, self.keys, self.order).write.mode("overwrite").parquet(
            f"{self.path}/versions/v={following}")
        (self.spark.createDataFrame([(following, max(base, 1))], "version int, base int")
         .write.mode("overwrite").parquet(f"{self.path}/commits/v={following}"))
        return following

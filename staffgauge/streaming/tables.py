"""Versioned tables written by streaming and batch jobs.

Each write publishes a new complete version folder; readers take the newest.
A micro-batch writes the version named after its batch id, so a batch replayed
after a restart finds its version already published and writes nothing, which
makes the sinks exactly-once without deleting anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffgauge.sources.stages import committed_versions, small_sorts


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[str]:
        return committed_versions(self.spark, self.path)

    def has_batch(self, batch_id: int) -> bool:
        prefix = f"v{batch_id:020d}-"
        return any(v.startswith(prefix) for v in self.versions())

    def write(self, df: DataFrame, batch_id: int, keys: tuple[str, ...] = (), mark: str = "") -> None:
        """Publish ``df`` as the version of micro-batch ``batch_id``, once."""
        if self.has_batch(batch_id):
            return
        out = df.sortWithinPartitions(*keys) if keys else df
        with small_sorts(df.sparkSession):
            out.write.mode("errorifexists").parquet(f"{self.path}/v{batch_id:020d}-{uuid.uuid4().hex[:8]}{mark}")

    def read(self) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            if self.schema is None:
                return None
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(f"{self.path}/{versions[-1]}")


def newest_rows(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Keeps the row of the latest micro-batch for each value of ``keys``; nulls are a value."""

    def merge(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in (*keys, "_batch")]
        newest = rows.groupBy(*keys).agg(F.max(F.struct("_batch", *others)).alias("_row"))
        return newest.select(*keys, *(F.col(f"_row.{c}").alias(c) for c in others))

    return merge


class ChangeTable(VersionedTable):
    """A table to which each micro-batch adds only the rows that it changes.

    Readers merge the last whole version with the changes after it.  Every
    ``WHOLE_EVERY`` batches that merge is published as a whole version, so neither the
    work of a batch nor that of a reader grows with the number of batches.
    """

    WHOLE_EVERY = 20
    CHANGES = "-changes"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        schema: StructType | None = None,
    ):
        super().__init__(spark, path, schema)
        self.merge = merge

    def _current(self) -> list[str]:
        """The last whole version, if any, and the changes after it."""
        versions = self.versions()
        whole = [i for i, v in enumerate(versions) if not v.endswith(self.CHANGES)]
        return versions[whole[-1] :] if whole else versions

    def _numbered(self, versions: list[str]) -> list[DataFrame]:
        return [
            self.spark.read.parquet(f"{self.path}/{v}").withColumn("_batch", F.lit(i)) for i, v in enumerate(versions)
        ]

    def apply(self, changes: DataFrame, batch_id: int, keys: tuple[str, ...] = ()) -> None:
        """Add the changed rows of micro-batch ``batch_id``, once."""
        current = self._current()
        if len(current) < self.WHOLE_EVERY:
            self.write(changes, batch_id, keys, self.CHANGES)
            return
        rows = changes.withColumn("_batch", F.lit(len(current)))
        for older in self._numbered(current):
            rows = rows.unionByName(older)
        self.write(self.merge(rows), batch_id, keys)

    def read_batch(self, batch_id: int) -> DataFrame:
        """The version that micro-batch ``batch_id`` published: its changes, or the whole table."""
        own = [v for v in self.versions() if v.startswith(f"v{batch_id:020d}-")]
        return self.spark.read.parquet(f"{self.path}/{own[0]}")

    def stored(self, among: DataFrame) -> DataFrame | None:
        """Every stored row with the keys ``among`` the given ones, also those replaced since the last whole version."""
        paths = [f"{self.path}/{v}" for v in self._current()]
        return self.spark.read.parquet(*paths).join(among, among.columns, "left_semi") if paths else None

    def read(self) -> DataFrame | None:
        current = self._current()
        if not current:
            return super().read()
        first, *others = self._numbered(current)
        if not others:  # one version alone has each key once
            return first.select(self.merge(first).columns)
        for rows in others:
            first = first.unionByName(rows)
        return self.merge(first)

"""Load timesheet export files: declared schema, quarantine of unusable rows, stored by month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgauge.sources.schemas import TIME_ENTRIES
from staffgauge.sources.stages import StageStore
from staffgauge.sources.tables import check_schema

# Columns an entry cannot be used without, in the order they are reported.
REQUIRED = ("entry_id", "associate", "task_date", "project", "hours", "logged_at")


@dataclass
class IngestResult:
    accepted: DataFrame
    quarantined: DataFrame


def ingest_time_entries(spark: SparkSession, path: str, store: StageStore) -> IngestResult:
    """Read export files at ``path``, keep usable rows and quarantine the rest.

    Files must carry the declared columns and types, or the load fails before
    reading any row.  A row is quarantined with the name of its first null
    required column.  Accepted rows are stored partitioned by task month, so
    period filters read only the months they need; a rerun publishes new
    versions that replace the earlier ones.
    """
    for file in spark.read.parquet(path).inputFiles():  # only footers are read
        check_schema(spark.read.parquet(file).schema, TIME_ENTRIES, file)
    rows = spark.read.schema(TIME_ENTRIES).parquet(path)
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])
    tagged = rows.withColumn("_reason", reason)
    accepted = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    stored = store.write(
        accepted.withColumn("task_month", F.trunc("task_date", "month")),
        "ingested_time_entries",
        keys=("associate",),
        partition_by=("task_month",),
    )
    quarantine = store.write(rejected, "quarantined_time_entries")
    columns = [f.name for f in TIME_ENTRIES.fields]
    return IngestResult(stored.select(*columns), quarantine)

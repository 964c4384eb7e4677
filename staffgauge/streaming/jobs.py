"""Streaming jobs over time-entry files.

Each job reads the files under a source path as a stream, keeps its progress in
a checkpoint folder and writes results through an exactly-once sink.  Run with
``available_now`` it processes everything present and stops; started again with
the same checkpoint it resumes where it stopped.  The final tables do not depend
on how rows were split into micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from staffgauge.config import DEFAULT
from staffgauge.functions.joins import bounded_broadcast
from staffgauge.functions.labels import label_key, strip_marker
from staffgauge.operators.quality import utc_day
from staffgauge.sources.schemas import TIME_ENTRIES
from staffgauge.sources.stages import new_version, stage_root
from staffgauge.streaming.tables import ChangeTable, VersionedTable, newest_rows
from staffgauge.streaming.upsert import ENTRY_COLUMNS, latest_versions


@dataclass
class StreamFolders:
    """Checkpoint and sink folders of one streaming job."""

    checkpoint: str
    sink: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamFolders":
        base = f"{stage_root(spark)}/streams/{name}/{new_version()}"
        return cls(f"{base}/checkpoint", f"{base}/sink")


def entry_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Time entries arriving as Parquet files under ``source`` (a folder or glob).

    Adds ``_arrival``: file modification time, file path and row position, which
    orders rows as they arrived.
    """
    reader = spark.readStream.schema(TIME_ENTRIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).withColumn(
        "_arrival",
        F.struct(
            F.col("_metadata.file_modification_time").alias("mtime"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def run_stream(writer, available_now: bool = True) -> None:
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    query = writer.trigger(**trigger).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _table_sink(
    df: DataFrame, folders: StreamFolders, mode: str, keys: tuple[str, ...] = (), available_now: bool = True
) -> None:
    """Write each micro-batch's result as a version of a table (complete mode)."""
    table = VersionedTable(df.sparkSession, folders.sink)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id, keys)

    run_stream(
        df.writeStream.outputMode(mode).option("checkpointLocation", folders.checkpoint).foreachBatch(publish),
        available_now,
    )


def _keyed_upsert_sink(
    df: DataFrame, folders: StreamFolders, keys: list[str], available_now: bool = True
) -> DataFrame:
    """Merge each micro-batch's updated rows into a table keyed by ``keys``, and read it."""
    table = ChangeTable(df.sparkSession, folders.sink, newest_rows(keys))
    run_stream(
        df.writeStream.outputMode("update")
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(lambda batch, batch_id: table.apply(batch, batch_id, tuple(keys))),
        available_now,
    )
    return table.read()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, not on the executors' heap."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


# -- the jobs -------------------------------------------------------------------------
def map_entries_to_tasks(rows: DataFrame, lookup: DataFrame, cfg=DEFAULT) -> DataFrame:
    """Per-row cleaning for streams: markers removed, tasks mapped, non-work dropped, leave merged.

    No period filter, label canonicalisation or recent window, which need the
    whole table.  The lookup is static and broadcast after a size check.
    """
    excluded = [t.lower().rstrip(" ") for t in cfg.excluded_types]
    leave = [t.lower().rstrip(" ") for t in cfg.leave_types]
    lk = bounded_broadcast(lookup.select(label_key("task_type").alias("_tt_key"), "task"))
    wt = strip_marker("work_type", cfg.marker)
    typed = rows.withColumn("work_type", wt).where(
        F.col("work_type").isNotNull() & ~label_key("work_type").isin(excluded)
    )
    typed = typed.withColumn(
        "work_type", F.when(label_key("work_type").isin(leave), F.lit(cfg.leave_label)).otherwise(F.col("work_type"))
    )
    return typed.join(lk, label_key(strip_marker("project", cfg.marker)) == F.col("_tt_key"), "inner")


def stream_task_worktype_hours(
    spark: SparkSession, source: str, lookup: DataFrame, folders: StreamFolders, **kw
) -> DataFrame:
    """Running hours and mapped rows per task and work type."""
    mapped = map_entries_to_tasks(entry_stream(spark, source, kw.get("max_files_per_trigger")), lookup)
    agg = mapped.groupBy("task", "work_type").agg(
        F.sum("hours").cast(DecimalType(22, 2)).alias("hours"), F.count(F.lit(1)).alias("rows")
    )
    _table_sink(agg, folders, "complete", ("task", "work_type"), kw.get("available_now", True))
    return VersionedTable(spark, folders.sink).read()


def _weekly_hours(spark: SparkSession, source: str, allowance: str, folders: StreamFolders, **kw) -> DataFrame:
    rows = entry_stream(spark, source, kw.get("max_files_per_trigger")).where(
        F.col("task_date").isNotNull() & F.col("associate").isNotNull()
    )
    weekly = (
        rows.withColumn("week_ts", F.date_trunc("week", F.col("task_date").cast("timestamp")))
        .withWatermark("week_ts", allowance)
        .groupBy("associate", "week_ts")
        .agg(F.sum("hours").cast(DecimalType(22, 2)).alias("hours"), F.count(F.lit(1)).alias("rows"))
        .select("associate", F.col("week_ts").cast("date").alias("week_start"), "hours", "rows")
    )
    return _keyed_upsert_sink(weekly, folders, ["associate", "week_start"], kw.get("available_now", True))


def stream_weekly_hours_late_rows(spark: SparkSession, source: str, folders: StreamFolders, **kw) -> DataFrame:
    """Weekly hours per person by work date; rows up to a year late still count."""
    return _weekly_hours(spark, source, "365 days", folders, **kw)


def stream_weekly_hours_drop_late(
    spark: SparkSession, source: str, folders: StreamFolders, allowance: str = "14 days", **kw
) -> DataFrame:
    """Weekly hours per person by work date; weeks older than the allowance stop changing.

    Rows whose week is older than the newest week seen minus ``allowance`` are
    discarded, and their state is dropped, so memory stays bounded.
    """
    return _weekly_hours(spark, source, allowance, folders, **kw)


def stream_distinct_versions(spark: SparkSession, source: str, folders: StreamFolders, **kw) -> DataFrame:
    """Each (entry_id, logged_at) version once; corrections are kept as separate versions.

    Appends to a Parquet file sink, whose commit log makes the output
    exactly-once across restarts.
    """
    rows = entry_stream(spark, source, kw.get("max_files_per_trigger")).select(*ENTRY_COLUMNS)
    unique = rows.dropDuplicates(["entry_id", "logged_at"])
    with _state_on_disk(spark):
        run_stream(
            unique.writeStream.outputMode("append")
            .format("parquet")
            .option("checkpointLocation", folders.checkpoint)
            .option("path", folders.sink),
            kw.get("available_now", True),
        )
    return spark.read.schema(TIME_ENTRIES).parquet(folders.sink)


def stream_current_entries(spark: SparkSession, source: str, folders: StreamFolders, **kw) -> DataFrame:
    """Current version of every entry, upserted by entry_id as corrections arrive."""
    table = ChangeTable(spark, folders.sink, latest_versions, TIME_ENTRIES)
    rows = entry_stream(spark, source, kw.get("max_files_per_trigger")).select(*ENTRY_COLUMNS)
    run_stream(
        rows.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(
            lambda batch, batch_id: table.apply(latest_versions(batch), batch_id, ("entry_id",))
        ),
        kw.get("available_now", True),
    )
    return table.read()


def stream_last_entry_per_associate(spark: SparkSession, source: str, folders: StreamFolders, **kw) -> DataFrame:
    """Latest work date, latest submission and row count per person as stored."""
    rows = entry_stream(spark, source, kw.get("max_files_per_trigger")).where(F.col("associate").isNotNull())
    agg = rows.groupBy("associate").agg(
        F.max("task_date").alias("last_task_date"),
        F.max("logged_at").alias("last_logged_at"),
        F.count(F.lit(1)).alias("rows"),
    )
    return _keyed_upsert_sink(agg, folders, ["associate"], kw.get("available_now", True))


def stream_submissions_per_day(spark: SparkSession, source: str, folders: StreamFolders, **kw) -> DataFrame:
    """Rows and hours per channel and UTC day of submission; no row is dropped as late."""
    rows = entry_stream(spark, source, kw.get("max_files_per_trigger"))
    agg = rows.groupBy(utc_day(F.col("logged_at")).alias("day"), "source").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("hours").cast(DecimalType(22, 2)).alias("hours")
    )
    return _keyed_upsert_sink(agg, folders, ["day", "source"], kw.get("available_now", True))


OVERTIME_OUT = "associate string, week_start date, hours decimal(22,2), first_exceeded_at timestamp"


def overtime_weeks(prev: DataFrame, batch: DataFrame, limit: float) -> DataFrame:
    """The weeks that a micro-batch touches, with their new totals and whether it raised their alert.

    Rows of each (person, week) are added in arrival order on top of the stored
    total; the first row after which the running sum passes ``limit`` fixes the
    alert time, which never changes afterwards.  Only the weeks the batch
    touches are recomputed; the window is per person and week, so no key is hot.
    """
    keys = ["associate", "week_start"]
    cap = F.lit(Decimal(str(limit))).cast(DecimalType(22, 2))
    before = prev.select(*keys, F.col("hours").alias("_prev"), F.col("first_exceeded_at").alias("_first"))
    in_order = Window.partitionBy(*keys).orderBy("_arrival")
    rows = (
        batch.join(before, keys, "left")
        .withColumn("_base", F.coalesce("_prev", F.lit(0).cast(DecimalType(22, 2))))
        .withColumn("_running", F.col("_base") + F.sum("hours").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_pos", F.row_number().over(in_order))
        .withColumn("_cross", F.when(F.col("_first").isNull() & (F.col("_running") > cap), F.col("_pos")))
    )
    touched = rows.groupBy(*keys).agg(
        (F.first("_base") + F.sum("hours")).cast(DecimalType(22, 2)).alias("hours"),
        F.first("_first").alias("_first"),
        F.min_by("logged_at", "_cross").alias("_crossed_at"),
    )
    raised = F.col("_first").isNull() & F.col("_crossed_at").isNotNull()
    first = F.coalesce("_first", "_crossed_at").alias("first_exceeded_at")
    return touched.select(*keys, "hours", first, raised.alias("raised"))


def stream_overtime_alerts(
    spark: SparkSession, source: str, folders: StreamFolders, limit: float = 60, **kw
) -> DataFrame:
    """People whose hours in one Monday-start work week exceed ``limit``.

    Each micro-batch advances the stored per-week totals (see ``overtime_weeks``)
    and appends the alerts it raised to an alert log.  Both are versioned by
    batch id, so a batch replayed after a restart changes nothing and every
    alert is emitted exactly once.  Returns the weeks over the limit at the end.
    """
    totals = VersionedTable(spark, folders.sink, OVERTIME_OUT)
    alert_log = VersionedTable(spark, folders.sink + "_alerts", OVERTIME_OUT)
    rows = (
        entry_stream(spark, source, kw.get("max_files_per_trigger"))
        .where(F.col("associate").isNotNull() & F.col("task_date").isNotNull() & F.col("hours").isNotNull())
        .select(
            "associate",
            F.date_trunc("week", F.col("task_date").cast("timestamp")).cast("date").alias("week_start"),
            "hours",
            "logged_at",
            "_arrival",
        )
    )

    def step(batch: DataFrame, batch_id: int) -> None:
        if totals.has_batch(batch_id):
            return
        prev, keys = totals.read(), ("associate", "week_start")
        weeks = overtime_weeks(prev, batch, limit).persist()
        alert_log.write(weeks.where("raised").drop("raised"), batch_id)
        others = prev.join(weeks.select(*keys), [*keys], "left_anti")
        totals.write(others.unionByName(weeks.drop("raised")), batch_id, keys)
        weeks.unpersist()

    run_stream(
        rows.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(step),
        kw.get("available_now", True),
    )
    return totals.read().where(F.col("hours") > F.lit(limit))


def read_alert_log(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Every alert raised so far, once each."""
    log = VersionedTable(spark, folders.sink + "_alerts", OVERTIME_OUT)
    paths = [f"{log.path}/{v}" for v in log.versions()]
    if not paths:
        return spark.createDataFrame([], OVERTIME_OUT)
    return spark.read.schema(OVERTIME_OUT).parquet(*paths)


def entries_stream_restart(spark: SparkSession, source: str, folders: StreamFolders, **kw) -> DataFrame:
    """Copy arriving entry files into a table; safe to stop and restart at any point.

    The checkpoint records which files each micro-batch took and the file sink
    commits each batch atomically through its log, so a restart neither skips
    nor repeats a file.
    """
    rows = entry_stream(spark, source, kw.get("max_files_per_trigger")).select(*ENTRY_COLUMNS)
    run_stream(
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", folders.checkpoint)
        .option("path", folders.sink),
        kw.get("available_now", True),
    )
    return spark.read.schema(TIME_ENTRIES).parquet(folders.sink)


def table_source(tables_dir: str, name: str = "time_entries") -> str:
    """Glob naming exactly one table, by default the time entries, inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


# -- reference SQL (DuckDB): the final tables after all input is processed -----------
STREAM_TASK_WORKTYPE_HOURS_SQL = """
WITH typed AS (
    SELECT CASE WHEN lower(rtrim(replace(work_type, '*', ''))) IN ('xholiday', 'xjury duty', 'xpto')
                THEN 'PTO et al' ELSE replace(work_type, '*', '') END AS work_type,
           project, hours
    FROM time_entries
    WHERE work_type IS NOT NULL
      AND lower(rtrim(replace(work_type, '*', ''))) NOT IN ('xunwanted entry', 'xtrivial', 'xnot listed'))
SELECT l.task, t.work_type, CAST(sum(t.hours) AS DECIMAL(22, 2)) AS hours, count(*) AS rows
FROM typed t JOIN project_tasks l ON lower(rtrim(replace(t.project, '*', ''))) = lower(rtrim(l.task_type))
GROUP BY ALL
"""

STREAM_WEEKLY_HOURS_LATE_ROWS_SQL = """
SELECT associate, CAST(date_trunc('week', task_date) AS DATE) AS week_start,
       CAST(sum(hours) AS DECIMAL(22, 2)) AS hours, count(*) AS rows
FROM time_entries WHERE task_date IS NOT NULL AND associate IS NOT NULL
GROUP BY ALL
"""

STREAM_DISTINCT_VERSIONS_SQL = "SELECT DISTINCT * FROM time_entries"

CURRENT_ENTRIES_SQL = """
SELECT * FROM time_entries
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY logged_at DESC) = 1
"""

STREAM_LAST_ENTRY_PER_ASSOCIATE_SQL = """
SELECT associate, max(task_date) AS last_task_date, max(logged_at) AS last_logged_at, count(*) AS rows
FROM time_entries WHERE associate IS NOT NULL GROUP BY associate
"""

STREAM_SUBMISSIONS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, source, count(*) AS rows,
       CAST(sum(hours) AS DECIMAL(22, 2)) AS hours
FROM time_entries GROUP BY ALL
"""

ALL_ENTRIES_SQL = "SELECT * FROM time_entries"

ACCEPTED_ENTRIES_SQL = """
SELECT * FROM time_entries
WHERE entry_id IS NOT NULL AND associate IS NOT NULL AND task_date IS NOT NULL
  AND project IS NOT NULL AND hours IS NOT NULL AND logged_at IS NOT NULL
"""

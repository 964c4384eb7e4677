"""Match bookings with the first work logged on their request's tasks; both arrive as streams.

Work may be logged long before or after its booking arrives, so no row may be dropped as late.
What is kept of the entries is small instead: for each person, task and day only when it was first logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgauge.functions.joins import bounded_broadcast
from staffgauge.operators.requests import pattern_tasks
from staffgauge.operators.roster import name_key
from staffgauge.sources.schemas import BOOKINGS
from staffgauge.streaming.jobs import StreamFolders, entry_stream, map_entries_to_tasks, run_stream
from staffgauge.streaming.tables import ChangeTable

BOOKED = "booking_id long, associate_id long, request_id long, start_date date, status string"
WORKED = "who string, task string, task_date date, logged_at timestamp"
#: Days after a booking's first one on which work still counts as its start.
GRACE = 13


def _first_logged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("who", "task", "task_date").agg(F.min("logged_at").alias("logged_at"))


def _one_each(rows: DataFrame) -> DataFrame:
    others = ["associate_id", "request_id", "start_date", "status"]
    return rows.groupBy("booking_id").agg(F.max(F.struct(*others)).alias("b")).select("booking_id", "b.*")


def stream_booking_starts(
    spark: SparkSession,
    booking_source: str,
    entry_source: str,
    requests: DataFrame,
    roster: DataFrame,
    lookup: DataFrame,
    folders: StreamFolders,
    **kw,
) -> DataFrame:
    """Each booking that stands, with the first day of work on it and when such work was first logged.

    Work counts if the person did it within 14 days from the booking's first one, on a task that
    the request asks for; without any, both columns are null.  Bookings that are cancelled, or whose request or
    person is unknown, are left out.  The result depends neither on the order of rows nor on their batches, and
    a repeated row changes nothing.
    """
    booked = ChangeTable(spark, f"{folders.sink}/booked", _one_each, BOOKED)
    worked = ChangeTable(spark, f"{folders.sink}/worked", _first_logged, WORKED)
    files, at_once = kw.get("max_files_per_trigger"), kw.get("available_now", True)

    def take_bookings(batch: DataFrame, batch_id: int) -> None:
        booked.apply(_one_each(batch), batch_id, ("booking_id",))

    def take_entries(batch: DataFrame, batch_id: int) -> None:
        named = batch.where("associate is not null and task_date is not null and task is not null")
        worked.apply(_first_logged(named.withColumn("who", name_key("associate"))), batch_id, ("who", "task_date"))

    arriving = spark.readStream.schema(BOOKINGS)
    if files:
        arriving = arriving.option("maxFilesPerTrigger", files)
    for rows, take, name in (
        (arriving.parquet(booking_source), take_bookings, "booked"),
        (map_entries_to_tasks(entry_stream(spark, entry_source, files), lookup), take_entries, "worked"),
    ):
        run_stream(rows.writeStream.option("checkpointLocation", f"{folders.checkpoint}/{name}").foreachBatch(take), at_once)
    return booking_starts(booked.read(), worked.read(), requests, roster, lookup)


def booking_starts(
    booked: DataFrame, worked: DataFrame, requests: DataFrame, roster: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Join bookings with the days worked: by person and day, so a busy task is no hot key."""
    standing = (
        booked.where("status != 'cancelled'")
        .join(bounded_broadcast(roster.select("associate_id", name_key("name").alias("who"))), "associate_id")
        .join(bounded_broadcast(requests.select("request_id", "task_pattern")), "request_id")
    )
    days = standing.withColumn("task_date", F.explode(F.sequence("start_date", F.date_add("start_date", GRACE))))
    begun = (
        days.join(worked, ["who", "task_date"])
        .join(bounded_broadcast(pattern_tasks(requests, lookup)), ["task_pattern", "task"])
        .groupBy("booking_id")
        .agg(F.min("task_date").alias("first_worked"), F.min("logged_at").alias("first_logged_at"))
    )
    return standing.join(begun, "booking_id", "left").select(
        "booking_id", "associate_id", "request_id", "start_date", "first_worked", "first_logged_at"
    )


# -- reference SQL (DuckDB) ------------------------------------------------------------
STREAM_BOOKING_STARTS_SQL = """
WITH work AS (
    SELECT lower(trim(e.associate)) AS who, p.task, e.task_date, e.logged_at
    FROM time_entries e
    JOIN project_tasks p ON lower(rtrim(replace(e.project, '*', ''))) = lower(rtrim(p.task_type))
    WHERE lower(rtrim(replace(e.work_type, '*', ''))) NOT IN ('xunwanted entry', 'xtrivial', 'xnot listed')),
standing AS (
    SELECT DISTINCT b.booking_id, b.associate_id, b.request_id, b.start_date, lower(trim(a.name)) AS who, r.task_pattern
    FROM bookings b JOIN associates a USING (associate_id) JOIN staffing_requests r USING (request_id)
    WHERE b.status <> 'cancelled')
SELECT s.booking_id, s.associate_id, s.request_id, s.start_date,
       min(w.task_date) AS first_worked, min(w.logged_at) AS first_logged_at
FROM standing s LEFT JOIN work w
  ON s.who = w.who AND w.task_date BETWEEN s.start_date AND s.start_date + 13 AND w.task ILIKE s.task_pattern
GROUP BY ALL
"""

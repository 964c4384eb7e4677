"""Alerts for employed people who submitted no timesheet for a week by its deadline.

A deadline passes when the stream reaches it, that is when anybody's entry carries a later
submission time.  So people from whom nothing arrives are found too.  Each deadline is handled in the one
micro-batch that passes it, by comparing the people who owe the week with the first
submissions known for it; nothing is kept in memory for each person.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgauge.operators.roster import name_key
from staffgauge.streaming.jobs import StreamFolders, entry_stream, run_stream
from staffgauge.streaming.tables import ChangeTable, VersionedTable

WEEK, DEADLINE = dt.timedelta(days=7), dt.timedelta(days=14)
FILED = "name string, week_start date, filed_at timestamp"
ALERTS = "associate_id long, name string, week_start date"
CLOCK = "reached timestamp"


def _first_filed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name", "week_start").agg(F.min("filed_at").alias("filed_at"))


def deadline(week_start: str) -> Column:
    """00:00 UTC 14 days after the week's Monday."""
    return F.timestamp_seconds(F.unix_date(F.date_add(week_start, DEADLINE.days)).cast("long") * 86_400)


def due_weeks(before: dt.datetime | None, now: dt.datetime, first: dt.date, last: dt.date) -> list[dt.date]:
    """Mondays from ``first`` to ``last`` whose deadline lies after ``before`` and not after ``now``."""
    weeks, week = [], first
    while week <= last:
        end = dt.datetime.combine(week, dt.time(), dt.timezone.utc) + DEADLINE
        if end <= now and (before is None or end > before):
            weeks.append(week)
        week += WEEK
    return weeks


def _latest(clock: DataFrame) -> dt.datetime | None:
    # As microseconds, since the session's time zone may not be UTC.
    micros = clock.agg(F.unix_micros(F.max("reached"))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


class AbsenceAlerts:
    """Alerts raised so far, the first submission for each week, and the time that the stream has reached."""

    def __init__(self, roster: DataFrame, folder: str, first: dt.date, last: dt.date) -> None:
        self.spark, self.roster, self.period = roster.sparkSession, roster, (first, last)
        self.filed = ChangeTable(self.spark, f"{folder}/filed", _first_filed, FILED)
        self.alerts = VersionedTable(self.spark, f"{folder}/alerts", ALERTS)
        self.clock = VersionedTable(self.spark, f"{folder}/clock", CLOCK)

    def step(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch.  Each table takes a batch once, so one that is repeated raises nothing twice."""
        if self.clock.has_batch(batch_id):
            return
        week = F.date_sub("task_date", F.weekday("task_date")).alias("week_start")
        dated = batch.where("associate is not null and task_date is not null")
        self.filed.apply(_first_filed(dated.select(name_key("associate").alias("name"), week, F.col("logged_at").alias("filed_at"))), batch_id)
        clock = self.clock.read()
        after = clock.union(batch.agg(F.max("logged_at"))).agg(F.max("reached").alias("reached"))
        before, now = _latest(clock), _latest(after)
        weeks = due_weeks(before, now, *self.period) if now else []
        if weeks:
            self.alerts.write(self._missing(weeks), batch_id)
        self.clock.write(after, batch_id)

    def _missing(self, weeks: list[dt.date]) -> DataFrame:
        """Everybody who owes one of ``weeks`` and had submitted nothing for it by its deadline."""
        people = self.roster.select("associate_id", name_key("name").alias("name"), "hire_date", "leave_date")
        owed = people.withColumn("week_start", F.explode(F.array(*map(F.lit, weeks))))
        owed = owed.where("hire_date <= week_start and (leave_date is null or leave_date > date_add(week_start, 4))")
        in_time = self.filed.read().where(F.col("week_start").isin(weeks) & (F.col("filed_at") < deadline("week_start")))
        return owed.join(in_time, ["name", "week_start"], "left_anti").select("associate_id", "name", "week_start")

    def read(self) -> DataFrame:
        """All alerts, with the time at which the week came in after all."""
        paths = [f"{self.alerts.path}/{v}" for v in self.alerts.versions()]
        alerts = self.spark.read.schema(ALERTS).parquet(*paths) if paths else self.alerts.read()
        return alerts.join(self.filed.read(), ["name", "week_start"], "left").select("associate_id", "week_start", "filed_at")


def missing_timesheet_alerts(
    spark: SparkSession,
    source: str,
    roster: DataFrame,
    folders: StreamFolders,
    first: dt.date = dt.date(2017, 1, 2),
    last: dt.date = dt.date(2018, 12, 24),
    **kw,
) -> DataFrame:
    """One row for each person of the roster and week without a timesheet by its deadline.

    Entries must arrive in order of submission.  Any entry dated in a week counts for it, and for every person
    of the roster with its name.  A week is owed by those hired by its Monday who do not leave before its Saturday.
    """
    state = AbsenceAlerts(roster, folders.sink, first, last)
    rows = entry_stream(spark, source, kw.get("max_files_per_trigger"))
    run_stream(
        rows.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(state.step), kw.get("available_now", True)
    )
    return state.read()


# -- reference SQL (DuckDB, default parameters) -----------------------------------
MISSING_TIMESHEET_ALERTS_SQL = """
WITH weeks AS (
    SELECT CAST(w AS DATE) AS week_start, timezone('UTC', CAST(w AS TIMESTAMP) + INTERVAL 14 DAY) AS deadline
    FROM range(DATE '2017-01-02', DATE '2018-12-25', INTERVAL 7 DAY) t(w)),
owed AS (
    SELECT a.associate_id, lower(trim(a.name)) AS name, w.week_start, w.deadline
    FROM associates a JOIN weeks w ON a.hire_date <= w.week_start
     AND (a.leave_date IS NULL OR a.leave_date > w.week_start + INTERVAL 4 DAY)
    WHERE w.deadline <= (SELECT max(logged_at) FROM time_entries)),
filed AS (
    SELECT lower(trim(associate)) AS name, CAST(date_trunc('week', task_date) AS DATE) AS week_start, min(logged_at) AS filed_at
    FROM time_entries WHERE associate IS NOT NULL AND task_date IS NOT NULL GROUP BY ALL)
SELECT o.associate_id, o.week_start, f.filed_at
FROM owed o LEFT JOIN filed f USING (name, week_start)
WHERE f.filed_at IS NULL OR f.filed_at >= o.deadline
"""

"""Missing-timesheet alerts over made-up entries that arrive in several drops."""

import datetime as dt

from staffgauge.sources.schemas import TIME_ENTRIES
from staffgauge.streaming.absences import due_weeks, missing_timesheet_alerts
from staffgauge.streaming.jobs import StreamFolders

JUNE_4, JUNE_11 = dt.date(2018, 6, 4), dt.date(2018, 6, 11)
ROSTER = [
    (1, "Ann", dt.date(2010, 1, 1), None),
    (2, " BEN", dt.date(2010, 1, 1), None),
    (3, "ben", dt.date(2018, 6, 5), None),  # hired after the first Monday
    (4, "Cy", dt.date(2010, 1, 1), dt.date(2018, 6, 8)),  # leaves on the first Friday
    (5, "Dee", dt.date(2010, 1, 1), dt.date(2018, 6, 9)),
]


def utc(day, hour=0, month=6):
    return dt.datetime(2018, month, day, hour, tzinfo=dt.timezone.utc)


def entry(i, who, day, logged):
    return (i, who, day, None, None, None, logged, "web", None)


DROPS = [
    [entry(1, "ann ", dt.date(2018, 6, 10), utc(12)), entry(2, "Ben", JUNE_4, utc(17, 23))],
    [entry(3, None, None, utc(18))],  # reaches the deadline of 4 June
    [entry(4, "Dee", dt.date(2018, 6, 8), utc(18, 1)), entry(5, "Ann", JUNE_11, utc(25)), entry(5, "Ann", JUNE_11, utc(25))],
    [entry(6, "Ann", JUNE_11, utc(26)), entry(7, "Ben", JUNE_4, utc(1, 0, 7))],
]


def test_each_missing_week_is_alerted_once(spark, scratch):
    roster = spark.createDataFrame(ROSTER, "associate_id long, name string, hire_date date, leave_date date")
    folders, seen = StreamFolders(f"{scratch}/checkpoint", f"{scratch}/sink"), []
    for i, rows in enumerate([*DROPS, []]):  # the last run finds nothing new
        spark.createDataFrame(rows, TIME_ENTRIES).coalesce(1).write.parquet(f"{scratch}/in/drop={i}")
        alerts = missing_timesheet_alerts(spark, f"{scratch}/in/*", roster, folders, JUNE_4, JUNE_11)
        seen.append(sorted((r.associate_id, r.week_start, r.filed_at and r.filed_at.timestamp()) for r in alerts.collect()))
    first = [(5, JUNE_4, utc(18, 1).timestamp())]
    late = [(1, JUNE_11, utc(25).timestamp()), (2, JUNE_11, None), (3, JUNE_11, None)]
    assert seen[0] == []
    assert seen[1] == [(5, JUNE_4, None)]
    assert seen[2] == seen[3] == seen[4] == sorted(first + late)


def test_weeks_fall_due_once():
    weeks = [JUNE_4, JUNE_11]
    assert due_weeks(None, utc(18), *weeks) == [JUNE_4]
    assert due_weeks(utc(18), utc(24, 23), *weeks) == []
    assert due_weeks(utc(18), utc(25), *weeks) == [JUNE_11]
    assert due_weeks(None, utc(30), *weeks) == weeks

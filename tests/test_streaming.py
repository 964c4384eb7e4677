"""Streams over files that arrive in several drops, with stops and restarts in between."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffgauge.sources.schemas import TIME_ENTRIES
from staffgauge.streaming import jobs as sj
from staffgauge.streaming.tables import ChangeTable, VersionedTable, newest_rows
from staffgauge.streaming.upsert import merge_current, upsert_entries

T0 = dt.datetime(2018, 6, 4, 9, 0)


def entry(i, who, day, hours, minutes, entry_id=None, work_type="Build", project="Ledger Modernization"):
    """A made-up time entry."""
    return (
        entry_id or i,
        who,
        day,
        project,
        work_type,
        None if hours is None else Decimal(str(hours)),
        T0 + dt.timedelta(minutes=minutes),
        "web",
        None,
    )


DROPS = [
    [entry(1, "Ann", dt.date(2018, 6, 4), 30, 1), entry(2, "Ann", dt.date(2018, 6, 5), 25, 2)],
    [entry(3, "Ann", dt.date(2018, 6, 6), 10, 3), entry(2, "Ann", dt.date(2018, 6, 5), 25, 2),
     entry(4, "Bob", dt.date(2018, 6, 6), None, 4)],
    [entry(5, "Ann", dt.date(2018, 6, 7), 4, 5), entry(1, "Ann", dt.date(2018, 6, 4), 20, 6),
     entry(6, None, dt.date(2018, 6, 7), 8, 7)],
]


def write_drop(spark, folder, i, rows):
    spark.createDataFrame(rows, TIME_ENTRIES).coalesce(1).write.parquet(f"{folder}/drop={i}")


def run_in_drops(spark, scratch, job, **kw):
    """Run ``job`` after each drop of files, restarting from the same checkpoint each time."""
    source = f"{scratch}/landing"
    folders = sj.StreamFolders(f"{scratch}/checkpoint", f"{scratch}/sink")
    result = None
    for i, rows in enumerate(DROPS):
        write_drop(spark, source, i, rows)
        result = job(spark, f"{source}/*", folders, **kw)
    again = job(spark, f"{source}/*", folders, **kw)
    return result, again


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_copies_every_row_once(spark, scratch):
    result, again = run_in_drops(spark, scratch, sj.entries_stream_restart)
    assert result.count() == sum(len(d) for d in DROPS)
    assert rows_of(again) == rows_of(result)


def test_distinct_versions_across_drops(spark, scratch):
    result, _ = run_in_drops(spark, scratch, sj.stream_distinct_versions)
    assert result.count() == 7
    assert result.where("entry_id = 1").count() == 2


def test_current_entries_keep_latest_version(spark, scratch):
    result, again = run_in_drops(spark, scratch, sj.stream_current_entries)
    current = {r.entry_id: r.hours for r in result.collect()}
    assert current == {1: Decimal("20.00"), 2: Decimal("25.00"), 3: Decimal("10.00"), 4: None, 5: Decimal("4.00"), 6: Decimal("8.00")}
    assert rows_of(again) == rows_of(result)


def test_weekly_hours_do_not_double_count(spark, scratch):
    result, again = run_in_drops(spark, scratch, sj.stream_weekly_hours_late_rows)
    rows = {(r.associate, r.week_start): (r.hours, r.rows) for r in result.collect()}
    assert rows == {("Ann", dt.date(2018, 6, 4)): (Decimal("114.00"), 6), ("Bob", dt.date(2018, 6, 4)): (None, 1)}
    assert rows_of(again) == rows_of(result)


def test_overtime_alert_fires_once_at_the_crossing(spark, scratch):
    result, again = run_in_drops(spark, scratch, sj.stream_overtime_alerts, limit=60)
    rows = [(r.associate, r.week_start, r.hours, r.first_exceeded_at) for r in result.collect()]
    # 30 + 25 = 55 after the first drop; entry 3 (10 hours), first row of the second drop, passes 60.
    assert rows == [("Ann", dt.date(2018, 6, 4), Decimal("114.00"), T0 + dt.timedelta(minutes=3))]
    assert rows_of(again) == rows_of(result)
    log = sj.read_alert_log(spark, sj.StreamFolders(f"{scratch}/checkpoint", f"{scratch}/sink"))
    assert [(r.associate, r.first_exceeded_at) for r in log.collect()] == [("Ann", T0 + dt.timedelta(minutes=3))]


def test_overtime_keeps_weeks_but_no_entries_in_memory(spark, scratch, monkeypatch):
    kept, weeks = [], sj.overtime_weeks
    monkeypatch.setattr(sj, "overtime_weeks", lambda prev, batch, limit: kept.append(batch.is_cached) or weeks(prev, batch, limit))
    run_in_drops(spark, scratch, sj.stream_overtime_alerts, limit=60)
    assert kept and not any(kept)


def test_task_worktype_hours_from_drops(spark, scratch):
    lookup = spark.createDataFrame([("ledger modernization ", "Ledger")], "task_type string, task string")
    result, again = run_in_drops(
        spark, scratch, lambda s, src, f, **kw: sj.stream_task_worktype_hours(s, src, lookup, f, **kw)
    )
    assert [(r.task, r.work_type, r.hours, r.rows) for r in result.collect()] == [("Ledger", "Build", Decimal("122.00"), 8)]
    assert rows_of(again) == rows_of(result)


def test_upsert_is_independent_of_batch_order(spark, scratch):
    batches = [spark.createDataFrame(d, TIME_ENTRIES) for d in DROPS]
    forward = VersionedTable(spark, f"{scratch}/forward", TIME_ENTRIES)
    backward = VersionedTable(spark, f"{scratch}/backward", TIME_ENTRIES)
    for i, b in enumerate(batches):
        upsert_entries(forward, b, i)
    for i, b in enumerate(reversed(batches)):
        upsert_entries(backward, b, i)
    upsert_entries(backward, batches[0], 99)
    assert rows_of(forward.read()) == rows_of(backward.read())
    assert rows_of(merge_current(forward.read(), batches[1])) == rows_of(forward.read())


def test_weeks_past_the_allowance_stay_as_they_were(spark, scratch):
    drops = [
        [entry(1, "Ann", dt.date(2018, 6, 4), 8, 1)],
        [entry(2, "Ann", dt.date(2018, 7, 2), 8, 2)],
        [entry(3, "Ann", dt.date(2018, 6, 5), 5, 3), entry(4, "Ann", dt.date(2018, 6, 26), 4, 4)],
    ]
    for i, rows in enumerate(drops):
        write_drop(spark, f"{scratch}/landing", i, rows)
        for job in (sj.stream_weekly_hours_drop_late, sj.stream_weekly_hours_late_rows):
            folders = sj.StreamFolders(f"{scratch}/{job.__name__}/checkpoint", f"{scratch}/{job.__name__}/sink")
            hours = {str(r.week_start): int(r.hours) for r in job(spark, f"{scratch}/landing/*", folders).collect()}
            if i == 2:
                late = 5 if job is sj.stream_weekly_hours_late_rows else 0
                assert hours == {"2018-06-04": 8 + late, "2018-06-25": 4, "2018-07-02": 8}


def test_changes_add_up_and_are_written_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(ChangeTable, "WHOLE_EVERY", 3)
    table = ChangeTable(spark, f"{scratch}/table", newest_rows(["a", "b"]))
    assert table.read() is None
    expected = {}
    for batch in range(8):
        rows = [(1, None, batch), (batch, "x", None if batch % 2 else batch), (9, "same", 0)]
        for _ in range(2):  # a batch that is run again changes nothing
            table.apply(spark.createDataFrame(rows, "a int, b string, n int"), batch)
            rows = [(1, None, -1)]
        expected |= {(1, None): batch, (batch, "x"): None if batch % 2 else batch, (9, "same"): 0}
        assert {(r.a, r.b): r.n for r in table.read().collect()} == expected
        assert table.read().count() == len(expected)
    versions = table.versions()
    assert len(versions) == 8 and sum(v.endswith(ChangeTable.CHANGES) for v in versions) == 6


def test_a_table_of_one_version_is_read_without_a_merge(spark, scratch):
    table = ChangeTable(spark, scratch + "/table", newest_rows(["k"]))
    table.apply(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), 0, ("k",))
    one = table.read()
    assert "Exchange" not in one._jdf.queryExecution().toString()
    assert sorted(map(tuple, one.collect())) == [(1, "a"), (2, "b")]
    table.apply(spark.createDataFrame([(2, "c")], "k long, v string"), 1, ("k",))
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "c")]

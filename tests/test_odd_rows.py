"""Single odd rows that must not fail a job or change other rows.  All rows are made up."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staffgauge.functions import joins
from staffgauge.operators import (
    availability,
    forecasting,
    hierarchy,
    matching,
    quality,
    roster,
    summaries,
)
from staffgauge.plans import StaffingModel
from staffgauge.sources.ingest import ingest_time_entries
from staffgauge.sources.schemas import TIME_ENTRIES, SchemaMismatch
from staffgauge.sources.stages import StageStore
from tests.fixtures import GOLDEN_ENTRIES, entries_df, lookup_df


def test_a_tiny_recent_total_still_gives_a_forecast_and_recommendations(spark):
    odd = [
        ("Eve", "2018-06-20", "Oracle Upgrade", "Build", "120"),
        ("Eve", "2018-06-21", "Web Portal", "Test", "-119.99"),
    ]
    model = StaffingModel(entries_df(spark, GOLDEN_ENTRIES + odd), lookup_df(spark))
    shares = {r.work_type: r.recent_share for r in model.mix.where("associate = 'Eve'").collect()}
    assert shares == {"Build": 12000.0, "Test": -11999.0}
    left = {r.work_type: r for r in model.remaining.where("associate = 'Eve'").collect()}
    assert left["Build"].weighted_hours_to_go == pytest.approx(left["Build"].hours_to_go * 12000, rel=1e-9)
    assert model.forecast.where("associate = 'Eve'").count() == 1
    model.recommend("%oracle%").collect()


def test_a_group_without_hours_has_a_null_cutoff(spark):
    rows = spark.createDataFrame([("A", 1.0), ("A", 3.0), ("B", None)], "task string, hours double")
    got = {r.group_value: r.cutoff for r in summaries.hours_cutoff(rows, "task", 0.5).collect()}
    assert got == {"A": 2.0, "B": None}


@pytest.mark.parametrize(
    "pattern, text, matches",
    [
        (r"%l\edger%", r"my l\edger", True),
        (r"%l\edger%", "my ledger", False),
        ("ledger\\", "Ledger\\", True),
        (r"50\%", "50%", True),
        (r"50\%", "500", False),
        (r"a\\b", r"a\b", True),
    ],
)
def test_backslashes_in_patterns(spark, pattern, text, matches):
    row = spark.createDataFrame([(text, pattern)], "text string, pattern string")
    assert row.select(matching.matches_pattern(F.col("text"), F.col("pattern"))).first()[0] is matches


def test_a_week_of_null_hours_counts_as_zero(spark):
    weeks = [dt.date(2018, 4, 2) + dt.timedelta(days=7 * i) for i in range(13)]
    rows = [("Ana", day, Decimal(40)) for day in weeks] + [("Ana", weeks[0] - dt.timedelta(days=7), None)]
    clean = spark.createDataFrame(rows, "associate string, task_date date, hours decimal(12,2)")
    got = forecasting.weekly_hours_forecast(forecasting.weekly_hours(clean)).collect()
    assert [r.predicted_hours for r in got] == [40.0] * 4


def test_a_long_history_is_summarised_in_few_steps(monkeypatch):
    calls, median = [], np.median
    monkeypatch.setattr(np, "median", lambda *args, **kw: calls.append(1) or median(*args, **kw))
    end = dt.date(2018, 6, 25)
    days = [end - dt.timedelta(days=7 * i) for i in range(500)]
    hours = [10.0 if i % 9 == 4 else 40.0 for i in range(500)]
    got = forecasting._forecaster(end, 4)(pd.DataFrame({"associate": "Ana", "week_start": days, "hours": hours}))
    assert got.predicted_hours.tolist() == [40.0] * 4 and len(calls) < 50


def test_entries_of_a_large_table_are_checked_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(joins, "DEALT_ROWS", 10)
    parts = []
    monkeypatch.setattr(quality, "dealt", lambda *args: parts.append(joins.dealt(*args)) or parts[-1])
    at = dt.datetime(2018, 3, 5, tzinfo=dt.timezone.utc)
    rows = [(i % 40, "Ana", at.date(), "Web", "Build", Decimal(1), at + dt.timedelta(days=i // 80), "web", None) for i in range(95)]
    found = quality.entry_quality_report(spark.createDataFrame(rows, TIME_ENTRIES), lookup_df(spark)).collect()
    assert {r.check: r.rows for r in found if r.check in ("repeated_row", "corrected_entry")} == {
        "repeated_row": 40,
        "corrected_entry": 45,
    }
    assert parts[0].rdd.getNumPartitions() == 10


def test_namesakes_do_not_multiply_entries(spark):
    people = spark.createDataFrame(
        [(1, "Ana", "X", dt.date(2018, 1, 1), None), (2, "ana ", "Y", dt.date(2018, 1, 1), None)],
        "associate_id long, name string, department string, hire_date date, leave_date date",
    )
    raw = spark.createDataFrame(
        [(7, "Ana", dt.date(2017, 1, 1), Decimal(1))],
        "entry_id long, associate string, task_date date, hours decimal(12,2)",
    )
    assert [r.associate_id for r in roster.entries_outside_employment(raw, people).collect()] == [1]
    forecast = spark.createDataFrame(
        [("Ana", 1.0, "ok to schedule")], "associate string, weeks_until_free double, status string"
    )
    assert [(r.department, r.people) for r in roster.department_availability(forecast, people).collect()] == [("X", 1)]


def test_a_long_chain_of_managers_is_followed_to_its_end(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(12)], "person long, manager long")
    found = hierarchy.ancestor_closure(links)
    assert found.count() == 12 * 13 // 2
    assert found.agg(F.max("depth")).first()[0] == 12


def test_an_export_file_without_a_column_fails_the_load(spark, scratch):
    whole = spark.createDataFrame([], TIME_ENTRIES)
    whole.write.parquet(f"{scratch}/in/a")
    whole.drop("note").write.parquet(f"{scratch}/in/b")
    with pytest.raises(SchemaMismatch, match="note"):
        ingest_time_entries(spark, f"{scratch}/in/*", StageStore(spark, f"{scratch}/out"))


def test_entries_of_a_task_or_person_are_not_shuffled_to_small_tables(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        clean = entries_df(spark, GOLDEN_ENTRIES).select(
            F.col("project").alias("task_type"), F.col("project").alias("task"), "task_date", "work_type",
            "associate", "hours", F.col("task_date").alias("last_entry"), F.col("task_date").alias("recent_from"),
        )
        trimmed = summaries.trim_outliers(clean, summaries.hours_cutoff(clean))
        plan = trimmed._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)

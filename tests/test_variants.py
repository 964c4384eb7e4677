"""Variant rankings, forecasts and recommendations against rows worked out by hand.

All rows are made up for the tests.  Each case has a tie, a null and a repeated row.
"""

import datetime as dt
from decimal import Decimal

import pytest

from staffgauge.operators import availability, matching, summaries
from staffgauge.operators.concentration import worktype_composite_hhi
from staffgauge.operators.expertise import associate_skill_rank, associate_task_rank
from staffgauge.plans.model import StaffingModel
from tests.fixtures import entries_df, lookup_df

CLEAN = "associate string, task string, work_type string, task_date date, hours decimal(12,2), recent_from date, last_entry date"
OLD, MAY, JUNE = dt.date(2018, 2, 1), dt.date(2018, 5, 20), dt.date(2018, 6, 20)


def clean_df(spark, rows):
    """Rows of (associate, task, work type, hours), worked in June unless a day comes last."""
    full = [
        (who, task, kind, day[0] if day else JUNE, None if hours is None else Decimal(str(hours)), MAY, JUNE)
        for who, task, kind, hours, *day in rows
    ]
    return spark.createDataFrame(full, CLEAN)


def values(df):
    plain = [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]
    return sorted(plain, key=str)


def test_catalog_lists_each_cleaned_work_type_once(spark):
    kinds = ["build", "Build*", "Build ", "Build ", None, "xPTO", "xHOLIDAY", "xTrivial", "Audit"]
    rows = [("Ann", "2018-06-01", "Web Portal", kind, 1) for kind in kinds]
    model = StaffingModel(entries_df(spark, rows), lookup_df(spark))
    assert [r.work_type for r in summaries.worktype_catalog(model.clean).collect()] == ["Audit", "Build", "PTO et al"]


def test_skills_by_hours_ignore_the_scores(spark):
    rows = [("Ann", "L", "Build", 5), ("Ann", "L", "Build", 5), ("Ann", "L", "Test", 10), ("Ann", "L", "Ops", -2), ("Ann", "L", "Audit", None)]
    scores = spark.createDataFrame([("Build", 100.0), ("Test", 2500.0), ("Audit", 1.0)], "work_type string, composite_hhi double")
    by_hours = associate_skill_rank(clean_df(spark, rows), scores, rank_by="hours")
    assert values(by_hours) == [
        ("Ann", "Audit", None, 1.0, None, 4),
        ("Ann", "Build", 10.0, 100.0, 1000.0, 1),
        ("Ann", "Ops", -2.0, None, None, 3),
        ("Ann", "Test", 10.0, 2500.0, 25000.0, 2),
    ]
    weighted = associate_skill_rank(clean_df(spark, rows), scores).where("skill_rank = 1").collect()
    assert [r.work_type for r in weighted] == ["Test"]


def test_tasks_by_hours_rank_the_null_task_last_of_equals(spark):
    rows = [("Ben", "Ledger", "Build", 4), ("Ben", "Ledger", "Build", 4), ("Ben", None, "Test", 8), ("Ben", "Portal", "Test", 9), ("Cy", None, "Test", None)]
    scores = spark.createDataFrame([("Ledger", 2.5), ("Portal", 1.0)], "task string, composite_hhi double")
    assert values(associate_task_rank(clean_df(spark, rows), scores, rank_by="hours")) == [
        ("Ben", "Ledger", 8.0, 2.5, 20.0, 2),
        ("Ben", "Portal", 9.0, 1.0, 9.0, 1),
        ("Ben", None, 8.0, None, None, 3),
        ("Cy", None, None, None, None, 1),
    ]


def test_forecast_by_task_and_work_type(spark):
    rows = [
        ("Ann", "Ledger", "Build", 10), ("Ann", "Ledger", "Build", 10), ("Ann", "Ledger", "Build", 30, OLD),
        ("Ann", "Ledger", "Test", 20), ("Ann", None, "Build", 40), ("Ben", "Ledger", "Build", 0),
    ]
    benchmark = [("Ledger", "Build", 100.0), ("Ledger", "Test", 20.5), (None, "Build", 999.0)]
    clean, grain = clean_df(spark, rows), ("task", "work_type")
    mix = availability.recent_work_mix(clean, grain)
    # Of 80 recent hours, 20 went to each of the Ledger's work types and 40 to no task.
    assert [r[3:] for r in values(mix)] == [(20.0, 0.25), (20.0, 0.25), (40.0, 0.5), (0.0, None)]
    summary = spark.createDataFrame(benchmark, "task string, work_type string, hours_per_associate double")
    remaining = availability.remaining_hours(clean, mix, summary, grain)
    # 100 - 50 hours to go at a quarter is 12.5; 20.5 - 20 at a quarter is 0.1; the null task has no benchmark.
    forecast = availability.availability_forecast(remaining, availability.associate_task_breadth(clean), 40)
    assert values(forecast) == [("Ann", 1, 2, 12.6, 0.3, "ok to schedule"), ("Ben", 1, 1, None, None, None)]


def test_experience_with_the_task_is_asked_for(spark):
    qualified = [("Build", 4, 9.0, who, 1) for who in ("Ann", "Ben", "Cy", "Dee", "Dee")] + [("Test", 4, 9.0, "Ann", 2)]
    ranks = [("Ann", "Ledger", 2), ("Ben", "Ledger", 3), ("Cy", None, 1), ("Dee", "LEDGER", 1), ("Dee", "Sledge", 2)]
    found = matching.qualified_with_task_experience(
        spark.createDataFrame(qualified, "work_type string, associates long, worktype_hours double, associate string, skill_rank long"),
        spark.createDataFrame(ranks, "associate string, task string, task_rank long"),
        "%ledge%",
        top_n=2,
    )
    assert values(found) == [("Build", 4, 9.0, "Ann", 1), ("Build", 4, 9.0, "Dee", 1), ("Build", 4, 9.0, "Dee", 1), ("Test", 4, 9.0, "Ann", 2)]


@pytest.mark.parametrize(
    ("mode", "scores", "chosen"),
    [
        # Build: shares of 60 % of the hours, 75 % of the people and all tasks; Test: 40 %, 25 % and all.
        ("fractional", {"Build": 6408.33, "Test": 4075.0}, [("Build", "Ann"), ("Build", "Ben")]),
        # Whole shares of people are zero, and Ann's hours on Test weigh more than those on Build.
        ("integer", {"Build": 4533.33, "Test": 3866.67}, [("Build", "Ben"), ("Test", "Ann")]),
    ],
)
def test_true_shares_change_who_is_recommended(spark, mode, scores, chosen):
    summary = spark.createDataFrame([("L", "Build", 3, Decimal(60)), ("L", "Test", 1, Decimal(40))], "task string, work_type string, associates long, hours decimal(22,2)")
    found = worktype_composite_hhi(summary, mode)
    assert {r.work_type: r.composite_hhi for r in found.collect()} == scores
    rows = [("Ann", "L", "Build", 10), ("Ann", "L", "Test", 13), ("Ben", "L", "Build", 2.5), ("Ben", "L", "Build", 2.5), ("Cy", "L", "Build", 90)]
    skills = associate_skill_rank(clean_df(spark, rows), found)
    free = [("Ann", 1, 2, 1.0, "ok to schedule"), ("Ben", 1, 1, 1.0, "ok to schedule"), ("Cy", 1, 1, None, None)]
    forecast = spark.createDataFrame(free, "associate string, task_count long, work_type_count long, weeks_until_free double, status string")
    answers = matching.recommend_for_work_types(summary.drop("task"), skills, forecast, top_n=1)
    assert sorted((r.work_type, r.associate) for r in answers.collect()) == chosen

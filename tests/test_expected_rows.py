"""Reports against rows worked out by hand.  All people, projects and hours are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from staffgauge.operators import quality, reports, requests, roster
from staffgauge.sources.schemas import TIME_ENTRIES

D = dt.date
UTC = dt.timezone.utc


def at(month, day, hour=12):
    return dt.datetime(2018, month, day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (1, "Ann", D(2018, 5, 30), "*Ledger", "Build", Decimal(4), at(5, 31), "web", None),
        (1, "Ann", D(2018, 5, 30), "*Ledger", "Build", None, at(6, 20), "web", None),
        (2, "ann ", D(2018, 5, 31), "ledger ", "build*", Decimal(3), at(6, 14), "web", None),
        (2, "ann ", D(2018, 5, 31), "ledger ", "build*", Decimal(3), at(6, 14), "web", None),
        (3, "Bob", D(2018, 6, 4), "Lost*", "Test", Decimal(5), at(6, 4), "app", None),
        (4, None, D(2018, 6, 5), "Lost", None, None, at(6, 4), "app", None),
        (5, "Cy", None, None, "Test", Decimal(1), at(6, 6), "app", None),
        (6, "Cy", D(2018, 6, 1), "lost", "Test", Decimal(-2), at(6, 30), "app", None),
    ]
    return spark.createDataFrame(rows, TIME_ENTRIES)


@pytest.fixture(scope="module")
def people(spark):
    rows = [
        (1, "Ann ", "Ops", None, D(2010, 1, 1), None, Decimal(40)),
        (2, "Bob", "Ops", 1, D(2012, 1, 1), D(2011, 1, 1), Decimal(0)),
        (3, "Cy", None, 2, D(2012, 1, 1), None, Decimal(30)),
        (4, "ann", "Lab", 9, D(2012, 1, 1), None, Decimal(20)),
        (5, "Eve", "Lab", 5, D(2012, 1, 1), None, Decimal(40)),
        (6, "Fay", "Lab", 7, D(2012, 1, 1), D(2011, 1, 1), Decimal(40)),
        (7, "Gus", "Lab", 6, D(2012, 1, 1), None, Decimal(40)),
    ]
    columns = "associate_id long, name string, department string, manager_id long, hire_date date, leave_date date"
    return spark.createDataFrame(rows, f"{columns}, weekly_hours decimal(4,1)")


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_entries_sent_more_than_once(raw):
    got = quality.entry_version_history(raw)
    columns = ("entry_id", "rows", "versions", "first_hours", "last_hours", "hours_changed")
    assert found(got, *columns) == [(1, 2, 2, Decimal(4), None, True), (2, 2, 1, Decimal(3), Decimal(3), False)]


def test_projects_without_a_task(spark, raw):
    lookup = spark.createDataFrame([("LEDGER", "Ledger"), (None, "None")], "task_type string, task string")
    assert found(quality.unmapped_projects(raw, lookup)) == [
        ("Lost", 2, Decimal(5), 1, D(2018, 6, 4), D(2018, 6, 5)),
        ("lost", 1, Decimal(-2), 1, D(2018, 6, 1), D(2018, 6, 1)),
    ]


def test_labels_with_several_spellings(raw):
    assert found(quality.label_variants(raw)) == [
        ("associate", "Ann", ["Ann", "ann "], 4),
        ("work_type", "Build", ["Build", "build"], 4),
    ]


def test_late_rows_per_month(raw):
    # Delays of May: 1, 21, 14 and 14 days; of June: 0, -1 and 29.
    assert found(quality.late_entries_report(raw)) == [
        (D(2018, 5, 1), 4, 1, 21, 0.25),
        (D(2018, 6, 1), 3, 1, 29, 0.3333),
    ]


def test_lookup_keys_with_problems(spark):
    rows = [("Web", "Portal"), ("web ", "portal "), ("Ledger", "Ledger"), ("ledger", "Books"), ("ledger", None), ("Tax", None)]
    got = quality.validate_task_lookup(spark.createDataFrame(rows, "task_type string, task string"))
    assert found(got, "task_type", "rows", "tasks", "null_task", "conflict", "repeated") == [
        ("Ledger", 3, 2, True, True, True),
        ("Tax", 1, 0, True, False, False),
        ("Web", 2, 1, False, False, True),
    ]


def test_names_on_one_side_only(spark, raw, people):
    more = raw.unionByName(raw.limit(1).replace("Ann", " Zoe", "associate"))
    got = roster.roster_reconciliation(more, people)
    assert found(got, "name", "associate_id", "entry_rows", "side") == [
        ("Eve", 5, 0, "roster_only"),
        ("Fay", 6, 0, "roster_only"),
        ("Gus", 7, 0, "roster_only"),
        ("Zoe", None, 1, "entries_only"),
    ]


def test_first_problem_of_roster_rows(people):
    assert found(roster.roster_integrity(people), "associate_id", "problem") == [
        (2, "leave_before_hire"),
        (4, "missing_manager"),
        (5, "self_manager"),
        (6, "cycle"),
        (7, "cycle"),
    ]


def test_hours_of_reporting_trees(spark, people):
    clean = spark.createDataFrame(
        [("Ann", Decimal(8)), ("BOB", Decimal(4)), ("Cy", None), ("Cy", Decimal(1)), ("Gus", Decimal(2))],
        "associate string, hours decimal(12,2)",
    )
    report = people.where("associate_id = 3").selectExpr("8L", "'Hal'", "department", "4L", "hire_date", "leave_date", "weekly_hours")
    got = roster.team_hours_rollup(clean, people.union(report))
    assert found(got, "associate_id", "reports", "team_hours", "depth") == [
        (1, 2, Decimal(13), 2),
        (2, 1, Decimal(5), 1),
        (4, 1, Decimal(0), 1),
        (6, 1, Decimal(2), 1),
        (7, 1, Decimal(2), 1),
    ]


def test_weekly_hours_against_the_contract(raw, people):
    got = roster.weekly_hours_per_associate(raw.where("associate is not null and task_date is not null"), people)
    assert found(got, "associate", "week_start", "hours", "entries", "weekly_hours", "utilization") == [
        ("Ann", D(2018, 5, 28), Decimal(4), 2, Decimal(40), 0.1),
        ("Bob", D(2018, 6, 4), Decimal(5), 1, Decimal(0), None),
        ("Cy", D(2018, 5, 28), Decimal(-2), 1, Decimal(30), -0.067),
        ("ann ", D(2018, 5, 28), Decimal(6), 2, Decimal(40), 0.15),
    ]


def test_free_people_and_their_skills(spark):
    free = "ok to schedule"
    forecast = spark.createDataFrame(
        [("Ann", 2.0, free), ("Bob", 0.0, "over allocated"), ("Cy", 1.0, free)],
        "associate string, weeks_until_free double, status string",
    )
    ranks = [("Ann", w, i) for i, w in enumerate(["Test", "Build", "Plan", "Audit"], 1)] + [("Bob", "Test", 1), ("Dee", "Plan", 1)]
    skills = spark.createDataFrame(ranks, "associate string, work_type string, skill_rank int")
    bench = reports.bench_list(forecast, skills)
    assert found(bench) == [("Ann", 2.0, ["Test", "Build", "Plan"]), ("Cy", 1.0, [])]
    assert found(reports.skill_coverage(skills, forecast, top_n=3)) == [
        ("Audit", 0, 0, 0), ("Build", 1, 1, 0), ("Plan", 2, 1, 1), ("Test", 2, 1, 2),
    ]


def test_requests_and_the_tasks_they_match(spark):
    day = D(2018, 7, 1)
    asked = [
        (1, "%LEDGER%", at(6, 2), day, None, 2, "high"),
        (2, "%LEDGER%", at(6, 3), day, None, 2, "high"),
        (3, "%e%", at(6, 1), None, 7, 3, None),
        (4, "nothing", at(6, 1), day, 7, 1, "low"),
    ]
    columns = "request_id long, task_pattern string, requested_at timestamp, needed_by date, requester_id long"
    asked = spark.createDataFrame(asked, f"{columns}, headcount int, priority string")
    summary = spark.createDataFrame(
        [("Ledger", "Build"), ("Ledger", "Test"), ("Web", "Test"), (None, "Test")], "task string, work_type string"
    )
    matches = requests.request_pattern_matches(asked, summary)
    assert found(matches) == [(1, ["Ledger"], 1, None), (2, ["Ledger"], 1, 1), (3, ["Ledger", "Web"], 2, None), (4, [], 0, None)]
    assert found(requests.request_demand_by_task(matches, asked)) == [("Ledger", 2, 5, 1), ("Web", 1, 3, 0)]

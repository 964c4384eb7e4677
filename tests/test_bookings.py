"""Bookings, handovers and audits on a few made-up rows with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffgauge.operators import bookings as bk
from staffgauge.operators import concentration, quality, roster, summaries
from staffgauge.sources.schemas import ASSOCIATES, BOOKINGS, STAFFING_REQUESTS
from tests.test_edge_cases import clean_rows


def day(text):
    return None if text is None else dt.date.fromisoformat(text)


def people(spark, *rows):
    """(id, name, department, hire date, leave date), 40 hours a week each."""
    rows = [(i, n, d, "Analyst", None, day(h), day(q), Decimal(40)) for i, n, d, h, q in rows]
    return spark.createDataFrame(rows, ASSOCIATES)


def booked(spark, *rows):
    """(id, request, person, first day, last day, weekly hours, status)."""
    rows = [(i, r, p, day(s), day(e), None if h is None else Decimal(h), st) for i, r, p, s, e, h, st in rows]
    return spark.createDataFrame(rows, BOOKINGS)


def asks(spark, *rows):
    """(id, pattern, headcount)."""
    return spark.createDataFrame([(i, p, dt.datetime(2018, 6, 1), None, None, n, None) for i, p, n in rows], STAFFING_REQUESTS)


@pytest.fixture()
def team(spark):
    return people(spark, (1, "Ana", "X", "2018-01-01", None), (2, "Ben", "X", "2018-07-04", "2018-07-06"), (3, "Cy", None, "2019-01-01", None))


def test_workdays(spark):
    cases = [
        ("2018-07-02", "2018-07-09", 5),
        ("2018-07-06", "2018-07-09", 1),
        ("2018-07-07", "2018-07-09", 0),
        ("2018-07-09", "2018-07-02", 0),
        ("2018-07-01", "2018-08-01", 22),
    ]
    df = spark.createDataFrame([(day(a), day(b), n) for a, b, n in cases], "a date, b date, n int")
    assert df.where(bk.workdays(F.col("a"), F.col("b")) != F.col("n")).count() == 0


def test_conflicts_join_touching_days_and_keep_endless_ones_open(spark, team):
    rows = booked(
        spark,
        (1, None, 1, "2018-07-01", "2018-07-10", None, "confirmed"),  # the whole contract: no conflict by itself
        (2, None, 1, "2018-07-03", "2018-07-04", "8", "confirmed"),
        (3, None, 1, "2018-07-05", "2018-07-06", "16", "tentative"),  # goes on where 2 stops: one run
        (4, None, 1, "2018-07-08", "2018-07-08", "8", "cancelled"),
        (5, None, 1, "2018-07-09", "2018-07-08", "8", "confirmed"),  # ends before it starts
        (6, None, 2, "2018-07-01", None, "30", "confirmed"),
        (7, None, 2, "2018-08-01", None, "30", "confirmed"),
        (8, None, 2, "2018-07-01", "2018-07-31", "10", "confirmed"),  # exactly the contract
        (9, None, 99, "2018-07-01", None, "90", "confirmed"),
        (10, None, None, "2018-07-01", None, "90", "confirmed"),
    )
    got = [tuple(r) for r in bk.booking_conflicts(rows, team).orderBy("associate_id").collect()]
    assert got == [
        (1, day("2018-07-03"), day("2018-07-06"), Decimal(56), [1, 2, 3]),
        (2, day("2018-08-01"), None, Decimal(60), [6, 7]),
    ]


def test_capacity_ends_with_employment_and_is_not_lent_to_others(spark, team):
    rows = booked(
        spark,
        (1, None, 1, "2018-07-01", None, None, "confirmed"),
        (2, None, 1, "2018-07-02", "2018-07-03", "20", "confirmed"),
        (3, None, 2, "2018-07-05", "2018-07-30", "10", "confirmed"),
    )
    got = {(r[0], r[1]): tuple(map(float, r[2:])) for r in bk.weekly_capacity_plan(rows, team, day("2018-07-02"), 2).collect()}
    assert got == {
        # Ana: 40 hours, 48 booked.  Ben works on the 4th and 5th: 16 hours, 2 booked.
        ("X", day("2018-07-02")): (2, 56, 50, 14),
        ("X", day("2018-07-09")): (1, 40, 40, 0),
        (None, day("2018-07-02")): (0, 0, 0, 0),
        (None, day("2018-07-09")): (0, 0, 0, 0),
    }


def test_work_under_two_bookings_counts_once_and_repeated_entries_each(spark, team):
    rows = booked(
        spark,
        (1, 7, 1, "2018-06-25", "2018-07-03", "20", "confirmed"),
        (2, 7, 1, "2018-07-03", "2018-07-04", None, "confirmed"),
        (3, 7, 2, "2018-07-09", "2018-07-08", None, "confirmed"),
        (4, 8, 1, "2018-07-02", None, None, "confirmed"),  # unknown request
    )
    clean = clean_rows(
        spark,
        [
            ("Ledger", "Build", " ana", 3, day("2018-07-03")),
            ("Ledger", "Build", " ana", 3, day("2018-07-03")),
            ("Ledger", "Build", "Ana", None, day("2018-07-04")),
            ("Ledger", "Build", "Ana", 5, day("2018-07-05")),
            ("Payroll", "Build", "Ana", 5, day("2018-07-03")),
        ],
    )
    out = bk.booked_vs_worked(rows, team, asks(spark, (7, "%LEDGER%", 1)), clean, day("2018-07-01"), day("2018-12-28"))
    # Monday 2 and Tuesday 3 July at 4 hours, then Tuesday and Wednesday at 8.
    assert sorted(map(tuple, out.collect())) == [(7, 1, Decimal(24), Decimal(6)), (7, 2, Decimal(0), Decimal(0))]


def test_outcomes_count_people_once(spark, team):
    rows = booked(
        spark,
        (1, 7, 1, "2018-07-01", None, None, "confirmed"),
        (2, 7, 1, "2018-07-01", None, None, "confirmed"),
        (3, 7, 2, "2018-07-01", None, None, "tentative"),
        (4, 7, 99, "2018-07-01", None, None, "confirmed"),
        (5, 7, 3, "2018-07-01", None, None, "cancelled"),
        (6, 7, None, "2018-07-01", None, None, "confirmed"),
    )
    needed = spark.createDataFrame([("%a%", "Build"), ("%a%", "Test")], "task_pattern string, work_type string")
    skills = spark.createDataFrame([("ana ", "Build"), ("Ana", "Test"), ("Ben", "Test")], "associate string, work_type string")
    chosen = spark.createDataFrame([(7, "Ana"), (8, "Ben")], "request_id long, associate string")
    requests = asks(spark, (7, "%a%", 2), (8, "%b%", 1))
    out = bk.staffing_outcome_review(requests, rows, team, needed, skills, chosen, chosen.limit(0))
    assert sorted(map(tuple, out.collect())) == [(7, 2, 3, 2, 1, 0), (8, 1, 0, 0, 0, 0)]


def test_successors_are_the_best_ranked_then_the_freest_who_stay(spark):
    skills = spark.createDataFrame(
        [("Ana", "Build", 1, 9), ("Ana", "Rare", 2, 1), ("Ana", "Deep", 11, 1), ("Ben", "Build", 2, 5), ("Cy", "Build", 2, 5),
         ("Di", "Build", 2, 5), ("Eve", "Build", 1, 5), ("Flo", "Build", 1, 5)],
        "associate string, work_type string, skill_rank long, hours long",
    )
    forecast = spark.createDataFrame(
        [("Ben", -1.0), ("Cy", -1.0), ("Di", -2.0), ("Eve", None), ("Flo", 9.0)], "associate string, weeks_until_free double"
    )
    staff = people(spark, (1, "ANA ", "X", "2018-01-01", "2018-07-30"), (2, "Flo", "X", "2018-01-01", "2018-06-29"))
    got = roster.leaver_handover(skills, forecast, staff, day("2018-06-29")).orderBy("work_type").collect()
    assert [(r.associate, r.work_type, r.successors, r.weeks_until_free) for r in got] == [
        ("Ana", "Build", ["Ben", "Cy"], -1.0),
        ("Ana", "Rare", [], None),
    ]


def test_key_people(spark):
    rows = [("A", "x", "Ben", 3), ("A", "x", "Ana", 1), ("A", "y", "Ana", 1), ("A", "y", "Ana", 1), ("B", "x", "Ana", 2), (None, "x", "Ana", 2)]
    got = {r.task: tuple(r)[1:] for r in concentration.key_person_dependency(clean_rows(spark, rows)).collect()}
    assert got == {"A": (2, "Ana", 50.0, 5000.0, ["y"]), "B": (1, "Ana", 100.0, 10000.0, ["x"])}


def test_audit_shows_what_each_trim_leaves(spark):
    rows = [("A", "x", "Ana", h) for h in (1, 2, 9)] + [("B", "y", "Ana", h) for h in (4, None)]
    got = {r.work_type: tuple(r)[1:] for r in summaries.trimmed_hours_audit(clean_rows(spark, rows), 0.5).collect()}
    assert got["x"] == (2.0, 3, Decimal(12), 1, Decimal(1), 1, Decimal(1))
    assert got["y"] == (4.0, 2, Decimal(4), 0, Decimal(0), 0, Decimal(0))


def test_nearest_lookup_entry(spark):
    missing = spark.createDataFrame([("Ledgr", 2, None), (" PAYROLL", 1, None)], "project string, rows long, hours decimal(22,2)")
    known = spark.createDataFrame([("Ledger",), ("Ledge",), ("Ledger",), ("payroll ",), (None,)], "task_type string")
    got = {r.project: (r.suggestion, r.distance) for r in quality.project_mapping_suggestions(missing, known).collect()}
    assert got == {"Ledgr": ("Ledge", 1), " PAYROLL": ("payroll ", 0)}
    got = quality.project_mapping_suggestions(missing, known.limit(0)).collect()
    assert [(r.suggestion, r.distance) for r in got] == [(None, None)] * 2

"""Change points of weekly work mixes, against all divisions of made-up weeks."""

import datetime as dt
import itertools

import numpy as np
import pytest

from staffgauge.operators.changes import best_division, work_mix_changes

MONDAY = dt.date(2018, 1, 1)


def all_divisions(mixes, penalty):
    """The best of all divisions; of equals, the fewest stretches, then the earliest change."""
    found = []
    for n in range(len(mixes)):
        for cuts in itertools.combinations(range(1, len(mixes)), n):
            starts = [0, *cuts]
            parts = [mixes[a:b] for a, b in zip(starts, [*cuts, len(mixes)], strict=True)]
            cost = sum(((p - p.mean(axis=0)) ** 2).sum() for p in parts) + penalty * len(parts)
            found.append((cost, len(parts), starts))
    least = min(cost for cost, *_ in found)
    return min((n, starts) for cost, n, starts in found if cost < least + 1e-9)[1]


@pytest.mark.parametrize("penalty", [0.05, 0.4, 1.1])
def test_divisions_are_the_best_of_all(penalty):
    rng = np.random.default_rng(5)
    for weeks in range(1, 10):
        for steps in (2, 4, 1000):  # few steps make many equal costs
            mixes = rng.integers(0, steps, (weeks, 3)) + 1e-3
            mixes = mixes / mixes.sum(axis=1, keepdims=True)
            assert best_division(mixes, penalty) == all_divisions(mixes, penalty)


def weeks_of(who, kinds, factor=1):
    return [(who, MONDAY + dt.timedelta(days=7 * i + 3), kind, factor * hours) for i, mix in enumerate(kinds) for kind, hours in mix]


def test_planted_changes_are_found(spark):
    build, test = [("Build", 8)], [("Test", 5), ("Audit", 5)]
    rows = weeks_of("moved", [build] * 6 + [[]] + [test] * 5) + weeks_of("double", [build] * 6 + [[]] + [test] * 5, 2)
    rows += weeks_of("steady", [[("Build", 3), ("Test", 1)]] * 9) + weeks_of("brief", [build] * 5 + [test] + [build] * 5)
    rows += [("idle", MONDAY, "Build", 0), ("idle", MONDAY, "Build", None), ("steady", MONDAY, "Test", -4)]
    clean = spark.createDataFrame(rows, "associate string, task_date date, work_type string, hours int").repartition(3)
    week = lambda n: MONDAY + dt.timedelta(days=7 * n)
    assert sorted(map(tuple, work_mix_changes(clean).collect())) == [
        ("brief", week(0), week(10), 11, "Build"),
        ("double", week(0), week(5), 6, "Build"),
        ("double", week(7), week(11), 5, "Audit"),
        ("moved", week(0), week(5), 6, "Build"),
        ("moved", week(7), week(11), 5, "Audit"),
        ("steady", week(0), week(8), 9, "Build"),
    ]


def test_people_reach_python_as_rows_that_batches_may_cut(spark):
    rows = weeks_of("a", [[("Build", 8)]] * 6 + [[("Test", 8)]] * 6) + weeks_of("b", [[("Test", 8)]] * 5)
    clean = spark.createDataFrame(rows, "associate string, task_date date, work_type string, hours int")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "4")
    try:
        found = work_mix_changes(clean)
        assert "collect_list" not in found._jdf.queryExecution().toString()
        assert sorted((r.associate, r.weeks, r.top_work_type) for r in found.collect()) == [
            ("a", 6, "Build"),
            ("a", 6, "Test"),
            ("b", 5, "Test"),
        ]
    finally:
        spark.conf.set(size, before)

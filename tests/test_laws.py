"""Queries without one exact answer, checked by their laws or against brute force on real tables."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from staffgauge.config import DEFAULT
from staffgauge.operators import summaries as sm
from staffgauge.operators.forecasting import weekly_hours
from staffgauge.plans import jobs
from staffgauge.sources.tables import read_table
from staffgauge.streaming import jobs as sj


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_preview_is_a_sub_bag(spark, tables):
    raw = bag(jobs.entries(spark, tables))
    out = bag(jobs.run_preview_entries(spark, tables))
    assert sum(out.values()) == 100 and all(raw[k] >= v for k, v in out.items())
    assert bag(jobs.run_preview_entries(spark, tables, n=10**9)) == raw


def test_sample_is_a_sub_bag_of_the_expected_size(spark, tables):
    raw = bag(jobs.entries(spark, tables))
    out = bag(jobs.run_sample_entries(spark, tables))
    n, f = sum(raw.values()), 0.01
    assert all(raw[k] >= v for k, v in out.items())
    assert abs(sum(out.values()) - f * n) <= 5 * math.sqrt(n * f * (1 - f))
    assert bag(jobs.run_sample_entries(spark, tables)) == out


def test_approx_cutoff_rank_bound(spark, tables):
    clean = jobs.model(spark, tables, stored=False).clean
    hours = defaultdict(list)
    for r in clean.select("task", "hours").collect():
        if r.hours is not None:
            hours[r.task].append(float(r.hours))
    got = {r.task: r.cutoff for r in jobs.run_approx_hours_cutoff(spark, tables).collect()}
    assert set(got) == set(hours)
    for task, hs in hours.items():
        share = sum(h <= got[task] for h in hs) / len(hs)
        assert abs(share - 0.99) <= 0.01 + 1e-9 and min(hs) <= got[task] <= max(hs)


def test_approx_people_within_five_percent(spark, tables):
    m = jobs.model(spark, tables, DEFAULT.with_period(*jobs.WHOLE_SPAN), stored=False)
    exact = {(r.task, r.month): r.associates for r in jobs.run_monthly_task_hours(spark, tables).collect()}
    approx = jobs.run_approx_associates_per_task(spark, tables).collect()
    assert len(approx) == len(exact)
    close = sum(abs(r.associates_est - exact[(r.task, r.month)]) <= 0.05 * exact[(r.task, r.month)] for r in approx)
    assert close >= 0.95 * len(approx) and all(r.associates_est >= 1 for r in approx)
    assert m.clean.count() == sum(r.entries for r in approx)


def test_frequent_projects_bounds(spark, tables):
    counts = Counter(r.project for r in jobs.entries(spark, tables).select("project").collect() if r.project is not None)
    n = sum(counts.values())
    got = {r.project: r.rows_est for r in jobs.run_frequent_projects(spark, tables).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    assert all(counts[p] - 0.001 * n <= v <= counts[p] for p, v in got.items())


def test_collaboration_groups_against_union_find(spark, tables):
    clean = jobs.model(spark, tables, stored=False).clean
    cells = defaultdict(set)
    for r in clean.where("task IS NOT NULL").select("associate", "task", "task_date").collect():
        cells[(r.task, r.task_date.year, r.task_date.month)].add(r.associate)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for people in cells.values():
        people = sorted(people)
        for p in people:
            find(p)
        for p in people[1:]:
            a, b = find(people[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    expected = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r.associate: (r.group_id, r.group_size) for r in jobs.run_collaboration_groups(spark, tables).collect()}
    assert got == expected


def test_overtime_alerts_against_arrival_order(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, tables, "time_entries").select("*", "_metadata.row_index").orderBy("row_index").collect()
    running, first = defaultdict(lambda: 0), {}
    for r in raw:
        if r.associate is None or r.task_date is None or r.hours is None:
            continue
        key = (r.associate, r.task_date - dt.timedelta(days=r.task_date.weekday()))
        running[key] += r.hours
        if key not in first and running[key] > 60:
            first[key] = r.logged_at
    expected = {k: (running[k], first[k]) for k in first if running[k] > 60}
    got = {(r.associate, r.week_start): (r.hours, r.first_exceeded_at) for r in jobs.run_stream_overtime_alerts(spark, tables).collect()}
    assert got == expected


def test_weekly_forecast_beats_recent_mean(spark, tables):
    m = jobs.model(spark, tables, DEFAULT.with_period(*jobs.WHOLE_SPAN), stored=False)
    actual = {(r.associate, r.week_start): r.hours for r in weekly_hours(m.clean).collect()}
    predicted = jobs.run_weekly_hours_forecast(spark, tables).collect()
    recent = [dt.date(2018, 6, 4) + dt.timedelta(days=7 * i) for i in range(4)]
    ours, base = [], []
    for r in predicted:
        assert r.predicted_hours >= 0
        y = actual.get((r.associate, r.week_start), 0.0)
        b = np.mean([actual.get((r.associate, w), 0.0) for w in recent])
        ours.append(abs(r.predicted_hours - y))
        base.append(abs(b - y))
    people = {a for a, w in actual if w <= dt.date(2018, 6, 25)}
    assert {r.associate for r in predicted} == people and len(predicted) == 4 * len(people)
    assert np.mean(ours) <= np.mean(base)


def test_trimmed_rows_plus_dropped_rows_are_clean_rows(spark, tables):
    clean = jobs.model(spark, tables, stored=False).clean
    cuts = sm.hours_cutoff(clean, "task")
    kept = sm.trim_outliers(clean, cuts, "task").count()
    dropped = sm.trimmed_outlier_entries(clean, cuts).count()
    assert kept + dropped == clean.count()


def test_quarterly_hhi_matches_a_run_per_quarter(spark, tables):
    got = {(r.quarter_start, r.task): r.hhi for r in jobs.run_task_hhi_by_quarter(spark, tables).collect()}
    start, end = dt.date(2018, 4, 1), dt.date(2018, 6, 30)
    m = jobs.model(spark, tables, DEFAULT.with_period(start, end), stored=False)
    one = {(start, r.task): r.hhi for r in m.task_hhi.collect()}
    assert {k: v for k, v in got.items() if k[0] == start} == one
    assert len({k[0] for k in got}) == 8


def test_period_comparison_sides(spark, tables):
    rows = jobs.run_period_task_comparison(spark, tables).collect()
    a = jobs.model(spark, tables, stored=False).task_summary
    hours_a = defaultdict(lambda: 0)
    for r in a.collect():
        hours_a[r.task] += r.hours
    for r in rows:
        if r.hours_a is not None:
            assert r.hours_a == hours_a[r.task]
        if r.hours_a and r.hours_b is not None:
            assert r.change_pct == pytest.approx(float(round((r.hours_b - r.hours_a) * 100 / r.hours_a, 2)))


def test_clusters_cover_everyone(spark, tables):
    out = jobs.run_skill_profile_clusters(spark, tables).collect()
    sizes = Counter(r.cluster for r in out)
    assert all(sizes[r.cluster] == r.cluster_size for r in out)
    assert len({r.associate for r in out}) == len(out)


def test_unusual_entries_keep_every_clean_row(spark, tables):
    clean = jobs.model(spark, tables, stored=False).clean
    out = jobs.run_unusual_entries(spark, tables)
    assert out.count() == clean.count()
    assert out.where("review AND score <= 3.5").count() == 0

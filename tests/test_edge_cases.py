"""Edge cases of the analysis rules, each fed straight to the operator concerned (made-up rows)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffgauge.config import Config
from staffgauge.operators import availability as av
from staffgauge.operators import concentration as cc
from staffgauge.operators import expertise as ex
from staffgauge.operators import matching as mt
from staffgauge.operators import prepare as pr
from staffgauge.operators import summaries as sm
from staffgauge.plans.model import StaffingModel
from tests.fixtures import entries_df, lookup_df

CLEAN_SCHEMA = (
    "task_type string, task string, task_date date, work_type string, associate string, "
    "hours decimal(12,2), last_entry date, recent_from date"
)


def clean_rows(spark, rows):
    """Clean entries from (task, work_type, associate, hours[, task_date]) tuples."""
    d = dt.date(2018, 6, 1)
    out = []
    for r in rows:
        task, wt, who, hours = r[:4]
        day = r[4] if len(r) > 4 else d
        out.append((task, task, day, wt, who, None if hours is None else Decimal(str(hours)), d, dt.date(2018, 5, 1)))
    return spark.createDataFrame(out, CLEAN_SCHEMA)


def summary_rows(spark, rows):
    return spark.createDataFrame(
        [(t, w, a, Decimal(str(h))) for t, w, a, h in rows], "task string, work_type string, associates long, hours decimal(22,2)"
    )


def test_integer_and_fractional_breadth(spark):
    # A task with 2 of the 3 work types: integer share truncates to 0.
    summary = summary_rows(spark, [("A", "x", 1, 1), ("A", "y", 1, 1), ("B", "z", 1, 1)])
    hhi = cc.task_hhi(cc.task_worktype_shares(summary))
    integer = {r.task: r.breadth_hhi for r in cc.task_composite_hhi(summary, hhi).collect()}
    fraction = {r.task: r.breadth_hhi for r in cc.task_composite_hhi(summary, hhi, "fractional").collect()}
    assert integer["A"] == 0
    assert fraction["A"] == pytest.approx(4444.488889)


def test_single_task_terms_are_full(spark):
    summary = summary_rows(spark, [("A", "x", 2, 3), ("A", "y", 1, 1)])
    row = cc.task_composite_hhi(summary, cc.task_hhi(cc.task_worktype_shares(summary))).collect()[0]
    assert (row.hours_hhi, row.associate_hhi, row.breadth_hhi) == (10000, 10000, 10000)


def test_canonical_labels_one_spelling(spark):
    df = entries_df(
        spark,
        [("Ann", "2018-01-01", "P", "Build", 1), ("ann ", "2018-01-02", "P", "build", 1), ("Ann", "2018-01-03", "P", "Build ", 1),
         (" Ann", "2018-01-04", "P", None, 1)],
    )
    out = pr.canonical_labels(pr.entries_in_period(df))
    assert sorted({r.work_type for r in out.collect() if r.work_type}) == ["Build"]
    assert sorted({r.associate for r in out.collect()}) == [" Ann", "Ann"]
    assert out.where(F.col("work_type").isNull()).count() == 1
    assert sorted(map(tuple, pr.canonical_labels(out).collect())) == sorted(map(tuple, out.collect()))


@pytest.mark.parametrize(
    "hours,cutoff,kept",
    [([8, 8, 8], 8.0, 0), ([-1, 0, 2, 8], 7.82, 1), (list(range(1, 102)), 100.0, 99)],
)
def test_trim_is_strict(spark, hours, cutoff, kept):
    clean = clean_rows(spark, [("T", "w", f"p{i}", h) for i, h in enumerate(hours)])
    cuts = sm.hours_cutoff(clean, "task")
    assert cuts.collect()[0].cutoff == pytest.approx(cutoff)
    assert sm.trim_outliers(clean, cuts, "task").count() == kept


def test_cutoff_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    groups = {g: [round(rng.uniform(-8, 240), 2) for _ in range(rng.randint(1, 60))] for g in ("a", "b", "c", None)}
    rows = [(g, "w", "p", h) for g, hs in groups.items() for h in hs]
    got = {r.group_value: r.cutoff for r in sm.hours_cutoff(clean_rows(spark, rows), "task").collect()}
    for g, hs in groups.items():
        v = sorted(hs)
        x = 0.99 * (len(v) - 1)
        lo, hi = int(x // 1), -int(-x // 1)
        assert got[g] == pytest.approx(v[lo] + (x - lo) * (v[hi] - v[lo]))


def test_period_hours_keep_non_positive(spark):
    clean = clean_rows(spark, [("T", "w", "p", 5), ("T", "w", "p", -1)])
    scores = spark.createDataFrame([("w", 1.0)], "work_type string, composite_hhi double")
    assert ex.associate_skill_rank(clean, scores).collect()[0].hours == Decimal("4.00")




def test_recent_window_clamps_month(spark):
    period = spark.createDataFrame([("a", dt.date(2018, 4, 30)), ("b", dt.date(2018, 3, 31))], "associate string, task_date date")
    rows = {r.associate: r.recent_from for r in pr.associate_last_entry(period).collect()}
    assert rows == {"a": dt.date(2018, 3, 30), "b": dt.date(2018, 2, 28)}


def test_duplicate_lookup_rows_multiply(spark):
    df = entries_df(spark, [("Ann", "2018-01-01", "P1", "Build", 1)])
    lk = lookup_df(spark, [("P1", "T"), ("P1", "T"), ("P2", None)])
    m = StaffingModel(df, lk, Config())
    assert m.clean.count() == 2


def test_null_task_has_null_composite(spark):
    summary = summary_rows(spark, [("A", "x", 1, 1)]).unionByName(
        spark.createDataFrame([(None, "x", 1, Decimal("2"))], "task string, work_type string, associates long, hours decimal(22,2)")
    )
    hhi = cc.task_hhi(cc.task_worktype_shares(summary))
    assert {r.task for r in hhi.collect()} == {"A"}
    comp = {r.task: r.composite_hhi for r in cc.task_composite_hhi(summary, hhi).collect()}
    assert comp[None] is None and comp["A"] is not None


@pytest.mark.parametrize(
    "shares,hhi,band",
    [
        ([25] * 4, 2500.0, "moderately distributed project"),
        ([25, 15, 15, 15, 10, 5, 5, 5, 5], 1500.0, "moderately distributed project"),
        ([10] * 10, 1000.0, "evenly distributed project"),
        ([100], 10000.0, "concentrated project"),
    ],
)
def test_hhi_bands(spark, shares, hhi, band):
    summary = summary_rows(spark, [("T", f"w{i}", 1, s) for i, s in enumerate(shares)])
    row = cc.task_hhi(cc.task_worktype_shares(summary)).collect()[0]
    assert (row.hhi, row.hhi_band) == (hhi, band)


def test_eleven_equal_skills_rank_by_label(spark):
    clean = clean_rows(spark, [("T", f"w{i:02d}", "p", 1) for i in range(11)])
    scores = spark.createDataFrame([(f"w{i:02d}", 100.0) for i in range(11)], "work_type string, composite_hhi double")
    ranks = {r.work_type: r.skill_rank for r in ex.associate_skill_rank(clean, scores).collect()}
    assert ranks == {f"w{i:02d}": i + 1 for i in range(11)}
    worktypes = spark.createDataFrame(
        [(f"w{i:02d}", 1, Decimal(1), 1.0) for i in range(11)], "work_type string, associates long, hours decimal(22,2), hours_per_associate double"
    )
    skills = ex.associate_skill_rank(clean, scores)
    q = mt.qualified_associates(worktypes, worktypes, skills)
    assert q.count() == 10 and q.where("work_type = 'w10'").count() == 0


def test_participations_count_per_work_type(spark):
    clean = clean_rows(spark, [("T", "x", "p", 1), ("T", "y", "p", 1), ("T", "x", "q", 1), ("T", "z", "q", 50)])
    summary = sm.task_worktype_summary(clean)
    comp = cc.task_composite_hhi(summary, cc.task_hhi(cc.task_worktype_shares(summary)))
    assert comp.collect()[0].participations == 3


def test_unbenchmarked_share_is_not_renormalised(spark):
    clean = clean_rows(spark, [("T", "x", "p", 2), ("T", "y", "p", 2)])
    mix = av.recent_work_mix(clean)
    bench = spark.createDataFrame([("x", 5.0)], "work_type string, hours_per_associate double")
    rem = av.remaining_hours(clean, mix, bench)
    assert [r.recent_share for r in rem.collect()] == [0.5]


def test_status_uses_rounded_weeks(spark):
    remaining = spark.createDataFrame(
        [("a", "w", -1.9), ("b", "w", -2.0)], "associate string, work_type string, weighted_hours_to_go double"
    )
    breadth = spark.createDataFrame([("a", 1), ("b", 1)], "associate string, task_count long")
    rows = {r.associate: (r.weeks_until_free, r.status) for r in av.availability_forecast(remaining, breadth).collect()}
    assert rows == {"a": (0.0, "ok to schedule"), "b": (-0.1, "over allocated")}


def test_zero_recent_total_gives_null_not_error(spark):
    clean = clean_rows(spark, [("T", "x", "p", 2), ("T", "y", "p", -2)])
    shares = [r.recent_share for r in av.recent_work_mix(clean).collect()]
    assert shares == [None, None]


def test_no_fallback_when_best_has_no_forecast(spark):
    qualified = spark.createDataFrame(
        [("w", 2, Decimal(1), "a", 1), ("w", 2, Decimal(1), "b", 2)],
        "work_type string, associates long, worktype_hours decimal(22,2), associate string, skill_rank long",
    )
    forecast = spark.createDataFrame(
        [("b", 1, 1, 1.0, "ok to schedule")],
        "associate string, task_count long, work_type_count long, weeks_until_free double, status string",
    )
    assert mt.available_associates(qualified, forecast).count() == 0


def test_ties_on_rank_and_weeks_all_win(spark):
    available = spark.createDataFrame(
        [("w", 2, Decimal(1), "a", 1, 1, 1, 1.0, "ok"), ("w", 2, Decimal(1), "b", 1, 1, 1, 1.0, "ok"),
         ("w", 2, Decimal(1), "c", 1, 1, 1, None, None), ("meetings ", 2, Decimal(1), "a", 1, 1, 1, 3.0, "ok")],
        "work_type string, associates long, worktype_hours decimal(22,2), associate string, skill_rank long, "
        "task_count long, work_type_count long, weeks_until_free double, status string",
    )
    assert {r.associate for r in mt.recommend_associates(available).collect()} == {"a", "b"}


def test_pattern_matching_nothing_keeps_schema(spark):
    summary = spark.createDataFrame(
        [("Ledger", "w", 1, Decimal(1), 1.0, 1)],
        "task string, work_type string, associates long, hours decimal(22,2), hours_per_associate double, rank_in_task long",
    )
    out = mt.task_key_worktypes(summary, "%nothing%")
    assert out.count() == 0 and out.columns == summary.columns
    assert mt.task_key_worktypes(summary, "L_DGER").count() == 1
    assert mt.task_key_worktypes(summary, "ledger\\%").count() == 0


def test_text_dates_with_format(spark):
    raw = spark.createDataFrame(
        [("a", "7/7/2017", "P", "w", Decimal(1))], "associate string, task_date string, project string, work_type string, hours decimal(12,2)"
    )
    out = pr.entries_in_period(raw, date_format="M/d/yyyy").collect()
    assert out[0].task_date == dt.date(2017, 7, 7)

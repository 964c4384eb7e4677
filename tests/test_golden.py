"""The golden example: fifteen made-up entries whose every stage was worked out by hand."""

import pytest

from staffgauge.config import Config
from staffgauge.operators import summaries as sm
from staffgauge.plans.model import StaffingModel
from tests.fixtures import GOLDEN_ENTRIES, as_dict, entries_df, lookup_df


@pytest.fixture(scope="module")
def model(spark):
    return StaffingModel(entries_df(spark, GOLDEN_ENTRIES), lookup_df(spark), Config())


@pytest.fixture(scope="module")
def fractional(spark):
    return StaffingModel(entries_df(spark, GOLDEN_ENTRIES), lookup_df(spark), Config(share_mode="fractional"))


def test_clean_entries_keep_eleven_rows(model):
    clean = model.clean
    assert clean.count() == 11
    assert clean.where("work_type = 'PTO et al'").count() == 1
    assert clean.where("task_type LIKE '%*%' OR work_type LIKE '%*%'").count() == 0


def test_cutoffs(model):
    by_task = as_dict(sm.hours_cutoff(model.clean, "task"), "group_value", "cutoff")
    assert by_task == pytest.approx({"Oracle": 38.3, "Portal": 7.88, "Admin": 8.0})
    by_type = as_dict(sm.hours_cutoff(model.clean, "work_type"), "group_value", "cutoff")
    assert by_type == pytest.approx({"Build": 38.98, "Test": 7.88, "Meetings": 1.99, "PTO et al": 8.0})


def test_task_worktype_summary(model):
    rows = {
        (r.task, r.work_type): (r.associates, float(r.hours), r.hours_per_associate, r.rank_in_task)
        for r in model.task_summary.collect()
    }
    assert rows == {
        ("Oracle", "Build"): (2, 12.0, 6.0, 1),
        ("Oracle", "Test"): (1, 3.0, 3.0, 2),
        ("Oracle", "Meetings"): (1, 1.0, 1.0, 3),
        ("Portal", "Test"): (2, 6.0, 3.0, 1),
        ("Portal", "Meetings"): (1, 2.0, 2.0, 2),
    }


def test_worktype_summary(model):
    rows = {r.work_type: (r.associates, float(r.hours), r.hours_per_associate) for r in model.worktype_summary.collect()}
    assert rows == {"Build": (2, 12.0, 6.0), "Test": (3, 9.0, 3.0), "Meetings": (1, 1.0, 1.0)}


def test_task_hhi(model):
    rows = {r.task: (r.hhi, r.hhi_band) for r in model.task_hhi.collect()}
    assert rows == {"Oracle": (6015.625, "concentrated project"), "Portal": (6250.0, "concentrated project")}


def test_composites(model, fractional):
    task = as_dict(model.task_scores, "task", ("hours_hhi", "associate_hhi", "breadth_hhi", "composite_hhi"))
    assert task["Oracle"] == pytest.approx((4444.488889, 0, 10000, 5115.03))
    assert task["Portal"] == pytest.approx((1111.088889, 0, 0, 1840.27))
    wt = as_dict(model.worktype_scores, "work_type", ("hours_hhi", "associate_hhi", "breadth_hhi", "composite_hhi"))
    assert wt["Build"] == pytest.approx((2500, 0, 0, 833.33))
    assert wt["Test"] == pytest.approx((1406.25, 0, 10000, 3802.08))
    assert wt["Meetings"] == pytest.approx((156.25, 0, 10000, 3385.42))
    assert as_dict(fractional.task_scores, "task", "composite_hhi") == pytest.approx(
        {"Oracle": 5931.36, "Portal": 3410.58}
    )
    assert as_dict(fractional.worktype_scores, "work_type", "composite_hhi") == pytest.approx(
        {"Build": 1938.77, "Test": 4414.32, "Meetings": 3657.52}
    )


def test_skill_and_task_ranks(model):
    skills = {}
    for r in model.skills.orderBy("associate", "skill_rank").collect():
        skills.setdefault(r.associate, []).append((r.work_type, r.weighted_hours))
    assert skills["Ana"] == [("Build", pytest.approx(8333.30)), ("Test", pytest.approx(7604.16))]
    assert skills["Ben"] == [("Build", pytest.approx(34999.86)), ("Meetings", pytest.approx(3385.42))]
    assert skills["Cy"] == [("Test", pytest.approx(41822.88)), ("Meetings", pytest.approx(6770.84)), ("PTO et al", None)]
    assert skills["Dee"] == [("Test", pytest.approx(15208.32))]
    tasks = {}
    for r in model.task_ranks.orderBy("associate", "task_rank").collect():
        tasks.setdefault(r.associate, []).append((r.task, r.weighted_hours))
    assert tasks["Ana"] == [("Oracle", pytest.approx(51150.30)), ("Portal", pytest.approx(3680.54))]
    assert tasks["Ben"] == [("Oracle", pytest.approx(219946.29))]
    assert tasks["Cy"] == [("Portal", pytest.approx(18402.70)), ("Oracle", pytest.approx(15345.09)), ("Admin", None)]
    assert tasks["Dee"] == [("Portal", pytest.approx(7361.08))]


def test_remaining_hours(model):
    rows = {
        (r.associate, r.work_type): (float(r.recent_hours), r.recent_share, r.hours_to_go, r.weighted_hours_to_go)
        for r in model.remaining.collect()
    }
    assert rows == {
        ("Ana", "Build"): (4.0, 0.67, -4.0, -2.7),
        ("Ana", "Test"): (2.0, 0.33, 1.0, 0.3),
        ("Ben", "Build"): (2.0, 0.67, -36.0, -24.1),
        ("Ben", "Meetings"): (1.0, 0.33, 0.0, 0.0),
        ("Cy", "Test"): (11.0, 0.52, -8.0, -4.2),
        ("Cy", "Meetings"): (2.0, 0.10, -1.0, -0.1),
    }


def test_forecast(model):
    rows = {
        r.associate: (r.task_count, r.work_type_count, r.weighted_hours_to_go, r.weeks_until_free, r.status)
        for r in model.forecast.collect()
    }
    assert rows == {
        "Ana": (2, 2, -2.4, -0.1, "over allocated"),
        "Ben": (1, 2, -24.1, -0.6, "over allocated"),
        "Cy": (3, 2, -4.3, -0.1, "over allocated"),
    }


def test_staffing_chain(model):
    assert model.key_worktypes("%oracle%").count() == 3
    qualified = {(r.work_type, r.associate): r.skill_rank for r in model.qualified("%oracle%").collect()}
    assert qualified == {
        ("Build", "Ana"): 1,
        ("Build", "Ben"): 1,
        ("Test", "Cy"): 1,
        ("Test", "Dee"): 1,
        ("Test", "Ana"): 2,
        ("Meetings", "Ben"): 2,
        ("Meetings", "Cy"): 2,
    }
    available = {(r.work_type, r.associate) for r in model.available("%oracle%").collect()}
    assert available == {("Build", "Ana"), ("Build", "Ben"), ("Test", "Cy"), ("Meetings", "Ben"), ("Meetings", "Cy")}
    recommended = {(r.work_type, r.associate) for r in model.recommend("%oracle%").collect()}
    assert recommended == {("Build", "Ana"), ("Test", "Cy")}


def test_pattern_free_recommendations_agree(model):
    many = model.recommend_many(
        model.entries.sparkSession.createDataFrame([(1, "%oracle%"), (2, "%nothing%")], "request_id long, task_pattern string")
    )
    assert {(r.request_id, r.work_type, r.associate) for r in many.collect()} == {(1, "Build", "Ana"), (1, "Test", "Cy")}

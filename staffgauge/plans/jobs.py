"""Runnable jobs: each reads the input tables from a folder and returns one result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per name (``time_entries.parquet``, ``project_tasks.parquet``, ...), and
uses the default parameters of :class:`staffgauge.Config`.  Jobs whose result is a
stage of the analysis store it under the session's stage root.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgauge.config import DEFAULT, Config
from staffgauge.operators import assignment as asg
from staffgauge.operators import availability as av
from staffgauge.operators import concentration as cc
from staffgauge.operators import bookings as bk
from staffgauge.operators import graph as gr
from staffgauge.operators import quality as ql
from staffgauge.operators import reports as rp
from staffgauge.operators import requests as rq
from staffgauge.operators import roster as rs
from staffgauge.operators import expertise as ex
from staffgauge.operators import matching as mt
from staffgauge.operators import prepare as pr
from staffgauge.operators import summaries as sm
from staffgauge.plans.model import StaffingModel
from staffgauge.sources.stages import RunStore, StageStore, materialize_stage, new_version, stage_root
from staffgauge.sources.tables import read_table

# Task pattern used when a job is run without one.
DEFAULT_PATTERN = "%ledger%"


def entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "time_entries")


def lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "project_tasks")


def model(
    spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT, stored: bool = True, keep: Sequence[str] = ()
) -> StaffingModel:
    store = StageStore(spark) if stored else None
    return StaffingModel(entries(spark, tables_dir), lookup(spark, tables_dir), cfg, store, keep=keep)


# -- preparation ---------------------------------------------------------------
def run_preview_entries(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return pr.preview_entries(entries(spark, tables_dir), n)


def run_entries_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.entries_in_period(entries(spark, tables_dir))


def run_canonical_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.canonical_labels(pr.entries_in_period(entries(spark, tables_dir)))


def run_associate_last_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir, stored=False).last_entry


def run_clean_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).clean


def run_materialize_clean_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = model(spark, tables_dir, stored=False).clean
    return materialize_stage(clean, stage_root(spark) + "/materialized_clean_entries", ("associate", "work_type"))


# -- trimmed summaries -----------------------------------------------------------
def run_hours_cutoff(spark: SparkSession, tables_dir: str, by: str = "task") -> DataFrame:
    return sm.hours_cutoff(model(spark, tables_dir).clean, by, DEFAULT.p)


def run_hours_cutoff_by_work_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_hours_cutoff(spark, tables_dir, "work_type")


def run_approx_hours_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.approx_hours_cutoff(model(spark, tables_dir).clean, "task", DEFAULT.p)


def run_trim_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = model(spark, tables_dir).clean
    return sm.trim_outliers(clean, sm.hours_cutoff(clean, "task", DEFAULT.p), "task")


def run_trimmed_outlier_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = model(spark, tables_dir).clean
    return sm.trimmed_outlier_entries(clean, sm.hours_cutoff(clean, "task", DEFAULT.p))


def run_task_worktype_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).task_summary


def run_worktype_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).worktype_summary


def run_worktype_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.worktype_catalog(model(spark, tables_dir).clean)


# -- concentration -----------------------------------------------------------------
def run_task_worktype_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).shares


def run_task_hhi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).task_hhi


def run_task_composite_hhi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).task_scores


def run_worktype_composite_hhi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).worktype_scores


def run_task_profile_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store every profile-of-work stage; return the task composite scores."""
    m = model(spark, tables_dir)
    for stage in (m.task_summary, m.worktype_summary, m.shares, m.task_hhi, m.worktype_scores):
        stage.schema  # each property writes its stage when first read
    return m.task_scores


# -- expertise ---------------------------------------------------------------------
def run_associate_skill_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).skills


def run_associate_task_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).task_ranks


def run_skill_rank_by_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return ex.associate_skill_rank(m.clean, m.worktype_scores, rank_by="hours")


def run_task_rank_by_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return ex.associate_task_rank(m.clean, m.task_scores, rank_by="hours")


# -- availability ------------------------------------------------------------------
def run_recent_work_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).mix


def run_remaining_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).remaining


def run_associate_task_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).breadth


def run_availability_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).forecast


def run_forecast_by_task_worktype(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    grain = ("task", "work_type")
    mix = av.recent_work_mix(m.clean, grain)
    remaining = av.remaining_hours(m.clean, mix, m.task_summary, grain)
    return av.availability_forecast(remaining, m.breadth, m.cfg.hours_per_week)


def run_people_profile_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store skill ranks, task ranks and remaining hours; return the forecast."""
    m = model(spark, tables_dir)
    for stage in (m.skills, m.task_ranks, m.remaining):
        stage.schema
    return m.forecast


# -- staffing ----------------------------------------------------------------------
def run_task_key_worktypes(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return model(spark, tables_dir).key_worktypes(pattern)


def run_qualified_associates(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return model(spark, tables_dir).qualified(pattern)


def run_available_associates(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return model(spark, tables_dir).available(pattern)


def run_recommend_associates(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return model(spark, tables_dir).recommend(pattern)


def run_staff_task_end_to_end(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Raw tables to recommendations, storing every stage on the way."""
    m = model(spark, tables_dir)
    return m.recommend(pattern)


def run_qualified_with_task_experience(
    spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    m = model(spark, tables_dir)
    return mt.qualified_with_task_experience(m.qualified(pattern), m.task_ranks, pattern, m.cfg.top_n)


def run_recommend_fractional_shares(
    spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    return model(spark, tables_dir, DEFAULT.with_(share_mode="fractional")).recommend(pattern)


def run_staff_all_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations for every staffing request, profiles built once for all of them."""
    m = model(spark, tables_dir)
    requests = read_table(spark, tables_dir, "staffing_requests")
    result = m.recommend_many(requests)
    return m.store.write(
        result.repartition("request_id"), "staff_all_requests", keys=("request_id", "work_type", "associate")
    )


def stored_recommendations(
    entries: DataFrame, lookup: DataFrame, requests: DataFrame, cfg: Config = DEFAULT, root: str | None = None
) -> DataFrame:
    """Recommendations for ``requests``; profiles come from an earlier run if its inputs were the same."""
    spark = entries.sparkSession
    used = entries.select("associate", "task_date", "project", "work_type", "hours")
    m = StaffingModel(used, lookup, cfg, RunStore(spark, [used, lookup], repr(cfg), root))
    return m.recommend_many(requests)


def run_recommendation_changes(
    spark: SparkSession, tables_dir: str, as_of: str = "2018-06-01 00:00:00+00:00", root: str | None = None
) -> DataFrame:
    """How recommendations changed since a run with the entries logged before ``as_of``.

    The stored recommendations of that run are replaced by those of the new one.
    """
    logged, requests = entries(spark, tables_dir), read_table(spark, tables_dir, "staffing_requests")
    earlier = logged.where(F.col("logged_at") < F.lit(as_of).cast("timestamp"))
    published = StageStore(spark, root)
    before, now = (
        published.write(
            stored_recommendations(rows, lookup(spark, tables_dir), requests, root=root),
            "recommendations",
            keys=("request_id", "work_type", "associate"),
        )
        for rows in (earlier, logged)
    )
    return rq.recommendation_changes(before, now)


# -- data quality and roster -----------------------------------------------------------
def roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "associates")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staffing_requests")


def run_entry_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ql.entry_quality_report(entries(spark, tables_dir), lookup(spark, tables_dir))


def run_entry_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ql.entry_version_history(entries(spark, tables_dir))


def run_unmapped_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ql.unmapped_projects(entries(spark, tables_dir), lookup(spark, tables_dir))


def run_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ql.label_variants(entries(spark, tables_dir))


def run_late_entries_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ql.late_entries_report(entries(spark, tables_dir))


def run_validate_task_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ql.validate_task_lookup(lookup(spark, tables_dir))


def run_roster_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.roster_reconciliation(entries(spark, tables_dir), roster(spark, tables_dir))


def run_entries_outside_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.entries_outside_employment(entries(spark, tables_dir), roster(spark, tables_dir))


def run_roster_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.roster_integrity(roster(spark, tables_dir))


def run_team_hours_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.team_hours_rollup(model(spark, tables_dir).clean, roster(spark, tables_dir))


def run_department_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.department_availability(model(spark, tables_dir).forecast, roster(spark, tables_dir))


def run_weekly_hours_per_associate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.weekly_hours_per_associate(model(spark, tables_dir).clean, roster(spark, tables_dir))


def run_recommend_excluding_leavers(
    spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN, as_of=DEFAULT.end
) -> DataFrame:
    """Recommendations among people who have not left by ``as_of``."""
    m = model(spark, tables_dir)
    gone = rs.leavers(roster(spark, tables_dir), as_of)
    staying = m.qualified(pattern).join(gone, rs.name_key("associate") == F.col("_nk"), "left_anti")
    return mt.recommend_associates(mt.available_associates(staying, m.forecast), m.cfg.skip_types)


# -- reports --------------------------------------------------------------------------
# Whole span of the timesheets, for reports that are not limited to the analysis period.
WHOLE_SPAN = (dt.date(2017, 1, 2), dt.date(2018, 12, 28))


def run_monthly_task_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir, DEFAULT.with_period(*WHOLE_SPAN), stored=False)
    return rp.monthly_task_hours(m.clean)


def run_approx_associates_per_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir, DEFAULT.with_period(*WHOLE_SPAN), stored=False)
    return rp.approx_associates_per_task(m.clean)


def run_frequent_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.frequent_projects(entries(spark, tables_dir))


def run_sample_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.sample_entries(entries(spark, tables_dir))


def run_bench_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return rp.bench_list(m.forecast, m.skills)


def run_skill_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return rp.skill_coverage(m.skills, m.forecast, m.cfg.top_n)


def run_new_associates(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return rp.new_associates(m.entries, m.clean, m.cfg.end)


def run_period_task_comparison(
    spark: SparkSession,
    tables_dir: str,
    period_a=(DEFAULT.start, DEFAULT.end),
    period_b=(dt.date(2018, 7, 1), dt.date(2018, 12, 28)),
) -> DataFrame:
    sides = []
    for start, end in (period_a, period_b):
        m = model(spark, tables_dir, DEFAULT.with_period(start, end), stored=False)
        trimmed = sm.trim_outliers(m.clean, sm.hours_cutoff(m.clean, "task", m.cfg.p), "task")
        sides += [m.task_summary, trimmed]
    return rp.period_task_comparison(*sides)


def run_task_hhi_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task HHI per calendar quarter, the outlier cutoff taken within the quarter.

    A task in one quarter counts as a task of its own, so one pass serves all quarters.
    """
    m = model(spark, tables_dir, DEFAULT.with_period(*WHOLE_SPAN))
    quarter = F.trunc("task_date", "quarter").alias("quarter_start")
    by_quarter = m.clean.where(F.col("task").isNotNull()).withColumn("task", F.struct(quarter, "task"))
    hhi = cc.task_hhi(cc.task_worktype_shares(sm.task_worktype_summary(by_quarter, m.cfg.p)), m.cfg.bands)
    return hhi.select("task.quarter_start", "task.task", "hhi", "hhi_band")


def run_key_person_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return cc.key_person_dependency(sm.trim_outliers(m.clean, sm.hours_cutoff(m.clean, "task", m.cfg.p)))


def run_trimmed_hours_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.trimmed_hours_audit(model(spark, tables_dir).clean)


def run_leaver_handover(spark: SparkSession, tables_dir: str, as_of=DEFAULT.end) -> DataFrame:
    m = model(spark, tables_dir)
    return rs.leaver_handover(m.skills, m.forecast, roster(spark, tables_dir), as_of, m.cfg.top_n)


def run_project_mapping_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    known = lookup(spark, tables_dir)
    return ql.project_mapping_suggestions(ql.unmapped_projects(entries(spark, tables_dir), known), known)


def run_collaboration_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    stage_root(spark)
    return gr.collaboration_groups(model(spark, tables_dir).clean)


# -- requests -------------------------------------------------------------------------
def run_request_pattern_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.request_pattern_matches(requests(spark, tables_dir), model(spark, tables_dir).task_summary)


def run_request_demand_by_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = requests(spark, tables_dir)
    matches = rq.request_pattern_matches(reqs, model(spark, tables_dir).task_summary)
    return rq.request_demand_by_task(matches, reqs)


def run_request_assignment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff every original request at once, each person on at most one request."""
    stage_root(spark)
    m = model(spark, tables_dir)
    c = m.cfg
    teams = asg.request_teams(requests(spark, tables_dir), m.task_summary, c.skip_types)
    return asg.assignment_plan(teams, asg.team_candidates(teams, m.skills, m.forecast, c.top_n))


# -- bookings ---------------------------------------------------------------------------
def bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bookings")


def run_booked_vs_worked(
    spark: SparkSession, tables_dir: str, start=dt.date(2018, 7, 1), end=dt.date(2018, 12, 28)
) -> DataFrame:
    clean = model(spark, tables_dir, DEFAULT.with_period(start, end)).clean
    people, asks = roster(spark, tables_dir), requests(spark, tables_dir)
    return bk.booked_vs_worked(bookings(spark, tables_dir), people, asks, clean, start, end)


def run_booking_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.booking_conflicts(bookings(spark, tables_dir), roster(spark, tables_dir))


def run_weekly_capacity_plan(
    spark: SparkSession, tables_dir: str, first_week=dt.date(2018, 7, 2), weeks: int = 26
) -> DataFrame:
    return bk.weekly_capacity_plan(bookings(spark, tables_dir), roster(spark, tables_dir), first_week, weeks)


def run_staffing_outcome_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People booked on each request, and how many of them the model would have chosen."""
    stage_root(spark)
    m, asks = model(spark, tables_dir), requests(spark, tables_dir)
    teams = asg.request_teams(asks, m.task_summary, m.cfg.skip_types)
    planned = asg.assignment_plan(teams, asg.team_candidates(teams, m.skills, m.forecast, m.cfg.top_n))
    needed = rq.pattern_tasks(asks, m.task_summary).join(m.task_summary, "task").select("task_pattern", "work_type")
    needed = needed.join(m.worktype_summary, "work_type", "left_semi").distinct()
    skills = m.skills.where(F.col("skill_rank") <= m.cfg.top_n)
    return bk.staffing_outcome_review(
        asks, bookings(spark, tables_dir), roster(spark, tables_dir), needed, skills, m.recommend_many(asks), planned
    )


# -- loading and streams ----------------------------------------------------------------
def run_ingest_time_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    from staffgauge.sources.ingest import ingest_time_entries
    from staffgauge.sources.tables import table_path

    return ingest_time_entries(spark, table_path(tables_dir, "time_entries"), StageStore(spark)).accepted


def run_upsert_time_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole table, as one batch, into a fresh current-entries table."""
    from staffgauge.sources.stages import new_version
    from staffgauge.streaming.tables import VersionedTable
    from staffgauge.streaming.upsert import upsert_entries
    from staffgauge.sources.schemas import TIME_ENTRIES

    table = VersionedTable(spark, f"{stage_root(spark)}/current_entries/{new_version()}", TIME_ENTRIES)
    upsert_entries(table, entries(spark, tables_dir), 0)
    return table.read()


def _stream_job(name: str):
    from staffgauge.streaming import jobs as sj

    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        folders = sj.StreamFolders.fresh(spark, name)
        source = sj.table_source(tables_dir)
        job = getattr(sj, name)
        if name == "stream_task_worktype_hours":
            return job(spark, source, lookup(spark, tables_dir), folders)
        return job(spark, source, folders)

    run.__name__ = f"run_{name}"
    run.__doc__ = f"Run the {name.replace('_', ' ')} stream over the table's files until caught up."
    return run


run_stream_task_worktype_hours = _stream_job("stream_task_worktype_hours")
run_stream_weekly_hours_late_rows = _stream_job("stream_weekly_hours_late_rows")
run_stream_distinct_versions = _stream_job("stream_distinct_versions")
run_stream_current_entries = _stream_job("stream_current_entries")
run_stream_last_entry_per_associate = _stream_job("stream_last_entry_per_associate")
run_stream_overtime_alerts = _stream_job("stream_overtime_alerts")
run_stream_submissions_per_day = _stream_job("stream_submissions_per_day")
run_entries_stream_restart = _stream_job("entries_stream_restart")


# -- models over people ----------------------------------------------------------------
def run_similar_associates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from staffgauge.operators.similarity import similar_associates

    clean = model(spark, tables_dir).clean
    return similar_associates(clean, people=clean.select("associate").distinct().count())


def run_weekly_hours_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from staffgauge.operators.forecasting import weekly_hours, weekly_hours_forecast

    m = model(spark, tables_dir, DEFAULT.with_period(*WHOLE_SPAN))
    return weekly_hours_forecast(weekly_hours(m.clean))


def run_skill_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from staffgauge.operators.profiles import skill_profile_clusters

    return skill_profile_clusters(model(spark, tables_dir).clean)


def run_unusual_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    from staffgauge.operators.profiles import unusual_entries

    return unusual_entries(model(spark, tables_dir, keep=("entry_id",)).clean)


def run_maintained_cutoffs(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Cutoffs after each month's delivery; with ``path``, of months that are not stored there yet."""
    from staffgauge.streaming.cutoffs import maintained_cutoffs

    state = path or f"{stage_root(spark)}/maintained_cutoffs/{new_version()}"
    return maintained_cutoffs(entries(spark, tables_dir), lookup(spark, tables_dir), state)


def run_recommendations_as_asked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each staffing request would have been answered on its day."""
    from staffgauge.operators.as_asked import recommendations_as_asked

    return recommendations_as_asked(entries(spark, tables_dir), lookup(spark, tables_dir), requests(spark, tables_dir))


def run_missing_timesheet_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks for which people submitted nothing in time, from the entries as a stream."""
    from staffgauge.streaming.absences import missing_timesheet_alerts
    from staffgauge.streaming.jobs import StreamFolders, table_source

    folders = StreamFolders.fresh(spark, "missing_timesheet_alerts")
    return missing_timesheet_alerts(spark, table_source(tables_dir), roster(spark, tables_dir), folders)


def run_work_mix_changes(
    spark: SparkSession, tables_dir: str, start=dt.date(2017, 1, 2), end=dt.date(2018, 12, 28)
) -> DataFrame:
    from staffgauge.operators.changes import work_mix_changes

    return work_mix_changes(model(spark, tables_dir, DEFAULT.with_period(start, end)).clean)


def run_skill_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from staffgauge.operators.profiles import skill_bundles

    return skill_bundles(model(spark, tables_dir).skills)


def run_team_brokers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.team_brokers(model(spark, tables_dir).clean)


def run_people_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People on every department, task and span of time, from one stored summary for each month."""
    from staffgauge.operators.rollups import people_rollups, people_summaries

    clean = model(spark, tables_dir, DEFAULT.with_period(*WHOLE_SPAN), stored=False).clean
    return people_rollups(StageStore(spark).write(people_summaries(clean, roster(spark, tables_dir)), "people_summaries"))


def run_note_search(spark: SparkSession, tables_dir: str, query: str = "vendor rollback", top_n: int = 20) -> DataFrame:
    from staffgauge.operators.notes import NoteIndex

    return NoteIndex(entries(spark, tables_dir)).search(query, top_n)


def run_likely_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    from staffgauge.operators.suggestions import likely_skills

    return likely_skills(model(spark, tables_dir).clean)


def run_stream_booking_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and entries as two streams over their tables' files, until both are caught up."""
    from staffgauge.streaming.jobs import StreamFolders, table_source
    from staffgauge.streaming.starts import stream_booking_starts

    static = requests(spark, tables_dir), roster(spark, tables_dir), lookup(spark, tables_dir)
    folders = StreamFolders.fresh(spark, "stream_booking_starts")
    return stream_booking_starts(spark, table_source(tables_dir, "bookings"), table_source(tables_dir), *static, folders)

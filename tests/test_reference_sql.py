"""Each query against the reference SQL that states its result, run in DuckDB on the same tables."""

import os

import pytest

from staffgauge.operators import (
    availability,
    bookings,
    concentration,
    expertise,
    matching,
    notes,
    prepare,
    quality,
    reports,
    requests,
    roster,
    summaries,
)
from staffgauge.plans import jobs
from staffgauge.streaming import absences, cutoffs, starts
from staffgauge.streaming import jobs as streams
from staffgauge.testing import compare

CASES = [
    (jobs.run_entries_in_period, prepare.ENTRIES_IN_PERIOD_SQL),
    (jobs.run_canonical_labels, prepare.CANONICAL_LABELS_SQL),
    (jobs.run_associate_last_entry, prepare.ASSOCIATE_LAST_ENTRY_SQL),
    (jobs.run_clean_entries, prepare.CLEAN_ENTRIES_SQL),
    (jobs.run_materialize_clean_entries, prepare.CLEAN_ENTRIES_SQL),
    (jobs.run_booked_vs_worked, bookings.BOOKED_VS_WORKED_SQL),
    (jobs.run_weekly_capacity_plan, bookings.WEEKLY_CAPACITY_PLAN_SQL),
    (jobs.run_key_person_dependency, concentration.KEY_PERSON_DEPENDENCY_SQL),
    (jobs.run_trimmed_hours_audit, summaries.TRIMMED_HOURS_AUDIT_SQL),
    (jobs.run_hours_cutoff, summaries.HOURS_CUTOFF_SQL),
    (jobs.run_maintained_cutoffs, cutoffs.MAINTAINED_CUTOFFS_SQL),
    (jobs.run_missing_timesheet_alerts, absences.MISSING_TIMESHEET_ALERTS_SQL),
    (jobs.run_stream_booking_starts, starts.STREAM_BOOKING_STARTS_SQL),
    (jobs.run_note_search, notes.NOTE_SEARCH_SQL),
    (jobs.run_trim_outliers, summaries.TRIM_OUTLIERS_SQL),
    (jobs.run_trimmed_outlier_entries, summaries.TRIMMED_OUTLIER_ENTRIES_SQL),
    (jobs.run_task_worktype_summary, summaries.TASK_WORKTYPE_SUMMARY_SQL),
    (jobs.run_worktype_summary, summaries.WORKTYPE_SUMMARY_SQL),
    (jobs.run_worktype_catalog, summaries.WORKTYPE_CATALOG_SQL),
    (jobs.run_task_worktype_shares, concentration.TASK_WORKTYPE_SHARES_SQL),
    (jobs.run_task_hhi, concentration.TASK_HHI_SQL),
    (jobs.run_task_composite_hhi, concentration.TASK_COMPOSITE_HHI_SQL),
    (jobs.run_task_profile_build, concentration.TASK_COMPOSITE_HHI_SQL),
    (jobs.run_worktype_composite_hhi, concentration.WORKTYPE_COMPOSITE_HHI_SQL),
    (jobs.run_associate_skill_rank, expertise.ASSOCIATE_SKILL_RANK_SQL),
    (jobs.run_associate_task_rank, expertise.ASSOCIATE_TASK_RANK_SQL),
    (jobs.run_skill_rank_by_hours, expertise.SKILL_RANK_BY_HOURS_SQL),
    (jobs.run_task_rank_by_hours, expertise.TASK_RANK_BY_HOURS_SQL),
    (jobs.run_recent_work_mix, availability.RECENT_WORK_MIX_SQL),
    (jobs.run_remaining_hours, availability.REMAINING_HOURS_SQL),
    (jobs.run_associate_task_breadth, availability.ASSOCIATE_TASK_BREADTH_SQL),
    (jobs.run_availability_forecast, availability.AVAILABILITY_FORECAST_SQL),
    (jobs.run_people_profile_build, availability.AVAILABILITY_FORECAST_SQL),
    (jobs.run_forecast_by_task_worktype, availability.FORECAST_BY_TASK_WORKTYPE_SQL),
    (jobs.run_task_key_worktypes, matching.TASK_KEY_WORKTYPES_SQL),
    (jobs.run_qualified_associates, matching.QUALIFIED_ASSOCIATES_SQL),
    (jobs.run_available_associates, matching.AVAILABLE_ASSOCIATES_SQL),
    (jobs.run_recommend_associates, matching.RECOMMEND_ASSOCIATES_SQL),
    (jobs.run_staff_task_end_to_end, matching.RECOMMEND_ASSOCIATES_SQL),
    (jobs.run_qualified_with_task_experience, matching.QUALIFIED_WITH_TASK_EXPERIENCE_SQL),
    (jobs.run_recommend_fractional_shares, matching.RECOMMEND_FRACTIONAL_SHARES_SQL),
    (jobs.run_recommend_excluding_leavers, matching.RECOMMEND_EXCLUDING_LEAVERS_SQL),
    (jobs.run_entry_quality_report, quality.ENTRY_QUALITY_REPORT_SQL),
    (jobs.run_entry_version_history, quality.ENTRY_VERSION_HISTORY_SQL),
    (jobs.run_unmapped_projects, quality.UNMAPPED_PROJECTS_SQL),
    (jobs.run_label_variants, quality.LABEL_VARIANTS_SQL),
    (jobs.run_late_entries_report, quality.LATE_ENTRIES_REPORT_SQL),
    (jobs.run_validate_task_lookup, quality.VALIDATE_TASK_LOOKUP_SQL),
    (jobs.run_roster_reconciliation, roster.ROSTER_RECONCILIATION_SQL),
    (jobs.run_entries_outside_employment, roster.ENTRIES_OUTSIDE_EMPLOYMENT_SQL),
    (jobs.run_roster_integrity, roster.ROSTER_INTEGRITY_SQL),
    (jobs.run_team_hours_rollup, roster.TEAM_HOURS_ROLLUP_SQL),
    (jobs.run_department_availability, roster.DEPARTMENT_AVAILABILITY_SQL),
    (jobs.run_weekly_hours_per_associate, roster.WEEKLY_HOURS_PER_ASSOCIATE_SQL),
    (jobs.run_monthly_task_hours, reports.MONTHLY_TASK_HOURS_SQL),
    (jobs.run_frequent_projects, reports.FREQUENT_PROJECTS_SQL),
    (jobs.run_bench_list, reports.BENCH_LIST_SQL),
    (jobs.run_skill_coverage, reports.SKILL_COVERAGE_SQL),
    (jobs.run_new_associates, reports.NEW_ASSOCIATES_SQL),
    (jobs.run_request_pattern_matches, requests.REQUEST_PATTERN_MATCHES_SQL),
    (jobs.run_request_demand_by_task, requests.REQUEST_DEMAND_BY_TASK_SQL),
    (jobs.run_stream_task_worktype_hours, streams.STREAM_TASK_WORKTYPE_HOURS_SQL),
    (jobs.run_stream_weekly_hours_late_rows, streams.STREAM_WEEKLY_HOURS_LATE_ROWS_SQL),
    (jobs.run_stream_distinct_versions, streams.STREAM_DISTINCT_VERSIONS_SQL),
    (jobs.run_stream_current_entries, streams.CURRENT_ENTRIES_SQL),
    (jobs.run_upsert_time_entries, streams.CURRENT_ENTRIES_SQL),
    (jobs.run_stream_last_entry_per_associate, streams.STREAM_LAST_ENTRY_PER_ASSOCIATE_SQL),
    (jobs.run_stream_submissions_per_day, streams.STREAM_SUBMISSIONS_PER_DAY_SQL),
    (jobs.run_entries_stream_restart, streams.ALL_ENTRIES_SQL),
    (jobs.run_ingest_time_entries, streams.ACCEPTED_ENTRIES_SQL),
]

SCALES = os.environ.get("TEST_SCALES", "sf0.001").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_query_matches_reference_sql(spark, data_root, scale, job, sql):
    tables = os.path.join(data_root, scale)
    assert compare(job(spark, tables), tables, sql) is None

"""Plan checks: filters reach the scan, no Python in the hot path, cross joins only against one row."""

import os

import pytest

from staffgauge.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_period_filter_reaches_scan(spark, tables):
    text = plan_text(jobs.run_entries_in_period(spark, tables))
    assert "PushedFilters" in text and "task_date" in text.split("PushedFilters")[1][:300]


def test_scan_reads_only_needed_columns(spark, tables):
    text = plan_text(jobs.run_entries_in_period(spark, tables))
    read_schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "note" not in read_schema and "logged_at" not in read_schema


def test_core_chain_has_no_python_udf(spark, tables):
    m = jobs.model(spark, tables, stored=False)
    for df in (m.task_scores, m.worktype_scores, m.forecast, m.recommend("%ledger%")):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_cross_joins_only_against_one_row(spark, tables):
    m = jobs.model(spark, tables, stored=False)
    for df in (m.task_scores, m.worktype_scores):
        text = plan_text(df)
        assert "CartesianProduct" not in text

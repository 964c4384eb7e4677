"""Results that follow entries as they arrive, against full runs on what was known each time."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from staffgauge.operators.summaries import hours_cutoff
from staffgauge.plans.model import StaffingModel
from staffgauge.sources.schemas import TIME_ENTRIES
from staffgauge.streaming.cutoffs import CutoffKeeper, maintained_cutoffs
from staffgauge.streaming.upsert import latest_versions
from staffgauge.testing import normalise

LOOKUP = "task_type string, task string"
PROJECTS = [("Ledger Core", "Ledger"), ("Web", "Portal"), ("Web", "Portal"), ("Loose ", None), ("Desk", "ledger")]


def at(month, day, hour=12):
    return dt.datetime(2018, month, day, hour, tzinfo=dt.timezone.utc)


def entry(i, hours, logged, project="Web", who="Ann", kind="Build", day=dt.date(2018, 3, 5)):
    """A made-up time entry."""
    return (i, who, day, project, kind, None if hours is None else Decimal(str(hours)), logged, "web", None)


def table(spark, rows):
    return spark.createDataFrame(rows, TIME_ENTRIES)


def made_up_entries(n, seed):
    rng, rows = random.Random(seed), []
    for i in range(n):
        day = dt.date(2018, 3, 1) + dt.timedelta(days=rng.randrange(110))
        logged = dt.datetime.combine(day, dt.time(9), dt.timezone.utc) + dt.timedelta(days=rng.choice([1, 1, 2, 20]))
        row = [i, rng.choice(["Ann", "ann ", "Ben", "BEN", "Cy", None]), day, rng.choice(["Web", "*Ledger Core", "Desk", "loose", "None"]),
               rng.choice(["Build", "build", "Test*", "xPTO", "xTrivial", None]), rng.choice([None, 0, -1, 1, 2.5, 8, 8, 40]), logged]
        rows.append(entry(i, row[5], logged, row[3], row[1], row[4], day))
        if rng.random() < 0.2:  # a later correction
            rows.append(entry(i, rng.choice([None, 0, 3, 7]), logged + dt.timedelta(days=rng.choice([1, 40])), row[3], row[1], row[4], day))
    return rows + rng.sample(rows, 5)


def test_cutoffs_take_back_corrected_hours(spark, scratch):
    lookup = spark.createDataFrame(PROJECTS[:1], LOOKUP)
    keeper = CutoffKeeper(lookup, scratch)
    own = {"project": "Ledger Core"}
    march = [entry(1, 10, at(3, 6), **own), entry(2, 20, at(3, 6), **own), entry(2, 20, at(3, 6), **own), entry(3, None, at(3, 7), **own)]
    april = [entry(2, None, at(4, 1), **own), entry(1, 99, at(3, 1), **own)]  # the second is older than what is known
    may = [entry(1, 4, at(5, 1), **own, kind="xTrivial"), entry(9, 5, at(5, 2), "Web")]
    for month, rows in ((3, march), (4, april), (4, march), (5, may)):
        keeper.deliver(table(spark, rows), dt.date(2018, month, 1))
    found = {(r.delivery.month, r.task): (r.entries, r.cutoff) for r in keeper.cutoffs().collect()}
    assert found == {(3, "Ledger"): (2, pytest.approx(19.9)), (4, "Ledger"): (1, 10.0), (5, "Ledger"): (0, None)}


def test_cutoffs_equal_full_runs_after_each_month(spark, scratch):
    rows, lookup = table(spark, made_up_entries(250, 1)).persist(), spark.createDataFrame(PROJECTS, LOOKUP)
    found = maintained_cutoffs(rows, lookup, scratch).collect()
    for first in sorted({r.delivery for r in found}):
        end = (first + dt.timedelta(days=32)).replace(day=1)
        known = latest_versions(rows.where(F.col("logged_at") < dt.datetime(end.year, end.month, 1, tzinfo=dt.timezone.utc)))
        want = hours_cutoff(StaffingModel(known, lookup).clean, "task").collect()
        assert normalise([(r.task, r.cutoff) for r in found if r.delivery == first]) == normalise([tuple(r) for r in want])
    again = maintained_cutoffs(rows, lookup, scratch).collect()
    assert normalise([tuple(r) for r in again]) == normalise([tuple(r) for r in found])


def test_stored_entries_that_a_delivery_leaves_alone_are_not_shuffled(spark, scratch, monkeypatch):
    plans, lookup = [], spark.createDataFrame(PROJECTS[:1], LOOKUP)
    table(spark, made_up_entries(300, 5)).write.parquet(f"{scratch}/all")
    stored, keeper = spark.read.schema(TIME_ENTRIES).parquet(f"{scratch}/all"), CutoffKeeper(lookup, f"{scratch}/state")
    apply = keeper.entries.apply

    def plan(df):
        return df.select("*")._jdf.queryExecution().optimizedPlan().toString()

    monkeypatch.setattr(keeper.entries, "apply", lambda df, *args: plans.append(plan(df)) or apply(df, *args))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        for month in (3, 4):
            keeper.deliver(stored.where(F.month("logged_at") == month), dt.date(2018, month, 1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "might_contain" in plans[1].lower() or "mightcontain" in plans[1].lower()


def test_a_delivery_that_broke_off_is_completed(spark, scratch, monkeypatch):
    rows, keeper = table(spark, [entry(1, 10, at(3, 6)), entry(2, 4, at(3, 6))]), CutoffKeeper(spark.createDataFrame(PROJECTS, LOOKUP), scratch)

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(keeper.histograms, "write", stop)
        with pytest.raises(OSError, match="stopped"):
            keeper.deliver(rows, dt.date(2018, 3, 1))
    keeper.deliver(rows, dt.date(2018, 3, 1))
    assert [(r.task, r.entries) for r in keeper.cutoffs().collect()] == [("Portal", 4)]

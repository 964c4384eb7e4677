"""Profiles that later runs reuse, and what changed between two runs.  All rows are made up for the tests."""

import os
from pyspark.sql import functions as F

from staffgauge.config import DEFAULT
from staffgauge.operators.requests import recommendation_changes
from staffgauge.plans import jobs
from staffgauge.plans.model import StaffingModel
from staffgauge.sources.stages import RunStore, StageStore, content_key, materialize_stage
from tests.fixtures import GOLDEN_ENTRIES, entries_df, lookup_df

RECOMMENDED = "request_id long, work_type string, associate string, weeks_until_free double"


def test_changes_between_two_runs(spark):
    before = [(1, "Build", "Ana", 2.0), (1, "Build", "Ben", 1.0), (1, "Test", "Cy", None), (2, "Build", "Ana", 0.0)]
    now = [(1, "build ", "ANA", 3.5), (1, "Test", "Cy", 4.0), (1, "Test", "Dee", None)]
    got = recommendation_changes(spark.createDataFrame(before, RECOMMENDED), spark.createDataFrame(now, RECOMMENDED))
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, "Build", "Ben", "dropped", 1.0, None),
        (1, "Test", "Cy", "kept", None, 4.0),
        (1, "Test", "Dee", "added", None, None),
        (1, "build ", "ANA", "kept", 2.0, 3.5),
        (2, "Build", "Ana", "dropped", 0.0, None),
    ]
    none = spark.createDataFrame([], RECOMMENDED)
    assert recommendation_changes(none, none).count() == 0


def test_content_key_follows_rows_and_settings(spark):
    entries = entries_df(spark, GOLDEN_ENTRIES)
    key = content_key([entries])
    assert content_key([entries.repartition(5)]) == key
    others = [
        content_key([entries], "other settings"),
        content_key([entries_df(spark, GOLDEN_ENTRIES[1:])]),
        content_key([entries.union(entries.limit(1))]),
        content_key([entries.withColumn("hours", F.when(F.col("associate") != "Cy", F.col("hours")))]),
        content_key([entries.limit(0)]),
    ]
    assert len({key, *others}) == 6
    swapped = [spark.createDataFrame([row], "a string, b string") for row in (("x", None), (None, "x"))]
    assert content_key(swapped[:1]) != content_key(swapped[1:])


def test_a_later_run_reads_the_profiles_of_unchanged_entries(spark, scratch):
    def run(rows):
        entries, lookup = entries_df(spark, rows), lookup_df(spark)
        store = RunStore(spark, [entries, lookup], repr(DEFAULT), scratch)
        forecast = StaffingModel(entries, lookup, DEFAULT, store).forecast
        return sorted(map(tuple, forecast.collect()), key=str), store.written

    first, built = run(GOLDEN_ENTRIES)
    again, rebuilt = run(GOLDEN_ENTRIES[::-1])
    assert built and not rebuilt and again == first
    changed, built = run([*GOLDEN_ENTRIES, ("Eve", "2018-06-20", "Web Portal", "Test", 7)])
    assert built and changed != first


def test_nothing_changes_without_new_entries(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    same = jobs.run_recommendation_changes(spark, tables, "2100-01-01 00:00:00+00:00", root=scratch)
    assert same.count() > 0
    assert same.where("change != 'kept' or not weeks_before <=> weeks_now").count() == 0
    now = jobs.run_staff_all_requests(spark, tables).select("request_id", "work_type", "associate")
    since = jobs.run_recommendation_changes(spark, tables, root=scratch)
    found = since.where("change != 'dropped'").select(now.columns)
    assert since.where("change != 'kept'").count() > 0
    assert found.exceptAll(now).count() == now.exceptAll(found).count() == 0


def test_replaced_stages_do_not_pile_up(spark, scratch):
    path = f"{scratch}/stage"
    foreign = f"{path}/v00000000000000000001-other"  # as another run would have left it
    spark.range(7).write.parquet(foreign)
    before = None
    for n in range(1, 6):
        now = materialize_stage(spark.range(n), path, ("id",))
        assert now.count() == n
        assert before is None or before.count() == n - 1
        before = now
    versions = sorted(os.listdir(path))
    assert len(versions) == 3 and foreign.endswith(versions[0])
    assert StageStore(spark, scratch).read("stage").count() == 5


def test_sorted_stages_are_written_in_small_parts(spark, scratch, monkeypatch):
    from staffgauge.sources import stages

    rows = spark.range(40_000).selectExpr("id", "sha2(string(id), 256) as text").coalesce(1)
    rows.write.option("parquet.block.size", 100_000).option("parquet.page.size", 10_000).parquet(f"{scratch}/rows")
    monkeypatch.setattr(stages, "SORTED_BYTES", 400_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    stored = stages.StageStore(spark, f"{scratch}/stages").write(spark.read.parquet(f"{scratch}/rows"), "rows", keys=("id",))
    assert len(stored.inputFiles()) > 5
    assert stored.count() == 40_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before

"""People per department and task, note search, booking starts and likely skills, on made-up rows."""

import datetime as dt
import math
import os
import random
from collections import Counter

import pytest

from staffgauge.operators.notes import NoteIndex
from staffgauge.operators.rollups import EXACT_PEOPLE_ROLLUPS_SQL, people_rollups, people_summaries
from staffgauge.operators.suggestions import likely_skills
from staffgauge.plans import jobs
from staffgauge.sources.schemas import BOOKINGS, TIME_ENTRIES
from staffgauge.streaming.jobs import StreamFolders
from staffgauge.streaming.starts import stream_booking_starts
from staffgauge.testing import duckdb_rows


# -- people per department, task and span ------------------------------------------------
def test_people_count_once_in_coarser_rows(spark):
    jan, feb = dt.date(2018, 1, 31), dt.date(2018, 2, 1)
    clean = spark.createDataFrame(
        [("Ann", "Web", jan), ("Ann", "Web", feb), ("ann ", None, feb), ("Bo", "Web", feb), ("Bo", "Web", feb), ("Cy", "Web", jan)],
        "associate string, task string, task_date date",
    )
    roster = spark.createDataFrame([(2, "ANN", "Tax"), (1, "Ann", "IT"), (3, "Bo", None)], "associate_id int, name string, department string")
    found = {tuple(r)[:6]: r.associates_est for r in people_rollups(people_summaries(clean, roster)).collect()}
    year = dt.date(2018, 1, 1)
    assert found[False, "IT", False, "Web", 1, dt.date(2018, 2, 1)] == 1
    assert found[False, "IT", False, "Web", 12, year] == 1
    assert found[False, None, False, "Web", 3, year] == 2
    assert found[True, None, False, "Web", 3, year] == 3
    assert found[True, None, False, None, 12, year] == 1
    assert found[False, "IT", True, None, 12, year] == 2  # two spellings are two names here
    assert len(found) == len(people_rollups(people_summaries(clean, roster)).collect())


def test_estimates_are_close_to_exact_numbers(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    found = {tuple(r)[:6]: r.associates_est for r in jobs.run_people_rollups(spark, tables).collect()}
    exact = {r[:6]: r[6] for r in duckdb_rows(tables, EXACT_PEOPLE_ROLLUPS_SQL)[1]}
    assert found.keys() == exact.keys()
    close = sum(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
    assert close >= 0.95 * len(exact)


# -- note search -------------------------------------------------------------------------
def noted(spark, notes):
    rows = [(i, who, None, None, None, None, dt.datetime(2018, 1, 1), "web", note) for i, who, note in notes]
    return spark.createDataFrame(rows, TIME_ENTRIES)


def test_search_equals_scoring_every_note(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["Disk", "full", "réseau", "42", "ok"], k=rng.randint(1, 9))) for _ in range(60)]
    entries = noted(spark, [(i % 50, f"p{i % 7}", t) for i, t in enumerate(texts * 2)] + [(99, None, "..."), (99, None, None), (98, None, "")])
    docs = {t: t.lower().split() for t in texts}
    mean = sum(map(len, docs.values())) / len(docs)

    def score(words):
        total = 0
        for w in ("disk", "réseau"):
            n, f = sum(w in d for d in docs.values()), words.count(w)
            total += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))
        return round(total, 6)

    want = sorted(((-score(d), t) for t, d in docs.items() if score(d)), key=lambda x: (x[0], x[1].encode()))[:20]
    index = NoteIndex(entries)
    found = index.search("RÉSEAU, disk! disk").collect()
    assert [(r.rank, r.note) for r in found] == [(i, t) for i, (_, t) in enumerate(want, 1)]
    assert [r.score for r in found] == pytest.approx([-s for s, _ in want], abs=2e-6)
    for r in found:
        uses = [i for i, t in enumerate(texts * 2) if t == r.note]
        assert r.entries == len({i % 50 for i in uses})
        assert r.associates == sorted({f"p{i % 7}" for i in uses})
    assert NoteIndex(entries).postings.inputFiles() == index.postings.inputFiles()  # built once


@pytest.mark.parametrize("query", ["", "?!", "missing"])
def test_search_without_hits(spark, query):
    assert NoteIndex(noted(spark, [(1, "Ann", "disk full")])).search(query).collect() == []
    assert NoteIndex(noted(spark, [])).search(query).collect() == []


# -- booking starts ------------------------------------------------------------------------
def test_starts_do_not_depend_on_order_or_restarts(spark, scratch):
    day, at = lambda d: dt.date(2018, 7, d), lambda d: dt.datetime(2018, 7, d, tzinfo=dt.timezone.utc)
    bookings = [
        (1, 1, 10, day(2), None, None, "confirmed"),
        (2, 1, 10, day(16), day(1), None, "tentative"),
        (3, 2, 10, day(2), None, None, "cancelled"),
        (4, 77, 10, day(2), None, None, "confirmed"),  # unknown request
        (5, 1, 66, day(2), None, None, "confirmed"),  # unknown person
        (6, None, 11, day(2), None, None, "confirmed"),
        (7, 1, 11, day(2), None, None, "confirmed"),
    ]
    entries = [
        (1, " ANN", day(15), "*Web Portal", "Build", None, at(16), "web", None),  # the last day that counts
        (2, "Ann", day(16), "Web Portal", "Build", None, at(17), "web", None),
        (3, "Ann", day(3), "Web Portal", "xTrivial", None, at(4), "web", None),
        (4, "Ann", day(3), "Oracle", "Build", None, at(4), "web", None),
        (5, "Bo", day(16), "Web Portal", "Build", None, at(16), "web", None),  # one day too late
        (6, "Ann", day(17), "Web Portal", "Build", None, at(16), "web", None),
        (7, None, day(3), "Web Portal", "Build", None, at(4), "web", None),
    ]
    asks = spark.createDataFrame([(1, "%PORT%"), (2, "%")], "request_id long, task_pattern string")
    people = spark.createDataFrame([(10, "Ann"), (11, "Bo")], "associate_id long, name string")
    tasks = spark.createDataFrame([("web portal ", "Portal"), ("Web Portal", "Portal"), ("Oracle", "DB")], "task_type string, task string")
    want = {1: (day(15), 16), 2: (day(16), 16), 7: (None, None)}
    for name, step in (("ahead", 1), ("back", -1)):
        base = f"{scratch}/{name}"
        folders = StreamFolders(f"{base}/checkpoint", f"{base}/sink")
        for i, (b, e) in enumerate([(bookings[::step][:3], entries[::step][:4]), (bookings[::step][2:], entries[::step][3:]), ([], [])]):
            spark.createDataFrame(b, BOOKINGS).coalesce(1).write.parquet(f"{base}/b/drop={i}")
            spark.createDataFrame(e, TIME_ENTRIES).coalesce(1).write.parquet(f"{base}/e/drop={i}")
            found = stream_booking_starts(spark, f"{base}/b/*", f"{base}/e/*", asks, people, tasks, folders)
        rows = found.collect()
        assert {r.booking_id: (r.first_worked, r.first_logged_at and r.first_logged_at.day) for r in rows} == want
        assert len(rows) == len(want)


# -- likely skills --------------------------------------------------------------------------
def test_hidden_skills_of_newcomers_are_found(spark):
    """People of two trades; newcomers have logged two of their trade's five skills only."""
    rng, rows = random.Random(3), []
    trades = ["Cut", "Drill", "Mill", "Turn", "Weld"], ["Audit", "Bill", "Count", "File", "Pay"]
    for i in range(80):
        rows += [(f"old{i:02}", kind, rng.uniform(20, 200)) for kind in rng.sample(trades[i % 2], 4)]
    for i in range(10):
        rows += [(f"new{i}", kind, 10.0) for kind in rng.sample(trades[i % 2], 2)]
    rows += [(f"new{i}", "Meetings", 50.0) for i in range(10)] + [("idle", "Cut", -1.0), ("idle", "Pay", None)]
    found = likely_skills(spark.createDataFrame(rows, "associate string, work_type string, hours double"), top=3).collect()
    hits = Counter(r.work_type in trades[int(r.associate[3:]) % 2] for r in found if r.associate.startswith("new"))
    assert hits.total() == 30 and hits[True] >= 27
    held = {(who, kind) for who, kind, hours in rows if hours and hours > 0}
    assert not held & {(r.associate, r.work_type) for r in found}
    assert {r.associate for r in found} == {who for who, _ in held}


def test_no_entries_suggest_nothing(spark):
    assert likely_skills(spark.createDataFrame([], "associate string, work_type string, hours double")).count() == 0

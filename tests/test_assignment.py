"""The plan that staffs all requests at once.  All requests and people are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from staffgauge.operators import assignment as asg
from staffgauge.plans import jobs

TEAM_SCHEMA = "request_id bigint, priority string, needed_by date, requested_at timestamp, headcount int, team string"
CANDIDATE_SCHEMA = "team string, associate string, work_type string, skill_rank int, weeks_until_free double"
T0 = dt.datetime(2018, 6, 1, 9, 0)
D1 = dt.date(2018, 7, 1)
LEVELS = {p: i for i, p in enumerate(asg.PRIORITY_ORDER)}


def plan(spark, asks, lists):
    turn = asg.serving_order(F.col("priority"), F.col("needed_by"), F.col("requested_at"), F.col("request_id"))
    pref = asg.candidate_preference(F.col("skill_rank"), F.col("weeks_until_free"), F.col("associate"))
    teams = spark.createDataFrame(asks, TEAM_SCHEMA).withColumn("turn", turn)
    people = spark.createDataFrame(lists, CANDIDATE_SCHEMA).withColumn("pref", pref)
    return [(r.request_id, r.pick, r.associate) for r in asg.assignment_plan(teams, people, spread=4).collect()]


def check_laws(placed, asks, lists):
    """Nobody twice, nobody unsuited, no request too full, none short while someone better placed there is not."""
    suits = {(team, who) for team, who, *_ in lists}
    requests = {a[0]: a for a in asks}
    seat = {who: LEVELS.get(requests[rid][1], len(LEVELS)) for rid, _, who in placed}
    assert len(seat) == len(placed)
    for rid, priority, _, _, headcount, team in asks:
        own = [who for r, _, who in placed if r == rid]
        assert all((team, who) in suits for who in own)
        assert sorted(pick for r, pick, _ in placed if r == rid) == list(range(1, len(own) + 1))
        assert len(own) <= max(headcount or 0, 0)
        if len(own) < (headcount or 0):
            level = LEVELS.get(priority, len(LEVELS))
            assert all(seat.get(who, 9) <= level for t, who in suits if t == team)


def test_priority_then_date_decide_who_gets_the_shared_person(spark):
    asks = [
        (1, "low", D1, T0, 1, "build"),
        (2, "high", None, T0, 1, "build"),
        (3, "high", D1, T0 + dt.timedelta(hours=1), 2, "build"),
        (4, None, D1, T0, 1, "build"),
    ]
    lists = [("build", who, "Build", rank, 1.0) for rank, who in enumerate(["Ann", "Bo", "Cy", "Di"], 1)]
    assert sorted(plan(spark, asks, lists)) == [(1, 1, "Di"), (2, 1, "Cy"), (3, 1, "Ann"), (3, 2, "Bo")]


def test_ties_on_rank_go_to_more_free_weeks_then_name(spark):
    lists = [("b", "Zed", "Build", 1, 9.0), ("b", "Bea", "Build", 1, 2.0), ("b", "Amy", "Build", 1, 2.0)]
    assert sorted(plan(spark, [(1, "normal", D1, T0, 2, "b")], lists)) == [(1, 1, "Zed"), (1, 2, "Amy")]


def test_people_go_where_they_rank_best_and_the_rest_move_on(spark):
    asks = [(1, "high", D1, T0, 1, "a"), (2, "high", D1, T0, 2, "b")]
    lists = [("a", "Ann", "A", 1, 1.0), ("b", "Ann", "B", 2, 1.0), ("a", "Bo", "A", 2, 1.0), ("b", "Bo", "B", 3, 1.0)]
    assert sorted(plan(spark, asks, lists)) == [(1, 1, "Ann"), (2, 1, "Bo")]


def test_requests_for_nobody_get_nobody(spark):
    asks = [(1, "high", D1, T0, 0, "a"), (2, "high", D1, T0, None, "a"), (3, "low", D1, T0, 5, "a")]
    assert plan(spark, asks, [("a", "Ann", "A", 1, 1.0)]) == [(3, 1, "Ann")]
    assert plan(spark, asks[:2], [("a", "Ann", "A", 1, 1.0)]) == []


def test_laws_hold_on_random_requests(spark):
    rng = random.Random(11)
    people = [f"p{i:02d}" for i in range(30)]
    for _ in range(3):
        lists = []
        for team in "abcd":
            # a few people are wanted by every team
            for who in sorted(set(people[:3]) | set(rng.sample(people, rng.randint(2, 12)))):
                lists.append((team, who, "W", rng.randint(1, 3), float(rng.randint(0, 3))))
        asks = [
            (rid, rng.choice(["high", "normal", "low", None]), rng.choice([None, D1]), T0, rng.randint(0, 4), rng.choice("abcd"))
            for rid in range(1, 14)
        ]
        check_laws(plan(spark, asks, lists), asks, lists)


def test_plan_over_tables_keeps_every_law(spark, data_root):
    tables = f"{data_root}/sf0.01"
    m = jobs.model(spark, tables)
    requests = jobs.requests(spark, tables)
    teams = asg.request_teams(requests, m.task_summary)
    people = asg.team_candidates(teams, m.skills, m.forecast)
    planned = asg.assignment_plan(teams, people)
    asks = [(r.request_id, r.priority, None, None, r.headcount, r.team) for r in teams.collect()]
    check_laws([(r.request_id, r.pick, r.associate) for r in planned.collect()], asks, [tuple(r) for r in people.select("team", "associate").collect()])
    cover = asg.assignment_coverage(requests, planned).collect()
    assert sum(c.assigned for c in cover) == planned.count() > 0
    assert all(c.missing >= 0 for c in cover)

"""Scores of people who connect tasks, against walking step by step on a made-up graph."""

import random

import pytest

from staffgauge.operators.graph import team_brokers


def test_scores_are_those_of_a_long_walk(spark):
    rng = random.Random(2)
    links = {(f"p{i}", f"t{t}") for i in range(30) for t in rng.sample(range(6), rng.randint(1, 3))} | {("alone", "own")}
    rows = [*links, *rng.sample(sorted(links), 9), ("p1", None), ("nobody", None)]
    found = {r.associate: (r.tasks, r.score) for r in team_brokers(spark.createDataFrame(rows, "associate string, task string")).collect()}
    people, tasks = sorted({p for p, _ in links}), sorted({t for _, t in links})
    own = {p: [t for q, t in links if q == p] for p in people}
    on = {t: [p for p, u in links if u == t] for t in tasks}
    score = dict.fromkeys(people, 1 / len(people))
    for _ in range(400):
        task = {t: sum(score[p] / len(own[p]) for p in on[t]) for t in tasks}
        score = {p: 0.15 / len(people) + 0.85 * sum(task[t] / len(on[t]) for t in own[p]) for p in people}
    assert found == {p: (len(own[p]), pytest.approx(score[p], abs=1e-12)) for p in people}
    assert sum(s for _, s in found.values()) == pytest.approx(1)


def test_no_links_no_scores(spark):
    assert team_brokers(spark.createDataFrame([("a", None)], "associate string, task string")).count() == 0

"""The graph of people and the tasks they work on: connected teams, and people who connect tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collaboration_groups(clean: DataFrame) -> DataFrame:
    """Label every person with the smallest name in their connected group.

    The graph is kept bipartite: people on one side, (task, month) cells on the
    other, with one edge per distinct person and cell.  Labels spread by
    alternating two aggregations (cell takes the least label of its people,
    person the least label of their cells) until no label changes.  No pairs of
    people are ever formed, so a cell with a third of all people costs one
    partial aggregation, not a quadratic blow-up.  Labels are checkpointed each
    round to keep the plan short.
    """
    edges = (
        clean.where(F.col("task").isNotNull())
        .select("associate", "task", F.trunc("task_date", "month").alias("month"))
        .distinct()
        .checkpoint()
    )
    labels = edges.select("associate").distinct().withColumn("group_id", F.col("associate")).checkpoint()
    while True:
        cell = (
            edges.join(labels, "associate")
            .groupBy("task", "month")
            .agg(F.min("group_id").alias("cell_label"))
        )
        proposed = (
            edges.join(cell, ["task", "month"])
            .groupBy("associate")
            .agg(F.min("cell_label").alias("proposed"))
        )
        updated = (
            labels.join(proposed, "associate", "left")
            .select("associate", F.least("group_id", F.coalesce("proposed", "group_id")).alias("group_id"))
            .checkpoint()
        )
        changed = updated.join(labels.withColumnRenamed("group_id", "_old"), "associate").where(
            F.col("group_id") != F.col("_old")
        )
        labels = updated
        if changed.isEmpty():
            break
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("associate", "group_id", "group_size")


def team_brokers(clean: DataFrame, restart: float = 0.15) -> DataFrame:
    """How much people connect tasks: the long-run share of visits by someone who walks between people and tasks.

    The walk goes from a person to any of their tasks and on to anybody linked to it; with probability
    ``restart`` it starts anew with anyone.  People and tasks are linked by any clean entry, however many there are.
    Returns ``associate``, the number of their ``tasks`` and their ``score``; scores add up to 1.

    A person's score follows from those of their tasks, so only the tasks' equations are solved.  These are as few as
    the task lookup has tasks, and come from one count of people by their set of tasks; no pairs of people are formed.
    """
    links = clean.where(F.col("task").isNotNull()).select("associate", "task").distinct()
    people = links.groupBy("associate").agg(F.array_sort(F.collect_list("task")).alias("own")).persist()
    sets = people.groupBy("own").agg(F.count("*").alias("people")).withColumn("weight", F.col("people") / F.size("own"))
    pairs = sets.withColumn("task", F.explode("own")).withColumn("other", F.explode("own")).groupBy("task", "other")
    shared = pairs.agg(F.sum("weight").alias("weight"), F.sum("people").alias("people")).collect()
    count = people.count()
    tasks = sorted({r.task for r in shared})
    place = {task: i for i, task in enumerate(tasks)}
    steps, begin = np.zeros((len(tasks), len(tasks))), np.zeros(len(tasks))
    linked = {r.task: r.people for r in shared if r.task == r.other}
    for r in shared:
        steps[place[r.task], place[r.other]] = (1 - restart) * r.weight / linked[r.other]
        if r.task == r.other:
            begin[place[r.task]] = restart / count * r.weight
    scores = np.linalg.solve(np.eye(len(tasks)) - steps, begin)
    passed = [(task, float(scores[i] / linked[task])) for task, i in place.items()]
    passed = F.broadcast(clean.sparkSession.createDataFrame(passed, "task string, passed double"))
    own = people.select("associate", F.explode("own").alias("task")).join(passed, "task").groupBy("associate")
    return own.agg(
        F.count("*").alias("tasks"), (F.lit(restart) / count + (1 - restart) * F.sum("passed") if count else F.sum("passed")).alias("score")
    )

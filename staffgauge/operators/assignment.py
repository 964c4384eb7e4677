"""One plan for all staffing requests: each person goes to at most one request.

Requests are served in a fixed order: priority (high, normal, low, missing),
then the earliest ``needed_by`` (missing last), then the earliest
``requested_at``, then the smallest id.  A repeat of an earlier request (same
pattern, needed_by, requester and priority) is the same ask sent again and is
not staffed twice.

A request's candidates are the people with a work type its tasks need among
their best skills who are free to schedule.  Requests that need the same work
types share one candidate list and form a team.  Nobody is sent to a request
while one of higher priority that they suit is short of people; within a
priority they go where their skill ranks best.  Placements are final.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgauge.config import DEFAULT
from staffgauge.functions.labels import label_key
from staffgauge.operators.requests import pattern_tasks, with_duplicate_of

# Priorities in serving order; any other value, or none, is served last.
PRIORITY_ORDER = ("high", "normal", "low")

PLAN_COLUMNS = [
    "request_id",
    "priority",
    "needed_by",
    "headcount",
    "pick",
    "associate",
    "work_type",
    "skill_rank",
    "weeks_until_free",
]


def serving_order(priority: Column, needed_by: Column, requested_at: Column, request_id: Column) -> Column:
    """A struct that sorts requests in the order they are served."""
    rank = F.lit(len(PRIORITY_ORDER))
    for i, p in reversed(list(enumerate(PRIORITY_ORDER))):
        rank = F.when(priority == p, F.lit(i)).otherwise(rank)
    return F.struct(
        rank.alias("p"),
        needed_by.isNull().alias("no_date"),
        F.coalesce(needed_by, F.lit("9999-12-31").cast("date")).alias("needed_by"),
        requested_at.alias("requested_at"),
        request_id.alias("request_id"),
    )


def candidate_preference(skill_rank: Column, weeks_until_free: Column, associate: Column) -> Column:
    """A struct that sorts one request's candidates from most to least wanted."""
    return F.struct(
        skill_rank.alias("skill_rank"),
        (-weeks_until_free).alias("busy"),
        associate.alias("associate"),
    )


def request_teams(
    requests: DataFrame, task_summary: DataFrame, skip_types: Sequence[str] = DEFAULT.skip_types
) -> DataFrame:
    """Original requests with their serving order and ``team``: the set of work types they need.

    Requests needing the same set of work types have the same candidates in
    the same order, so they are planned together.  Patterns are matched once
    per distinct pattern against the distinct task names (a small side,
    broadcast after a size check).  Requests whose tasks need nothing get no
    team and no candidates.
    """
    originals = with_duplicate_of(requests).where(F.col("duplicate_of").isNull())
    tasks = task_summary.where(F.col("task").isNotNull()).select("task", "work_type")
    skip = [t.lower().rstrip(" ") for t in skip_types]
    if skip:
        tasks = tasks.where(~label_key("work_type").isin(skip))
    needs = (
        pattern_tasks(originals, tasks).join(tasks, "task")
        .groupBy("task_pattern")
        .agg(F.array_sort(F.collect_set("work_type")).alias("needs"))
        .withColumn("team", F.to_json("needs"))
    )
    return originals.join(needs, "task_pattern").select(
        "request_id",
        "priority",
        "needed_by",
        "headcount",
        serving_order(F.col("priority"), F.col("needed_by"), F.col("requested_at"), F.col("request_id")).alias("turn"),
        "team",
        "needs",
    )


def team_candidates(
    teams: DataFrame, skills: DataFrame, forecast: DataFrame, top_n: int = DEFAULT.top_n
) -> DataFrame:
    """Every (team, free person) pair with the needed work type the person ranks best at.

    One row per team and person, not per request, so a hundred requests for
    the same work cost one candidate list.  The best needed work type is a
    grouped minimum, which combines map-side before the shuffle.
    """
    team_types = teams.select("team", F.explode("needs").alias("work_type")).distinct()
    top = skills.where(F.col("skill_rank") <= top_n).select("associate", "work_type", "skill_rank")
    best = (
        team_types.join(top, "work_type")
        .groupBy("team", "associate")
        .agg(F.min(F.struct("skill_rank", "work_type")).alias("b"))
        .select("team", "associate", "b.skill_rank", "b.work_type")
    )
    free = forecast.where(F.col("status") == "ok to schedule").select("associate", "weeks_until_free")
    return best.join(free, "associate").withColumn(
        "pref", candidate_preference(F.col("skill_rank"), F.col("weeks_until_free"), F.col("associate"))
    )


def assignment_plan(teams: DataFrame, candidates: DataFrame, spread: int = 32) -> DataFrame:
    """Fill the requests of :func:`request_teams` from the people of :func:`team_candidates`.

    A team's requests of one priority form a queue of numbered seats in serving
    order.  Each round every free person goes to one queue with free seats, the
    one of the highest priority and then of their best skill, and each queue
    seats its best newcomers.  A person left over met a full queue, so there are
    at most as many rounds as queues.  Requests without a positive headcount get
    nobody.  No request stays short while somebody who suits it is free.

    A queue first picks its best people within ``spread`` buckets, so no task
    holds more rows than there are seats in each.  Who sits where is
    checkpointed each round.
    """
    sizes = candidates.groupBy("team").agg(F.count(F.lit(1)).alias("_people"))
    in_order = Window.partitionBy("team", "level").orderBy("turn")
    asks = (
        teams.where(F.col("headcount") > 0)
        .join(sizes, "team")
        .withColumn("level", F.col("turn.p"))
        .withColumn("_seats", F.least("headcount", "_people"))
        .withColumn("_last", F.sum("_seats").over(in_order))
    )
    seats = asks.select(
        "team", "level", "request_id", "priority", "needed_by", "headcount",
        F.posexplode(F.sequence(F.col("_last") - F.col("_seats") + 1, F.col("_last"))).alias("pick", "seat"),
    ).withColumn("pick", F.col("pick") + 1).checkpoint()
    queues = seats.groupBy("team", "level").agg(F.max("seat").alias("seats"))
    people = candidates.select("team", "associate", "skill_rank", "pref").checkpoint()

    queue = ["team", "level"]
    placed = people.select("associate", "team", F.lit(0).alias("level"), F.lit(0).cast("long").alias("seat")).limit(0)
    while True:
        taken = placed.groupBy(*queue).agg(F.max("seat").alias("taken"))
        room = (
            queues.join(taken, queue, "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0)))
            .where(F.col("taken") < F.col("seats"))
        )
        chosen = F.min(F.struct("level", "skill_rank", "team", "pref", "taken", "seats")).alias("c")
        newcomers = (
            people.join(placed, "associate", "left_anti").join(room, "team").groupBy("associate").agg(chosen)
            .select("associate", "c.*")
            .withColumn("_bucket", F.pmod(F.xxhash64("associate"), F.lit(spread)))
        )
        free = F.col("seats") - F.col("taken")
        seated = (
            newcomers.withColumn("_n", F.row_number().over(Window.partitionBy(*queue, "_bucket").orderBy("pref")))
            .where(F.col("_n") <= free)
            .withColumn("_n", F.row_number().over(Window.partitionBy(*queue).orderBy("pref")))
            .where(F.col("_n") <= free)
            .select("associate", *queue, (F.col("taken") + F.col("_n")).alias("seat"))
            .checkpoint()
        )
        if seated.isEmpty():
            break
        placed = placed.union(seated).checkpoint()
    skills = candidates.select("team", "associate", "work_type", "skill_rank", "weeks_until_free")
    return placed.join(seats, [*queue, "seat"]).join(skills, ["team", "associate"]).select(*PLAN_COLUMNS)


def assignment_coverage(requests: DataFrame, plan: DataFrame) -> DataFrame:
    """Per original request: people wanted, people assigned and how many are missing."""
    originals = with_duplicate_of(requests).where(F.col("duplicate_of").isNull())
    got = plan.groupBy("request_id").agg(F.count(F.lit(1)).alias("assigned"))
    return (
        originals.select("request_id", "priority", "headcount")
        .join(got, "request_id", "left")
        .select(
            "request_id",
            "priority",
            "headcount",
            F.coalesce("assigned", F.lit(0)).cast("long").alias("assigned"),
            (F.col("headcount") - F.coalesce("assigned", F.lit(0))).cast("long").alias("missing"),
        )
    )

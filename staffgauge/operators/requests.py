"""Staffing requests: which tasks each request's pattern matches, and demand per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffgauge.functions.joins import bounded_broadcast
from staffgauge.functions.labels import label_key
from staffgauge.functions.sqltext import with_ctes
from staffgauge.operators.matching import matches_pattern
from staffgauge.operators.summaries import SUMMARY_CTES

REQUEST_KEYS = ("task_pattern", "needed_by", "requester_id", "priority")


def pattern_tasks(patterns: DataFrame, summary: DataFrame) -> DataFrame:
    """``(task_pattern, task)`` for every distinct pattern and every task it matches.

    LIKE has no equality key, so each distinct pattern is tested against each
    distinct task; the tasks side is small and broadcast after a size check,
    and patterns are de-duplicated first (a hot pattern is tested once).
    """
    tasks = bounded_broadcast(summary.where(F.col("task").isNotNull()).select("task").distinct())
    return patterns.select("task_pattern").distinct().join(
        tasks, matches_pattern(F.col("task"), F.col("task_pattern")), "inner"
    )


def with_duplicate_of(requests: DataFrame) -> DataFrame:
    """Add ``duplicate_of``: the request this one repeats, or null for an original.

    It is the smallest id among strictly earlier requests with the same
    pattern, needed_by, requester and priority (nulls equal).
    """
    earlier = (
        Window.partitionBy(*REQUEST_KEYS)
        .orderBy(F.unix_micros("requested_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return requests.withColumn("duplicate_of", F.min("request_id").over(earlier))


def request_pattern_matches(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Per request: the sorted tasks its pattern matches, how many, and the request it repeats."""
    matched = (
        pattern_tasks(requests, summary)
        .groupBy("task_pattern")
        .agg(F.array_sort(F.collect_list("task")).alias("tasks"))
    )
    return (
        with_duplicate_of(requests)
        .join(matched, "task_pattern", "left")
        .select(
            "request_id",
            F.coalesce("tasks", F.array().cast("array<string>")).alias("tasks"),
            F.size(F.coalesce("tasks", F.array())).cast("int").alias("matched"),
            "duplicate_of",
        )
    )


def request_demand_by_task(matches: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests, people and high-priority requests asking for each task; repeats ignored."""
    originals = matches.where(F.col("duplicate_of").isNull()).select(
        "request_id", F.explode("tasks").alias("task")
    )
    return (
        originals.join(requests.select("request_id", "headcount", "priority"), "request_id")
        .groupBy("task")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("headcount").cast("long").alias("headcount"),
            F.sum(F.when(F.col("priority") == "high", 1).otherwise(0)).cast("long").alias("high_priority"),
        )
    )


# -- reference SQL (DuckDB, default parameters) -----------------------------------
_MATCH_CTES = SUMMARY_CTES + [
    """pattern_tasks AS (
    SELECT p.task_pattern, list_sort(list(DISTINCT t.task)) AS tasks
    FROM (SELECT DISTINCT task_pattern FROM staffing_requests) p
    JOIN (SELECT DISTINCT task FROM task_summary WHERE task IS NOT NULL) t
      ON ilike_escape(t.task, p.task_pattern, '\\')
    GROUP BY p.task_pattern)""",
    """matches AS (
    SELECT r.request_id, coalesce(pt.tasks, CAST([] AS VARCHAR[])) AS tasks,
           CAST(len(coalesce(pt.tasks, CAST([] AS VARCHAR[]))) AS INTEGER) AS matched,
           (SELECT min(e.request_id) FROM staffing_requests e
            WHERE e.requested_at < r.requested_at
              AND e.task_pattern IS NOT DISTINCT FROM r.task_pattern
              AND e.needed_by IS NOT DISTINCT FROM r.needed_by
              AND e.requester_id IS NOT DISTINCT FROM r.requester_id
              AND e.priority IS NOT DISTINCT FROM r.priority) AS duplicate_of
    FROM staffing_requests r LEFT JOIN pattern_tasks pt ON r.task_pattern = pt.task_pattern)""",
]

REQUEST_PATTERN_MATCHES_SQL = with_ctes(_MATCH_CTES, "SELECT * FROM matches")

REQUEST_DEMAND_BY_TASK_SQL = with_ctes(
    _MATCH_CTES,
    """SELECT task, count(*) AS requests, CAST(sum(headcount) AS BIGINT) AS headcount,
       count(*) FILTER (WHERE priority = 'high') AS high_priority
FROM (SELECT m.request_id, unnest(m.tasks) AS task FROM matches m WHERE m.duplicate_of IS NULL) x
JOIN staffing_requests r ON r.request_id = x.request_id
GROUP BY task""",
)


def recommendation_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """People added, dropped or kept per request and work type between two runs.

    Labels that differ only in case or trailing spaces are the same; the newer spelling is
    shown.  ``weeks_before`` and ``weeks_now`` are the weeks until the person is free.
    """
    new = F.col("new")
    both = before.withColumn("new", F.lit(False)).unionByName(now.withColumn("new", F.lit(True)))
    found = both.groupBy("request_id", label_key("work_type").alias("_w"), label_key("associate").alias("_a")).agg(
        F.max_by("work_type", "new").alias("work_type"),
        F.max_by("associate", "new").alias("associate"),
        F.when(F.bool_and("new"), "added").when(~F.bool_or("new"), "dropped").otherwise("kept").alias("change"),
        F.max(F.when(~new, F.col("weeks_until_free"))).cast("double").alias("weeks_before"),
        F.max(F.when(new, F.col("weeks_until_free"))).cast("double").alias("weeks_now"),
    )
    return found.drop("_w", "_a")

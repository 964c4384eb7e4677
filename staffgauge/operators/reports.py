"""Reports built on the cleaned entries and the staffing stages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from staffgauge.config import DEFAULT
from staffgauge.functions.labels import label_key
from staffgauge.functions.sqltext import with_ctes
from staffgauge.operators.availability import FORECAST_CTES
from staffgauge.operators.prepare import CLEAN_CTES, clean_ctes


def monthly_task_hours(clean: DataFrame) -> DataFrame:
    """Hours, people and entries per task and calendar month."""
    return clean.groupBy("task", F.trunc("task_date", "month").alias("month")).agg(
        F.sum("hours").cast(DecimalType(22, 2)).alias("hours"),
        F.countDistinct("associate").alias("associates"),
        F.count(F.lit(1)).alias("entries"),
    )


def approx_associates_per_task(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per task and month with a fixed-size sketch per group.

    HyperLogLog++ keeps a few kilobytes per group however many entries or people
    a group has, and merges map-side, so a hot task costs no more than any other.
    """
    return clean.groupBy("task", F.trunc("task_date", "month").alias("month")).agg(
        F.greatest(F.approx_count_distinct("associate", rsd), F.lit(1)).cast("long").alias("associates_est"),
        F.count(F.lit(1)).alias("entries"),
    )


def frequent_projects(raw: DataFrame, support: float = 0.01) -> DataFrame:
    """Projects holding at least ``support`` of all non-null project rows.

    One scan: rows are counted per project with map-side combining, and the
    total is the sum of those counts.  Counts are exact, so they are within any
    error bound and never above the truth.
    """
    counts = raw.where(F.col("project").isNotNull()).groupBy("project").agg(F.count(F.lit(1)).alias("rows_est"))
    total = counts.agg(F.sum("rows_est").alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("rows_est") >= F.lit(float(support)) * F.col("_n"))
        .select("project", "rows_est")
    )


def sample_entries(raw: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return raw.sample(withReplacement=False, fraction=fraction, seed=seed)


def bench_list(forecast: DataFrame, skills: DataFrame, top: int = 3) -> DataFrame:
    """People free to schedule now, with their ``top`` strongest skills in rank order."""
    best = (
        skills.where(F.col("skill_rank") <= top)
        .groupBy("associate")
        .agg(F.array_sort(F.collect_list(F.struct("skill_rank", "work_type"))).alias("_s"))
    )
    free = forecast.where(F.col("status") == "ok to schedule").select("associate", "weeks_until_free")
    return free.join(best, "associate", "left").select(
        "associate",
        "weeks_until_free",
        F.coalesce(F.transform("_s", lambda s: s["work_type"]), F.array().cast("array<string>")).alias("top_skills"),
    )


def skill_coverage(skills: DataFrame, forecast: DataFrame, top_n: int = DEFAULT.top_n) -> DataFrame:
    """Per work type: people holding it among their top skills, how many are free, how many rank it first."""
    status = forecast.select("associate", "status")
    joined = skills.join(status, "associate", "left")
    holder = F.col("skill_rank") <= top_n
    return joined.groupBy("work_type").agg(
        F.sum(F.when(holder, 1).otherwise(0)).cast("long").alias("holders"),
        F.sum(F.when(holder & (F.col("status") == "ok to schedule"), 1).otherwise(0)).cast("long").alias(
            "free_holders"
        ),
        F.sum(F.when(F.col("skill_rank") == 1, 1).otherwise(0)).cast("long").alias("best_ranked"),
    )


def new_associates(
    raw: DataFrame, clean: DataFrame, end: dt.date = DEFAULT.end, days: int = 90
) -> DataFrame:
    """People whose first timesheet entry is recent, so their skills rest on little history."""
    first = (
        raw.where(F.col("associate").isNotNull())
        .groupBy(label_key("associate").alias("_k"))
        .agg(F.min("task_date").alias("first_entry"))
    )
    since = F.date_sub(F.lit(end), days)
    per_person = clean.groupBy("associate").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("hours").cast(DecimalType(22, 2)).alias("hours"),
        F.countDistinct("work_type").alias("skills"),
    )
    return (
        per_person.join(first, label_key("associate") == F.col("_k"), "inner")
        .where(F.col("first_entry") >= since)
        .select("associate", "first_entry", "entries", "hours", "skills")
    )


def period_task_comparison(
    summary_a: DataFrame, trimmed_a: DataFrame, summary_b: DataFrame, trimmed_b: DataFrame
) -> DataFrame:
    """Each task's trimmed hours and people in two periods, and the change in hours."""

    def side(summary: DataFrame, trimmed: DataFrame, tag: str) -> DataFrame:
        hours = summary.groupBy("task").agg(F.sum("hours").cast(DecimalType(22, 2)).alias(f"hours_{tag}"))
        people = trimmed.groupBy("task").agg(F.countDistinct("associate").alias(f"associates_{tag}"))
        return hours.join(people, hours["task"].eqNullSafe(people["task"]), "left").select(
            hours["task"], f"hours_{tag}", f"associates_{tag}"
        )

    a, b = side(summary_a, trimmed_a, "a"), side(summary_b, trimmed_b, "b")
    both = a.join(b, a["task"].eqNullSafe(b["task"]), "full_outer")
    change = F.round(F.try_divide((F.col("hours_b") - F.col("hours_a")) * 100, F.col("hours_a")), 2)
    return both.select(
        F.coalesce(a["task"], b["task"]).alias("task"),
        "hours_a",
        "hours_b",
        "associates_a",
        "associates_b",
        change.cast("double").alias("change_pct"),
    )


# -- reference SQL (DuckDB, default parameters) -----------------------------------
MONTHLY_TASK_HOURS_SQL = with_ctes(
    clean_ctes("2017-01-02", "2018-12-28"),
    """SELECT task, CAST(date_trunc('month', task_date) AS DATE) AS month,
       CAST(sum(hours) AS DECIMAL(22, 2)) AS hours, count(DISTINCT associate) AS associates,
       count(*) AS entries
FROM clean GROUP BY ALL""",
)

FREQUENT_PROJECTS_SQL = """
WITH counts AS (SELECT project, count(*) AS rows_est FROM time_entries
                WHERE project IS NOT NULL GROUP BY project)
SELECT project, rows_est FROM counts
WHERE rows_est >= CAST(0.01 AS DOUBLE) * (SELECT sum(rows_est) FROM counts)
"""

BENCH_LIST_SQL = with_ctes(
    FORECAST_CTES,
    """SELECT f.associate, f.weeks_until_free,
       coalesce((SELECT list(s.work_type ORDER BY s.skill_rank) FROM skills s
                 WHERE s.associate = f.associate AND s.skill_rank <= 3), CAST([] AS VARCHAR[])) AS top_skills
FROM forecast f WHERE f.status = 'ok to schedule'""",
)

SKILL_COVERAGE_SQL = with_ctes(
    FORECAST_CTES,
    """SELECT s.work_type, count(*) FILTER (WHERE s.skill_rank <= 10) AS holders,
       count(*) FILTER (WHERE s.skill_rank <= 10 AND f.status = 'ok to schedule') AS free_holders,
       count(*) FILTER (WHERE s.skill_rank = 1) AS best_ranked
FROM skills s LEFT JOIN forecast f ON s.associate = f.associate
GROUP BY s.work_type""",
)

NEW_ASSOCIATES_SQL = with_ctes(
    CLEAN_CTES,
    """SELECT c.associate, f.first_entry, count(*) AS entries, CAST(sum(c.hours) AS DECIMAL(22, 2)) AS hours,
       count(DISTINCT c.work_type) AS skills
FROM clean c
JOIN (SELECT lower(rtrim(associate)) AS k, min(task_date) AS first_entry
      FROM time_entries WHERE associate IS NOT NULL GROUP BY 1) f ON lower(rtrim(c.associate)) = f.k
WHERE f.first_entry >= CAST(DATE '2018-06-29' - INTERVAL 90 DAY AS DATE)
GROUP BY c.associate, f.first_entry""",
)

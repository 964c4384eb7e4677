"""Expertise: rank each person's work types and tasks by concentration-weighted hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from staffgauge.functions.numeric import dec
from staffgauge.functions.sqltext import as_double, cents, with_ctes
from staffgauge.operators.concentration import FRACTIONAL_SCORE_CTES, SCORE_CTES

RANK_BY = ("weighted", "hours")


def _rank_people(clean: DataFrame, scores: DataFrame, key: str, rank_name: str, rank_by: str) -> DataFrame:
    if rank_by not in RANK_BY:
        raise ValueError(f"rank_by must be one of {RANK_BY}, got {rank_by!r}")
    hours = clean.groupBy("associate", key).agg(F.sum("hours").cast(DecimalType(22, 2)).alias("hours"))
    score = scores.select(F.col(key).alias("_score_key"), "composite_hhi")
    scored = hours.join(score, hours[key] == F.col("_score_key"), "left").drop("_score_key")
    weighted = F.col("hours") * dec("composite_hhi", 2, 12)
    order_key = weighted if rank_by == "weighted" else F.col("hours")
    window = Window.partitionBy("associate").orderBy(order_key.desc_nulls_last(), F.col(key).asc_nulls_last())
    return scored.select(
        "associate",
        key,
        "hours",
        "composite_hhi",
        weighted.cast("double").alias("weighted_hours"),
        F.row_number().over(window).cast("long").alias(rank_name),
    )


def associate_skill_rank(clean: DataFrame, worktype_scores: DataFrame, rank_by: str = "weighted") -> DataFrame:
    """Rank each person's work types by untrimmed hours times the work type's composite score.

    ``hours`` keeps zero and negative entries.  A work type without a score has a
    null weight and ranks last; ties break by work type ascending.  With
    ``rank_by='hours'`` the rank uses plain hours instead.  Hours are first
    reduced to one row per person and work type, so the ranking window only sees
    aggregated rows.
    """
    return _rank_people(clean, worktype_scores, "work_type", "skill_rank", rank_by)


def associate_task_rank(clean: DataFrame, task_scores: DataFrame, rank_by: str = "weighted") -> DataFrame:
    """Rank each person's tasks by untrimmed hours times the task's composite score.

    A null task is its own row with a null score.
    """
    return _rank_people(clean, task_scores, "task", "task_rank", rank_by)


# -- reference SQL (DuckDB, default parameters) -----------------------------------
def _rank_select(key: str, scores: str, rank_name: str, by_hours: bool) -> str:
    order = "hours" if by_hours else "weighted_units"
    return f"""SELECT associate, {key}, hours, composite_hhi,
       {as_double('weighted_units', 4)} AS weighted_hours,
       row_number() OVER (PARTITION BY associate ORDER BY {order} DESC NULLS LAST,
                          {key} ASC NULLS LAST) AS {rank_name}
FROM (SELECT a.associate, a.{key}, a.hours, s.composite_hhi,
             {cents('a.hours')} * s.composite_cents AS weighted_units
      FROM (SELECT associate, {key}, CAST(sum(hours) AS DECIMAL(22, 2)) AS hours
            FROM clean GROUP BY ALL) a
      LEFT JOIN {scores} s ON a.{key} = s.{key})"""


def _skills_cte(by_hours: bool = False) -> str:
    return "skills AS (" + _rank_select("work_type", "worktype_composite", "skill_rank", by_hours) + ")"


def _task_ranks_cte(by_hours: bool = False) -> str:
    return "task_ranks AS (" + _rank_select("task", "task_composite", "task_rank", by_hours) + ")"


EXPERTISE_CTES = SCORE_CTES + [_skills_cte(), _task_ranks_cte()]
FRACTIONAL_EXPERTISE_CTES = FRACTIONAL_SCORE_CTES + [_skills_cte(), _task_ranks_cte()]

ASSOCIATE_SKILL_RANK_SQL = with_ctes(EXPERTISE_CTES, "SELECT * FROM skills")
ASSOCIATE_TASK_RANK_SQL = with_ctes(EXPERTISE_CTES, "SELECT * FROM task_ranks")
SKILL_RANK_BY_HOURS_SQL = with_ctes(SCORE_CTES + [_skills_cte(True)], "SELECT * FROM skills")
TASK_RANK_BY_HOURS_SQL = with_ctes(SCORE_CTES + [_task_ranks_cte(True)], "SELECT * FROM task_ranks")

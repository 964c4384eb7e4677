"""Staffing: needed work types for a task, qualified people, best-ranked and most available.

Only the first step depends on the task pattern.  Everything after it is a
per-work-type result (who ranks best at it, who of those is most available), so
``recommend_for_work_types`` computes it once for all work types and a pattern
just selects the work types its tasks need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgauge.config import DEFAULT
from staffgauge.functions.labels import label_key
from staffgauge.functions.sqltext import with_ctes
from staffgauge.operators.availability import FORECAST_CTES

QUALIFIED_COLUMNS = ["work_type", "associates", "worktype_hours", "associate", "skill_rank"]
AVAILABLE_COLUMNS = QUALIFIED_COLUMNS + ["task_count", "work_type_count", "weeks_until_free", "status"]


def matches_pattern(c: Column, pattern: Column | str) -> Column:
    """Case-insensitive LIKE: ``%`` any run, ``_`` one character, backslash escapes.

    A backslash before any other character, or at the end, stands for itself.
    """
    pat = F.lit(pattern) if isinstance(pattern, str) else pattern
    pat = F.regexp_replace(pat, r"\G((?:[^\\]|\\[%_\\])*+)\\(?![%_\\])", r"$1\\\\")
    return F.ilike(c, pat)


def task_key_worktypes(summary: DataFrame, pattern: str) -> DataFrame:
    """Rows of the task summary whose task matches ``pattern``, case ignored."""
    return summary.where(F.col("task").isNotNull() & matches_pattern(F.col("task"), pattern))


def qualified_associates(
    needed: DataFrame, worktypes: DataFrame, skills: DataFrame, top_n: int = DEFAULT.top_n
) -> DataFrame:
    """Everyone with a needed work type among their ``top_n`` skills.

    ``associates`` and ``worktype_hours`` are the work-type summary's, across all
    tasks.  The needed work types are few (one task's mix), so that side is
    broadcast by adaptive execution while the skills table streams past it.
    """
    need = needed.select("work_type").distinct()
    wt = worktypes.join(need, "work_type", "left_semi").select(
        "work_type", "associates", F.col("hours").alias("worktype_hours")
    )
    top = skills.where(F.col("skill_rank") <= top_n).select("associate", "work_type", "skill_rank")
    return wt.join(top, "work_type", "inner").select(*QUALIFIED_COLUMNS)


def available_associates(qualified: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per work type, everyone tied at the best skill rank who has a forecast.

    The best rank is fixed before the forecast join, so a work type whose best
    people all lack a forecast is absent.  Status is not filtered.  The minimum
    is an aggregate joined back on (work_type, rank), not a window over a hot
    work type.
    """
    best = qualified.groupBy("work_type").agg(F.min("skill_rank").alias("skill_rank"))
    top = qualified.join(best, ["work_type", "skill_rank"], "left_semi")
    fc = forecast.select("associate", "task_count", "work_type_count", "weeks_until_free", "status")
    return top.join(fc, "associate", "inner").select(*AVAILABLE_COLUMNS)


def recommend_associates(available: DataFrame, skip_types: Sequence[str] = DEFAULT.skip_types) -> DataFrame:
    """Per work type, everyone tied at the largest non-null ``weeks_until_free``.

    Skipped work types (compared ignoring case and trailing spaces) drop.  An
    over-allocated person can win, and one person can win several work types.
    """
    skip = [s.lower().rstrip(" ") for s in skip_types]
    kept = available.where(~label_key("work_type").isin(skip)) if skip else available
    most = kept.groupBy("work_type").agg(F.max("weeks_until_free").alias("weeks_until_free"))
    return kept.join(most, ["work_type", "weeks_until_free"], "left_semi").select(*AVAILABLE_COLUMNS)


def qualified_with_task_experience(
    qualified: DataFrame, task_ranks: DataFrame, pattern: str, top_n: int = DEFAULT.top_n
) -> DataFrame:
    """Qualified people who also have a task matching ``pattern`` among their top tasks."""
    experienced = task_ranks.where(
        (F.col("task_rank") <= top_n) & F.col("task").isNotNull() & matches_pattern(F.col("task"), pattern)
    ).select("associate")
    return qualified.join(experienced, "associate", "left_semi").select(*QUALIFIED_COLUMNS)


def recommend_for_work_types(
    worktypes: DataFrame,
    skills: DataFrame,
    forecast: DataFrame,
    top_n: int = DEFAULT.top_n,
    skip_types: Sequence[str] = DEFAULT.skip_types,
) -> DataFrame:
    """Recommendations for every work type of the work-type summary at once.

    Equal, for each work type a pattern needs, to the pattern's own chain of
    qualified, available and recommended people, because none of those steps
    looks at other work types.
    """
    qualified = qualified_associates(worktypes.select("work_type"), worktypes, skills, top_n)
    return recommend_associates(available_associates(qualified, forecast), skip_types)


# -- reference SQL (DuckDB, default parameters, pattern '%ledger%') ----------------
def _matching_ctes(pattern: str, staying: str = "") -> list[str]:
    return [
        f"""key_worktypes AS (
    SELECT task, work_type, associates, hours, hours_per_associate, rank_in_task
    FROM task_summary WHERE task ILIKE '{pattern}' ESCAPE '\\')""",
        """qualified AS (
    SELECT w.work_type, w.associates, w.hours AS worktype_hours, s.associate, s.skill_rank
    FROM worktype_summary w
    JOIN skills s ON s.work_type = w.work_type AND s.skill_rank <= 10
    WHERE w.work_type IN (SELECT work_type FROM key_worktypes)"""
        + staying
        + ")",
        """available AS (
    SELECT q.*, f.task_count, f.work_type_count, f.weeks_until_free, f.status
    FROM qualified q
    JOIN (SELECT work_type, min(skill_rank) AS best FROM qualified GROUP BY work_type) b
      ON q.work_type = b.work_type AND q.skill_rank = b.best
    JOIN forecast f ON q.associate = f.associate)""",
        """recommended AS (
    SELECT a.* FROM available a
    JOIN (SELECT work_type, max(weeks_until_free) AS most FROM available
          WHERE lower(rtrim(work_type)) NOT IN ('meetings') GROUP BY work_type) m
      ON a.work_type = m.work_type AND a.weeks_until_free = m.most)""",
    ]


def _staffing_sql(select: str, fractional: bool = False, pattern: str = "%ledger%", staying: str = "") -> str:
    from staffgauge.operators.availability import _availability_ctes
    from staffgauge.operators.expertise import FRACTIONAL_EXPERTISE_CTES

    base = (
        FRACTIONAL_EXPERTISE_CTES + _availability_ctes(("work_type",), "worktype_summary")
        if fractional
        else FORECAST_CTES
    )
    return with_ctes(base + _matching_ctes(pattern, staying), select)


TASK_KEY_WORKTYPES_SQL = _staffing_sql("SELECT * FROM key_worktypes")
QUALIFIED_ASSOCIATES_SQL = _staffing_sql("SELECT * FROM qualified")
AVAILABLE_ASSOCIATES_SQL = _staffing_sql("SELECT * FROM available")
RECOMMEND_ASSOCIATES_SQL = _staffing_sql("SELECT * FROM recommended")
RECOMMEND_FRACTIONAL_SHARES_SQL = _staffing_sql("SELECT * FROM recommended", fractional=True)
QUALIFIED_WITH_TASK_EXPERIENCE_SQL = _staffing_sql(
    """SELECT * FROM qualified WHERE associate IN (
    SELECT associate FROM task_ranks
    WHERE task_rank <= 10 AND task ILIKE '%ledger%' ESCAPE '\\')"""
)
RECOMMEND_EXCLUDING_LEAVERS_SQL = _staffing_sql(
    "SELECT * FROM recommended",
    staying="""
      AND lower(trim(s.associate)) NOT IN (
          SELECT lower(trim(name)) FROM associates WHERE leave_date <= DATE '2018-06-29')""",
)

"""How many people worked on what: small stored summaries that merge for any department, task and period.

A distinct count cannot be added up, since one person may work on several tasks and in several
months.  A sketch of the people can: the union of two sketches counts each of them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgauge.functions.joins import bounded_broadcast
from staffgauge.functions.sqltext import with_ctes
from staffgauge.operators.prepare import clean_ctes
from staffgauge.operators.roster import name_key, roster_by_key

#: Spans of time that a rollup covers, in months, and how their first day is found.
SPANS = {1: "month", 3: "quarter", 12: "year"}
#: A sketch has 2 to this power of registers: 4 KB at most, and a standard error of about 1.6 %.
REGISTERS = 12


def people_summaries(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """One sketch of the people for each department, task and calendar month that has entries.

    People who are not on the roster, and those without a department, belong to the null department.
    """
    departments = bounded_broadcast(roster_by_key(roster, "department"))
    placed = clean.join(departments, name_key("associate") == F.col("_nk"), "left")
    return placed.groupBy("department", "task", F.trunc("task_date", "month").alias("month")).agg(
        F.hll_sketch_agg("associate", REGISTERS).alias("people")
    )


def people_rollups(summaries: DataFrame) -> DataFrame:
    """Estimated people for every department and all of them, every task and all of them, and every span.

    Works on the summaries alone, so its cost does not depend on the number of entries.  Where
    ``all_departments`` or ``all_tasks`` is true, the null beside it stands for all; else it is a group.
    """
    starts = F.array(*(F.struct(F.lit(n).alias("months"), F.trunc("month", unit).alias("period_start")) for n, unit in SPANS.items()))
    spans = summaries.select("department", "task", "people", F.inline(starts))
    period = [F.col("months"), F.col("period_start")]
    department, task = F.col("department"), F.col("task")
    sets = [[*period, department, task], [*period, department], [*period, task], period]
    return spans.groupingSets(sets, department, task, *period).agg(
        (F.grouping("department") == 1).alias("all_departments"),
        (F.grouping("task") == 1).alias("all_tasks"),
        F.greatest(F.hll_sketch_estimate(F.hll_union_agg("people")), F.lit(1)).alias("associates_est"),
    ).select("all_departments", "department", "all_tasks", "task", "months", "period_start", "associates_est")


# -- reference SQL (DuckDB): the exact numbers ------------------------------------
EXACT_PEOPLE_ROLLUPS_SQL = with_ctes(
    clean_ctes("2017-01-02", "2018-12-28")
    + [
        """people AS (
    SELECT lower(trim(name)) AS k, arg_min(struct_pack(d := department), associate_id).d AS department
    FROM associates GROUP BY 1)""",
        """spans AS (
    SELECT p.department, c.task, c.associate, s.months,
           CAST(date_trunc(s.unit, c.task_date) AS DATE) AS period_start
    FROM clean c LEFT JOIN people p ON lower(trim(c.associate)) = p.k
    CROSS JOIN (VALUES (1, 'month'), (3, 'quarter'), (12, 'year')) s(months, unit))""",
    ],
    """SELECT grouping(department) = 1 AS all_departments, department, grouping(task) = 1 AS all_tasks, task,
       months, period_start, count(DISTINCT associate) AS associates
FROM spans GROUP BY months, period_start, CUBE (department, task)""",
)

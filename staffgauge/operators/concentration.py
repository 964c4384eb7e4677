"""Concentration scores: Herfindahl-Hirschman Index (HHI) of tasks and work types.

The HHI is the sum of squared percentage shares.  All shares are rounded to five
places of the fraction before squaring, and every sum is an exact decimal, so
scores do not depend on the order in which executors add them up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from staffgauge.config import DEFAULT
from staffgauge.functions.joins import bounded_broadcast
from staffgauge.functions.numeric import dec, share_square
from staffgauge.functions.sqltext import as_double, cents, round_div, with_ctes
from staffgauge.operators.summaries import SUMMARY_CTES

SHARE_MODES = ("integer", "fractional")


def _check_mode(share_mode: str) -> bool:
    if share_mode not in SHARE_MODES:
        raise ValueError(f"share_mode must be one of {SHARE_MODES}, got {share_mode!r}")
    return share_mode == "integer"


def task_worktype_shares(summary: DataFrame) -> DataFrame:
    """Each work type's percentage share of its task's trimmed hours, and its square.

    ``share_pct = round(hours / task_hours, 5) * 100``.  Rows with a null task drop.
    The input is the task summary, one row per task and work type, so the
    per-task total is a window over a small table.
    """
    in_task = Window.partitionBy("task")
    shares = (
        summary.where(F.col("task").isNotNull())
        .withColumn("task_hours", F.sum("hours").over(in_task).cast(DecimalType(22, 2)))
        .withColumn("_sq", share_square(F.col("hours"), F.col("task_hours")))
    )
    return shares.select(
        "task",
        "work_type",
        "hours",
        "task_hours",
        (F.round(dec("hours", 2) / dec("task_hours", 2), 5) * 100).cast("double").alias("share_pct"),
        F.col("_sq").cast("double").alias("share_sq"),
    )


def task_hhi(shares: DataFrame, bands: tuple[float, float] = DEFAULT.bands) -> DataFrame:
    """HHI of work types within each task, and its band.

    Below ``bands[0]`` is an evenly distributed project, up to and including
    ``bands[1]`` a moderately distributed one, above it a concentrated one.
    """
    low, high = bands
    hhi = (
        shares.groupBy("task")
        .agg(F.sum(dec("share_sq", 6, 25)).alias("_hhi"))
        .withColumn("hhi", F.col("_hhi").cast("double"))
    )
    band = (
        F.when(F.col("_hhi") < F.lit(low), "evenly distributed project")
        .when(F.col("_hhi").between(F.lit(low), F.lit(high)), "moderately distributed project")
        .otherwise("concentrated project")
    )
    return hhi.select("task", "hhi", band.alias("hhi_band"))


def _totals(summary: DataFrame, breadth_of: str, within: Sequence[str] = ()) -> DataFrame:
    """One row of totals over the whole task summary, or for each value of ``within``."""
    return summary.groupBy(*within).agg(
        F.sum("hours").cast(DecimalType(22, 2)).alias("total_hours"),
        F.sum("associates").cast("long").alias("total_participations"),
        F.countDistinct(breadth_of).alias("_total_breadth"),
    )


def task_composite_hhi(
    summary: DataFrame, hhi: DataFrame, share_mode: str = DEFAULT.share_mode
) -> DataFrame:
    """Composite concentration per task: mean of four HHI terms, rounded to 2 places.

    Terms: the task's share of all hours, of all participations (people counted
    once per task and work type), of all work types, and the task's own HHI.
    In integer mode the two count shares are truncated to whole numbers.  The
    totals are one row, joined to every task by a broadcast on no key.
    """
    integer = _check_mode(share_mode)
    per_task = summary.groupBy("task").agg(
        F.sum("hours").cast(DecimalType(22, 2)).alias("hours"),
        F.sum("associates").cast("long").alias("participations"),
        F.countDistinct("work_type").alias("work_types"),
    )
    totals = _totals(summary, "work_type").withColumnRenamed("_total_breadth", "total_work_types")
    scored = (
        per_task.crossJoin(F.broadcast(totals))
        .withColumn("_h", share_square(F.col("hours"), F.col("total_hours")))
        .withColumn("_a", share_square(F.col("participations"), F.col("total_participations"), integer))
        .withColumn("_b", share_square(F.col("work_types"), F.col("total_work_types"), integer))
        .join(bounded_broadcast(hhi.select("task", "hhi")), "task", "left")
        .withColumn("_hhi", dec("hhi", 6, 25))
        .withColumn(
            "composite_hhi",
            F.round((F.col("_h") + F.col("_a") + F.col("_b") + F.col("_hhi")) / 4, 2).cast("double"),
        )
    )
    return scored.select(
        "task",
        "hours",
        "participations",
        "work_types",
        "total_hours",
        "total_participations",
        "total_work_types",
        F.col("_h").cast("double").alias("hours_hhi"),
        F.col("_a").cast("double").alias("associate_hhi"),
        F.col("_b").cast("double").alias("breadth_hhi"),
        "hhi",
        "composite_hhi",
    )


def worktype_composite_hhi(
    summary: DataFrame, share_mode: str = DEFAULT.share_mode, within: Sequence[str] = ()
) -> DataFrame:
    """Composite concentration per work type: mean of three HHI terms, rounded to 2 places.

    Reads the task summary (not the work-type summary): the work type's share of
    all hours, of all participations, and of all non-null tasks.  With columns ``within``,
    the summary holds several analyses side by side, and each is scored by its own totals.
    """
    integer = _check_mode(share_mode)
    per_type = summary.groupBy(*within, "work_type").agg(
        F.sum("hours").cast(DecimalType(22, 2)).alias("hours"),
        F.sum("associates").cast("long").alias("participations"),
        F.countDistinct("task").alias("tasks"),
    )
    totals = _totals(summary, "task", within).withColumnRenamed("_total_breadth", "total_tasks")
    scored = (
        (per_type.join(totals, list(within)) if within else per_type.crossJoin(F.broadcast(totals)))
        .withColumn("_h", share_square(F.col("hours"), F.col("total_hours")))
        .withColumn("_a", share_square(F.col("participations"), F.col("total_participations"), integer))
        .withColumn("_b", share_square(F.col("tasks"), F.col("total_tasks"), integer))
        .withColumn(
            "composite_hhi",
            F.round((F.col("_h") + F.col("_a") + F.col("_b")) / 3, 2).cast("double"),
        )
    )
    return scored.select(
        *within,
        "work_type",
        "hours",
        "participations",
        "tasks",
        "total_hours",
        "total_participations",
        "total_tasks",
        F.col("_h").cast("double").alias("hours_hhi"),
        F.col("_a").cast("double").alias("associate_hhi"),
        F.col("_b").cast("double").alias("breadth_hhi"),
        "composite_hhi",
    )


def key_person_dependency(trimmed: DataFrame) -> DataFrame:
    """How far each task depends on single people, from its trimmed entries.

    ``people_hhi`` is the sum of squared percentage shares of the task's hours, 10000 if
    one person did everything.  The person with most hours is named, the smallest name
    on a tie, and so are the work types that only one person logged.
    """
    rows = trimmed.where(F.col("task").isNotNull())
    by_type = rows.groupBy("task", "work_type", "associate").agg(F.sum("hours").alias("hours")).persist()
    own = by_type.groupBy("task", "associate").agg(F.sum("hours").cast(DecimalType(22, 2)).alias("hours"))
    totals = own.groupBy("task").agg(F.sum("hours").cast(DecimalType(22, 2)).alias("total"))
    most = F.min(F.struct((-F.col("hours")).alias("less"), "associate", "share"))
    people = (
        own.join(bounded_broadcast(totals), "task")
        .withColumn("share", F.round(F.col("hours") / F.col("total"), 5) * 100)
        .groupBy("task")
        .agg(
            F.count("*").alias("people"),
            most.alias("top"),
            F.sum(share_square(F.col("hours"), F.col("total"))).cast("double").alias("people_hhi"),
        )
    )
    sole = (
        by_type.groupBy("task", "work_type").agg(F.count("*").alias("people"))
        .groupBy("task").agg(F.array_sort(F.collect_list(F.when(F.col("people") == 1, F.col("work_type")))).alias("sole_work_types"))
    )
    return people.join(sole, "task").select(
        "task",
        "people",
        F.col("top.associate").alias("top_associate"),
        F.col("top.share").cast("double").alias("top_share_pct"),
        "people_hhi",
        "sole_work_types",
    )


# -- reference SQL (DuckDB, default parameters) -----------------------------------
# Shares are carried as whole units of 1e-5 of the fraction, squares and HHI
# terms as whole millionths.
def _term(num: str, den: str, integer: bool) -> str:
    if integer:
        return f"(CAST(({num}) // ({den}) AS HUGEINT) * CAST(({num}) // ({den}) AS HUGEINT) * 10000000000)"
    u = round_div(f"CAST(({num}) AS HUGEINT) * 100000", den)
    return f"({u} * {u})"


def _score_ctes(integer: bool) -> list[str]:
    return [
        f"""shares AS (
    SELECT task, work_type, hours, task_hours,
           {round_div(cents('hours') + ' * 100000', cents('task_hours'))} AS share_units
    FROM (SELECT *, CAST(sum(hours) OVER (PARTITION BY task) AS DECIMAL(22, 2)) AS task_hours
          FROM task_summary WHERE task IS NOT NULL))""",
        """hhi AS (
    SELECT task, sum(share_units * share_units) AS hhi_micro FROM shares GROUP BY task)""",
        """task_totals AS (
    SELECT CAST(sum(hours) AS DECIMAL(22, 2)) AS total_hours,
           CAST(sum(associates) AS BIGINT) AS total_participations,
           count(DISTINCT work_type) AS total_work_types,
           count(DISTINCT task) AS total_tasks
    FROM task_summary)""",
        f"""task_scores AS (
    SELECT t.task, t.hours, t.participations, t.work_types, x.total_hours,
           x.total_participations, x.total_work_types,
           {_term(cents('t.hours'), cents('x.total_hours'), False)} AS h_micro,
           {_term('t.participations', 'x.total_participations', integer)} AS a_micro,
           {_term('t.work_types', 'x.total_work_types', integer)} AS b_micro,
           h.hhi_micro
    FROM (SELECT task, CAST(sum(hours) AS DECIMAL(22, 2)) AS hours,
                 CAST(sum(associates) AS BIGINT) AS participations,
                 count(DISTINCT work_type) AS work_types
          FROM task_summary GROUP BY task) t
    CROSS JOIN task_totals x
    LEFT JOIN hhi h ON t.task = h.task)""",
        f"""worktype_scores AS (
    SELECT t.work_type, t.hours, t.participations, t.tasks, x.total_hours,
           x.total_participations, x.total_tasks,
           {_term(cents('t.hours'), cents('x.total_hours'), False)} AS h_micro,
           {_term('t.participations', 'x.total_participations', integer)} AS a_micro,
           {_term('t.tasks', 'x.total_tasks', integer)} AS b_micro
    FROM (SELECT work_type, CAST(sum(hours) AS DECIMAL(22, 2)) AS hours,
                 CAST(sum(associates) AS BIGINT) AS participations,
                 count(DISTINCT task) AS tasks
          FROM task_summary GROUP BY work_type) t
    CROSS JOIN task_totals x)""",
        f"""task_composite AS (
    SELECT task, hours, participations, work_types, total_hours, total_participations,
           total_work_types,
           {as_double('h_micro', 6)} AS hours_hhi, {as_double('a_micro', 6)} AS associate_hhi,
           {as_double('b_micro', 6)} AS breadth_hhi, {as_double('hhi_micro', 6)} AS hhi,
           {round_div('h_micro + a_micro + b_micro + hhi_micro', '40000')} AS composite_cents,
           {as_double(round_div('h_micro + a_micro + b_micro + hhi_micro', '40000'), 2)} AS composite_hhi
    FROM task_scores)""",
        f"""worktype_composite AS (
    SELECT work_type, hours, participations, tasks, total_hours, total_participations,
           total_tasks,
           {as_double('h_micro', 6)} AS hours_hhi, {as_double('a_micro', 6)} AS associate_hhi,
           {as_double('b_micro', 6)} AS breadth_hhi,
           {round_div('h_micro + a_micro + b_micro', '30000')} AS composite_cents,
           {as_double(round_div('h_micro + a_micro + b_micro', '30000'), 2)} AS composite_hhi
    FROM worktype_scores)""",
    ]


SCORE_CTES = SUMMARY_CTES + _score_ctes(integer=True)
FRACTIONAL_SCORE_CTES = SUMMARY_CTES + _score_ctes(integer=False)

TASK_WORKTYPE_SHARES_SQL = with_ctes(
    SCORE_CTES,
    f"""SELECT task, work_type, hours, task_hours,
       {as_double('share_units', 3)} AS share_pct,
       {as_double('share_units * share_units', 6)} AS share_sq
FROM shares""",
)
TASK_HHI_SQL = with_ctes(
    SCORE_CTES,
    f"""SELECT task, {as_double('hhi_micro', 6)} AS hhi,
       CASE WHEN hhi_micro < 1500000000 THEN 'evenly distributed project'
            WHEN hhi_micro <= 2500000000 THEN 'moderately distributed project'
            ELSE 'concentrated project' END AS hhi_band
FROM hhi""",
)
TASK_COMPOSITE_HHI_SQL = with_ctes(SCORE_CTES, "SELECT * EXCLUDE (composite_cents) FROM task_composite")
WORKTYPE_COMPOSITE_HHI_SQL = with_ctes(
    SCORE_CTES, "SELECT * EXCLUDE (composite_cents) FROM worktype_composite"
)

KEY_PERSON_DEPENDENCY_SQL = with_ctes(
    SUMMARY_CTES
    + [
        """own AS (
    SELECT task, associate, sum(hours) AS hours, sum(sum(hours)) OVER (PARTITION BY task) AS total
    FROM trim_task WHERE task IS NOT NULL GROUP BY task, associate)""",
        f"""shares AS (
    SELECT *, CAST({round_div(cents('hours') + ' * 100000', cents('total'))} AS BIGINT) AS share FROM own)""",
        """sole AS (
    SELECT task, work_type FROM trim_task GROUP BY ALL HAVING count(DISTINCT associate) = 1)""",
    ],
    """SELECT task, count(*) AS people, first(associate ORDER BY hours DESC, associate) AS top_associate,
       first(share ORDER BY hours DESC, associate) / 1000 AS top_share_pct,
       sum(share * share) / 1000000 AS people_hhi,
       coalesce(any_value(s.work_types), []) AS sole_work_types
FROM shares LEFT JOIN (SELECT task, list(work_type ORDER BY work_type) AS work_types FROM sole GROUP BY task) s USING (task)
GROUP BY task""",
)

"""Outlier-trimmed summaries of hours by task and by work type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffgauge.config import DEFAULT
from staffgauge.functions.joins import bounded_broadcast
from staffgauge.functions.numeric import ratio_round
from staffgauge.functions.sqltext import as_double, cents, round_div, with_ctes
from staffgauge.operators.prepare import CLEAN_COLUMNS, CLEAN_CTES


def hours_cutoff(clean: DataFrame, by: str = "task", p: float = DEFAULT.p) -> DataFrame:
    """Exact continuous percentile ``p`` of entry hours per group of ``by``.

    With the group's non-null hours sorted as ``v[0..n-1]`` and ``x = p * (n - 1)``,
    the cutoff is ``v[floor(x)] + (x - floor(x)) * (v[ceil(x)] - v[floor(x)])``.
    Zero, negative and repeated hours all count; the null group is a group, and a
    group without any hours has a null cutoff.

    Instead of sorting every entry of a group (a hot task may hold a third of
    all rows), entries are first reduced map-side to a histogram of distinct
    hours per group.  The order statistics are then read off cumulative counts
    of that histogram, whose size is bounded by the distinct hour values.
    """
    hist = (
        clean.groupBy(F.col(by).alias("group_value"), F.col("hours"))
        .agg(F.count("hours").alias("cnt"))
    )
    return histogram_cutoff(hist, ["group_value"], p)


def histogram_cutoff(hist: DataFrame, keys: list[str], p: float = DEFAULT.p) -> DataFrame:
    """The cutoff of :func:`hours_cutoff` for each group of ``keys``, from its histogram.

    ``hist`` has one row per group and distinct ``hours``, with their number ``cnt``, zero for null hours.
    """
    in_group = Window.partitionBy(*keys)
    upto = in_group.orderBy("hours").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        hist.withColumn("upto", F.sum("cnt").over(upto))
        .withColumn("n", F.sum("cnt").over(in_group))
        .withColumn("x", F.lit(float(p)) * (F.col("n") - 1))
        .withColumn("lo", F.floor("x"))
        .withColumn("hi", F.ceil("x"))
        .withColumn("first_pos", F.col("upto") - F.col("cnt"))
    )

    def value_at(pos: str):
        covers = (F.col("first_pos") <= F.col(pos)) & (F.col(pos) < F.col("upto"))
        return F.max(F.when(covers, F.col("hours").cast("double")))

    picked = ranked.groupBy(*keys).agg(
        F.first("x").alias("x"),
        F.first("lo").alias("lo"),
        value_at("lo").alias("v_lo"),
        value_at("hi").alias("v_hi"),
    )
    return picked.select(
        *keys,
        (F.col("v_lo") + (F.col("x") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("cutoff"),
    )


def approx_hours_cutoff(
    clean: DataFrame, by: str = "task", p: float = DEFAULT.p, accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentile ``p`` of hours per group, with rank error at most ``1/accuracy``.

    One pass with a mergeable quantile sketch per group, so the state per group is
    fixed by ``accuracy`` however many entries the group holds.
    """
    return (
        clean.where(F.col("hours").isNotNull())
        .groupBy(F.col(by).alias(by))
        .agg(F.percentile_approx(F.col("hours").cast("double"), float(p), accuracy).alias("cutoff"))
    )


def trim_outliers(clean: DataFrame, cutoffs: DataFrame, by: str = "task") -> DataFrame:
    """Keep rows with a work type and ``0 < hours < cutoff`` of their group.

    The test is strict, so every row equal to its group's maximum drops and
    single-row or constant groups vanish.  The null group matches the null
    group's cutoff.  The cutoff table has one row per group and is broadcast
    within a checked size, so entries of a hot task are not shuffled together.
    """
    cutoffs = bounded_broadcast(cutoffs)
    joined = clean.join(cutoffs, clean[by].eqNullSafe(cutoffs["group_value"]), "inner")
    return joined.where(
        F.col("work_type").isNotNull()
        & (F.col("hours") > 0)
        & (F.col("hours").cast("double") < F.col("cutoff"))
    ).select(*CLEAN_COLUMNS)


def trimmed_outlier_entries(clean: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Clean rows the task-level trim drops, with the cutoff and the first reason that applies."""
    cutoffs = bounded_broadcast(cutoffs)
    joined = clean.join(cutoffs, clean["task"].eqNullSafe(cutoffs["group_value"]), "left")
    reason = (
        F.when(F.col("hours") <= 0, "non_positive")
        .when(F.col("hours").cast("double") >= F.col("cutoff"), "at_or_above_cutoff")
        .when(F.col("hours").isNull(), "null_hours")
        .when(F.col("work_type").isNull(), "null_work_type")
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "associate", "task", "work_type", "task_date", "hours", "cutoff", "reason"
    )


def per_associate(summary: DataFrame) -> DataFrame:
    """Adds the hours per person to a summary of ``associates`` and ``hours``."""
    return summary.withColumn("hours_per_associate", ratio_round(F.col("hours"), F.col("associates"), 2).cast("double"))


def summarise(trimmed: DataFrame, keys: list[str]) -> DataFrame:
    """People, hours and hours per person per group of ``keys``.

    Rows are first reduced to one per (group, associate) map-side, so counting
    distinct people needs no expansion of the input and no skewed sort.
    """
    per_person = trimmed.groupBy(*keys, "associate").agg(F.sum("hours").alias("hours"))
    return per_associate(
        per_person.groupBy(*keys).agg(F.count(F.lit(1)).alias("associates"), F.sum("hours").cast("decimal(22,2)").alias("hours"))
    )


def task_worktype_summary(clean: DataFrame, p: float = DEFAULT.p) -> DataFrame:
    """Trimmed hours by task and work type, trimming with a cutoff per task.

    Columns: task, work_type, associates, hours, hours_per_associate, rank_in_task,
    where the rank orders the task's work types by hours descending, then work
    type ascending, nulls last on both.
    """
    trimmed = trim_outliers(clean, hours_cutoff(clean, "task", p), "task")
    rank = Window.partitionBy("task").orderBy(
        F.col("hours").desc_nulls_last(), F.col("work_type").asc_nulls_last()
    )
    return summarise(trimmed, ["task", "work_type"]).withColumn(
        "rank_in_task", F.row_number().over(rank).cast("long")
    ).select("task", "work_type", "associates", "hours", "hours_per_associate", "rank_in_task")


def worktype_summary(clean: DataFrame, p: float = DEFAULT.p) -> DataFrame:
    """Trimmed hours per work type, trimming with a cutoff per work type.

    Not a roll-up of the task summary: the trim differs, so totals may differ.
    ``worktype_rank`` ranks each row within its own work type and so is always 1.
    """
    trimmed = trim_outliers(clean, hours_cutoff(clean, "work_type", p), "work_type")
    return summarise(trimmed, ["work_type"]).withColumn(
        "worktype_rank", F.lit(1).cast("long")
    ).select("work_type", "associates", "hours", "hours_per_associate", "worktype_rank")


def worktype_catalog(clean: DataFrame) -> DataFrame:
    """Distinct cleaned work types, sorted in binary order, for pick lists."""
    return clean.select("work_type").distinct().orderBy("work_type")


def trimmed_hours_audit(clean: DataFrame, p: float = DEFAULT.p) -> DataFrame:
    """Entries and hours of each work type: all, left by the trim per task, and by that per work type.

    Explains why totals of the two summaries differ.  Work types that a trim removes
    altogether show zeros.
    """
    cutoffs = hours_cutoff(clean, "work_type", p)

    def totals(rows: DataFrame, suffix: str = "") -> DataFrame:
        return rows.groupBy("work_type").agg(
            F.count("*").alias(f"entries{suffix}"), F.sum("hours").alias(f"hours{suffix}")
        )

    audit = totals(clean).join(cutoffs.withColumnRenamed("group_value", "work_type"), "work_type", "left")
    audit = audit.join(totals(trim_outliers(clean, hours_cutoff(clean, "task", p)), "_by_task"), "work_type", "left")
    audit = audit.join(totals(trim_outliers(clean, cutoffs, "work_type"), "_by_worktype"), "work_type", "left")
    counted = [
        F.coalesce(name, F.lit(0)).cast(kind).alias(name)
        for suffix in ("", "_by_task", "_by_worktype")
        for name, kind in ((f"entries{suffix}", "long"), (f"hours{suffix}", "decimal(22,2)"))
    ]
    return audit.select("work_type", "cutoff", *counted)


# -- reference SQL (DuckDB, default parameters) -----------------------------------
def _cutoff_ctes(by: str) -> list[str]:
    return [
        f"""hist_{by} AS (
    SELECT {by} AS group_value, hours, count(hours) AS cnt
    FROM clean GROUP BY 1, 2)""",
        f"""cum_{by} AS (
    SELECT group_value, hours, cnt,
           sum(cnt) OVER (PARTITION BY group_value ORDER BY hours
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
           CAST(sum(cnt) OVER (PARTITION BY group_value) AS BIGINT) AS n
    FROM hist_{by})""",
        f"""pos_{by} AS (
    SELECT *, CAST(0.99 AS DOUBLE) * (n - 1) AS x FROM cum_{by})""",
        f"""cutoff_{by} AS (
    SELECT group_value,
           v_lo + (x - floor(x)) * (v_hi - v_lo) AS cutoff
    FROM (SELECT group_value, x,
                 max(CASE WHEN upto - cnt <= floor(x) AND floor(x) < upto
                          THEN CAST(hours AS DOUBLE) END) AS v_lo,
                 max(CASE WHEN upto - cnt <= ceil(x) AND ceil(x) < upto
                          THEN CAST(hours AS DOUBLE) END) AS v_hi
          FROM pos_{by} GROUP BY group_value, x))""",
        f"""trim_{by} AS (
    SELECT c.* FROM clean c JOIN cutoff_{by} k ON c.{by} IS NOT DISTINCT FROM k.group_value
    WHERE c.work_type IS NOT NULL AND c.hours > 0 AND CAST(c.hours AS DOUBLE) < k.cutoff)""",
    ]


SUMMARY_CTES = (
    CLEAN_CTES
    + _cutoff_ctes("task")
    + _cutoff_ctes("work_type")
    + [
        f"""task_summary_raw AS (
    SELECT task, work_type, count(DISTINCT associate) AS associates,
           CAST(sum(hours) AS DECIMAL(22, 2)) AS hours
    FROM trim_task GROUP BY ALL)""",
        f"""task_summary AS (
    SELECT task, work_type, associates, hours,
           {round_div(cents('hours'), 'associates')} AS hpa_cents,
           {as_double(round_div(cents('hours'), 'associates'), 2)} AS hours_per_associate,
           row_number() OVER (PARTITION BY task ORDER BY hours DESC NULLS LAST,
                              work_type ASC NULLS LAST) AS rank_in_task
    FROM task_summary_raw)""",
        f"""worktype_summary AS (
    SELECT work_type, count(DISTINCT associate) AS associates,
           CAST(sum(hours) AS DECIMAL(22, 2)) AS hours,
           {round_div(cents('sum(hours)'), 'count(DISTINCT associate)')} AS hpa_cents,
           {as_double(round_div(cents('sum(hours)'), 'count(DISTINCT associate)'), 2)} AS hours_per_associate,
           1 AS worktype_rank
    FROM trim_work_type GROUP BY work_type)""",
    ]
)

HOURS_CUTOFF_SQL = with_ctes(CLEAN_CTES + _cutoff_ctes("task"), "SELECT * FROM cutoff_task")
TRIM_OUTLIERS_SQL = with_ctes(CLEAN_CTES + _cutoff_ctes("task"), "SELECT * FROM trim_task")
TRIMMED_OUTLIER_ENTRIES_SQL = with_ctes(
    CLEAN_CTES + _cutoff_ctes("task"),
    """SELECT * FROM (
    SELECT c.associate, c.task, c.work_type, c.task_date, c.hours, k.cutoff,
           CASE WHEN c.hours <= 0 THEN 'non_positive'
                WHEN CAST(c.hours AS DOUBLE) >= k.cutoff THEN 'at_or_above_cutoff'
                WHEN c.hours IS NULL THEN 'null_hours'
                WHEN c.work_type IS NULL THEN 'null_work_type' END AS reason
    FROM clean c LEFT JOIN cutoff_task k ON c.task IS NOT DISTINCT FROM k.group_value)
WHERE reason IS NOT NULL""",
)
TASK_WORKTYPE_SUMMARY_SQL = with_ctes(
    SUMMARY_CTES,
    "SELECT task, work_type, associates, hours, hours_per_associate, rank_in_task FROM task_summary",
)
WORKTYPE_SUMMARY_SQL = with_ctes(
    SUMMARY_CTES,
    "SELECT work_type, associates, hours, hours_per_associate, worktype_rank FROM worktype_summary",
)
WORKTYPE_CATALOG_SQL = with_ctes(CLEAN_CTES, "SELECT DISTINCT work_type FROM clean ORDER BY work_type")
TRIMMED_HOURS_AUDIT_SQL = with_ctes(
    SUMMARY_CTES,
    """SELECT c.work_type, any_value(k.cutoff) AS cutoff, count(*) AS entries, coalesce(sum(c.hours), 0) AS hours,
       (SELECT count(*) FROM trim_task t WHERE t.work_type = c.work_type) AS entries_by_task,
       (SELECT coalesce(sum(hours), 0) FROM trim_task t WHERE t.work_type = c.work_type) AS hours_by_task,
       (SELECT count(*) FROM trim_work_type t WHERE t.work_type = c.work_type) AS entries_by_worktype,
       (SELECT coalesce(sum(hours), 0) FROM trim_work_type t WHERE t.work_type = c.work_type) AS hours_by_worktype
FROM clean c JOIN cutoff_work_type k ON c.work_type = k.group_value
GROUP BY c.work_type""",
)

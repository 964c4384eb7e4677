"""Data-quality reports over the raw timesheets and the task lookup."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from staffgauge.config import DEFAULT
from staffgauge.functions.joins import bounded_broadcast, dealt
from staffgauge.functions.labels import label_key, strip_marker
from staffgauge.functions.sqltext import as_double, round_div

QUALITY_CHECKS = (
    "null_associate",
    "null_task_date",
    "null_project",
    "null_work_type",
    "null_hours",
    "non_positive_hours",
    "out_of_period",
    "unmapped_project",
    "excluded_work_type",
    "repeated_row",
    "corrected_entry",
)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def lookup_keys(lookup: DataFrame) -> DataFrame:
    """Distinct label keys of the lookup's task_type, as a broadcastable dimension."""
    return bounded_broadcast(lookup.select(label_key("task_type").alias("_lk")).distinct())


def entry_quality_report(
    raw: DataFrame,
    lookup: DataFrame,
    start: dt.date = DEFAULT.start,
    end: dt.date = DEFAULT.end,
    excluded_types: Sequence[str] = DEFAULT.excluded_types,
    marker: str = DEFAULT.marker,
) -> DataFrame:
    """Rows affected by each known data problem; every check is always present.

    Row-level checks are one aggregate over the scan.  Repeats and corrections
    come from counts per (entry_id, logged_at): rows equal in those two columns
    are copies of each other, so extra rows in a group are repeats and an entry
    with several logged_at values was corrected.  All rows of an entry are counted in one task.
    """
    excluded = [t.lower().rstrip(" ") for t in excluded_types]
    project_key = label_key(strip_marker("project", marker))
    flagged = raw.join(lookup_keys(lookup), project_key == F.col("_lk"), "left")
    row_checks = flagged.agg(
        _count_if(F.col("associate").isNull()).alias("null_associate"),
        _count_if(F.col("task_date").isNull()).alias("null_task_date"),
        _count_if(F.col("project").isNull()).alias("null_project"),
        _count_if(F.col("work_type").isNull()).alias("null_work_type"),
        _count_if(F.col("hours").isNull()).alias("null_hours"),
        _count_if(F.col("hours") <= 0).alias("non_positive_hours"),
        _count_if(
            F.col("task_date").isNotNull() & ~F.col("task_date").between(F.lit(start), F.lit(end))
        ).alias("out_of_period"),
        _count_if(F.col("project").isNotNull() & F.col("_lk").isNull()).alias("unmapped_project"),
        _count_if(label_key(strip_marker("work_type", marker)).isin(excluded)).alias("excluded_work_type"),
    )
    sent = dealt(raw.select("entry_id", "logged_at"), "entry_id")
    versions = sent.groupBy("entry_id", "logged_at").agg(F.count(F.lit(1)).alias("copies"))
    per_entry = versions.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("extra")
    )
    version_checks = per_entry.agg(
        F.coalesce(F.sum("extra"), F.lit(0)).cast("long").alias("repeated_row"),
        F.coalesce(F.sum(F.when(F.col("versions") > 1, F.col("rows"))), F.lit(0)).cast("long").alias("corrected_entry"),
    )
    both = row_checks.crossJoin(version_checks)
    stack = ", ".join(f"'{c}', coalesce({c}, 0L)" for c in QUALITY_CHECKS)
    return both.select(F.expr(f"stack({len(QUALITY_CHECKS)}, {stack}) AS (check, rows)"))


def entry_version_history(raw: DataFrame) -> DataFrame:
    """Entries sent more than once: versions, first and last submission and hours.

    ``hours_changed`` is true when the entry's rows hold more than one distinct
    hours value, a null counting as a value.
    """
    per_entry = raw.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("logged_at").alias("versions"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        F.min_by("hours", "logged_at").alias("first_hours"),
        F.max_by("hours", "logged_at").alias("last_hours"),
        F.min("hours").alias("_lo"),
        F.max("hours").alias("_hi"),
        F.count("hours").alias("_filled"),
    )
    changed = (F.col("_lo") != F.col("_hi")) | (
        (F.col("_filled") > 0) & (F.col("_filled") < F.col("rows"))
    )
    return per_entry.where(F.col("rows") > 1).select(
        "entry_id",
        "rows",
        "versions",
        "first_logged_at",
        "last_logged_at",
        "first_hours",
        "last_hours",
        F.coalesce(changed, F.lit(False)).alias("hours_changed"),
    )


def unmapped_projects(raw: DataFrame, lookup: DataFrame, marker: str = DEFAULT.marker) -> DataFrame:
    """Projects the lookup does not map, with the rows and hours they would lose."""
    keyed = raw.withColumn("project", strip_marker("project", marker)).where(F.col("project").isNotNull())
    missing = keyed.join(lookup_keys(lookup), label_key("project") == F.col("_lk"), "left_anti")
    return missing.groupBy("project").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("hours").cast(DecimalType(22, 2)).alias("hours"),
        F.countDistinct("associate").alias("associates"),
        F.min("task_date").alias("first_date"),
        F.max("task_date").alias("last_date"),
    )


def project_mapping_suggestions(unmapped: DataFrame, lookup: DataFrame) -> DataFrame:
    """The lookup entry nearest in spelling to each project that the lookup lacks.

    ``distance`` counts the characters to insert, delete or replace, ignoring case and
    spaces around; the smallest entry wins a tie.  Each project meets each entry of the
    lookup, which does not grow with the entries.  An empty lookup suggests nothing.
    """
    known = bounded_broadcast(lookup.select("task_type").where(F.col("task_type").isNotNull()).distinct())
    apart = F.levenshtein(F.lower(F.trim("project")), F.lower(F.trim("task_type")))
    nearest = F.min(F.when(F.col("task_type").isNotNull(), F.struct(apart.alias("distance"), "task_type")))
    return (
        unmapped.join(known, F.lit(True), "left")
        .groupBy("project", "rows", "hours")
        .agg(nearest.alias("near"))
        .select("project", "rows", "hours", F.col("near.task_type").alias("suggestion"), "near.distance")
    )


def label_variants(raw: DataFrame, marker: str = DEFAULT.marker) -> DataFrame:
    """Labels spelled several ways that differ only in case or trailing spaces.

    Spellings are first reduced to one row per distinct spelling with its row
    count, so the list of spellings per label is as long as its variants.
    """

    def variants(column: str, value: Column) -> DataFrame:
        spellings = (
            raw.select(value.alias("v"))
            .where(F.col("v").isNotNull())
            .groupBy("v")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        return (
            spellings.groupBy(label_key("v").alias("_k"))
            .agg(
                F.min(F.rtrim("v")).alias("canonical"),
                F.array_sort(F.collect_list("v")).alias("spellings"),
                F.sum("n").cast("long").alias("rows"),
            )
            .where(F.size("spellings") > 1)
            .select(F.lit(column).alias("column"), "canonical", "spellings", "rows")
        )

    return variants("associate", F.col("associate")).unionByName(
        variants("work_type", strip_marker("work_type", marker))
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_entries_report(raw: DataFrame, late_days: int = 14) -> DataFrame:
    """How late rows arrive per month of work, to judge when a month is complete."""
    delay = F.datediff(utc_day(F.col("logged_at")), F.col("task_date"))
    return (
        raw.where(F.col("task_date").isNotNull())
        .select(F.trunc("task_date", "month").alias("task_month"), delay.alias("delay"))
        .groupBy("task_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(F.col("delay") > late_days).alias("late_rows"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
        .withColumn(
            "share_late",
            F.round(F.col("late_rows").cast(DecimalType(20, 0)) / F.col("rows").cast(DecimalType(20, 0)), 4).cast(
                "double"
            ),
        )
    )


def validate_task_lookup(lookup: DataFrame) -> DataFrame:
    """Lookup keys with their repeats, conflicting tasks and missing tasks."""
    return (
        lookup.groupBy(label_key("task_type").alias("_k"))
        .agg(
            F.min(F.rtrim("task_type")).alias("task_type"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(label_key("task")).alias("tasks"),
            F.max(F.col("task").isNull()).alias("null_task"),
        )
        .select(
            "task_type",
            "rows",
            "tasks",
            "null_task",
            (F.col("tasks") > 1).alias("conflict"),
            (F.col("rows") > 1).alias("repeated"),
        )
    )


# -- reference SQL (DuckDB, default parameters) -----------------------------------
_LOOKUP_KEYS = "SELECT DISTINCT lower(rtrim(task_type)) AS k FROM project_tasks"

ENTRY_QUALITY_REPORT_SQL = f"""
WITH flagged AS (
    SELECT t.*, lk.k AS lk FROM time_entries t
    LEFT JOIN ({_LOOKUP_KEYS}) lk ON lower(rtrim(replace(t.project, '*', ''))) = lk.k),
row_checks AS (
    SELECT count(*) FILTER (WHERE associate IS NULL) AS null_associate,
           count(*) FILTER (WHERE task_date IS NULL) AS null_task_date,
           count(*) FILTER (WHERE project IS NULL) AS null_project,
           count(*) FILTER (WHERE work_type IS NULL) AS null_work_type,
           count(*) FILTER (WHERE hours IS NULL) AS null_hours,
           count(*) FILTER (WHERE hours <= 0) AS non_positive_hours,
           count(*) FILTER (WHERE task_date IS NOT NULL
                            AND task_date NOT BETWEEN DATE '2017-07-07' AND DATE '2018-06-29') AS out_of_period,
           count(*) FILTER (WHERE project IS NOT NULL AND lk IS NULL) AS unmapped_project,
           count(*) FILTER (WHERE lower(rtrim(replace(work_type, '*', '')))
                            IN ('xunwanted entry', 'xtrivial', 'xnot listed')) AS excluded_work_type
    FROM flagged),
copies AS (SELECT entry_id, logged_at, count(*) AS c FROM time_entries GROUP BY ALL),
per_entry AS (SELECT entry_id, count(*) AS versions, sum(c) AS n FROM copies GROUP BY entry_id),
version_checks AS (
    SELECT (SELECT coalesce(sum(c - 1), 0) FROM copies) AS repeated_row,
           (SELECT coalesce(sum(n) FILTER (WHERE versions > 1), 0) FROM per_entry) AS corrected_entry)
SELECT unnest(['null_associate', 'null_task_date', 'null_project', 'null_work_type', 'null_hours',
               'non_positive_hours', 'out_of_period', 'unmapped_project', 'excluded_work_type',
               'repeated_row', 'corrected_entry']) AS "check",
       CAST(unnest([null_associate, null_task_date, null_project, null_work_type, null_hours,
                    non_positive_hours, out_of_period, unmapped_project, excluded_work_type,
                    repeated_row, corrected_entry]) AS BIGINT) AS rows
FROM row_checks, version_checks
"""

ENTRY_VERSION_HISTORY_SQL = """
SELECT entry_id, count(*) AS rows, count(DISTINCT logged_at) AS versions,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       arg_min_null(hours, logged_at) AS first_hours, arg_max_null(hours, logged_at) AS last_hours,
       count(DISTINCT hours) + CASE WHEN count(hours) < count(*) THEN 1 ELSE 0 END > 1 AS hours_changed
FROM time_entries GROUP BY entry_id HAVING count(*) > 1
"""

UNMAPPED_PROJECTS_SQL = f"""
SELECT project, count(*) AS rows, CAST(sum(hours) AS DECIMAL(22, 2)) AS hours,
       count(DISTINCT associate) AS associates, min(task_date) AS first_date, max(task_date) AS last_date
FROM (SELECT replace(project, '*', '') AS project, hours, associate, task_date
      FROM time_entries WHERE project IS NOT NULL)
WHERE lower(rtrim(project)) NOT IN ({_LOOKUP_KEYS})
GROUP BY project
"""

LABEL_VARIANTS_SQL = """
WITH vals AS (
    SELECT 'associate' AS col, associate AS v FROM time_entries WHERE associate IS NOT NULL
    UNION ALL
    SELECT 'work_type', replace(work_type, '*', '') FROM time_entries WHERE work_type IS NOT NULL),
spellings AS (SELECT col, v, count(*) AS n FROM vals GROUP BY ALL)
SELECT col AS "column", min(rtrim(v)) AS canonical, list_sort(list(v)) AS spellings,
       CAST(sum(n) AS BIGINT) AS rows
FROM spellings GROUP BY col, lower(rtrim(v)) HAVING count(*) > 1
"""

LATE_ENTRIES_REPORT_SQL = f"""
SELECT task_month, rows, late_rows, max_delay_days,
       {as_double(round_div('late_rows * 10000', 'rows'), 4)} AS share_late
FROM (SELECT CAST(date_trunc('month', task_date) AS DATE) AS task_month, count(*) AS rows,
             count(*) FILTER (WHERE delay > 14) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
      FROM (SELECT task_date,
                   datediff('day', task_date, CAST(timezone('UTC', logged_at) AS DATE)) AS delay
            FROM time_entries WHERE task_date IS NOT NULL)
      GROUP BY 1)
"""

VALIDATE_TASK_LOOKUP_SQL = """
SELECT min(rtrim(task_type)) AS task_type, count(*) AS rows,
       count(DISTINCT lower(rtrim(task))) AS tasks, bool_or(task IS NULL) AS null_task,
       count(DISTINCT lower(rtrim(task))) > 1 AS conflict, count(*) > 1 AS repeated
FROM project_tasks GROUP BY lower(rtrim(task_type))
"""

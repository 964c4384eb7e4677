"""Preparation: period filter, label clean-up, task mapping and each person's recent window.

Every function takes and returns DataFrames and never collects rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgauge.config import DEFAULT, Config
from staffgauge.functions.joins import bounded_broadcast
from staffgauge.functions.labels import canonical_map, label_key, strip_marker
from staffgauge.functions.sqltext import with_ctes

ENTRY_COLUMNS = ["associate", "task_date", "task_type", "work_type", "hours"]
CLEAN_COLUMNS = [
    "task_type",
    "task",
    "task_date",
    "work_type",
    "associate",
    "hours",
    "last_entry",
    "recent_from",
]


def preview_entries(raw: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` raw rows, unchanged, for a first look at the input."""
    return raw.limit(n)


def _as_date(c: Column, date_format: str | None) -> Column:
    return F.to_date(c, date_format) if date_format else c.cast("date")


def entries_in_period(
    raw: DataFrame,
    start: dt.date = DEFAULT.start,
    end: dt.date = DEFAULT.end,
    marker: str = DEFAULT.marker,
    date_format: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Entries dated in ``[start, end]`` with every marker removed from project and work type.

    ``project`` becomes ``task_type``.  The date filter is on the stored column,
    so it reaches the Parquet scan as a pushed filter.  ``date_format`` parses
    text dates such as ``7/7/2017`` (``M/d/yyyy``); malformed dates raise.
    ``keep`` names further columns to carry along.
    """
    day = _as_date(F.col("task_date"), date_format)
    return raw.where(day.between(F.lit(start), F.lit(end))).select(
        F.col("associate"),
        day.alias("task_date"),
        strip_marker("project", marker).alias("task_type"),
        strip_marker("work_type", marker).alias("work_type"),
        F.col("hours"),
        *keep,
    )


def canonical_labels(df: DataFrame, cols: Sequence[str] = ("associate", "work_type")) -> DataFrame:
    """Give one spelling to labels that differ only in case or trailing spaces.

    For each column separately, every value is replaced by the smallest
    right-trimmed member of its class in binary order.  Nulls stay null, rows
    and their order of columns are unchanged.  Applying it twice changes nothing.

    The label map of each column is aggregated map-side and is as small as the
    vocabulary; it is broadcast within a checked size and otherwise falls back to a shuffle join with skew splitting.
    """
    out = df
    for col in cols:
        m = bounded_broadcast(canonical_map(out, col))
        out = (
            out.join(m, label_key(col).eqNullSafe(F.col("_key")), "left")
            .withColumn(col, F.when(F.col(col).isNull(), None).otherwise(F.col("_canonical")))
            .drop("_key", "_canonical")
        )
    return out.select(*df.columns)


def canonical_lookup(lookup: DataFrame) -> DataFrame:
    """The project-to-task lookup with ``task`` given one spelling per label."""
    return canonical_labels(lookup.select("task_type", "task"), ["task"])


def associate_last_entry(period: DataFrame, lookback_months: int = DEFAULT.lookback_months) -> DataFrame:
    """Each person's latest in-period date and the start of their trailing window.

    Every in-period row counts, whatever its project or work type.  Month
    subtraction clamps to the end of a shorter month (31 March gives 28 February).
    """
    return (
        period.groupBy("associate")
        .agg(F.max("task_date").alias("last_entry"))
        .withColumn("recent_from", F.add_months("last_entry", -lookback_months))
    )


def people_windows(period: DataFrame, lookback_months: int = DEFAULT.lookback_months) -> DataFrame:
    """Per associate label key: canonical spelling, last in-period entry and start of the recent window.

    The canonical spelling and the last entry depend only on the label key, so
    both come out of one aggregation: distinct spellings with their latest date
    (hash-aggregated map-side), then one row per key.
    """
    spellings = period.groupBy("associate").agg(F.max("task_date").alias("_last"))
    return (
        spellings.groupBy(label_key("associate").alias("_pk"))
        .agg(F.min(F.rtrim("associate")).alias("_person"), F.max("_last").alias("last_entry"))
        .withColumn("recent_from", F.add_months("last_entry", -lookback_months))
    )


def clean_entries_from_period(
    period: DataFrame,
    lookup: DataFrame,
    cfg: Config = DEFAULT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map entries to tasks, drop non-work, merge leave labels, attach the recent window.

    An entry pairs with every lookup row of the same project, so repeated lookup rows
    multiply entries and unmapped projects drop.  Null associates and null or excluded
    work types drop; hours are kept as they are, including null, zero and negative values.

    Fuses label canonicalisation and the recent window into one join per
    dimension: each entry joins its person's row (canonical name and window)
    and its work type's canonical spelling, then the lookup.  This reads the
    entries three times (rows, people, work types) instead of six.
    """
    excluded = [t.lower().rstrip(" ") for t in cfg.excluded_types]
    leave = [t.lower().rstrip(" ") for t in cfg.leave_types]
    people = bounded_broadcast(
        people_windows(period, cfg.lookback_months).where(F.col("_pk").isNotNull())
    )
    work_types = bounded_broadcast(canonical_map(period, "work_type"))
    lk = bounded_broadcast(lookup.select(label_key("task_type").alias("_tt_key"), F.col("task")))
    rows = period.where(F.col("associate").isNotNull() & F.col("work_type").isNotNull())
    rows = rows.where(~label_key("work_type").isin(excluded))
    joined = (
        rows.join(people, label_key(rows["associate"]) == F.col("_pk"), "inner")
        .join(work_types, label_key(rows["work_type"]) == F.col("_key"), "inner")
        .join(lk, label_key(rows["task_type"]) == F.col("_tt_key"), "inner")
    )
    work_type = F.when(label_key("_canonical").isin(leave), F.lit(cfg.leave_label)).otherwise(F.col("_canonical"))
    return joined.select(
        "task_type",
        "task",
        "task_date",
        work_type.alias("work_type"),
        F.col("_person").alias("associate"),
        "hours",
        "last_entry",
        "recent_from",
        *keep,
    )


# -- reference SQL (DuckDB, default parameters) -----------------------------------
# Tables are views named after the inputs.  These fragments state what each
# preparation stage returns; later stages build on them.
def period_ctes(start: str = "2017-07-07", end: str = "2018-06-29") -> list[str]:
    return [
        """period AS (
    SELECT associate, task_date, replace(project, '*', '') AS task_type,
           replace(work_type, '*', '') AS work_type, hours
    FROM time_entries
    WHERE task_date BETWEEN DATE '""" + start + """' AND DATE '""" + end + """')""",
        """associate_map AS (
    SELECT lower(rtrim(associate)) AS k, min(rtrim(associate)) AS c
    FROM period WHERE associate IS NOT NULL GROUP BY 1)""",
        """work_type_map AS (
    SELECT lower(rtrim(work_type)) AS k, min(rtrim(work_type)) AS c
    FROM period WHERE work_type IS NOT NULL GROUP BY 1)""",
        """canon AS (
    SELECT am.c AS associate, p.task_date, p.task_type, wm.c AS work_type, p.hours
    FROM period p
    LEFT JOIN associate_map am ON lower(rtrim(p.associate)) = am.k
    LEFT JOIN work_type_map wm ON lower(rtrim(p.work_type)) = wm.k)""",
        """last_entry AS (
    SELECT associate, max(task_date) AS last_entry,
           CAST(max(task_date) - INTERVAL 1 MONTH AS DATE) AS recent_from
    FROM canon GROUP BY associate)""",
    ]


def clean_ctes(start: str = "2017-07-07", end: str = "2018-06-29") -> list[str]:
    return period_ctes(start, end) + [
        """task_map AS (
    SELECT lower(rtrim(task)) AS k, min(rtrim(task)) AS c
    FROM project_tasks WHERE task IS NOT NULL GROUP BY 1)""",
        """lookup AS (
    SELECT pt.task_type, tm.c AS task
    FROM project_tasks pt LEFT JOIN task_map tm ON lower(rtrim(pt.task)) = tm.k)""",
        """clean AS (
    SELECT c.task_type, l.task, c.task_date,
           CASE WHEN lower(rtrim(c.work_type)) IN ('xholiday', 'xjury duty', 'xpto')
                THEN 'PTO et al' ELSE c.work_type END AS work_type,
           c.associate, c.hours, e.last_entry, e.recent_from
    FROM canon c
    JOIN lookup l ON lower(rtrim(c.task_type)) = lower(rtrim(l.task_type))
    JOIN last_entry e ON c.associate = e.associate
    WHERE c.associate IS NOT NULL AND c.work_type IS NOT NULL
      AND lower(rtrim(c.work_type)) NOT IN ('xunwanted entry', 'xtrivial', 'xnot listed'))""",
    ]


PERIOD_CTES = period_ctes()
CLEAN_CTES = clean_ctes()

ENTRIES_IN_PERIOD_SQL = with_ctes(PERIOD_CTES[:1], "SELECT * FROM period")
CANONICAL_LABELS_SQL = with_ctes(PERIOD_CTES[:4], "SELECT * FROM canon")
ASSOCIATE_LAST_ENTRY_SQL = with_ctes(PERIOD_CTES, "SELECT * FROM last_entry")
CLEAN_ENTRIES_SQL = with_ctes(CLEAN_CTES, "SELECT * FROM clean")

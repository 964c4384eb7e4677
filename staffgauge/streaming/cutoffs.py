"""Outlier cutoffs kept current as deliveries bring new and corrected entries.

Two small tables carry over from one delivery to the next: the current version of each
entry, with the tasks it counts for, and a histogram of hours per task.  A delivery is compared
with the stored versions of its own entries only; each one that is new or changed adds its hours to the
histogram and takes back those of the version before.  Earlier deliveries are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgauge.config import DEFAULT, Config
from staffgauge.functions.joins import bounded_broadcast, key_filters, release_sides
from staffgauge.functions.labels import label_key, strip_marker
from staffgauge.functions.sqltext import with_ctes
from staffgauge.operators.prepare import canonical_lookup, clean_ctes
from staffgauge.operators.quality import utc_day
from staffgauge.operators.summaries import histogram_cutoff
from staffgauge.streaming.tables import ChangeTable, VersionedTable

TASKS = "array<struct<task:string>>"
HISTOGRAM = "delivery date, task string, hours decimal(12,2), n long"


def _newest(rows: DataFrame) -> DataFrame:
    others = [c for c in rows.columns if c not in ("entry_id", "_batch")]
    newest = rows.groupBy("entry_id").agg(F.max_by(F.struct(*others), "logged_at").alias("_row"))
    return newest.select("entry_id", "_row.*")


class CutoffKeeper:
    """The state of all deliveries so far, under the folder ``path``, with the task lookup as it stands."""

    def __init__(self, lookup: DataFrame, path: str, cfg: Config = DEFAULT) -> None:
        self.cfg, spark = cfg, lookup.sparkSession
        projects = canonical_lookup(lookup).groupBy(label_key("task_type").alias("_project"))
        self.tasks = bounded_broadcast(projects.agg(F.collect_list(F.struct("task")).alias("tasks")))
        self.entries = ChangeTable(spark, f"{path}/entries", _newest)
        self.histograms = VersionedTable(spark, f"{path}/histograms")

    def counted(self, rows: DataFrame) -> DataFrame:
        """The newest version of each entry, with the tasks that it counts for as a clean entry.

        There may be none, several or the same task twice, as the lookup has it.
        """
        c = self.cfg
        excluded = [x.lower().rstrip(" ") for x in c.excluded_types]
        clean = F.col("task_date").between(F.lit(c.start), F.lit(c.end)) & F.col("associate").isNotNull()
        clean &= ~label_key(strip_marker("work_type", c.marker)).isin(excluded)
        project = F.when(clean, label_key(strip_marker("project", c.marker))).alias("_project")
        newest = rows.groupBy("entry_id").agg(F.max(F.struct("logged_at", "hours", project)).alias("_row"))
        return newest.select("entry_id", "_row.*").join(self.tasks, "_project", "left").drop("_project")

    def deliver(self, rows: DataFrame, delivery: dt.date) -> None:
        """Take in the time entries of one delivery; deliveries come in order of time.

        One that was taken in before changes nothing.  One that broke off is completed.
        """
        number = delivery.toordinal()
        if self.histograms.has_batch(number):
            return
        if not self.entries.has_batch(number):
            changed = self.counted(rows).withColumn("delivery", F.lit(delivery))
            before = self.entries.stored(rows.select("entry_id"))
            if before is None:
                none = F.lit(None)
                changed = changed.withColumns({"was_tasks": none.cast(TASKS), "was_hours": none.cast("decimal(12,2)")})
            else:
                before = _newest(before).select(
                    "entry_id", F.col("logged_at").alias("_was"), F.col("tasks").alias("was_tasks"), F.col("hours").alias("was_hours")
                )
                changed = changed.join(before, "entry_id", "left").where("_was is null or _was < logged_at").drop("_was")
            with key_filters(self.entries.spark):
                self.entries.apply(changed, number, ("entry_id",))
        changed = self.entries.read_batch(number).where(F.col("delivery") == F.lit(delivery))
        added = changed.select(F.explode("tasks").alias("t"), "hours", F.lit(1).cast("long").alias("n"))
        taken = changed.select(F.explode("was_tasks").alias("t"), F.col("was_hours").alias("hours"), F.lit(-1).cast("long").alias("n"))
        counts = added.union(taken).select("t.task", "hours", "n")
        before = self.histograms.read()
        counts = counts if before is None else counts.union(before.select("task", "hours", "n"))
        counts = counts.groupBy("task", "hours").agg(F.sum("n").alias("n")).where("n != 0")
        self.histograms.write(counts.select(F.lit(delivery).alias("delivery"), "task", "hours", "n"), number)

    def cutoffs(self) -> DataFrame:
        """After each delivery, every task's clean entries with hours and their cutoff."""
        table, spark = self.histograms, self.histograms.spark
        paths = [f"{table.path}/{v}" for v in table.versions()]
        stored = spark.read.schema(HISTOGRAM).parquet(*paths) if paths else spark.createDataFrame([], HISTOGRAM)
        keys = ["delivery", "task"]
        hist = stored.withColumn("cnt", F.when(F.col("hours").isNull(), 0).otherwise(F.col("n")))
        entries = hist.groupBy(*keys).agg(F.sum("cnt").alias("entries"))
        cutoffs = histogram_cutoff(hist, keys, self.cfg.p).select(F.col("delivery").alias("_d"), F.col("task").alias("_t"), "cutoff")
        same = (F.col("delivery") == F.col("_d")) & F.col("task").eqNullSafe(F.col("_t"))
        return entries.join(cutoffs, same).select(*keys, "entries", "cutoff")


def maintained_cutoffs(entries: DataFrame, lookup: DataFrame, path: str, cfg: Config = DEFAULT) -> DataFrame:
    """Take in all months of ``entries`` that are not stored under ``path`` yet; the cutoffs after each.

    A delivery is a UTC calendar month of ``logged_at``.  Returns one row per delivery and task,
    null task included, whose current clean entries are not none.
    """
    keeper = CutoffKeeper(lookup, path, cfg)
    month = F.trunc(utc_day(F.col("logged_at")), "month")
    for (first,) in entries.select(month.alias("month")).distinct().orderBy("month").collect():
        after = (first + dt.timedelta(days=32)).replace(day=1)
        begin, end = (dt.datetime(d.year, d.month, 1, tzinfo=dt.timezone.utc) for d in (first, after))
        keeper.deliver(entries.where((F.col("logged_at") >= begin) & (F.col("logged_at") < end)), first)
    release_sides()
    return keeper.cutoffs()


# -- reference SQL (DuckDB, default parameters) -----------------------------------
MAINTAINED_CUTOFFS_SQL = with_ctes(
    [c for c in clean_ctes() if c.startswith(("task_map", "lookup"))]
    + [
        """logged AS (
    SELECT *, CAST(date_trunc('month', timezone('UTC', logged_at)) AS DATE) AS month FROM time_entries)""",
        """current AS (
    SELECT m.month AS delivery, e.* EXCLUDE (month)
    FROM (SELECT DISTINCT month FROM logged) m JOIN logged e ON e.month <= m.month
    QUALIFY row_number() OVER (PARTITION BY m.month, entry_id ORDER BY logged_at DESC) = 1)""",
    ],
    """SELECT c.delivery, l.task, count(c.hours) AS entries, quantile_cont(CAST(c.hours AS DOUBLE), 0.99) AS cutoff
FROM current c JOIN lookup l ON lower(rtrim(replace(c.project, '*', ''))) = lower(rtrim(l.task_type))
WHERE c.task_date BETWEEN DATE '2017-07-07' AND DATE '2018-06-29' AND c.associate IS NOT NULL
  AND lower(rtrim(replace(c.work_type, '*', ''))) NOT IN ('xunwanted entry', 'xtrivial', 'xnot listed')
GROUP BY ALL""",
)

"""Availability: recent work mix, hours left against a benchmark, and a forecast in weeks."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from staffgauge.config import DEFAULT
from staffgauge.functions.numeric import dec, ratio_round
from staffgauge.functions.sqltext import as_double, cents, round_div, with_ctes
from staffgauge.operators.expertise import EXPERTISE_CTES
from staffgauge.operators.summaries import SUMMARY_CTES

GRAIN = ("work_type",)


def recent_work_mix(clean: DataFrame, grain: Sequence[str] = GRAIN) -> DataFrame:
    """Hours per person in their trailing window, and the share of their recent total.

    Recent rows are dated from ``recent_from`` to ``last_entry``, both inclusive.
    ``recent_share`` is rounded to 2 places and is null when the recent total
    is zero or null, so one odd timesheet cannot fail the job.
    """
    keys = ["associate", *grain]
    recent = clean.where(F.col("task_date").between(F.col("recent_from"), F.col("last_entry")))
    mix = recent.groupBy(*keys).agg(F.sum("hours").cast(DecimalType(22, 2)).alias("recent_hours"))
    total = F.sum("recent_hours").over(Window.partitionBy("associate"))
    return mix.withColumn(
        "recent_share", ratio_round(F.col("recent_hours"), total, 2, safe=True).cast("double")
    ).select(*keys, "recent_hours", "recent_share")


def remaining_hours(
    clean: DataFrame,
    mix: DataFrame,
    benchmark: DataFrame,
    grain: Sequence[str] = GRAIN,
) -> DataFrame:
    """Gap between the per-person benchmark and each person's whole-period hours.

    ``benchmark`` is the work-type summary (or the task summary at task grain);
    its ``hours_per_associate`` is the benchmark.  Mix rows without a benchmark
    drop and shares are not renormalised.  ``weighted_hours_to_go`` is the gap
    times the recent share, rounded to 1 place.
    """
    keys = ["associate", *grain]
    bench = benchmark.select(*grain, F.col("hours_per_associate").alias("benchmark_hours"))
    period = clean.groupBy(*keys).agg(F.sum("hours").cast(DecimalType(22, 2)).alias("period_hours"))
    to_go = dec("benchmark_hours", 2) - F.col("period_hours")
    weighted = F.round(to_go * dec("recent_share", 2, 16), 1)
    return (
        mix.join(bench, list(grain), "inner")
        .join(period, keys, "inner")
        .select(
            *keys,
            "recent_hours",
            "recent_share",
            "benchmark_hours",
            "period_hours",
            to_go.cast("double").alias("hours_to_go"),
            weighted.cast("double").alias("weighted_hours_to_go"),
        )
    )


def associate_task_breadth(clean: DataFrame) -> DataFrame:
    """Distinct non-null tasks per person over the whole period."""
    return clean.groupBy("associate").agg(F.countDistinct("task").alias("task_count"))


def availability_forecast(
    remaining: DataFrame, breadth: DataFrame, hours_per_week: float = DEFAULT.hours_per_week
) -> DataFrame:
    """Weeks until each person is free, and whether they can be scheduled.

    ``weeks_until_free = round(sum of weighted hours to go / hours_per_week, 1)``;
    negative means over allocated, so the value acts as headroom.  People with
    no remaining-hours rows have no forecast.
    """
    per_person = remaining.groupBy("associate").agg(
        F.countDistinct("work_type").alias("work_type_count"),
        F.sum(dec("weighted_hours_to_go", 1)).cast(DecimalType(22, 1)).alias("_to_go"),
    )
    week = F.lit(Decimal(str(hours_per_week))).cast(DecimalType(12, 4))
    weeks = F.round(F.col("_to_go") / week, 1)
    status = F.when(weeks < 0, "over allocated").when(weeks >= 0, "ok to schedule")
    return per_person.join(breadth, "associate", "inner").select(
        "associate",
        "task_count",
        "work_type_count",
        F.col("_to_go").cast("double").alias("weighted_hours_to_go"),
        weeks.cast("double").alias("weeks_until_free"),
        status.alias("status"),
    )


# -- reference SQL (DuckDB, default parameters) -----------------------------------
def _availability_ctes(grain: tuple[str, ...], benchmark: str) -> list[str]:
    g = ", ".join(grain)
    on = " AND ".join(f"m.{k} = b.{k}" for k in grain)
    on_p = " AND ".join(f"m.{k} = p.{k}" for k in grain)
    return [
        f"""mix AS (
    SELECT associate, {g}, recent_hours,
           CASE WHEN total_cents = 0 THEN NULL
                ELSE {round_div(cents('recent_hours') + ' * 100', 'total_cents')} END AS share_cents
    FROM (SELECT *, CAST(sum(recent_hours) OVER (PARTITION BY associate) * 100 AS HUGEINT) AS total_cents
          FROM (SELECT associate, {g}, CAST(sum(hours) AS DECIMAL(22, 2)) AS recent_hours
                FROM clean WHERE task_date BETWEEN recent_from AND last_entry
                GROUP BY ALL)))""",
        f"""remaining AS (
    SELECT m.associate, {', '.join('m.' + k for k in grain)}, m.recent_hours,
           {as_double('m.share_cents', 2)} AS recent_share,
           {as_double('b.hpa_cents', 2)} AS benchmark_hours, p.period_hours,
           {as_double('b.hpa_cents - ' + cents('p.period_hours'), 2)} AS hours_to_go,
           {round_div('(b.hpa_cents - ' + cents('p.period_hours') + ') * m.share_cents', '1000')} AS to_go_tenths
    FROM mix m
    JOIN {benchmark} b ON {on}
    JOIN (SELECT associate, {g}, CAST(sum(hours) AS DECIMAL(22, 2)) AS period_hours
          FROM clean GROUP BY ALL) p ON m.associate = p.associate AND {on_p})""",
        """breadth AS (
    SELECT associate, count(DISTINCT task) AS task_count FROM clean GROUP BY associate)""",
        f"""forecast AS (
    SELECT r.associate, b.task_count, r.work_type_count,
           {as_double('r.tenths', 1)} AS weighted_hours_to_go,
           {as_double(round_div('r.tenths', '40'), 1)} AS weeks_until_free,
           CASE WHEN {round_div('r.tenths', '40')} < 0 THEN 'over allocated'
                WHEN {round_div('r.tenths', '40')} >= 0 THEN 'ok to schedule' END AS status
    FROM (SELECT associate, count(DISTINCT work_type) AS work_type_count,
                 sum(to_go_tenths) AS tenths
          FROM remaining GROUP BY associate) r
    JOIN breadth b ON r.associate = b.associate)""",
    ]


FORECAST_CTES = EXPERTISE_CTES + _availability_ctes(("work_type",), "worktype_summary")

RECENT_WORK_MIX_SQL = with_ctes(
    FORECAST_CTES,
    f"SELECT associate, work_type, recent_hours, {as_double('share_cents', 2)} AS recent_share FROM mix",
)
REMAINING_HOURS_SQL = with_ctes(
    FORECAST_CTES,
    f"""SELECT associate, work_type, recent_hours, recent_share, benchmark_hours, period_hours,
       hours_to_go, {as_double('to_go_tenths', 1)} AS weighted_hours_to_go
FROM remaining""",
)
ASSOCIATE_TASK_BREADTH_SQL = with_ctes(FORECAST_CTES, "SELECT * FROM breadth")
AVAILABILITY_FORECAST_SQL = with_ctes(FORECAST_CTES, "SELECT * FROM forecast")
FORECAST_BY_TASK_WORKTYPE_SQL = with_ctes(
    SUMMARY_CTES + _availability_ctes(("task", "work_type"), "task_summary"), "SELECT * FROM forecast"
)

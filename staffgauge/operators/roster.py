"""Reconcile timesheets with the roster, and roll hours and availability up the organisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from staffgauge.config import DEFAULT
from staffgauge.functions.sqltext import as_double, cents, round_div, with_ctes
from staffgauge.operators.availability import FORECAST_CTES
from staffgauge.operators.hierarchy import ancestor_closure, manager_links
from staffgauge.operators.prepare import CLEAN_CTES


def name_key(c: Column | str) -> Column:
    """Key matching timesheet names to roster names: trimmed at both ends, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def roster_by_key(roster: DataFrame, *cols: str) -> DataFrame:
    """Roster columns keyed by name key, one row per key (the smallest id wins)."""
    keyed = roster.withColumn("_nk", name_key("name"))
    first = Window.partitionBy("_nk").orderBy("associate_id")
    return (
        keyed.withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") == 1)
        .select("_nk", *cols)
    )


def roster_reconciliation(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Names found only on the roster or only in timesheets."""
    entries = (
        raw.where(F.col("associate").isNotNull())
        .groupBy(name_key("associate").alias("_nk"))
        .agg(F.count(F.lit(1)).alias("entry_rows"), F.min(F.trim("associate")).alias("_spelling"))
    )
    people = roster_by_key(roster, "name", "associate_id")
    both = people.join(entries, "_nk", "full_outer")
    side = F.when(F.col("entry_rows").isNull(), "roster_only").when(F.col("associate_id").isNull(), "entries_only")
    return both.where(side.isNotNull()).select(
        F.coalesce("name", "_spelling").alias("name"),
        "associate_id",
        F.coalesce("entry_rows", F.lit(0)).cast("long").alias("entry_rows"),
        side.alias("side"),
    )


def entries_outside_employment(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Time logged before a person's hire date or on or after their leave date."""
    people = roster_by_key(roster, "associate_id", "hire_date", "leave_date")
    joined = raw.where(F.col("associate").isNotNull()).join(people, name_key("associate") == F.col("_nk"))
    reason = F.when(F.col("task_date") < F.col("hire_date"), "before_hire").when(
        F.col("task_date") >= F.col("leave_date"), "after_leave"
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "entry_id", "associate_id", "task_date", "hours", "reason"
    )


def roster_integrity(roster: DataFrame) -> DataFrame:
    """Roster rows failing a check, with the first failing check.

    Checks in order: missing_manager, self_manager, cycle (manager links lead
    back to the person), leave_before_hire.
    """
    ids = roster.select(F.col("associate_id").alias("_mid"), F.lit(True).alias("_known"))
    closure = ancestor_closure(manager_links(roster))
    on_cycle = (
        closure.where(F.col("person") == F.col("ancestor"))
        .select(F.col("person").alias("associate_id"), F.lit(True).alias("_cycle"))
        .distinct()
    )
    checked = roster.join(ids, roster["manager_id"] == F.col("_mid"), "left").join(on_cycle, "associate_id", "left")
    problem = (
        F.when(F.col("manager_id").isNotNull() & F.col("_known").isNull(), "missing_manager")
        .when(F.col("manager_id") == F.col("associate_id"), "self_manager")
        .when(F.col("_cycle"), "cycle")
        .when(F.col("leave_date") < F.col("hire_date"), "leave_before_hire")
    )
    return checked.select("associate_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def team_hours_rollup(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Hours of each manager's whole reporting tree, at any depth.

    ``reports`` counts people below the manager (each once, even on a cycle);
    ``team_hours`` adds their own hours to the manager's; ``depth`` is the
    longest chain of links down from the manager.  Of people with the same name, the
    one with the smallest id has the hours.  Nobody is their own report.
    """
    own = (
        clean.groupBy(name_key("associate").alias("_nk"))
        .agg(F.sum("hours").cast(DecimalType(22, 2)).alias("own_hours"))
    )
    people = roster.select("associate_id", "name")
    hours = roster_by_key(roster, "associate_id").join(own, "_nk").select("associate_id", "own_hours")
    links = manager_links(roster).where("person != manager")
    below = (
        ancestor_closure(links)
        .where(F.col("person") != F.col("ancestor"))
        .join(hours.withColumnRenamed("associate_id", "person"), "person", "left")
        .groupBy(F.col("ancestor").alias("associate_id"))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.sum(F.coalesce("own_hours", F.lit(0))).alias("report_hours"),
            F.max("depth").cast("int").alias("depth"),
        )
    )
    managers = links.select(F.col("manager").alias("associate_id")).distinct()
    return (
        people.join(managers, "associate_id", "left_semi")
        .join(below, "associate_id", "left")
        .join(hours, "associate_id", "left")
        .select(
            "associate_id",
            "name",
            F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
            (F.coalesce("own_hours", F.lit(0)) + F.coalesce("report_hours", F.lit(0)))
            .cast(DecimalType(22, 2))
            .alias("team_hours"),
            F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
        )
    )


def department_availability(forecast: DataFrame, roster: DataFrame) -> DataFrame:
    """Forecast availability per department of the people matched to the roster."""
    people = roster_by_key(roster, "department")
    matched = forecast.join(people, name_key("associate") == F.col("_nk"))
    weeks = F.col("weeks_until_free").cast(DecimalType(12, 1))
    return matched.groupBy("department").agg(
        F.count(F.lit(1)).alias("people"),
        F.sum(F.when(F.col("status") == "ok to schedule", 1).otherwise(0)).cast("long").alias("ok_people"),
        F.sum(F.when(F.col("status") == "over allocated", 1).otherwise(0)).cast("long").alias("over_people"),
        F.coalesce(F.sum(F.when(weeks > 0, weeks)), F.lit(0)).cast("double").alias("free_weeks"),
    )


def weekly_hours_per_associate(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Hours per person and Monday-start week, against their contracted weekly hours."""
    weekly = clean.groupBy("associate", F.date_trunc("week", "task_date").cast("date").alias("week_start")).agg(
        F.sum("hours").cast(DecimalType(22, 2)).alias("hours"), F.count(F.lit(1)).alias("entries")
    )
    contract = roster_by_key(roster, "weekly_hours")
    joined = weekly.join(contract, name_key("associate") == F.col("_nk"), "left")
    util = F.round(F.try_divide(F.col("hours"), F.col("weekly_hours").cast(DecimalType(12, 1))), 3)
    return joined.select(
        "associate", "week_start", "hours", "entries", "weekly_hours", util.cast("double").alias("utilization")
    )


def leavers(roster: DataFrame, as_of: dt.date) -> DataFrame:
    """Name keys of people whose leave date is on or before ``as_of``."""
    return roster.where(F.col("leave_date") <= F.lit(as_of)).select(name_key("name").alias("_nk")).distinct()


def leaver_handover(
    skills: DataFrame, forecast: DataFrame, roster: DataFrame, as_of: dt.date, top_n: int = DEFAULT.top_n
) -> DataFrame:
    """Who can take over each main skill of the people who leave after ``as_of``.

    Successors are not leaving themselves and have a forecast.  Of those with the skill
    among their best ``top_n``, the ones who rank it highest and then have most free weeks
    are named, all of them on a tie.  They depend on the skill alone, so they are found once.
    """
    leaving = roster_by_key(roster, "leave_date").where(F.col("leave_date").isNotNull())
    top = skills.where(F.col("skill_rank") <= top_n).withColumn("_nk", name_key("associate"))
    free = forecast.where(F.col("weeks_until_free").isNotNull()).select("associate", "weeks_until_free")
    able = top.join(leaving, "_nk", "left_anti").join(free, "associate").select(
        "work_type", "associate", F.struct(-F.col("skill_rank"), "weeks_until_free").alias("fit")
    )
    best = able.groupBy("work_type").agg(F.max("fit").alias("fit"))
    successors = (
        able.join(best, ["work_type", "fit"], "left_semi")
        .groupBy("work_type")
        .agg(F.array_sort(F.collect_set("associate")).alias("successors"), F.max("fit.weeks_until_free").alias("weeks"))
    )
    return (
        top.join(leaving.where(F.col("leave_date") > F.lit(as_of)), "_nk")
        .join(successors, "work_type", "left")
        .select(
            "associate",
            "leave_date",
            "work_type",
            "hours",
            F.coalesce("successors", F.array().cast("array<string>")).alias("successors"),
            F.col("weeks").alias("weeks_until_free"),
        )
    )


# -- reference SQL (DuckDB, default parameters) -----------------------------------
ROSTER_RECONCILIATION_SQL = """
WITH r AS (SELECT lower(trim(name)) AS k, arg_min(name, associate_id) AS name,
                  min(associate_id) AS associate_id
           FROM associates GROUP BY 1),
e AS (SELECT lower(trim(associate)) AS k, count(*) AS n, min(trim(associate)) AS spelling
      FROM time_entries WHERE associate IS NOT NULL GROUP BY 1)
SELECT coalesce(r.name, e.spelling) AS name, r.associate_id, coalesce(e.n, 0) AS entry_rows,
       CASE WHEN e.k IS NULL THEN 'roster_only' ELSE 'entries_only' END AS side
FROM r FULL JOIN e ON r.k = e.k
WHERE r.k IS NULL OR e.k IS NULL
"""

ENTRIES_OUTSIDE_EMPLOYMENT_SQL = """
SELECT t.entry_id, a.associate_id, t.task_date, t.hours,
       CASE WHEN t.task_date < a.hire_date THEN 'before_hire' ELSE 'after_leave' END AS reason
FROM time_entries t JOIN associates a ON lower(trim(t.associate)) = lower(trim(a.name))
WHERE t.task_date < a.hire_date OR t.task_date >= a.leave_date
"""

_HIERARCHY_CTES = [
    """links AS (
    SELECT DISTINCT associate_id AS person, manager_id AS manager
    FROM associates WHERE manager_id IN (SELECT associate_id FROM associates))""",
    """reach(person, ancestor, depth) AS (
    SELECT person, manager, 1 FROM links
    UNION
    SELECT r.person, l.manager, r.depth + 1 FROM reach r JOIN links l ON r.ancestor = l.person
    WHERE r.depth < (SELECT count(*) FROM associates))""",
    """closure AS (SELECT person, ancestor, min(depth) AS depth FROM reach GROUP BY ALL)""",
]


def _hierarchy_sql(ctes: list[str], select: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(c.strip() for c in ctes + _HIERARCHY_CTES) + "\n" + select.strip()


ROSTER_INTEGRITY_SQL = _hierarchy_sql(
    [],
    """SELECT associate_id, problem FROM (
    SELECT a.associate_id,
           CASE WHEN a.manager_id IS NOT NULL
                     AND a.manager_id NOT IN (SELECT associate_id FROM associates) THEN 'missing_manager'
                WHEN a.manager_id = a.associate_id THEN 'self_manager'
                WHEN a.associate_id IN (SELECT person FROM closure WHERE person = ancestor) THEN 'cycle'
                WHEN a.leave_date < a.hire_date THEN 'leave_before_hire' END AS problem
    FROM associates a)
WHERE problem IS NOT NULL""",
)

TEAM_HOURS_ROLLUP_SQL = _hierarchy_sql(
    CLEAN_CTES
    + [
        """own AS (
    SELECT a.associate_id, CAST(coalesce(sum(c.hours), 0) AS DECIMAL(22, 2)) AS own_hours
    FROM (SELECT *, min(associate_id) OVER (PARTITION BY lower(trim(name))) AS first_id FROM associates) a
    LEFT JOIN clean c ON a.associate_id = a.first_id AND lower(trim(c.associate)) = lower(trim(a.name))
    GROUP BY a.associate_id)"""
    ],
    """SELECT a.associate_id, a.name, count(cl.person) AS reports,
       CAST(max(o.own_hours) + coalesce(sum(po.own_hours), 0) AS DECIMAL(22, 2)) AS team_hours,
       CAST(coalesce(max(cl.depth), 0) AS INTEGER) AS depth
FROM associates a
JOIN own o ON o.associate_id = a.associate_id
LEFT JOIN closure cl ON cl.ancestor = a.associate_id AND cl.person <> a.associate_id
LEFT JOIN own po ON po.associate_id = cl.person
WHERE a.associate_id IN (SELECT manager FROM links WHERE person <> manager)
GROUP BY a.associate_id, a.name""",
)

DEPARTMENT_AVAILABILITY_SQL = with_ctes(
    FORECAST_CTES,
    """SELECT a.department, count(*) AS people,
       count(*) FILTER (WHERE f.status = 'ok to schedule') AS ok_people,
       count(*) FILTER (WHERE f.status = 'over allocated') AS over_people,
       CAST(coalesce(sum(CAST(round(f.weeks_until_free * 10) AS BIGINT))
                     FILTER (WHERE f.weeks_until_free > 0), 0) AS DOUBLE) / 1e1 AS free_weeks
FROM forecast f JOIN associates a ON lower(trim(f.associate)) = lower(trim(a.name))
GROUP BY a.department""",
)

WEEKLY_HOURS_PER_ASSOCIATE_SQL = with_ctes(
    CLEAN_CTES,
    f"""SELECT w.associate, w.week_start, w.hours, w.entries, r.weekly_hours,
       CASE WHEN r.weekly_hours IS NULL OR r.weekly_hours = 0 THEN NULL
            ELSE {as_double(round_div(cents('w.hours') + ' * 100', 'CAST(r.weekly_hours * 10 AS HUGEINT)'), 3)}
       END AS utilization
FROM (SELECT associate, CAST(date_trunc('week', task_date) AS DATE) AS week_start,
             CAST(sum(hours) AS DECIMAL(22, 2)) AS hours, count(*) AS entries
      FROM clean GROUP BY ALL) w
LEFT JOIN (SELECT lower(trim(name)) AS k, arg_min(weekly_hours, associate_id) AS weekly_hours
           FROM associates GROUP BY 1) r ON lower(trim(w.associate)) = r.k""",
)

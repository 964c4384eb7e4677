"""Bookings of people: against their contracts, the hours they log and the requests they answer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from staffgauge.functions.joins import bounded_broadcast
from staffgauge.functions.sqltext import with_ctes
from staffgauge.operators.prepare import clean_ctes
from staffgauge.operators.requests import pattern_tasks
from staffgauge.operators.roster import name_key

HOURS = DecimalType(22, 2)


def workdays(first: Column, until: Column) -> Column:
    """Mondays to Fridays from ``first`` on and before ``until``; none if that is not later."""
    monday = F.lit(dt.date(1900, 1, 1))

    def before(day: Column) -> Column:
        days = F.datediff(day, monday)
        return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))

    return F.greatest(before(until) - before(first), F.lit(0))


def standing_bookings(bookings: DataFrame, roster: DataFrame) -> DataFrame:
    """Bookings of known people that are not cancelled.

    ``hours`` is what a booking takes a week, the person's whole contract if it does not
    say.  ``until`` is the first day after it, null if it never ends.
    """
    people = bounded_broadcast(
        roster.select("associate_id", "name", "hire_date", "leave_date", F.col("weekly_hours").alias("contract"))
    )
    return (
        bookings.where(F.col("status") != "cancelled")
        .join(people, "associate_id")
        .withColumn("hours", F.coalesce("weekly_hours", "contract"))
        .withColumn("until", F.date_add("end_date", 1))
    )


def booked_vs_worked(
    bookings: DataFrame,
    roster: DataFrame,
    requests: DataFrame,
    clean: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Hours each person was booked for on a request, and those logged on its tasks meanwhile.

    Both count days from ``start`` to ``end``, which ``clean`` covers.  A fifth of the weekly
    hours falls on each Monday to Friday.  Work on a day that several bookings of the same
    person and request cover counts once.
    """
    pair = ["request_id", "associate_id"]
    first = F.greatest("start_date", F.lit(start))
    until = F.least("until", F.date_add(F.lit(end), 1))
    spans = (
        standing_bookings(bookings, roster)
        .join(bounded_broadcast(requests.select("request_id", "task_pattern")), "request_id")
        .select(*pair, "task_pattern", name_key("name").alias("who"), "hours", first.alias("first"), until.alias("until"))
    )
    booked = spans.groupBy(*pair).agg(
        F.sum(F.col("hours") * workdays(F.col("first"), F.col("until")) / 5).cast(HOURS).alias("booked_hours")
    )
    days = (
        spans.where(F.col("first") < F.col("until"))
        .select(*pair, "task_pattern", "who", F.explode(F.sequence("first", F.date_sub("until", 1))).alias("task_date"))
        .distinct()
    )
    logged = clean.groupBy(name_key("associate").alias("who"), "task_date", "task").agg(F.sum("hours").alias("hours"))
    wanted = bounded_broadcast(pattern_tasks(requests, clean))
    worked = (
        days.join(logged, ["who", "task_date"])
        .join(wanted, ["task_pattern", "task"])
        .groupBy(*pair)
        .agg(F.sum("hours").alias("worked_hours"))
    )
    return booked.join(worked, pair, "left").select(
        *pair, "booked_hours", F.coalesce("worked_hours", F.lit(0)).cast(HOURS).alias("worked_hours")
    )


def booking_conflicts(bookings: DataFrame, roster: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a person is booked for more than their contract.

    Only days on which a person's load changes are looked at, so a person with very many
    bookings costs no more than the days these start and end on.  ``to_date`` is null for
    a run that never ends.
    """
    standing = standing_bookings(bookings, roster).where("until is null or until > start_date")
    starts = standing.select("associate_id", "contract", F.col("start_date").alias("day"), "hours")
    ends = standing.where("until is not null").select("associate_id", "contract", "until", -F.col("hours"))
    line = Window.partitionBy("associate_id").orderBy("day")
    over = F.col("load") > F.col("contract")
    runs = (
        starts.union(ends)
        .groupBy("associate_id", "contract", "day")
        .agg(F.sum("hours").alias("change"))
        .withColumn("load", F.sum("change").over(line))
        .withColumn("next", F.lead("day").over(line))
        .withColumn("begins", over & ~F.coalesce(F.lag(over).over(line), F.lit(False)))
        .withColumn("run", F.count(F.when(F.col("begins"), 1)).over(line))
        .where(over)
        .groupBy("associate_id", "run")
        .agg(
            F.min("day").alias("from_date"),
            F.when(F.count("next") == F.count("*"), F.max("next")).alias("run_until"),
            F.max("load").cast(DecimalType(22, 1)).alias("peak_hours"),
        )
    )
    covers = F.col("until").isNull() | (F.col("until") > F.col("from_date"))
    covers &= F.col("run_until").isNull() | (F.col("start_date") < F.col("run_until"))
    return (
        standing.select("associate_id", "booking_id", "start_date", "until")
        .join(bounded_broadcast(runs), "associate_id")
        .where(covers)
        .groupBy("associate_id", "from_date", "run_until", "peak_hours")
        .agg(F.array_sort(F.collect_list("booking_id")).alias("booking_ids"))
        .select("associate_id", "from_date", F.date_sub("run_until", 1).alias("to_date"), "peak_hours", "booking_ids")
    )


def weekly_capacity_plan(bookings: DataFrame, roster: DataFrame, first_week: dt.date, weeks: int) -> DataFrame:
    """Contracted, booked and free hours per department and week.

    People work Monday to Friday from their hire date until they leave, a fifth of their
    weekly hours each day.  One person's overbooking does not use up another's time.
    """
    last = first_week + dt.timedelta(days=7 * (weeks - 1))
    each_week = F.explode(F.sequence(F.lit(first_week), F.lit(last), F.expr("interval 7 days"))).alias("week_start")
    saturday = F.date_add("week_start", 5)
    capacity = (
        roster.select("associate_id", "department", "weekly_hours", "hire_date", "leave_date", each_week)
        .withColumn("days", workdays(F.greatest("hire_date", "week_start"), F.least("leave_date", saturday)))
        .withColumn("capacity", F.col("weekly_hours") * F.col("days") / 5)
    )
    booked = (
        standing_bookings(bookings, roster)
        .select("associate_id", "hours", "start_date", "until", "hire_date", "leave_date", each_week)
        .withColumn(
            "days",
            workdays(F.greatest("start_date", "hire_date", "week_start"), F.least("until", "leave_date", saturday)),
        )
        .where("days > 0")
        .groupBy("associate_id", "week_start")
        .agg(F.sum(F.col("hours") * F.col("days") / 5).alias("booked"))
    )
    both = capacity.join(booked, ["associate_id", "week_start"], "left").withColumn(
        "booked", F.coalesce("booked", F.lit(0))
    )
    return both.groupBy("department", "week_start").agg(
        F.count(F.when(F.col("days") > 0, 1)).alias("people"),
        F.sum("capacity").cast(HOURS).alias("capacity_hours"),
        F.sum("booked").cast(HOURS).alias("booked_hours"),
        F.sum(F.greatest(F.col("capacity") - F.col("booked"), F.lit(0))).cast(HOURS).alias("free_hours"),
    )


def staffing_outcome_review(
    requests: DataFrame,
    bookings: DataFrame,
    roster: DataFrame,
    needed: DataFrame,
    skills: DataFrame,
    recommended: DataFrame,
    planned: DataFrame,
) -> DataFrame:
    """Per request, the people really booked and how many of them were chosen beforehand.

    ``needed`` has the work types of each ``task_pattern``, ``skills`` everyone's best ones;
    ``recommended`` and ``planned`` have people by request.  People missing from the roster
    count as booked only.
    """
    standing = bookings.where((F.col("status") != "cancelled") & F.col("associate_id").isNotNull())
    names = roster.select("associate_id", name_key("name").alias("who"))
    pairs = (
        standing.select("request_id", "associate_id").distinct()
        .join(requests.select("request_id", "task_pattern"), "request_id")
        .join(names, "associate_id", "left")
    )
    able = (
        pairs.join(needed, "task_pattern")
        .join(skills.select("work_type", name_key("associate").alias("who")).distinct(), ["work_type", "who"])
        .select("request_id", "who")
    )

    def chosen(people: DataFrame, name: str) -> DataFrame:
        return people.distinct().withColumn(name, F.lit(1))

    def by_request(people: DataFrame) -> DataFrame:
        return people.select("request_id", name_key("associate").alias("who"))

    key = ["request_id", "who"]
    counts = (
        pairs.join(chosen(able, "qualified"), key, "left")
        .join(chosen(by_request(recommended), "recommended"), key, "left")
        .join(chosen(by_request(planned), "planned"), key, "left")
        .groupBy("request_id")
        .agg(F.count("*").alias("booked"), *(F.count(c).alias(c) for c in ("qualified", "recommended", "planned")))
    )
    return requests.select("request_id", "headcount").join(counts, "request_id", "left").na.fill(
        0, ["booked", "qualified", "recommended", "planned"]
    )


# -- reference SQL (DuckDB), day by day ---------------------------------------------
_STANDING = """standing AS (
    SELECT b.*, a.name, a.hire_date, a.leave_date, a.weekly_hours AS contract,
           coalesce(b.weekly_hours, a.weekly_hours) AS hours
    FROM bookings b JOIN associates a USING (associate_id) WHERE b.status <> 'cancelled')"""

BOOKED_VS_WORKED_SQL = with_ctes(
    clean_ctes("2018-07-01", "2018-12-28")
    + [
        _STANDING,
        """days AS (SELECT CAST(d AS DATE) AS day
    FROM generate_series(DATE '2018-07-01', DATE '2018-12-28', INTERVAL 1 DAY) s(d))""",
        """booked_days AS (
    SELECT s.request_id, s.associate_id, s.name, r.task_pattern, d.day, s.hours
    FROM standing s JOIN staffing_requests r USING (request_id)
    LEFT JOIN days d ON d.day >= s.start_date AND (s.end_date IS NULL OR d.day <= s.end_date))""",
        """worked AS (
    SELECT p.request_id, p.associate_id, sum(c.hours) AS hours
    FROM (SELECT DISTINCT request_id, associate_id, name, task_pattern, day FROM booked_days) p
    JOIN clean c ON lower(trim(c.associate)) = lower(trim(p.name)) AND c.task_date = p.day
     AND ilike_escape(c.task, p.task_pattern, '\\')
    GROUP BY ALL)""",
    ],
    """SELECT b.request_id, b.associate_id,
       CAST(coalesce(sum(CAST(b.hours * 20 AS BIGINT)) FILTER (WHERE isodow(b.day) < 6), 0) AS DECIMAL(22, 2)) / 100
           AS booked_hours,
       coalesce(any_value(w.hours), 0) AS worked_hours
FROM booked_days b LEFT JOIN worked w USING (request_id, associate_id)
GROUP BY b.request_id, b.associate_id""",
)

WEEKLY_CAPACITY_PLAN_SQL = with_ctes(
    [
        _STANDING,
        """days AS (SELECT CAST(d AS DATE) AS day
    FROM generate_series(DATE '2018-07-02', DATE '2018-12-30', INTERVAL 1 DAY) s(d))""",
        """own AS (
    SELECT a.associate_id, a.department, CAST(date_trunc('week', d.day) AS DATE) AS week_start,
           CAST(a.weekly_hours * 20 AS BIGINT) AS capacity, d.day,
           isodow(d.day) < 6 AND d.day >= a.hire_date AND (a.leave_date IS NULL OR d.day < a.leave_date) AS works
    FROM associates a CROSS JOIN days d)""",
        """loads AS (
    SELECT o.associate_id, o.day, sum(CAST(s.hours * 20 AS BIGINT)) AS load
    FROM own o JOIN standing s ON s.associate_id = o.associate_id AND o.day >= s.start_date
     AND (s.end_date IS NULL OR o.day <= s.end_date)
    WHERE o.works GROUP BY ALL)""",
        """weeks AS (
    SELECT o.associate_id, o.department, o.week_start, count(*) FILTER (WHERE o.works) AS days,
           coalesce(sum(o.capacity) FILTER (WHERE o.works), 0) AS capacity, coalesce(sum(l.load), 0) AS booked
    FROM own o LEFT JOIN loads l USING (associate_id, day) GROUP BY ALL)""",
    ],
    """SELECT department, week_start, count(*) FILTER (WHERE days > 0) AS people,
       sum(capacity) / 100 AS capacity_hours, sum(booked) / 100 AS booked_hours,
       sum(greatest(capacity - booked, 0)) / 100 AS free_hours
FROM weeks GROUP BY department, week_start""",
)

"""Skills that people probably have though their timesheets hardly show them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffgauge.config import DEFAULT
from staffgauge.functions.joins import bounded_broadcast
from staffgauge.operators.similarity import work_type_vectors

NOT_SKILLS = (*DEFAULT.skip_types, DEFAULT.leave_label)


def likely_skills(
    clean: DataFrame,
    top: int = 5,
    little: float = 8.0,
    not_skills: Sequence[str] = NOT_SKILLS,
    main: int = DEFAULT.top_n,
    doubt: float = 10.0,
) -> DataFrame:
    """The ``top`` work types that each person likeliest masters among those with under ``little`` hours.

    Each of a person's ``main`` most worked skills says how many of the people who share it hold the other work type,
    that is have ``little`` hours on it or more; ``likelihood`` is the mean of these shares.  A skill that few people
    share says little, so ``doubt`` people who hold what everybody holds are added to it.  ``hours`` is what the
    person logged on the work type and ``all_hours`` on all skills: the fewer, the more rests on others.  People
    without positive hours on any skill are left out.
    """
    hours = work_type_vectors(clean).where(~F.col("work_type").isin(list(not_skills))).persist()
    person = Window.partitionBy("associate")
    known = (
        hours.withColumn("place", F.row_number().over(person.orderBy(F.desc("hours"), "work_type")))
        .where(F.col("place") <= main)
        .select("associate", F.col("work_type").alias("known"))
    )
    held = hours.where(F.col("hours") >= little).select("associate", "work_type")
    people = hours.select("associate").distinct().count()
    common = held.groupBy("work_type").agg((F.count("*") / people).alias("share"))
    sharing = known.groupBy("known").agg(F.count("*").alias("sharing"))
    # No more rows than pairs of work types, each counted in part before the shuffle.
    both = known.join(held, "associate").groupBy("known", "work_type").agg(F.count("*").alias("both"))
    says = both.join(sharing, "known").select("known", "work_type", (F.col("both") / (F.col("sharing") + doubt)).alias("says"))
    doubts = known.join(bounded_broadcast(sharing), "known").groupBy("associate").agg(
        F.sum(doubt / (F.col("sharing") + doubt)).alias("doubts"), F.count("*").alias("skills")
    )
    totals = hours.groupBy("associate").agg(F.sum("hours").alias("all_hours"))
    likelihood = (F.col("said") + F.col("doubts") * F.col("share")) / F.col("skills")
    return (
        known.join(bounded_broadcast(says), "known")
        .groupBy("associate", "work_type")
        .agg(F.sum("says").alias("said"))
        .join(hours, ["associate", "work_type"], "left")
        .where(F.coalesce("hours", F.lit(0.0)) < little)
        .join(doubts, "associate")
        .join(totals, "associate")
        .join(bounded_broadcast(common), "work_type")
        .withColumn("likelihood", F.round(likelihood, 6))
        .withColumn("rank", F.row_number().over(person.orderBy(F.desc("likelihood"), "work_type")))
        .where(F.col("rank") <= top)
        .select("associate", "work_type", "likelihood", "rank", F.coalesce("hours", F.lit(0.0)).alias("hours"), "all_hours")
    )

"""Manager hierarchy: reachability along manager links, to any depth.

The closure is built by repeated joins, one level per round, on DataFrames.
Each round keeps only pairs not seen before, so cycles end the loop, and the
accumulated pairs are checkpointed every round to keep the plan short and let a
lost executor recompute from the last round instead of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def manager_links(roster: DataFrame) -> DataFrame:
    """Valid ``(person, manager)`` links: the manager exists on the roster."""
    ids = roster.select(F.col("associate_id").alias("manager"))
    return (
        roster.where(F.col("manager_id").isNotNull())
        .select(F.col("associate_id").alias("person"), F.col("manager_id").alias("manager"))
        .join(ids, "manager", "left_semi")
        .distinct()
    )


def ancestor_closure(links: DataFrame) -> DataFrame:
    """All ``(person, ancestor, depth)`` pairs reachable along links, depth the fewest steps.

    A person on a cycle reaches themselves.  The pairs per person are as many as
    their ancestors, so the closure grows with people times hierarchy depth.
    """
    links = links.select("person", "manager").persist()
    hops = links.select(F.col("person").alias("_via"), F.col("manager").alias("_next"))
    found = links.select("person", F.col("manager").alias("ancestor"), F.lit(1).alias("depth")).checkpoint()
    frontier = found
    depth = 1
    while True:
        depth += 1
        step = (
            frontier.join(hops, F.col("ancestor") == F.col("_via"))
            .select("person", F.col("_next").alias("ancestor"))
            .distinct()
        )
        new = step.join(found, ["person", "ancestor"], "left_anti").withColumn("depth", F.lit(depth))
        new = new.checkpoint()
        if new.isEmpty():
            break
        found = found.unionByName(new).checkpoint()
        frontier = new
    links.unpersist()
    return found

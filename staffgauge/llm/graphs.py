"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgauge.sources.stages import StageStore


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``root``.

    ``links`` has ``a`` and ``b``, in any order and repeated at will; nodes without a
    link are not returned.  Each round links the neighbours of a node to the smallest
    of them, first the larger ones, then the smaller ones, until all links are stars.
    A round's links are stored, so lost executors cost no more than a round.
    """
    store = StageStore(links.sparkSession)

    def both_ways(edges: DataFrame) -> DataFrame:
        return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def stars(around: DataFrame) -> DataFrame:
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        return around.join(least, "a")

    edges, before = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None
    edges = store.write(edges.distinct(), "component_links")
    while True:
        large = stars(both_ways(edges)).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = stars(large.distinct())
        small = small.select("b", "root").union(small.select("a", "root")).toDF("a", "b").where("a != b")
        edges = store.write(small.distinct(), "component_links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now

"""Joins and groupings whose sizes are checked, so that tasks stay small on large tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a derived dimension may have to be broadcast.  Label maps,
# cutoffs and per-work-type tables are far below it; past it the join falls back
# to a shuffle join that adaptive execution may still turn into a broadcast.
BROADCAST_MAX_ROWS = 2_000_000
_kept: list[DataFrame] = []
# Rows that one task gets on average when rows are dealt by a key of many values.
DEALT_ROWS = 1_000_000
# For about 16 million keys; with more, more rows without a partner pass the filter.
KEY_FILTERS = {
    "enabled": "true",
    "applicationSideScanSizeThreshold": "0",
    "creationSideThreshold": str(1 << 50),
    "expectedNumItems": str(1 << 24),
    "maxNumItems": str(1 << 24),
    "numBits": str(1 << 26),
    "maxNumBits": str(1 << 26),
}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast if it has at most ``max_rows`` rows.

    The side is persisted before it is counted so the count and the join share
    one computation.  Larger sides are returned unmarked and joined by shuffle.
    """
    kept = df.persist()
    _kept.append(kept)
    n = kept.limit(max_rows + 1).count()
    return F.broadcast(kept) if n <= max_rows else kept


def release_sides() -> None:
    """Free the cached sides of joins whose results are stored; a later use computes them again."""
    while _kept:
        _kept.pop().unpersist()


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` to as many tasks as there are rows for, so that none grows with the table."""
    return df.repartition(df.count() // DEALT_ROWS + 1, *keys)


@contextmanager
def key_filters(spark: SparkSession) -> Iterator[None]:
    """Joins run inside with few keys of a large table drop most of its other rows before the shuffle.

    Spark makes a Bloom filter of the keys for that; what it lets through is still joined exactly.
    """
    settings = {f"spark.sql.optimizer.runtime.bloomFilter.{k}": v for k, v in KEY_FILTERS.items()}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)

"""Keep the current version of every time entry: merge batches by entry_id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgauge.sources.schemas import TIME_ENTRIES
from staffgauge.streaming.tables import VersionedTable

ENTRY_COLUMNS = [f.name for f in TIME_ENTRIES.fields]


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per entry_id: the version with the greatest logged_at.

    Rows with equal entry_id and logged_at are copies, so the winner is the same
    whatever order the rows come in; taking the maximum of a struct led by
    logged_at picks it with a partial (map-side) aggregation.
    """
    others = [c for c in ENTRY_COLUMNS if c not in ("entry_id", "logged_at")]
    best = rows.groupBy("entry_id").agg(F.max(F.struct("logged_at", *others)).alias("_v"))
    return best.select("entry_id", *[F.col(f"_v.{c}").alias(c) for c in ENTRY_COLUMNS if c != "entry_id"]).select(
        *ENTRY_COLUMNS
    )


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current table after applying ``batch``; independent of batch split and order."""
    incoming = batch.select(*ENTRY_COLUMNS)
    return latest_versions(incoming if current is None else current.select(*ENTRY_COLUMNS).unionByName(incoming))


def upsert_entries(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Merge ``batch`` into the stored current-entries table as version ``batch_id``.

    Re-applying a batch changes nothing: its version is written once, and a
    merge with rows already present keeps the same winners.
    """
    table.write(merge_current(table.read(), batch), batch_id, keys=("entry_id",))

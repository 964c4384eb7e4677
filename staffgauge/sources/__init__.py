"""Readers with declared schemas, and the store for materialised stages."""

from staffgauge.sources.schemas import SCHEMAS, SchemaMismatch
from staffgauge.sources.tables import read_table, check_schema, table_path
from staffgauge.sources.stages import StageStore, stage_root

__all__ = [
    "SCHEMAS",
    "SchemaMismatch",
    "read_table",
    "check_schema",
    "table_path",
    "StageStore",
    "stage_root",
]

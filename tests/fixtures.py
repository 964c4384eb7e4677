"""Small hand-made timesheets with known answers.  All names and rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

ENTRY_SCHEMA = "associate string, task_date date, project string, work_type string, hours decimal(12,2)"
LOOKUP_SCHEMA = "task_type string, task string"

GOLDEN_LOOKUP = [
    ("Oracle Upgrade", "Oracle"),
    ("Oracle Patch", "Oracle"),
    ("Web Portal", "Portal"),
    ("Time Off", "Admin"),
]

GOLDEN_ENTRIES = [
    ("Ana", "2018-01-10", "*Oracle Upgrade", "Build", 6),
    ("Ana", "2018-02-28", "Oracle Patch", "Build*", 4),
    ("Ana", "2018-03-31", "Web Portal", "Test", 2),
    ("Ana", "2018-06-30", "Oracle Upgrade", "Build", 5),
    ("Ben", "2017-07-07", "Oracle Upgrade", "Build", 40),
    ("Ben", "2018-05-01", "Unmapped", "Build", 5),
    ("Ben", "2018-06-01", "Oracle Upgrade", "Meetings", 1),
    ("Ben", "2018-06-29", "Oracle Upgrade", "Build", 2),
    ("Cy", "2018-06-01", "Web Portal", None, 3),
    ("Cy", "2018-06-10", "Oracle Patch", "Test", 3),
    ("Cy", "2018-06-11", "Web Portal", "Test", 8),
    ("Cy", "2018-06-12", "Web Portal", "Meetings", 2),
    ("Cy", "2018-06-13", "Time Off", "xPTO", 8),
    ("Dee", "2018-01-15", "Web Portal", "Test", 4),
    ("Dee", "2018-06-20", "Web Portal", "xTrivial", 1),
]


def entries_df(spark: SparkSession, rows) -> DataFrame:
    typed = [
        (a, dt.date.fromisoformat(d) if isinstance(d, str) else d, p, w, None if h is None else Decimal(str(h)))
        for a, d, p, w, h in rows
    ]
    return spark.createDataFrame(typed, ENTRY_SCHEMA)


def lookup_df(spark: SparkSession, rows=GOLDEN_LOOKUP) -> DataFrame:
    return spark.createDataFrame(rows, LOOKUP_SCHEMA)


def as_dict(df: DataFrame, key: str | tuple[str, ...], value: str | tuple[str, ...]):
    keys = (key,) if isinstance(key, str) else key
    vals = (value,) if isinstance(value, str) else value
    out = {}
    for r in df.collect():
        k = r[keys[0]] if len(keys) == 1 else tuple(r[c] for c in keys)
        out[k] = r[vals[0]] if len(vals) == 1 else tuple(r[c] for c in vals)
    return out

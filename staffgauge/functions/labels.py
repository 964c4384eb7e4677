"""Label handling: markers, case- and trailing-space-insensitive keys, one spelling per label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_key(c: Column | str) -> Column:
    """Comparison key of a label: lower-cased, trailing spaces removed.

    Two labels are the same label when their keys are equal, the way a
    case-insensitive collation that ignores trailing spaces compares them.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(col))


def strip_marker(c: Column | str, marker: str = "*") -> Column:
    """Remove every occurrence of ``marker`` anywhere in the text; nulls stay null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.replace(col, F.lit(marker), F.lit(""))


def canonical_map(df: DataFrame, col: str) -> DataFrame:
    """Map of ``key -> canonical`` for one label column.

    The canonical spelling of a class of labels with the same key is the
    smallest right-trimmed member in binary order.  The map holds one row per
    distinct key, so it is as small as the label vocabulary.  Spellings are
    first made distinct with a hash aggregation (map-side), so the minimum,
    which on strings needs a sort-based aggregation, only sorts distinct
    spellings rather than every entry.
    """
    spellings = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return spellings.groupBy(label_key("_v").alias("_key")).agg(F.min(F.rtrim("_v")).alias("_canonical"))

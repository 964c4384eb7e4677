"""Read the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staffgauge.sources.schemas import SCHEMAS, SchemaMismatch


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: StructType, declared: StructType, where: str = "") -> None:
    """Fail unless every declared column is stored with the declared type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType | None = None,
    path: str | None = None,
) -> DataFrame:
    """Read one table with its declared schema, after checking the stored schema.

    The check reads only file footers.  Reading with the declared schema keeps
    column types stable even if a later file were to drift.
    """
    declared = schema or SCHEMAS[name]
    location = path or table_path(tables_dir, name)
    check_schema(spark.read.parquet(location).schema, declared, location)
    return spark.read.schema(declared).parquet(location)

"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TIME_ENTRIES = StructType(
    [
        StructField("entry_id", LongType()),
        StructField("associate", StringType()),
        StructField("task_date", DateType()),
        StructField("project", StringType()),
        StructField("work_type", StringType()),
        StructField("hours", DecimalType(12, 2)),
        StructField("logged_at", TimestampType()),
        StructField("source", StringType()),
        StructField("note", StringType()),
    ]
)

PROJECT_TASKS = StructType(
    [
        StructField("task_type", StringType()),
        StructField("task", StringType()),
    ]
)

ASSOCIATES = StructType(
    [
        StructField("associate_id", LongType()),
        StructField("name", StringType()),
        StructField("department", StringType()),
        StructField("title", StringType()),
        StructField("manager_id", LongType()),
        StructField("hire_date", DateType()),
        StructField("leave_date", DateType()),
        StructField("weekly_hours", DecimalType(4, 1)),
    ]
)

STAFFING_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("task_pattern", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("needed_by", DateType()),
        StructField("requester_id", LongType()),
        StructField("headcount", IntegerType()),
        StructField("priority", StringType()),
    ]
)

BOOKINGS = StructType(
    [
        StructField("booking_id", LongType()),
        StructField("request_id", LongType()),
        StructField("associate_id", LongType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("weekly_hours", DecimalType(4, 1)),
        StructField("status", StringType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "time_entries": TIME_ENTRIES,
    "project_tasks": PROJECT_TASKS,
    "associates": ASSOCIATES,
    "staffing_requests": STAFFING_REQUESTS,
    "bookings": BOOKINGS,
}


class SchemaMismatch(ValueError):
    """Raised when stored files do not carry the declared columns and types."""

"""Schemas and readers for the standard tables, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rostermill.employees import FIELDS
from rostermill.operators.validation import Validation
from rostermill.plans.tables import validate_batches
from rostermill.sources.payloads import read_payloads

# String columns of a staged row: the seven schema fields plus two extra columns.
TEXT_COLUMNS = (*FIELDS, "user_id", "sex")

_FILES_SCHEMA = "file_id bigint, source_id bigint, file_name string, payload binary, received_at timestamp_ntz"

SCHEMAS = {
    "employee_rows": (
        "row_id bigint, source_id bigint, batch_no int, exported_at timestamp_ntz, "
        "received_at timestamp_ntz, "
        + ", ".join(f"{name} string" for name in TEXT_COLUMNS)
    ),
    "feed_sources": "source_id bigint, source_name string, country string, sector string",
    "feed_urls": "request_id bigint, source_id bigint, url string, listed_at timestamp_ntz",
    "http_replies": (
        "url string, from_attempt int, status_code int, wait_ms int, redirect_to string, "
        "content_disposition string, payload binary"
    ),
    "feed_files": _FILES_SCHEMA,
    "legacy_workbooks": _FILES_SCHEMA,
    "sheet_headers": "sheet_id bigint, source_id bigint, received_at timestamp_ntz, headers array<string>",
    "sheet_rows": "row_id bigint, sheet_id bigint, cells array<string>",
    "typed_rows": (
        "row_id bigint, source_id bigint, emp_id double, user_id string, first_name string, "
        "last_name string, email_address string, title string, telephone double, "
        "hired timestamp_ntz, birth_date date, is_active boolean, weekly_hours decimal(5,2)"
    ),
    "staff_register": (
        "source_id bigint, employee_id string, first_name string, last_name string, email string, "
        "job_title string, phone_number string, hire_date date, batch_no int"
    ),
    "column_labels": "sheet_id bigint, col_no int, field_name string, held_out boolean",
    "match_labels": "left_row_id bigint, right_row_id bigint, same_person boolean, held_out boolean",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, if it has one, to avoid a schema inference job."""
    path = f"{folder}/{name}.parquet"
    schema = SCHEMAS.get(name)
    if schema and "binary" in schema:
        return read_payloads(spark, path, schema)
    return spark.read.load(path, "parquet", schema)


def read_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employee_rows")


def validate_staged_batches(spark: SparkSession, folder: str) -> Validation:
    return validate_batches(read_staged_rows(spark, folder))


def is_in_earlier_half(deliveries: DataFrame) -> Column:
    """Return a predicate matching deliveries received at or before the approximate median ``received_at``."""
    median = deliveries.selectExpr(
        "string(percentile_approx(received_at, 0.5, 100))"
    ).first()[0]
    return col("received_at") <= lit(median).cast("timestamp_ntz")

"""Queries that return the row-level output of individual cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, size, when

from rostermill.employees import BATCH_KEY, EMPLOYEES
from rostermill.functions import cells
from rostermill.functions.dates import detect_date_format, parse_date
from rostermill.operators.checks import (
    ERRORS_COLUMN,
    format_errors,
    is_valid,
    strip_cells,
    explode_violations,
)
from rostermill.operators.dedup import COPIES_COLUMN, deduplicate
from rostermill.operators.ordering import with_row_numbers
from rostermill.operators.records import build_failures, build_records
from rostermill.operators.validation import validate_without_dedup
from rostermill.plans.tables import validate_staged_rows, validate_batches
from rostermill.queries.tables import TEXT_COLUMNS, read_table, read_staged_rows
from rostermill.rules import POSITIVE_INT, matches
from rostermill.schema import Field, Kind, RecordSchema
from rostermill.storage.scratch import materialize

ORDERS = RecordSchema(
    (
        Field("order_id", ("o_orderkey",), rules=(POSITIVE_INT,), kind=Kind.NATIVE),
        Field("customer_id", ("o_custkey",), rules=(POSITIVE_INT,), kind=Kind.NATIVE),
        Field("total", ("o_totalprice",), kind=Kind.NATIVE),
        Field("order_date", ("o_orderdate",), kind=Kind.NATIVE),
        Field(
            "priority",
            ("o_orderpriority",),
            required=False,
            rules=(matches("[1-5]-[A-Z]+"),),
        ),
    )
)


def strip_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Trim leading and trailing whitespace from the text columns of the staged rows."""
    return strip_cells(read_staged_rows(spark, folder).select("row_id", *TEXT_COLUMNS))


def canonical_text(spark: SparkSession, folder: str) -> DataFrame:
    """Convert typed values to canonical strings, dropping the '.0' from IDs and phone numbers stored as floats."""
    col_names = (
        "emp_id",
        "user_id",
        "first_name",
        "last_name",
        "email_address",
        "title",
        "telephone",
    )
    rows = strip_cells(read_table(spark, folder, "typed_rows"))
    text_cols = (
        cells.to_canonical_text(col(c), rows.schema[c].dataType).alias(c)
        for c in col_names
    )
    return rows.select("row_id", *text_cols)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each staged hire date and return it with the number of the date format that matched."""
    raw_date = col("hire_date")
    return (
        strip_cells(read_staged_rows(spark, folder).select("row_id", "hire_date"))
        .withColumn("parsed_date", parse_date(raw_date))
        .select(
            "row_id",
            "parsed_date",
            when(isnotnull("parsed_date"), detect_date_format(raw_date)).alias(
                "form_no"
            ),
        )
    )


def rule_required(spark: SparkSession, folder: str) -> DataFrame:
    """Return one violation per missing required value."""
    rows = strip_cells(read_staged_rows(spark, folder))
    violations = explode_violations(
        rows, EMPLOYEES, ["row_id"], lambda check: check.is_presence
    )
    return violations.select("row_id", "field_name", "message")


def rule_positive_int(spark: SparkSession, folder: str) -> DataFrame:
    """Return violations for employee IDs that are not positive integers."""
    return _get_rule_violations(spark, folder, "positive_int")


def rule_email(spark: SparkSession, folder: str) -> DataFrame:
    """Return violations for malformed email addresses."""
    return _get_rule_violations(spark, folder, "email")


def rule_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Return violations for phone numbers that are present but malformed."""
    return _get_rule_violations(spark, folder, "phone")


def rule_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return violations for hire dates that are present but are not valid dates in a supported format."""
    return _get_rule_violations(spark, folder, "date")


def annotate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity flag, error count and ordered error messages for each staged row."""
    return validate_staged_rows(read_staged_rows(spark, folder)).rows.select(
        "row_id",
        is_valid().alias("is_valid"),
        size(ERRORS_COLUMN).alias("error_count"),
        format_errors().alias("errors"),
    )


def custom_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each order against ``ORDERS``, as an example of using a custom schema."""
    validation = validate_without_dedup(read_table(spark, folder, "orders"), ORDERS)
    return validation.rows.select(
        "order_id", is_valid().alias("is_valid"), format_errors().alias("errors")
    )


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate trimmed rows within each batch, keeping the first occurrence and an occurrence count."""
    rows = strip_cells(
        read_staged_rows(spark, folder).select("row_id", *BATCH_KEY, *TEXT_COLUMNS)
    )
    return deduplicate(rows, order=["row_id"]).withColumnRenamed(
        COPIES_COLUMN, "copies"
    )


def row_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive row numbers to deduplicated rows: per batch, per batch and validity, and globally."""
    deduplicated = validate_batches(read_staged_rows(spark, folder)).rows
    keys_df = materialize(
        deduplicated.select("row_id", *BATCH_KEY, is_valid().alias("is_valid"))
    )
    partition_specs = {
        "batch_index": BATCH_KEY,
        "split_index": [*BATCH_KEY, "is_valid"],
        "table_index": [],
    }
    return with_row_numbers(keys_df, "row_id", **partition_specs).drop(*BATCH_KEY)


def typed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Convert unvalidated staged rows to typed records, skipping rows that cannot be converted."""
    return build_records(read_staged_rows(spark, folder), EMPLOYEES, keep=["row_id"])


def mapping_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position within its batch and the first error of each row that fails record conversion."""
    return build_failures(
        read_staged_rows(spark, folder), EMPLOYEES, run=BATCH_KEY, order="row_id"
    )


def _get_rule_violations(spark: SparkSession, folder: str, rule_name: str) -> DataFrame:
    rows = strip_cells(read_staged_rows(spark, folder))
    violations = explode_violations(
        rows, EMPLOYEES, ["row_id"], lambda check: check.rule_name == rule_name
    )
    return violations.select("row_id", "message")

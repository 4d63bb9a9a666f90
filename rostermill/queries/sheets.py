"""Queries over pre-parsed sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from rostermill.employees import EMPLOYEES, FIELDS
from rostermill.operators.checks import format_errors, is_valid
from rostermill.operators.conform import with_layout
from rostermill.operators.dedup import COPIES_COLUMN
from rostermill.plans.sheets import (
    reprocess_rejected,
    build_sheet_report,
    validate_sheets,
)
from rostermill.queries.tables import read_table
from rostermill.reports import layouts
from rostermill.storage.scratch import new_scratch_folder

# Source headers not covered by the standard aliases. "department" is not a schema field, so it is ignored.
ADDITIONAL_ALIASES = {
    "employee_id": ("staff_no", "personnel_number"),
    "first_name": ("given_name", "forename"),
    "last_name": ("surname", "family_name"),
    "email": ("e_mail", "work_email"),
    "job_title": ("position",),
    "phone_number": ("mobile",),
    "hire_date": ("start_date",),
    "department": ("dept",),
}


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize headers to snake_case names that are unique within each sheet."""
    headers = _read_layouts(spark, folder).selectExpr(
        "*", "posexplode(headers) AS (col_no, header)"
    )
    return headers.selectExpr(
        "sheet_id", "col_no", "header", "normalized[col_no] AS normalized"
    )


def map_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve aliases to final column names and flag columns outside the seven schema fields as extras."""
    mapped_columns = _read_layouts(spark, folder).selectExpr(
        "sheet_id", "posexplode(mapped) AS (col_no, mapped)"
    )
    return mapped_columns.withColumn("is_extra", ~col("mapped").isin(*FIELDS))


def missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sheets that fail schema validation, with their missing fields."""
    return (
        _read_layouts(spark, folder)
        .withColumns(
            {"missing": array_join("missing", ","), "missing_count": size("missing")}
        )
        .select("sheet_id", "source_id", "missing", "missing_count")
        .filter("missing_count > 0")
    )


def validate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each distinct row of every accepted sheet, regardless of header layout."""
    run = validate_sheets(
        *_read_sheets_and_rows(spark, folder), new_scratch_folder(spark, "sheets")
    )
    return run.clean.union(run.quarantine).select(
        "row_id",
        "sheet_id",
        col(COPIES_COLUMN).alias("copies"),
        *FIELDS,
        format_errors().alias("errors"),
        is_valid().alias("is_valid"),
    )


def reprocess_refused_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess sheets rejected for missing columns using ``ADDITIONAL_ALIASES`` and report the results."""
    output_path = new_scratch_folder(spark, "reprocessed")
    run = reprocess_rejected(
        *_read_sheets_and_rows(spark, folder), output_path, ADDITIONAL_ALIASES
    )
    return (
        build_sheet_report(run)
        .withColumnRenamed("missing", "still_missing")
        .drop("total_rows")
    )


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift: deliveries in which a source added, dropped, renamed or reordered columns."""
    return layouts.detect_header_drift(read_table(spark, folder, "sheet_headers"))


def unmapped_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmapped headers and count the rows they may be blocking, to help choose new aliases."""
    sheets = read_table(spark, folder, "sheet_headers")
    return layouts.find_unmapped_headers(
        sheets, read_table(spark, folder, "sheet_rows")
    )


def _read_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return with_layout(read_table(spark, folder, "sheet_headers"), EMPLOYEES)


def _read_sheets_and_rows(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "sheet_headers"), read_table(
        spark, folder, "sheet_rows"
    )

"""Clean files individually, or a whole drop folder as one dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from rostermill.employees import EMPLOYEES
from rostermill.operators.validation import COUNTERS, Validation, validate_projected
from rostermill.plans.tables import CleanRun, write_cleaned
from rostermill.schema import RecordSchema
from rostermill.sources.files import FileRows, ReadOptions
from rostermill.sources.folders import read_folder


class BadInputError(RuntimeError):
    """Raised when an input cannot be processed and ``fail_fast`` is set."""


def raise_on_bad_input(failures: DataFrame) -> None:
    """Raise :class:`BadInputError` if there are failures, identifying one by its first column."""
    failure = failures.first()
    if failure is not None:
        raise BadInputError(
            f"{failures.columns[0]} {failure[0]} failed at the {failure.stage} stage: {failure.error}"
        )


def validate_each_file(file_rows: FileRows, schema: RecordSchema) -> Validation:
    """Validate each usable file independently, without deduplicating across files."""
    return validate_projected(
        file_rows.rows, schema, run=file_rows.keys, order=["row_no"]
    )


def report_columns() -> list[Column]:
    """Return the columns for a file's ``outcome`` (``ok`` or the failed stage), format and row counts."""
    counters = (
        when(isnull("failure"), coalesce(name, lit(0))).alias(name) for name in COUNTERS
    )
    return [
        coalesce("failure.stage", lit("ok")).alias("outcome"),
        col("file_format"),
        *counters,
    ]


def clean_as_dataset(
    file_rows: FileRows,
    output_dir: str,
    schema: RecordSchema = EMPLOYEES,
    fail_fast: bool = False,
) -> CleanRun:
    """Clean files as one dataset, matching columns by their mapped names.

    Rows are deduplicated within and across files, keeping the first by file keys and ``row_no``.
    """
    if fail_fast:
        raise_on_bad_input(file_rows.failures)
    validation = validate_projected(
        file_rows.rows, schema, order=[*file_rows.keys, "row_no"]
    )
    return write_cleaned(
        validation.with_copies(), output_dir, failures=file_rows.failures
    )


def clean_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    schema: RecordSchema = EMPLOYEES,
    options: ReadOptions = ReadOptions(),
    fail_fast: bool = False,
) -> CleanRun:
    """Run :func:`clean_as_dataset` on all files under a folder, in path order."""
    return clean_as_dataset(
        read_folder(spark, folder, schema, options), output_dir, schema, fail_fast
    )

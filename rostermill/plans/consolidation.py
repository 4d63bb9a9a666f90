"""Consolidate all ingestion routes into one staff list with record-level lineage."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from rostermill.employees import EMPLOYEE_KEY, EMPLOYEES, FIELDS
from rostermill.functions.cells import to_canonical_text
from rostermill.operators.checks import ERRORS_COLUMN, is_valid
from rostermill.operators.dedup import COPIES_COLUMN, latest
from rostermill.operators.ordering import with_row_numbers
from rostermill.operators.records import typed_fields
from rostermill.operators.validation import Validation, counter_aggs, validate
from rostermill.plans.feeds import join_request_outcomes
from rostermill.plans.files import validate_each_file
from rostermill.plans.sheets import validate_each_sheet
from rostermill.plans.tables import CleanRun, validate_batches
from rostermill.sources.download import BODY_ID_COL, Downloads
from rostermill.sources.files import ReadOptions, get_failed_files, read_files
from rostermill.storage.outputs import write_table, write_tables
from rostermill.storage.scratch import materialize, new_scratch_folder

_STAGED_ROUTE = "staged"
_LINEAGE_COLUMNS = ("route", "delivery_id", "row_ref")
_FAILURES_SCHEMA = "route string, delivery_id bigint, source_id bigint, stage string, error string, detail string"


class Route(NamedTuple):
    """The validated rows and failed deliveries of one ingestion route, in schemas common to all routes."""

    verdicts: DataFrame
    failures: DataFrame


def build_staged_route(staged: DataFrame) -> Route:
    """Build the staged batch route. An employee's latest row is chosen by batch number, not arrival time."""
    return _build_route(
        _STAGED_ROUTE, validate_batches(staged), "batch_no", "row_id", "received_at"
    )


def build_url_route(downloads: Downloads) -> Route:
    """Build the download route. ``row_ref`` is ``record_no`` for valid rows and ``row_no`` for invalid ones."""
    file_rows = downloads.read(EMPLOYEES, ReadOptions())
    validation = validate_each_file(file_rows, EMPLOYEES)
    validated = materialize(validation.rows.withColumn("_valid", is_valid()))
    numbered = with_row_numbers(validated, "row_no", record_no=[BODY_ID_COL, "_valid"])
    request_validation = replace(
        validation, rows=downloads.per_request(numbered, "source_id", "listed_at")
    )
    failures = get_failed_files(
        join_request_outcomes(downloads, file_rows.files), ["request_id", "source_id"]
    )
    return _build_route(
        "url",
        request_validation,
        "request_id",
        "if(_valid, record_no, row_no)",
        "listed_at",
        failures,
    )


def build_file_route(name: str, files: DataFrame) -> Route:
    """Build a route for stored files, validating each file independently."""
    file_rows = read_files(files, ["file_id", "source_id", "received_at"], EMPLOYEES)
    return _build_route(
        name,
        validate_each_file(file_rows, EMPLOYEES),
        "file_id",
        "row_no",
        "received_at",
        file_rows.failures,
    )


def build_sheet_route(sheets: DataFrame, rows: DataFrame) -> Route:
    """Build the route for pre-parsed sheets."""
    result = validate_each_sheet(
        sheets, rows, keys=("sheet_id", "source_id", "received_at")
    )
    failures = result.refused.selectExpr(
        "*", "'columns' AS stage", "string(NULL) AS detail"
    )
    return _build_route(
        "sheet", result.validation, "sheet_id", "row_id", "received_at", failures
    )


def build_typed_route(rows: DataFrame) -> Route:
    """Build the route for typed rows, validated per source. They have no arrival time and rank as oldest."""
    validation = validate(rows, EMPLOYEES, run=["source_id"], order=["row_id"])
    return _build_route("typed", validation, "NULL", "row_id", "NULL")


def consolidate(routes: Sequence[Route], output_dir: str) -> CleanRun:
    """Write one record per employee, a combined quarantine, per-route counts and failed deliveries.

    The latest record by arrival time is kept, with no field-level merging. Ties are broken by route
    order (first listed wins), then by the highest ``delivery_id`` and ``row_ref``. The ``routes``
    output column counts the routes that have a record for the employee.
    """
    ranked = (
        route.verdicts.withColumn("precedence", lit(-index))
        for index, route in enumerate(routes)
    )
    validated = _union_by_name(ranked)
    validated = write_table(
        validated, new_scratch_folder(validated.sparkSession, "verdicts")
    )

    records = validated.filter(is_valid()).select(
        "source_id", "record.*", *_LINEAGE_COLUMNS, "arrived_at", "precedence"
    )
    with_recency = records.withColumn(
        "recency", when(col("route") != _STAGED_ROUTE, col("arrived_at"))
    )
    latest_per_route = latest(
        with_recency, [*EMPLOYEE_KEY, "route"], ["recency", "delivery_id", "row_ref"]
    )
    latest_record = max_by(
        struct("source_id", *FIELDS, *_LINEAGE_COLUMNS),
        struct("arrived_at", "precedence"),
    )
    staff = latest_per_route.groupBy(*EMPLOYEE_KEY).agg(
        latest_record.alias("winner"), expr("int(count(*)) AS routes")
    )
    output_tables = write_tables(
        output_dir,
        records=staff.select("winner.*", "routes"),
        quarantine=validated.filter(~is_valid()).select(
            *_LINEAGE_COLUMNS, "source_id", "rejected.*", ERRORS_COLUMN
        ),
        summary=validated.groupBy("route").agg(*counter_aggs()),
        failures=_union_by_name(route.failures for route in routes),
    )
    return CleanRun(**output_tables)


def _build_route(
    name: str,
    validation: Validation,
    delivery_id_sql: str,
    row_ref_sql: str,
    arrived_at_sql: str,
    failures: DataFrame | None = None,
) -> Route:
    """Convert a validation to a ``Route``, given SQL for the delivery ID, row reference and arrival time."""
    rows = validation.rows
    origin_columns = [
        lit(name).alias("route"),
        expr(f"bigint({delivery_id_sql}) AS delivery_id"),
        "source_id",
    ]
    text_fields = [
        to_canonical_text(col(field), rows.schema[field].dataType).alias(field)
        for field in FIELDS
    ]
    validated = rows.select(
        *origin_columns,
        expr(f"{row_ref_sql} AS row_ref"),
        expr(f"CAST({arrived_at_sql} AS timestamp_ntz) AS arrived_at"),
        when(is_valid(), struct(*typed_fields(rows, EMPLOYEES))).alias("record"),
        when(~is_valid(), struct(*text_fields)).alias("rejected"),
        ERRORS_COLUMN,
        COPIES_COLUMN,
    )
    if failures is None:
        return Route(
            validated, rows.sparkSession.createDataFrame([], _FAILURES_SCHEMA).limit(0)
        )
    return Route(
        validated, failures.select(*origin_columns, "stage", "error", "detail")
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)

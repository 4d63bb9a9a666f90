"""Validate pre-parsed sheets, given as a table of header arrays and a table of positional cell arrays.

``sheets`` has ``sheet_id`` and ``headers``; ``rows`` has ``row_id``, ``sheet_id`` and ``cells``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit

from rostermill.employees import EMPLOYEES
from rostermill.operators.conform import (
    LAYOUT_COLUMNS,
    missing_columns_error,
    extract_fields,
    with_layout,
)
from rostermill.operators.lookup import id_range_salt, lookup_join_materialized
from rostermill.operators.validation import COUNTERS, Validation, validate_projected
from rostermill.schema import RecordSchema
from rostermill.storage.outputs import write_tables
from rostermill.storage.scratch import materialize


class SheetRun(NamedTuple):
    """Output tables of a sheet validation job. ``summary`` has row counts for every sheet not in ``refused``."""

    clean: DataFrame
    quarantine: DataFrame
    summary: DataFrame
    refused: DataFrame


class SheetValidation(NamedTuple):
    """Row-level validation results for the ``accepted`` sheets, with the rejected sheets in ``refused``."""

    validation: Validation
    accepted: DataFrame
    refused: DataFrame


def validate_each_sheet(
    sheets: DataFrame,
    rows: DataFrame,
    schema: RecordSchema = EMPLOYEES,
    keys: Sequence[str] = ("sheet_id",),
) -> SheetValidation:
    """Validate each sheet independently using its own headers, rejecting sheets with missing fields.

    ``keys`` are the sheet-level columns to propagate to each row.
    """
    layouts = materialize(
        with_layout(sheets, schema).select(*keys, "missing", *LAYOUT_COLUMNS)
    )
    accepted = layouts.filter("size(missing) = 0").drop("missing")
    rejected = layouts.filter("size(missing) > 0").select(
        *keys, "missing", missing_columns_error(col("missing")).alias("error")
    )
    cells = rows.select("row_id", "sheet_id", "cells")
    projected = extract_fields(
        lookup_join_materialized(
            cells, accepted, ["sheet_id"], id_range_salt("row_id")
        ),
        schema,
    )
    return SheetValidation(
        validate_projected(projected, schema, keys, ["row_id"]),
        accepted.select(*keys),
        rejected,
    )


def validate_sheets(
    sheets: DataFrame,
    rows: DataFrame,
    output_path: str,
    schema: RecordSchema = EMPLOYEES,
) -> SheetRun:
    """Run :func:`validate_each_sheet` and write the results to ``output_path``."""
    result = validate_each_sheet(sheets, rows, schema)
    with result.validation.cached() as validation:
        summary = result.accepted.join(validation.summary, "sheet_id", "left").fillna(0)
        tables = SheetRun(
            validation.clean, validation.quarantine, summary, result.refused
        )
        return SheetRun(**write_tables(output_path, **tables._asdict()))


def reprocess_rejected(
    sheets: DataFrame,
    rows: DataFrame,
    output_path: str,
    additional_aliases: Mapping[str, Iterable[str]],
    schema: RecordSchema = EMPLOYEES,
) -> SheetRun:
    """Revalidate only the sheets rejected under ``schema``, using additional column aliases."""
    rejected = (
        with_layout(sheets, schema)
        .filter("size(missing) > 0")
        .select("sheet_id", "headers")
    )
    return validate_sheets(
        rejected, rows, output_path, schema.with_aliases(additional_aliases)
    )


def build_sheet_report(run: SheetRun) -> DataFrame:
    """Return one row per sheet: comma-separated missing fields if rejected, or row counts if accepted."""
    rejected = run.refused.select(
        "sheet_id", array_join("missing", ",").alias("missing")
    )
    accepted = run.summary.select("sheet_id", lit("").alias("missing"), *COUNTERS)
    return accepted.unionByName(rejected, allowMissingColumns=True)

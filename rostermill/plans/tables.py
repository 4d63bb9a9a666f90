"""Clean an existing DataFrame with string or typed columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from rostermill.employees import BATCH_KEY, EMPLOYEES
from rostermill.operators.checks import is_valid
from rostermill.operators.ordering import with_row_numbers
from rostermill.operators.validation import (
    COUNTERS,
    Validation,
    validate,
    validate_without_dedup,
)
from rostermill.schema import RecordSchema
from rostermill.storage.outputs import write_tables

# Ingestion metadata (origin and timestamps) of a staged row, as opposed to its data columns.
STAGING_TIMESTAMP_COLUMNS = ("exported_at", "received_at")
STAGING_METADATA_COLUMNS = ("row_id", *BATCH_KEY, *STAGING_TIMESTAMP_COLUMNS)


@dataclass(frozen=True)
class CleanRun:
    """Output tables of a cleaning job, each read back from the subfolder of the same name."""

    records: DataFrame
    quarantine: DataFrame
    summary: DataFrame
    failures: DataFrame | None = None


def sum_counters(summary: DataFrame) -> dict[str, int]:
    """Sum the per-run total, valid, invalid and duplicate counts into job-level totals."""
    totals = summary.agg(*(F.sum(name) for name in COUNTERS)).first()
    return {name: total or 0 for name, total in zip(COUNTERS, totals)}


def validate_batches(
    staged_df: DataFrame, schema: RecordSchema = EMPLOYEES
) -> Validation:
    """Validate staged rows in ``row_id`` order, treating each batch as a separate run."""
    timestamp_cols = [
        name for name in STAGING_TIMESTAMP_COLUMNS if name in staged_df.columns
    ]
    return validate(
        staged_df, schema, run=BATCH_KEY, order=["row_id"], carry=timestamp_cols
    )


def validate_staged_rows(
    staged_df: DataFrame, schema: RecordSchema = EMPLOYEES
) -> Validation:
    """Validate every staged row without deduplicating."""
    return validate_without_dedup(
        staged_df,
        schema,
        [c for c in STAGING_METADATA_COLUMNS if c in staged_df.columns],
    )


def write_cleaned(
    validation: Validation, output_path: str, **extra_tables: DataFrame
) -> CleanRun:
    """Write the typed records, quarantine and summary tables in a single pass over the input."""
    with validation.cached() as cached:
        tables = {
            name: getattr(cached, name) for name in ("records", "quarantine", "summary")
        }
        return CleanRun(**write_tables(output_path, **tables, **extra_tables))


def clean_table(
    df: DataFrame,
    output_path: str,
    schema: RecordSchema = EMPLOYEES,
    run: Sequence[str] = (),
    order: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> CleanRun:
    """Validate a DataFrame and write the results. See ``validate`` for ``run``, ``order`` and ``carry``."""
    return write_cleaned(validate(df, schema, run, order, carry), output_path)


def clean_batches(
    staged_df: DataFrame, output_path: str, schema: RecordSchema = EMPLOYEES
) -> CleanRun:
    """Validate staged rows per batch and write the same tables as :func:`clean_table`."""
    return write_cleaned(validate_batches(staged_df, schema), output_path)


def write_split(
    validation: Validation, output_path: str, order: str
) -> dict[str, DataFrame]:
    """Write the untyped ``clean`` and ``quarantine`` tables, including extra columns and error lists.

    Quarantined rows also get ``row_index``, their position within the run after deduplication, so
    the sender can locate them. ``order`` must be an integer column that is unique within a run.
    """
    with validation.cached() as cached:
        key_cols = [*cached.run, order]
        # Sort only the key columns to assign row numbers, which avoids reshuffling the wide valid rows.
        keys_df = cached.rows.select(*key_cols, is_valid().alias("_valid"))
        join_key = struct(*key_cols).alias("_key")
        row_indexes = with_row_numbers(keys_df, order, row_index=cached.run).filter(
            "NOT _valid"
        )
        quarantine = cached.quarantine.select("*", join_key).join(
            row_indexes.select(join_key, "row_index"), "_key"
        )
        return write_tables(
            output_path, clean=cached.clean, quarantine=quarantine.drop("_key")
        )

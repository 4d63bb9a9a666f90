"""Build typed records from stripped rows, and flatten them for export."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType

from rostermill.functions import cells
from rostermill.operators.checks import parsed_name, strip_cells, with_parsed_dates
from rostermill.operators.columns import column, compute_once
from rostermill.operators.ordering import with_row_numbers
from rostermill.schema import Field, Kind, RecordSchema

_ERROR_COL = "_fault"
_RAW_VALUES_COL = "_as_written"


def typed_fields(parsed_df: DataFrame, schema: RecordSchema) -> list[Column]:
    """Return each field as its declared kind: canonical text, parsed date or unchanged source type."""
    return [
        _cast_field(field, parsed_df.schema[field.name].dataType)
        for field in schema.fields
    ]


def quarantine_fields(parsed_df: DataFrame, schema: RecordSchema) -> list[Column]:
    """Return the fields for rejected rows, leaving string columns as is and converting the rest."""
    string_flags = [
        isinstance(parsed_df.schema[name].dataType, StringType) for name in schema.names
    ]
    field_specs = zip(string_flags, schema.names, typed_fields(parsed_df, schema))
    return [
        column(name) if is_string else typed_col
        for is_string, name, typed_col in field_specs
    ]


def build_records(
    df: DataFrame, schema: RecordSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert unvalidated rows to typed records, dropping the rows that fail conversion.

    Required values must be present and dates must be parseable; value rules are not applied.
    """
    checked_df = _with_conversion_error(df, schema, keep)
    return checked_df.filter(isnull(_ERROR_COL)).select(
        *keep, *typed_fields(checked_df, schema)
    )


def build_failures(
    df: DataFrame, schema: RecordSchema, run: Sequence[str], order: str
) -> DataFrame:
    """Return the rows that :func:`build_records` drops, with each row's first conversion ``error``.

    ``row_position`` is the zero-based position among all rows of the same ``run``.
    """
    keys_df = df.select(order, *run)
    errors_df = _with_conversion_error(df, schema, keys_df.columns).select(
        *keys_df.columns, _ERROR_COL
    )
    return (
        with_row_numbers(errors_df, order, row_position=run, counted_from=keys_df)
        .filter(isnotnull(_ERROR_COL))
        .select(*keys_df.columns, "row_position", col(_ERROR_COL).alias("error"))
    )


def export_fields(schema: RecordSchema) -> list[Column]:
    """Cast the fields of typed records to strings for export, with dates as ``yyyy-MM-dd``."""
    return [column(name).cast("string") for name in schema.names]


def _with_conversion_error(
    df: DataFrame, schema: RecordSchema, keep: Sequence[str]
) -> DataFrame:
    fields = [column(name) for name in schema.names]
    raw_df = df.select(*keep, *fields, struct(*fields).alias(_RAW_VALUES_COL))
    error_exprs = [
        _conversion_error(field, df.schema[field.name].dataType)
        for field in schema.fields
    ]
    parsed_df = with_parsed_dates(strip_cells(raw_df, keep), schema)
    return compute_once(parsed_df, _ERROR_COL, coalesce(*error_exprs))


@cache
def _conversion_error(field: Field, data_type: DataType) -> Column:
    is_missing = cells.is_missing(column(field.name), data_type)
    if field.kind is not Kind.DATE:
        return when(
            is_missing & field.required, f"'{field.name}' is missing or empty in row."
        )
    raw_text = cells.format_for_message(col(_RAW_VALUES_COL)[field.name], data_type)
    return when(
        column(parsed_name(field.name)).isNull() & (~is_missing | field.required),
        concat(lit("Cannot parse date from value: "), coalesce(raw_text, lit("None"))),
    )


@cache
def _cast_field(field: Field, data_type: DataType) -> Column:
    if field.kind is Kind.DATE:
        return column(parsed_name(field.name)).alias(field.name)
    if field.kind is Kind.TEXT:
        return cells.to_canonical_text(column(field.name), data_type).alias(field.name)
    return column(field.name)

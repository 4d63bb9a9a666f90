"""Compile a schema into column expressions for row-level validation.

Nothing here shuffles or leaves the JVM, so it works on both streaming and batch DataFrames.
Expressions are cached per field and column type, because building them takes longer than a small job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    concat,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType

from rostermill.functions import cells
from rostermill.operators.columns import column, compute_once
from rostermill.schema import Field, Kind, RecordSchema

# Internal columns start with an underscore so they cannot collide with a normalised header.
ERRORS_COLUMN = "_validation_errors"


@dataclass(frozen=True)
class Check:
    """A validation rule applied to a single field."""

    field_name: str
    rule_name: str
    failed: Column
    message: Column
    is_presence: bool = False


def strip_cells(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim every string column and convert NaN to null, except for the columns in ``keep``."""
    return df.select(
        *(
            column(c.name) if c.name in keep else _normalize_column(c.name, c.dataType)
            for c in df.schema
        )
    )


def parsed_name(field_name: str) -> str:
    """Return the name of the column that :func:`with_parsed_dates` adds for a date field."""
    return f"_parsed_{field_name}"


def with_parsed_dates(stripped_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Parse each date field once, for use by both validation and the typed record."""
    return stripped_df.withColumns(
        {
            parsed_name(field.name): _parse_date_column(
                field.name, stripped_df.schema[field.name].dataType
            )
            for field in schema.fields
            if field.kind is Kind.DATE
        }
    )


def compile_checks(df: DataFrame, schema: RecordSchema) -> list[Check]:
    """Build the schema's checks in error message order: required fields first, then value rules."""
    field_types = [(field, df.schema[field.name].dataType) for field in schema.fields]
    presence_checks = [
        _presence_check(field, data_type)
        for field, data_type in field_types
        if field.required
    ]
    return presence_checks + [
        check for entry in field_types for check in _value_checks(*entry)
    ]


def with_validation_errors(stripped_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Add ``_validation_errors``, an ordered array with the message of each check the row fails."""
    messages = [
        when(c.failed, c.message).otherwise("")
        for c in compile_checks(stripped_df, schema)
    ]
    # Unlike ``array_compact``, ``array_remove`` stays inside whole-stage code generation.
    errors = array_remove(array(lit(""), *messages), "")
    return compute_once(with_parsed_dates(stripped_df, schema), ERRORS_COLUMN, errors)


def is_valid() -> Column:
    """Return a predicate that is true when ``_validation_errors`` is empty."""
    return expr(f"size({ERRORS_COLUMN}) = 0")


def format_errors() -> Column:
    """Join a row's validation errors into a single string, which is empty for a valid row."""
    return array_join(ERRORS_COLUMN, "; ")


def explode_violations(
    stripped_df: DataFrame,
    schema: RecordSchema,
    keep: Sequence[str],
    check_filter: Callable[[Check], bool] = lambda check: True,
) -> DataFrame:
    """Return one row per failed check, with the ``keep`` columns of the failing row.

    Adds ``field_name``, ``rule_name``, ``value``, ``message`` and ``row_failures``, the number of
    checks the row fails. Only checks selected by ``check_filter`` are evaluated.
    """
    violation_exprs = [
        when(
            check.failed,
            struct(
                lit(check.field_name).alias("field_name"),
                lit(check.rule_name).alias("rule_name"),
                column(check.field_name).cast("string").alias("value"),
                check.message.alias("message"),
            ),
        )
        for check in compile_checks(stripped_df, schema)
        if check_filter(check)
    ]
    checked_df = compute_once(
        with_parsed_dates(stripped_df, schema), "_checked", array(*violation_exprs)
    )
    violations = array_compact("_checked")
    return checked_df.select(
        *keep, inline(violations), size(violations).alias("row_failures")
    )


@cache
def _normalize_column(name: str, data_type: DataType) -> Column:
    return cells.normalize_cell(column(name), data_type).alias(name)


@cache
def _parse_date_column(name: str, data_type: DataType) -> Column:
    return cells.to_calendar_date(column(name), data_type)


@cache
def _presence_check(field: Field, data_type: DataType) -> Check:
    return Check(
        field.name,
        f"required_{field.name}",
        cells.is_missing(column(field.name), data_type),
        lit(f"'{field.name}' is required but missing or empty."),
        is_presence=True,
    )


@cache
def _value_checks(field: Field, data_type: DataType) -> tuple[Check, ...]:
    cell = column(field.name)
    text = cells.to_canonical_text(cell, data_type)
    rule_specs = [
        (rule.name, rule.accepts(text), rule.complaint) for rule in field.rules
    ]
    if field.kind is Kind.DATE:
        parsed_date = column(parsed_name(field.name))
        is_valid_date = (
            parsed_date.between(*field.date_range)
            if field.date_range
            else parsed_date.isNotNull()
        )
        rule_specs.append(("date", is_valid_date, "is not a valid date"))
    return tuple(
        Check(
            field.name,
            rule_name,
            ~cells.is_missing(cell, data_type) & ~passed.eqNullSafe(True),
            concat(
                lit(f"'{field.name}' {error_text}: "),
                cells.format_for_message(cell, data_type),
                lit("."),
            ),
        )
        for rule_name, passed, error_text in rule_specs
    )

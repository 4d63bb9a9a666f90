"""Map source headers to the fields of a schema.

A column whose name matches a field takes precedence, regardless of position. Otherwise the leftmost
alias is used. All other columns are treated as extras and keep their normalised names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    format_string,
    get,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from rostermill.functions.headers import normalize_headers, normalize_names
from rostermill.operators.columns import compute_once
from rostermill.schema import RecordSchema

_MISSING_COLUMNS_MESSAGE = (
    "DataFrame is missing required column(s): ['%s']. Validation cannot continue."
)

# Columns added by ``with_layout`` that ``extract_fields`` requires alongside each row's cells.
LAYOUT_COLUMNS = ("field_positions", "extra_columns")


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns declared in its schema."""

    def __init__(self, missing: Sequence[str]) -> None:
        super().__init__(_MISSING_COLUMNS_MESSAGE % "', '".join(missing))
        self.missing = list(missing)


def map_column_names(headers: Sequence[str | None], schema: RecordSchema) -> list[str]:
    """Return a table's column names after normalising the headers and resolving aliases."""
    names = normalize_names(headers)
    alias_to_field = schema.alias_targets
    for position, name in enumerate(names):
        if name in alias_to_field and alias_to_field[name] not in names:
            names[position] = alias_to_field[name]
    return names


def conform_to_schema(
    df: DataFrame, schema: RecordSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename columns to match the schema, except those in ``keep``, and check that all fields exist.

    Raises :class:`MissingColumnsError` before any job runs.
    """
    headers = [name for name in df.columns if name not in keep]
    mapped_names = map_column_names(headers, schema)
    missing = [name for name in schema.names if name not in mapped_names]
    if missing:
        raise MissingColumnsError(missing)
    if mapped_names == headers:
        return df
    name_iter = iter(mapped_names)
    return df.toDF(*(name if name in keep else next(name_iter) for name in df.columns))


def with_layout(sheets: DataFrame, schema: RecordSchema) -> DataFrame:
    """Work out the layout of many tables at once, from an ``array<string>`` column ``headers``.

    Adds these array columns, of which Spark computes only those that are used:

    - ``normalized`` and ``mapped``: the name of each column before and after aliases are applied
    - ``field_positions``: the position of each field, or -1
    - ``extra_columns``: the ``name`` and ``position`` of every other column
    - ``missing``: the fields without a column, in field order
    """
    positions, derived_cols = _layout_expressions(schema)
    normalized_df = compute_once(sheets, "normalized", _normalized_headers())
    return compute_once(normalized_df, "field_positions", positions).withColumns(
        derived_cols
    )


def missing_columns_error(missing: Column) -> Column:
    """Build the :class:`MissingColumnsError` message from an array column of field names."""
    return format_string(_MISSING_COLUMNS_MESSAGE, array_join(missing, "', '"))


def extract_fields(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Extract the schema's fields from the positional ``cells`` array using each row's layout columns.

    Non-null cells of the remaining columns go into ``extras``, an array of ``name`` and ``value``
    structs in column order. This lets rows with different layouts share one DataFrame and query plan.
    """
    return df.withColumns(_field_expressions(schema)).drop("cells", *LAYOUT_COLUMNS)


@cache
def _normalized_headers() -> Column:
    return normalize_headers(col("headers"))


@cache
def _layout_expressions(schema: RecordSchema) -> tuple[Column, dict[str, Column]]:
    fields = lit(list(schema.names))
    names = col("normalized")
    positions = col("field_positions")

    def find_position(field: Column, aliases: Column) -> Column:
        first_alias = get(array_intersect(names, aliases), 0)
        header = when(array_contains(names, field), field).otherwise(first_alias)
        return (coalesce(array_position(names, header), lit(0)) - 1).cast("int")

    def resolve_name(name: Column, idx: Column) -> Column:
        return coalesce(
            get(fields, (array_position(positions, idx) - 1).cast("int")), name
        )

    aliases = lit([list(field.aliases) for field in schema.fields]).cast(
        "array<array<string>>"
    )
    columns = transform(
        names, lambda name, idx: struct(name.alias("name"), idx.alias("position"))
    )
    return zip_with(fields, aliases, find_position), {
        "mapped": transform(names, resolve_name),
        "extra_columns": F.filter(
            columns, lambda c: ~array_contains(positions, c["position"])
        ),
        "missing": F.filter(fields, lambda _, idx: get(positions, idx) < 0),
    }


@cache
def _field_expressions(schema: RecordSchema) -> dict[str, Column]:
    def extract_extra(extra: Column) -> Column:
        cell = get("cells", extra["position"])
        return struct(extra["name"].alias("name"), cell.alias("value"))

    fields = {
        name: get("cells", get("field_positions", idx))
        for idx, name in enumerate(schema.names)
    }
    extras = F.filter(
        transform("extra_columns", extract_extra), lambda e: e["value"].isNotNull()
    )
    return {**fields, "extras": extras}

"""Validate a table: map headers, strip whitespace, deduplicate, apply rules and split by validity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, sort_array, transform

from rostermill.functions.text import strip
from rostermill.operators.checks import (
    with_validation_errors,
    is_valid,
    parsed_name,
    strip_cells,
)
from rostermill.operators.conform import conform_to_schema
from rostermill.operators.dedup import COPIES_COLUMN, deduplicate
from rostermill.operators.records import typed_fields
from rostermill.schema import RecordSchema
from rostermill.storage.scratch import cached

COUNTERS = ("total_rows", "valid_rows", "invalid_rows", "duplicate_rows")


@dataclass(frozen=True)
class Validation:
    """The validation results for a table, exposed as lazy views.

    ``rows`` holds the stripped, deduplicated rows with ``_copies`` and ``_validation_errors``.
    ``labels`` names the metadata columns, and ``run`` is the subset of those that identifies a
    delivery.
    """

    rows: DataFrame
    schema: RecordSchema
    labels: tuple[str, ...] = ()
    run: tuple[str, ...] = ()

    @property
    def data_columns(self) -> list[str]:
        """The schema fields and extra columns, in input order."""
        return [
            c
            for c in self.rows.columns
            if c not in self.labels and not c.startswith("_")
        ]

    @property
    def clean(self) -> DataFrame:
        """The valid rows with unparsed values, extra columns and an empty error list."""
        return self._as_delivered(is_valid())

    @property
    def quarantine(self) -> DataFrame:
        """The invalid rows with unparsed values, extra columns and ordered error messages."""
        return self._as_delivered(~is_valid())

    @property
    def records(self) -> DataFrame:
        """The valid rows as typed records, without extra columns."""
        fields = typed_fields(self.rows, self.schema)
        return self.rows.filter(is_valid()).select(*self.labels, *fields)

    @property
    def summary(self) -> DataFrame:
        """The row counts per run. The total is the sum of the valid, invalid and duplicate counts."""
        return self.rows.groupBy(*self.run).agg(*counter_aggs())

    def with_copies(self) -> Validation:
        """Return the same results with ``_copies`` included in the typed records."""
        return replace(self, labels=(*self.labels, COPIES_COLUMN))

    @contextmanager
    def cached(self) -> Iterator[Validation]:
        """Cache the results so that all views used inside the block share one computation."""
        with cached(self.rows) as rows:
            yield replace(self, rows=rows)

    def _as_delivered(self, condition: Column) -> DataFrame:
        return self.rows.filter(condition).drop(*map(parsed_name, self.schema.names))


def counter_aggs() -> list[Column]:
    """Return the aggregate expressions for ``COUNTERS``, to apply to ``Validation.rows``."""
    total = coalesce(F.sum(COPIES_COLUMN), lit(0))
    aggs = (total, count_if(is_valid()), count_if(~is_valid()), total - count("*"))
    return [agg.alias(name) for name, agg in zip(COUNTERS, aggs)]


def validate(
    df: DataFrame,
    schema: RecordSchema,
    run: Sequence[str] = (),
    order: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> Validation:
    """Validate a table with any column types against a schema, using a single shuffle.

    Rows are deduplicated within each ``run`` group, keeping the first by ``order`` along with its
    ``carry`` columns. All other columns are treated as data and are renamed, stripped and
    compared. Raises ``MissingColumnsError`` if a schema field is missing.
    """
    metadata_columns = tuple(
        name for name in df.columns if name in (*run, *order, *carry)
    )
    stripped = strip_cells(
        conform_to_schema(df, schema, metadata_columns), metadata_columns
    )
    deduplicated = deduplicate(stripped, order, carry)
    return Validation(
        with_validation_errors(deduplicated, schema),
        schema,
        metadata_columns,
        tuple(run),
    )


def validate_without_dedup(
    df: DataFrame, schema: RecordSchema, metadata_columns: Sequence[str] = ()
) -> Validation:
    """Like :func:`validate`, but keep duplicates, which avoids the shuffle and supports streaming."""
    stripped = strip_cells(
        conform_to_schema(df, schema, metadata_columns), metadata_columns
    )
    return Validation(
        with_validation_errors(stripped.withColumn(COPIES_COLUMN, lit(1)), schema),
        schema,
        tuple(metadata_columns),
    )


def validate_projected(
    df: DataFrame,
    schema: RecordSchema,
    run: Sequence[str] = (),
    order: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> Validation:
    """Run :func:`validate` on ``extract_fields`` output, which packs extra columns into one array.

    The extras are sorted by name, so rows from files with different column orders compare equal.
    """
    extras = transform(
        "extras", lambda extra: extra.withField("value", strip(extra["value"]))
    )
    return validate(
        df.withColumn("extras", sort_array(extras)), schema, run, order, carry
    )

"""Column expressions for cells of any data type, dispatched on the column's type at plan time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    floor,
    format_string,
    greatest,
    isnan,
    java_method,
    lit,
    log10,
    lpad,
    printf,
    rint,
    sequence,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rostermill.functions.dates import parse_date
from rostermill.functions.text import empty_to_null, single_quote, strip

FLOAT_TYPES = (FloatType, DoubleType)
_DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_SIGNIFICANT_DIGITS = 17


def normalize_cell(cell: Column, data_type: DataType) -> Column:
    """Strip strings and convert NaN to null. The other functions here expect normalized cells."""
    if isinstance(data_type, StringType):
        return strip(cell)
    if isinstance(data_type, FLOAT_TYPES):
        return when(~isnan(cell), cell)
    return cell


def is_missing(cell: Column, data_type: DataType) -> Column:
    """Return whether the cell is null or an empty string. The result is never null."""
    if isinstance(data_type, StringType):
        return cell.isNull() | (cell == "")
    return cell.isNull()


def to_canonical_text(cell: Column, data_type: DataType) -> Column:
    """Convert the cell to a string, or null if it is missing. The float ``1001.0`` becomes ``1001``."""
    if isinstance(data_type, StringType):
        return empty_to_null(cell)
    if isinstance(data_type, FLOAT_TYPES):
        return _format_float(cell.cast("double"))
    return cell.cast("string")


def to_calendar_date(cell: Column, data_type: DataType) -> Column:
    """Convert the cell to a date or null: strings are parsed, timestamps truncated, numbers nulled."""
    if isinstance(data_type, StringType):
        return parse_date(cell)
    return (cell if isinstance(data_type, _DATETIME_TYPES) else lit(None)).cast("date")


def format_for_message(cell: Column, data_type: DataType) -> Column:
    """Format the cell for error messages, quoting only strings and whole-number floats."""
    if isinstance(data_type, StringType):
        return single_quote(cell)
    text = to_canonical_text(cell, data_type)
    if isinstance(data_type, FLOAT_TYPES):
        quote = when(cell % 1 == 0, "'").otherwise("")
        return concat(quote, text, quote)
    return text


def _format_float(number: Column) -> Column:
    """Format a double in plain decimal notation, whereas a cast would give e.g. ``8.0055501E9``."""
    # Casts and format strings round very large integers to 17 digits; BigDecimal keeps every digit.
    exact_digits = java_method(lit("scala.math.BigDecimal"), lit("exact"), number)
    return (
        when(number == float("inf"), "inf")
        .when(number == float("-inf"), "-inf")
        .when(number != rint(number), _format_shortest_decimal(number))
        .when(F.abs(number) < 2.0**63, number.cast("bigint").cast("string"))
        .when(F.abs(number) < float("inf"), exact_digits)
    )


def _format_shortest_decimal(number: Column) -> Column:
    """Format the number with the fewest decimal places that round-trip to the same double."""
    magnitude = F.abs(number)

    def keep_first_round_trip(acc: Column, scale: Column) -> Column:
        nearest = printf(format_string("%%.%df", scale), magnitude)
        # The spacing between doubles is twice as wide above a power of two, so rounding up may also round-trip.
        next_fraction = substring_index(nearest, ".", -1).try_cast("bigint") + 1
        rounded_up = concat(
            lit("0."), lpad(next_fraction.cast("string"), scale.cast("int"), lit("0"))
        )
        return coalesce(
            acc,
            *(when(t.cast("double") == magnitude, t) for t in (nearest, rounded_up)),
        )

    min_scale = greatest(lit(1), floor(-log10(magnitude)))
    candidate_scales = sequence(min_scale, min_scale + _SIGNIFICANT_DIGITS + 1)
    digits = aggregate(
        candidate_scales, lit(None).cast("string"), keep_first_round_trip
    )
    return concat(when(number < 0, "-").otherwise(""), digits)

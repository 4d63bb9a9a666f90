"""Column expressions for parsing and formatting dates in source feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    substring,
    substring_index,
    to_date,
    when,
)

# Accepted formats in order of precedence: ambiguous dates are month-first with slashes, day-first with dashes.
DATE_FORMATS = ("Y-M-D", "M/D/Y", "D/M/Y", "Y/M/D", "D-M-Y", "M-D-Y")

_ISO_FORMAT = "Y-M-D"
_DATE_PART_PATTERNS = {
    "Y": r"(?!0000)\d{4}",
    "M": "(?:1[0-2]|0?[1-9])",
    "D": r"(?:3[01]|[12]\d|0?[1-9])",
}


def _matches_format(text: Column, fmt: str) -> Column:
    pattern = "".join(_DATE_PART_PATTERNS.get(symbol, symbol) for symbol in fmt)
    return text.contains(fmt[1]) & text.rlike(rf"\A{pattern}\z")


def _to_iso(text: Column, fmt: str) -> Column:
    if fmt == _ISO_FORMAT:
        return text
    separator = fmt[1]
    prefixes = (
        substring_index(text, separator, fmt.split(separator).index(part) + 1)
        for part in "YMD"
    )
    return concat_ws(
        "-", *(substring_index(prefix, separator, -1) for prefix in prefixes)
    )


def parse_date(text: Column) -> Column:
    """Parse a stripped string using the first matching date format, or return null.

    The month and day ranges are enough to choose the format: a day that is invalid for its month
    is greater than 12, so no later format could parse it as a month. This needs one calendar check
    per value instead of a failed parse per attempted format, and does not depend on time zones.
    """
    iso_candidates = [
        when(_matches_format(text, fmt), _to_iso(text, fmt)) for fmt in DATE_FORMATS
    ]
    return coalesce(*iso_candidates).try_cast("date")


def detect_date_format(text: Column) -> Column:
    """Return the 1-based index of the format that :func:`parse_date` would use for the string."""
    return coalesce(
        *(
            when(_matches_format(text, fmt), index)
            for index, fmt in enumerate(DATE_FORMATS, 1)
        )
    )


def format_year_month(date_col: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring(to_date(date_col).cast("string"), 1, 7)

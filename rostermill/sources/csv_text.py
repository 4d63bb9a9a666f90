"""Column expressions for parsing CSV text stored as one whole file per cell.

Spark's CSV reader requires paths and ``from_csv`` requires one record with a fixed schema, so neither
fits a table of payloads with differing headers. The dialect: commas separate fields; LF, CRLF or
CR ends a record; a field that starts with a double quote runs until that quote closes, and may
contain doubled quotes; any other quote is literal; lines of only spaces and tabs are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    split,
    when,
    zip_with,
)

# Cell values treated as null, in addition to the empty string.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

RECORDS_PER_BLOCK = 1000

# Text below this size stays in a single block, regardless of its record count.
_SINGLE_BLOCK_MAX_BYTES = 256 * 1024

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack on large files.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
QUOTED_FIELD = f'"{_QUOTED_CONTENT}"'
_FIELD = rf'(?:{QUOTED_FIELD}|(?!"))[^,\r\n]*+'

# Only quotes affect where a record ends: one at a field's start opens a quoted field, others are literal.
RECORD = rf'(?:[^"\r\n]++|(?<![^,\r\n]){QUOTED_FIELD}|(?<=[^,\r\n])")*+'


def _line_pattern(record: str = RECORD) -> str:
    return rf"(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)({record})(?:[\r\n]|\z)"


def _all_lines_pattern(record: str = RECORD) -> str:
    return rf"\A(?:{_line_pattern(record)})*+[ \t\r\n]*+\z"


def first_record(text: Column) -> Column:
    """Return the first record, or an empty string if there is none."""
    return regexp_extract(text, rf"\A{_line_pattern()}", 1)


def has_balanced_quotes(text: Column) -> Column:
    """Check that every quoted field in the text is closed."""
    return text.rlike(_all_lines_pattern())


def fits_width(text: Column, max_fields: Column) -> Column:
    """Check that every quoted field is closed and no record has more than ``max_fields`` fields."""
    pattern = _all_lines_pattern(f"{_FIELD}(?:,{_FIELD}){{0,%d}}+")
    return rlike(text, format_string(pattern, greatest(max_fields - 1, lit(0))))


def split_into_blocks(text: Column) -> Column:
    """Split the text into blocks of ``RECORDS_PER_BLOCK`` records that can be parsed in parallel."""
    blocks = regexp_extract_all(
        text, lit(rf"\G(?:{_line_pattern()}){{1,{RECORDS_PER_BLOCK}}}+"), 0
    )
    return when(octet_length(text) < _SINGLE_BLOCK_MAX_BYTES, array(text)).otherwise(
        blocks
    )


def records(text: Column) -> Column:
    """Split the text into an array of raw records."""
    return regexp_extract_all(text, lit(rf"\G{_line_pattern()}"), 1)


def fields(record: Column) -> Column:
    """Split a record into an array of unquoted field values."""
    comma_prefixed = concat(lit(","), record)
    field_pattern = lit(f',(?:"({_QUOTED_CONTENT})")?+([^,]*+)')
    unquoted = zip_with(
        regexp_extract_all(comma_prefixed, field_pattern, 1),
        regexp_extract_all(comma_prefixed, field_pattern, 2),
        lambda quoted, suffix: concat(replace(quoted, lit('""'), lit('"')), suffix),
    )
    return when(record.contains('"'), unquoted).otherwise(split(record, ",", -1))


def nullify_tokens(cell: Column, null_tokens: Sequence[str]) -> Column:
    """Replace a cell with null if it is empty or exactly matches one of ``null_tokens``."""
    return when(~cell.isin("", *null_tokens), cell)

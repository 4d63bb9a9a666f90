"""Column expressions for strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    nullif,
    regexp_replace,
    substring,
    substring_index,
    when,
)

# The 29 code points treated as whitespace. Spark's built-in ``trim`` removes only U+0020.
_WHITESPACE_CODES = (
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    *(0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODES))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. A blank value becomes an empty string, not null."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: trimming by a character set is slow, and most values start and end with visible ASCII.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Strip whitespace and return null if the result is empty."""
    return empty_to_null(strip(text))


def extract_digits(text: Column | str) -> Column:
    """Keep only the digits 0-9, so that differently formatted phone numbers compare equal."""
    return regexp_replace(text, "[^0-9]+", "")


def email_local_part(email: Column | str) -> Column:
    """Return the part of an email address before the ``@``."""
    return substring_index(email, "@", 1)


def shape(text: Column | str) -> Column:
    """Mask each ASCII digit as ``9`` and each run of ASCII letters as ``a``: ``TMP-104`` becomes ``a-999``."""
    return regexp_replace(regexp_replace(text, "[A-Za-z]+", "a"), "[0-8]", "9")


def single_quote(text: Column | str) -> Column:
    """Wrap the string in single quotes, without escaping, for use in error messages."""
    return concat(lit("'"), text, lit("'"))


def normalize_id(text: Column | str) -> Column:
    """Remove an ID's plus sign, leading zeros and underscores, so that ``+01_000`` equals ``1000``."""
    return regexp_replace(text, r"\A[+0_]+|_", "")

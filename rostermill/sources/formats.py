"""Detect whether a file is CSV, XLSX or XLS without parsing it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    contains,
    length,
    lit,
    struct,
    substring,
    when,
)

CSV, XLSX, XLS = FORMATS = ("csv", "xlsx", "xls")

# Magic bytes of a ZIP archive and an OLE compound file.
_SIGNATURES = {XLSX: bytes.fromhex("504B0304"), XLS: bytes.fromhex("D0CF11E0A1B11AE1")}

# Format detection error messages.
_EMPTY_FILE_ERROR = "Empty file content received."
_BINARY_FILE_ERROR = "Unsupported binary format detected (null bytes present)."
_UNKNOWN_FORMAT_ERROR = "Unsupported file type: format could not be detected."


def has_null_byte(payload: Column) -> Column:
    return contains(payload, lit(b"\0"))


def is_utf8(payload: Column) -> Column:
    return F.is_valid_utf8(payload.cast("string"))


def detect_format(
    head: Column, file_name: Column, contains_null_byte: Column, is_valid_utf8: Column
) -> Column:
    """Return a struct of ``file_format`` and ``error``, exactly one of which is null.

    ``head`` holds at least the file's first eight bytes. Magic bytes take precedence, followed by
    the file extension, then the checks on the full content. If neither the magic bytes nor the
    extension match, any UTF-8 text is treated as CSV.
    """

    def make_result(file_format: str | None = None, error: str | None = None) -> Column:
        return struct(lit(file_format).alias("file_format"), lit(error).alias("error"))

    return coalesce(
        when(head.isNull() | (length(head) == 0), make_result(error=_EMPTY_FILE_ERROR)),
        *(
            when(
                substring(head, 1, len(signature)) == lit(signature), make_result(name)
            )
            for name, signature in _SIGNATURES.items()
        ),
        *(
            when(file_name.rlike(rf"(?i)\.{name}\z"), make_result(name))
            for name in FORMATS
        ),
        when(contains_null_byte, make_result(error=_BINARY_FILE_ERROR)),
        when(is_valid_utf8, make_result(CSV)),
        make_result(error=_UNKNOWN_FORMAT_ERROR),
    )

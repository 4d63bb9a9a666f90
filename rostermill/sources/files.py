"""Read a table of files with mixed formats and headers in a single pass.

The input has one row per file, with ``file_name``, ``payload`` and any key columns. Each file is
converted to one or more *parts*: CSV texts that start with the file's header and contain only
complete records. An invalid file never fails the job: its row is kept with the failure reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    decode,
    flatten,
    format_string,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    substr,
    transform,
    when,
)

from rostermill.operators.columns import compute_once
from rostermill.operators.conform import (
    LAYOUT_COLUMNS,
    missing_columns_error,
    extract_fields,
    with_layout,
)
from rostermill.schema import RecordSchema
from rostermill.sources import csv_text
from rostermill.sources.formats import (
    CSV,
    FORMATS,
    detect_format,
    has_null_byte,
    is_utf8,
)
from rostermill.sources.workbooks import unpack_workbooks
from rostermill.storage.outputs import write_table
from rostermill.storage.scratch import materialize

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"

# CSV parse error messages.
NOT_UTF8 = "the text is not valid UTF-8"
UNCLOSED_QUOTE = "a quoted field is never closed"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading files. Files whose detected format is not in ``formats`` are skipped.

    ``null_words`` lists the tokens parsed as null; narrow it if, for example, ``NA`` is a real surname.
    ``part_bytes`` is the approximate part size for workbooks and files on disk. It does not affect results.
    """

    encoding: str = UTF_8
    null_words: tuple[str, ...] = csv_text.NULL_TOKENS
    formats: tuple[str, ...] = FORMATS
    part_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.encoding not in (UTF_8, LATIN_1):
            raise ValueError(
                f"The encoding must be {UTF_8} or {LATIN_1}, not {self.encoding}."
            )
        if self.part_bytes < 8:
            raise ValueError(
                "A part must hold at least the eight bytes that tell a file's format."
            )


@dataclass(frozen=True)
class FileRows:
    """The result of reading a set of files against a schema.

    ``files`` has one row per file: its ``keys``, ``file_format`` and ``failure``. ``rows`` has one
    row per data row of the valid files: the keys, ``row_no``, the schema fields and ``extras``.
    """

    files: DataFrame
    rows: DataFrame
    keys: tuple[str, ...]

    @property
    def failures(self) -> DataFrame:
        return get_failed_files(self.files, self.keys)


@dataclass(frozen=True)
class OpenedFiles:
    """Decoded and validated files, with lazy views of their content.

    ``table`` has one row per part, with the file-level ``keys``, ``file_format``, ``headers`` and
    ``failure`` (null for a valid file), and the part-level ``part_no``, ``first_row`` and ``text``.
    ``spread`` means the parts are already distributed across tasks. Otherwise, large parts are
    rebalanced in blocks before being split into records.
    """

    table: DataFrame
    keys: tuple[str, ...]
    options: ReadOptions
    spread: bool = False

    @property
    def files(self) -> DataFrame:
        return self.table.filter("part_no = 0").select(
            *self.keys, "file_format", "failure"
        )

    @property
    def failures(self) -> DataFrame:
        return get_failed_files(self.files, self.keys)

    def requiring(self, schema: RecordSchema) -> OpenedFiles:
        """Map each file's headers to the schema and mark files with missing columns as failed."""
        missing_columns_failure = make_failure(
            "columns", missing_columns_error(col("missing"))
        )
        failure = coalesce(
            "failure", when(size("missing") > 0, missing_columns_failure)
        )
        mapped_df = with_layout(self.table, schema).withColumn("failure", failure)
        return replace(
            self, table=mapped_df.select(*self.table.columns, *LAYOUT_COLUMNS)
        )

    def stored(self) -> OpenedFiles:
        """Materialize the decoded files so that multiple views can reuse them."""
        return replace(self, table=materialize(self.table))

    def reported_to(self, path: str) -> OpenedFiles:
        """Materialize as in :meth:`stored`, and write ``failures`` to a table so they are not silently lost."""
        files = self.stored()
        write_table(files.failures.hint("rebalance"), path)
        return files

    def cells(self) -> DataFrame:
        """Return one row per data cell of the valid files: ``row_no``, ``col_no``, ``header``, ``cell``."""
        return (
            self._rows(["headers"])
            .select("*", posexplode("headers").alias("col_no", "header"))
            .selectExpr(
                *self.keys, "row_no", "col_no", "header", "get(cells, col_no) AS cell"
            )
        )

    def fields(self, schema: RecordSchema) -> DataFrame:
        """Return ``row_no``, the schema fields and ``extras`` per data row. Call :meth:`requiring` first."""
        return extract_fields(self._rows(LAYOUT_COLUMNS), schema)

    def contents(self, schema: RecordSchema) -> FileRows:
        """Return the files together with their :meth:`fields`. Call :meth:`requiring` first."""
        return FileRows(self.files, self.fields(schema), self.keys)

    def ragged_records(self) -> DataFrame:
        """Return records whose field count differs from the header's, even in files rejected for that reason."""
        flagged_df = compute_once(
            self.table, "closed", csv_text.has_balanced_quotes(col("text"))
        )
        balanced_df = flagged_df.filter("closed").withColumn(
            "header_fields", size("headers")
        )
        records = self._records(balanced_df, ["header_fields"])
        field_counts_df = compute_once(
            records, "record_fields", size(csv_text.fields(col("record")))
        )
        return field_counts_df.filter("record_fields != header_fields").drop("record")

    def _rows(self, passthrough_cols: Sequence[str]) -> DataFrame:
        records = self._records(self.table.filter("failure IS NULL"), passthrough_cols)
        return compute_once(
            records, "cells", _parse_cells(tuple(self.options.null_words))
        ).drop("record")

    def _records(self, parts: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Explode parts into blocks, then into data records numbered by ``row_no``."""
        block = posexplode(csv_text.split_into_blocks(col("text"))).alias(
            "block_no", "block"
        )
        record = posexplode(csv_text.records(col("block"))).alias("in_block", "record")
        row_no = f"first_row + bigint(block_no) * {csv_text.RECORDS_PER_BLOCK} + in_block - 1 AS row_no"
        blocks = parts.select(*self.keys, *passthrough_cols, "first_row", block)
        return (
            (
                blocks
                if self.spread
                else blocks.hint("rebalance", *self.keys, "first_row", "block_no")
            )
            .select("*", record)
            .filter("block_no > 0 OR in_block > 0")
            .selectExpr(*self.keys, row_no, *passthrough_cols, "record")
        )


def make_failure(stage: str, error: Column, detail: Column | None = None) -> Column:
    """Build a file's failure struct from ``stage``, ``error`` and ``detail``."""
    detail = lit(None).cast("string") if detail is None else detail
    return struct(
        lit(stage).alias("stage"), error.alias("error"), detail.alias("detail")
    )


def get_failed_files(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the failed files with the ``stage``, ``error`` and ``detail`` of their first failure."""
    return files.filter("failure IS NOT NULL").select(*keys, "failure.*")


def detect_formats(files: DataFrame) -> DataFrame:
    """Add each file's ``file_format``, or an ``error`` if detection fails."""
    return compute_once(files, "_detected", _detected()).select(
        *files.columns, "_detected.*"
    )


def filter_non_utf8_files(files: DataFrame) -> DataFrame:
    """Return text files that are not valid UTF-8, which are candidates for a Latin-1 retry."""
    return files.filter(~is_utf8(col("payload")) & ~has_null_byte(col("payload")))


def read_files(
    files: DataFrame,
    keys: Sequence[str],
    schema: RecordSchema,
    options: ReadOptions = ReadOptions(),
) -> FileRows:
    """Eagerly decode and validate every file, and return the rows of those with all schema fields."""
    return open_files(files, keys, options).requiring(schema).stored().contents(schema)


def open_files(
    files: DataFrame, keys: Sequence[str], options: ReadOptions = ReadOptions()
) -> OpenedFiles:
    """Detect each file's format, then decode and validate it."""
    single_part_exprs = ("0 AS part_no", "0L AS first_row", "string(NULL) AS problem")
    detected_df = filter_by_format(detect_formats(files), options)
    parts = detected_df.selectExpr(
        *keys, "file_format", "error", "payload", *single_part_exprs
    )
    if set(options.formats) != {CSV}:
        parts = unpack_workbooks(parts, options.part_bytes)
    return open_parts(parts, keys, options)


def filter_by_format(detected_df: DataFrame, options: ReadOptions) -> DataFrame:
    """Keep files whose ``file_format`` is in ``options.formats`` or could not be detected."""
    return detected_df.filter(
        isnull("file_format") | col("file_format").isin(*options.formats)
    )


def open_parts(
    parts: DataFrame, keys: Sequence[str], options: ReadOptions
) -> OpenedFiles:
    """Validate each part's ``payload``, unless it already has a detection ``error`` or parse ``problem``."""
    decoded_df = compute_once(parts, "text", decoded_payload(options.encoding))
    validated_df = compute_once(
        compute_once(decoded_df, "headers", _parse_headers()),
        "failure",
        _detect_failure(),
    )
    table = validated_df.select(
        *keys, "part_no", "first_row", "file_format", "headers", "text", "failure"
    )
    return OpenedFiles(table, tuple(keys), options)


@cache
def decoded_payload(encoding: str) -> Column:
    """Decode a part's payload to text, or null if that is not possible. Workbook parts are always UTF-8."""
    payload = col("payload")
    file_format = col("file_format")
    text = payload.cast("string")
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    utf8_text = when(file_format.isNotNull() & is_utf8(payload), without_bom)
    if encoding == UTF_8:
        return utf8_text
    return when(file_format == CSV, decode(payload, encoding)).otherwise(utf8_text)


@cache
def _detected() -> Column:
    payload = col("payload")
    return detect_format(
        payload, col("file_name"), has_null_byte(payload), is_utf8(payload)
    )


@cache
def _parse_headers() -> Column:
    header = csv_text.first_record(col("text"))
    return flatten(
        transform(F.filter(array(header), lambda h: h != ""), csv_text.fields)
    )


@cache
def _detect_failure() -> Column:
    text = col("text")
    num_columns = size("headers")
    error_detail = (
        when(isnotnull("problem") | (col("file_format") != CSV), col("problem"))
        .when(text.isNull(), NOT_UTF8)
        .when((num_columns > 0) & csv_text.fits_width(text, num_columns), None)
        .when(~csv_text.has_balanced_quotes(text), UNCLOSED_QUOTE)
        .when(num_columns == 0, "there is no header")
        .otherwise("a record has more fields than the header")
    )
    parse_error = format_string("Parsing error for type '%s'", "file_format")
    return when(isnotnull("error"), make_failure("detect", col("error"))).when(
        error_detail.isNotNull(), make_failure("parse", parse_error, error_detail)
    )


@cache
def _parse_cells(null_tokens: tuple[str, ...]) -> Column:
    values = csv_text.fields(col("record"))
    return transform(values, lambda value: csv_text.nullify_tokens(value, null_tokens))

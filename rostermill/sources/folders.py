"""Read a folder of CSV and Excel files with arbitrary sizes, names and headers.

Spark's CSV reader would apply one file's header to all files, truncate records with extra fields,
and read a file with quoted line breaks in a single task. This module splits every CSV file into
parts instead. One parallel pass validates the parts and counts their rows, and a second reads the
parts of the valid files. Only the parts' offsets and validation results are shuffled or
materialized, never their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from rostermill.schema import RecordSchema
from rostermill.session import get_task_count
from rostermill.sources import csv_text
from rostermill.sources.files import (
    FileRows,
    OpenedFiles,
    ReadOptions,
    decoded_payload,
    filter_by_format,
    open_parts,
)
from rostermill.sources.listing import list_files
from rostermill.sources.payloads import to_payload_batches
from rostermill.sources.ranges import split_into_parts
from rostermill.sources.workbooks import WORKBOOK_FORMATS, unpack_workbooks
from rostermill.storage.paths import Folder, RangeReader
from rostermill.storage.scratch import materialize

# Target bytes per task, and the estimated cost in bytes of opening a file.
_TASK_BYTES, _OPEN_BYTES = 64 << 20, 128 << 10

_PART_LOCATION_COLUMNS = ("path", "header_bytes", "start", "stop")


def read_folder(
    spark: SparkSession,
    folder: str,
    schema: RecordSchema,
    options: ReadOptions = ReadOptions(),
) -> FileRows:
    """Eagerly validate every file under a folder and return their rows, keyed by ``path``.

    Rows are read lazily, so the files must not change until the rows have been consumed.
    """
    uri = Folder(spark, folder).uri
    return read_listed_files(list_files(spark, uri), uri, schema, options)


def read_listed_files(
    files: DataFrame, uri: str, schema: RecordSchema, options: ReadOptions
) -> FileRows:
    """Like :func:`read_folder`, for a materialized listing with ``path``, ``file_name`` and ``size``."""
    estimated_bytes = files.agg(F.sum(col("size") + _OPEN_BYTES)).first()[0] or 0
    num_tasks = get_task_count(files.sparkSession, estimated_bytes, _TASK_BYTES)
    read_range = RangeReader(uri)
    filtered_parts = filter_by_format(
        split_into_parts(files, uri, options, num_tasks), options
    )
    parts = materialize(
        filtered_parts.selectExpr("*", "0L AS first_row").repartition(
            num_tasks, "path", "part_no"
        )
    )
    is_workbook = col("file_format").isin(*WORKBOOK_FORMATS).eqNullSafe(True)

    placeholder_cols = {
        "problem": lit(None).cast("string"),
        "payload": lit(None).cast("binary"),
    }
    workbook_files = parts.filter(is_workbook & (col("part_no") == 0)).withColumns(
        placeholder_cols
    )
    workbook_parts = unpack_workbooks(
        workbook_files, options.part_bytes, lambda file: read_range(file["path"])
    )
    workbooks = open_parts(workbook_parts, ["path"], options).requiring(schema).stored()

    csv_parts = _with_payload(parts.filter(~is_workbook), read_range)
    validated_df = _with_file_status(
        open_parts(csv_parts, _PART_LOCATION_COLUMNS, options).requiring(schema).table
    )
    part_status_df = materialize(validated_df.repartition(num_tasks, "path", "part_no"))
    valid_parts = _with_payload(part_status_df.filter("failure IS NULL"), read_range)
    decoded_df = valid_parts.withColumn(
        "text", decoded_payload(options.encoding)
    ).select(*workbooks.table.columns)
    all_files = OpenedFiles(
        workbooks.table.union(decoded_df), ("path",), options, spread=True
    )
    file_status_df = workbooks.files.union(
        part_status_df.filter("part_no = 0").select(*workbooks.files.columns)
    )
    return FileRows(file_status_df, all_files.fields(schema), all_files.keys)


def _with_payload(parts: DataFrame, read_range: RangeReader) -> DataFrame:
    """Load each part's ``payload``, skipping parts that already have an ``error`` or ``problem``."""

    def load_part(part: dict) -> dict:
        if part.get("error") or part.get("problem"):
            return part
        path, header_bytes, start, stop = map(part.get, _PART_LOCATION_COLUMNS)
        return part | {
            "payload": read_range(path, 0, header_bytes) + read_range(path, start, stop)
        }

    def load_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from to_payload_batches(
                map(load_part, batch.to_pylist()), batch.schema
            )

    null_payload_df = parts.withColumn("payload", lit(None).cast("binary"))
    return null_payload_df.mapInArrow(load_batches, null_payload_df.schema.toNullable())


def _with_file_status(parts: DataFrame) -> DataFrame:
    """Set each part's file-level ``failure`` and ``first_row`` offset, and drop its text."""
    file_window = Window.partitionBy("path").orderBy("part_no")
    # A parse failure in any part takes precedence over the missing-columns failure that every part reports.
    file_failure = F.max("failure").over(
        file_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        parts.withColumn("n_rows", size(csv_text.records(col("text"))) - 1)
        .drop("text")
        .withColumns(
            {
                "failure": file_failure,
                "first_row": F.sum("n_rows").over(file_window) - col("n_rows"),
            }
        )
        .drop("n_rows")
    )

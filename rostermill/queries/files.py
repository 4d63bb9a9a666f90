"""Queries over stored files. Queries that read files also write a table of rejected files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rostermill.employees import EMPLOYEES
from rostermill.operators.dedup import COPIES_COLUMN
from rostermill.plans.files import clean_as_dataset
from rostermill.plans.ledger import FileLoader
from rostermill.queries.tables import is_in_earlier_half, read_table
from rostermill.reports.deliveries import find_duplicate_deliveries
from rostermill.sources import files
from rostermill.sources.files import (
    LATIN_1,
    OpenedFiles,
    ReadOptions,
    filter_non_utf8_files,
    open_files,
)
from rostermill.sources.formats import CSV, FORMATS, XLS, XLSX
from rostermill.storage.scratch import new_scratch_folder


def detect_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each file's format by magic bytes, then file name, then text content, or report an error."""
    detected = files.detect_formats(read_table(spark, folder, "feed_files"))
    return detected.select("file_id", "file_format", "error")


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells of all readable CSV files as strings."""
    return (
        _open_file_table(spark, folder, (CSV,))
        .reported_to(_rejected_files_folder(spark))
        .cells()
    )


def read_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells of the first worksheet of each readable XLSX workbook as strings."""
    return (
        _open_file_table(spark, folder, (XLSX,))
        .reported_to(_rejected_files_folder(spark))
        .cells()
    )


def read_xls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells of the first worksheet of each readable legacy XLS workbook as strings."""
    return (
        _open_file_table(spark, folder, (XLS,), "legacy_workbooks")
        .reported_to(_rejected_files_folder(spark))
        .cells()
    )


def read_latin1_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells of CSV files that fail UTF-8 decoding but can be read as Latin-1."""
    non_utf8_files = filter_non_utf8_files(read_table(spark, folder, "feed_files"))
    opened_files = open_files(
        non_utf8_files, ["file_id"], ReadOptions(encoding=LATIN_1, formats=(CSV,))
    )
    return opened_files.reported_to(_rejected_files_folder(spark)).cells()


def ragged_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CSV records whose field count differs from the header's."""
    return _open_file_table(spark, folder, (CSV,)).ragged_records()


def ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw employee rows from all loadable files, with extra columns serialized as ``name=value``."""
    rows = (
        _open_file_table(spark, folder)
        .requiring(EMPLOYEES)
        .reported_to(_rejected_files_folder(spark))
        .fields(EMPLOYEES)
    )
    extras_expr = (
        "array_join(transform(extras, extra -> extra.name || '=' || extra.value), '|')"
    )
    return rows.withColumn("extras", expr(extras_expr))


def file_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed files that cannot be loaded, with the failed stage and the error."""
    return _open_file_table(spark, folder).requiring(EMPLOYEES).failures


def legacy_workbook_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the legacy workbooks that cannot be loaded, with the failed stage and the error."""
    return (
        _open_file_table(spark, folder, table="legacy_workbooks")
        .requiring(EMPLOYEES)
        .failures
    )


def clean_legacy_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid records in the legacy archive, deduplicated across workbooks."""
    archive = files.read_files(
        read_table(spark, folder, "legacy_workbooks"), ["file_id"], EMPLOYEES
    )
    run = clean_as_dataset(archive, new_scratch_folder(spark, "archive"))
    return run.records.withColumnRenamed(COPIES_COLUMN, "copies")


def identical_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find byte-identical duplicates of earlier files and pair each with its original."""
    return find_duplicate_deliveries(read_table(spark, folder, "feed_files"))


def resume_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery (load half the files, interrupt the next run, then resume) and return the ledger."""
    deliveries = read_table(spark, folder, "feed_files")
    loader = FileLoader(spark, new_scratch_folder(spark, "ingest"))
    loader.load(deliveries.filter(is_in_earlier_half(deliveries)))
    loader.write_records(deliveries)
    loader.load(deliveries)
    return loader.read("ledger").select(
        "file_id", "outcome", "clean_rows", "quarantined_rows"
    )


def _open_file_table(
    spark: SparkSession,
    folder: str,
    formats: tuple[str, ...] = FORMATS,
    table: str = "feed_files",
) -> OpenedFiles:
    return open_files(
        read_table(spark, folder, table), ["file_id"], ReadOptions(formats=formats)
    )


def _rejected_files_folder(spark: SparkSession) -> str:
    return new_scratch_folder(spark, "refused-files")

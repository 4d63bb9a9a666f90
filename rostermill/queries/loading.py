"""Queries that clean staged or typed rows and load them into downstream tables and exports."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rostermill.employees import BATCH_KEY, EMPLOYEES, FIELDS
from rostermill.operators.checks import format_errors, is_valid
from rostermill.operators.records import quarantine_fields
from rostermill.operators.validation import validate
from rostermill.plans import consolidation
from rostermill.plans.gate import apply_quality_gate
from rostermill.plans.register import StaffRegister, export_per_source
from rostermill.plans.repair import EXPORT_ARTEFACTS, recover_quarantined
from rostermill.plans.revalidation import MOVED_COL, VersionedSplit
from rostermill.plans.rosters import PublishedRosters
from rostermill.plans.tables import (
    clean_batches,
    clean_table,
    validate_batches,
    write_split,
)
from rostermill.queries.tables import (
    TEXT_COLUMNS,
    is_in_earlier_half,
    read_table,
    read_staged_rows,
)
from rostermill.rules import email_allowing
from rostermill.sources.download import fetch
from rostermill.sources.recorded_http import RecordedReplies
from rostermill.storage import outputs
from rostermill.storage.scratch import materialize, new_scratch_folder

# Revised employee schema: emails may contain apostrophes, and hire dates must be in a plausible range.
REVISED_EMPLOYEES = EMPLOYEES.with_field(
    "email", rules=[email_allowing("'")]
).with_field("hire_date", date_range=(date(1950, 1, 1), date(2025, 12, 31)))


def clean_staged_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Trim, deduplicate, validate and cast the staged rows, and return the valid records."""
    run = clean_batches(
        read_staged_rows(spark, folder), new_scratch_folder(spark, "batches")
    )
    return run.records.select("row_id", *BATCH_KEY, *FIELDS)


def clean_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows that arrive with float IDs, timestamps and aliased column names, and return the valid records."""
    rows = read_table(spark, folder, "typed_rows")
    output_path = new_scratch_folder(spark, "typed")
    return clean_table(
        rows, output_path, EMPLOYEES, run=["source_id"], order=["row_id"]
    ).records


def typed_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected typed rows with their error messages, formatting floats and timestamps for display."""
    validation = validate(
        read_table(spark, folder, "typed_rows"),
        EMPLOYEES,
        run=["source_id"],
        order=["row_id"],
    )
    extra_cols = [name for name in validation.data_columns if name not in FIELDS]
    return validation.rows.filter(~is_valid()).select(
        *validation.labels,
        *quarantine_fields(validation.rows, EMPLOYEES),
        *extra_cols,
        format_errors().alias("errors"),
    )


def consolidate_staff_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each employee across all six ingestion routes, with its lineage."""
    load_table = partial(read_table, spark, folder)
    route_builders = [
        lambda: consolidation.build_staged_route(load_table("employee_rows")),
        lambda: consolidation.build_url_route(
            fetch(load_table("feed_urls"), RecordedReplies(load_table("http_replies")))
        ),
        lambda: consolidation.build_file_route("file", load_table("feed_files")),
        lambda: consolidation.build_file_route(
            "workbook", load_table("legacy_workbooks")
        ),
        lambda: consolidation.build_sheet_route(
            load_table("sheet_headers"), load_table("sheet_rows")
        ),
        lambda: consolidation.build_typed_route(load_table("typed_rows")),
    ]
    return consolidation.consolidate(
        outputs.run_concurrently(spark, route_builders),
        new_scratch_folder(spark, "staff"),
    ).records


def split_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the quarantine table, with each row's index within its batch and its error messages."""
    validation = validate_batches(read_staged_rows(spark, folder))
    quarantine = write_split(validation, new_scratch_folder(spark, "split"), "row_id")[
        "quarantine"
    ]
    return quarantine.select(
        "row_id",
        *BATCH_KEY,
        "row_index",
        *TEXT_COLUMNS,
        format_errors().alias("errors"),
    )


def revalidate_stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Revalidate stored rows against ``REVISED_EMPLOYEES`` and report each row's table and whether it moved."""
    store = VersionedSplit(spark, new_scratch_folder(spark, "revalidated"))
    store.write(validate_batches(read_staged_rows(spark, folder)))
    store.revalidate(REVISED_EMPLOYEES)
    clean, quarantine = (
        store.read(table_name).select(
            "row_id",
            *BATCH_KEY,
            lit(table_name).alias("destination"),
            col(MOVED_COL).alias("moved"),
            format_errors().alias("errors"),
        )
        for table_name in ("clean", "quarantine")
    )
    return clean.union(quarantine)


def repair_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Repair export artefacts in quarantined rows and flag the rows that now pass validation."""
    validation = validate_batches(read_staged_rows(spark, folder))
    repaired = recover_quarantined(
        validation.quarantine, validation.labels, new_scratch_folder(spark, "repaired")
    )
    return repaired.rows.select(
        "row_id",
        *EXPORT_ARTEFACTS,
        "repairs",
        format_errors().alias("errors"),
        is_valid().alias("recovered"),
    )


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each batch passed the quality gate or was blocked as invalid or truncated."""
    return apply_quality_gate(
        read_staged_rows(spark, folder), new_scratch_folder(spark, "gate")
    )


def publish_latest_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the batches in two incremental runs, split by arrival time, and return each source's roster."""
    rows = read_table(spark, folder, "employee_rows")
    batch_arrivals = materialize(
        rows.groupBy(*BATCH_KEY).agg(F.max("received_at").alias("received_at"))
    )
    is_early = is_in_earlier_half(batch_arrivals)
    rosters = PublishedRosters(spark, new_scratch_folder(spark, "rosters"))
    for arrival_filter in (is_early, ~is_early):
        rosters.publish(rows, complete=batch_arrivals.filter(arrival_filter))
    return rosters.read()


def upsert_staff_register(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all valid records into a copy of the staff register and return it with each row's merge action."""
    register = StaffRegister(spark, new_scratch_folder(spark, "register"))
    register.start_from(read_table(spark, folder, "staff_register"))
    register.merge(validate_batches(read_staged_rows(spark, folder)).records)
    return register.read().drop("row_id")


def export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Export the staff register to one seven-column CSV output per source and return the exported rows."""
    return export_per_source(
        read_table(spark, folder, "staff_register"), new_scratch_folder(spark, "export")
    )


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw staged text columns to standard CSV and read them back."""
    rows = read_staged_rows(spark, folder).select("row_id", *TEXT_COLUMNS)
    return outputs.write_csv(rows, new_scratch_folder(spark, "csv"))

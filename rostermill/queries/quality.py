"""Data quality metrics and diagnostics for the staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.employees import BATCH_KEY
from rostermill.queries.tables import (
    TEXT_COLUMNS,
    read_table,
    validate_staged_batches,
    read_staged_rows,
)
from rostermill.reports import deliveries, profiles, quality
from rostermill.storage.outputs import write_table
from rostermill.storage.scratch import new_scratch_folder


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total, valid, invalid and duplicate record counts per batch."""
    return validate_staged_batches(spark, folder).summary


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the removed duplicates and the near-duplicates remaining in the output, per batch."""
    return quality.count_duplicates(read_staged_rows(spark, folder))


def is_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Profile completeness by counting null, blank and populated values per batch and column."""
    return profiles.profile_completeness(
        read_staged_rows(spark, folder), BATCH_KEY, TEXT_COLUMNS
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column per source: populated count, distinct count, lengths and most frequent value."""
    return profiles.profile_columns(
        read_staged_rows(spark, folder), ["source_id"], TEXT_COLUMNS
    )


def frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails, phone numbers and dates that are frequent enough to be likely placeholders."""
    return profiles.find_placeholder_values(
        read_staged_rows(spark, folder), ["email", "phone_number", "hire_date"]
    )


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of people from persisted email sketches."""
    sketches = profiles.build_monthly_email_sketches(read_staged_rows(spark, folder))
    return profiles.estimate_coverage_by_month(
        write_table(sketches, new_scratch_folder(spark, "sketches"))
    )


def source_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sources by their valid record rate."""
    sources = read_table(spark, folder, "feed_sources")
    return quality.build_source_scorecard(
        validate_staged_batches(spark, folder).summary, sources
    )


def error_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up rule violations by country and month, with subtotals."""
    return quality.build_error_rollup(
        validate_staged_batches(spark, folder),
        read_table(spark, folder, "feed_sources"),
    )


def rejected_value_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent patterns of rejected IDs, emails, phone numbers and dates."""
    return quality.profile_rejected_patterns(read_staged_rows(spark, folder))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic sample of each source's accepted and rejected records for manual review."""
    return quality.draw_audit_sample(validate_staged_batches(spark, folder))


def employee_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find employee IDs shared by multiple records within a batch."""
    return quality.find_id_conflicts(validate_staged_batches(spark, folder).records)


def ambiguous_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find accepted dates with ambiguous day/month order, with the interpretation inferred from their batch."""
    return quality.find_ambiguous_dates(validate_staged_batches(spark, folder))


def quarantine_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and when each quarantined record was corrected by its source."""
    return quality.find_quarantine_resolutions(validate_staged_batches(spark, folder))


def overdue_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find sources that are overdue relative to their usual delivery interval."""
    batches = (
        read_staged_rows(spark, folder)
        .groupBy(*BATCH_KEY)
        .agg(F.min("received_at").alias("received_at"))
    )
    other_deliveries = [
        read_table(spark, folder, name)
        for name in ("feed_files", "legacy_workbooks", "sheet_headers")
    ]
    return deliveries.find_overdue_sources(
        read_table(spark, folder, "feed_sources"), [batches, *other_deliveries]
    )

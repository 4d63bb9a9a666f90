"""Queries for employee change tracking and entity resolution across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostermill.people import clusters, duplicates, titles
from rostermill.plans.tables import validate_staged_rows
from rostermill.queries.tables import (
    read_table,
    validate_staged_batches,
    read_staged_rows,
)
from rostermill.reports import changes
from rostermill.storage.outputs import write_table
from rostermill.storage.scratch import new_scratch_folder


def roster_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff consecutive full snapshots into a change feed of added, removed and changed employees."""
    return changes.detect_roster_changes(read_staged_rows(spark, folder))


def employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 history: each version of an employee's record with its batch range."""
    history = changes.build_employee_history(
        validate_staged_batches(spark, folder).records
    )
    return write_table(history, new_scratch_folder(spark, "history"))


def reconcile_register(spark: SparkSession, folder: str) -> DataFrame:
    """Return the discrepancies between the staff register and each source's latest export."""
    register = read_table(spark, folder, "staff_register")
    return changes.reconcile_register(read_staged_rows(spark, folder), register)


def near_duplicate_people(spark: SparkSession, folder: str) -> DataFrame:
    """Find people entered under different IDs within a source, using fuzzy matching to allow for typos."""
    return duplicates.find_near_duplicate_people(
        validate_staged_batches(spark, folder).records
    )


def similar_people(spark: SparkSession, folder: str) -> DataFrame:
    """Find highly similar employee records, within or across sources, without requiring an exact key match."""
    return duplicates.find_similar_people(
        validate_staged_batches(spark, folder).records
    )


def overlapping_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find sources whose employees largely overlap, to avoid loading the same workforce twice."""
    return duplicates.find_overlapping_sources(
        validate_staged_rows(read_staged_rows(spark, folder)).records
    )


def person_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster employee records that are directly or transitively linked by a shared email or phone number."""
    return clusters.build_person_clusters(
        validate_staged_batches(spark, folder).records
    )


def golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one golden record per cluster of linked employee records."""
    records = validate_staged_batches(spark, folder).records
    return clusters.write_golden_records(records, new_scratch_folder(spark, "golden"))[
        "people"
    ]


def title_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map misspelt job titles to their canonical spelling."""
    return titles.group_title_variants(validate_staged_batches(spark, folder).records)

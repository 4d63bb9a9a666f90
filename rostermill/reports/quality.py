"""Data quality reports on each source's staged batches and the reasons records are rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    regexp_extract,
    row_number,
    sha2,
    struct,
    to_date,
    when,
)

from rostermill.employees import BATCH_KEY, DETAIL_FIELDS, EMPLOYEE_KEY, EMPLOYEES
from rostermill.functions.dates import format_year_month
from rostermill.functions.text import normalize_id, shape
from rostermill.operators.checks import (
    with_validation_errors,
    format_errors,
    is_valid,
    parsed_name,
    strip_cells,
    explode_violations,
)
from rostermill.operators.dedup import COPIES_COLUMN, deduplicate
from rostermill.operators.lookup import id_range_salt, lookup_join
from rostermill.operators.records import typed_fields
from rostermill.operators.validation import COUNTERS, Validation
from rostermill.plans.tables import STAGING_METADATA_COLUMNS, STAGING_TIMESTAMP_COLUMNS
from rostermill.rules import POSITIVE_INT
from rostermill.storage.scratch import materialize


def build_source_scorecard(batch_summary: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every listed source with its counters, share of valid records and rank within its sector."""
    totals = batch_summary.groupBy("source_id").agg(
        count("*").alias("batches"), *(F.sum(name).alias(name) for name in COUNTERS)
    )
    rank = F.rank().over(
        Window.partitionBy("sector").orderBy(desc_nulls_last("valid_share"))
    )
    return (
        sources.select("source_id", "source_name", "sector")
        .join(totals, "source_id", "left")
        .fillna(0, ["batches", *COUNTERS])
        .withColumn(
            "valid_share", expr("try_divide(valid_rows, valid_rows + invalid_rows)")
        )
        .withColumn("sector_rank", when(isnotnull("valid_share"), rank))
    )


def build_error_rollup(validation: Validation, sources: DataFrame) -> DataFrame:
    """Count the records that each rule rejects, by country and month, with ``(all)`` subtotals.

    ``sole_cause_rows`` counts the records that would be valid without the rule.
    """
    failures_by_source = (
        explode_violations(
            validation.quarantine, validation.schema, ["source_id", "received_at"]
        )
        .groupBy(
            "rule_name",
            "source_id",
            format_year_month("received_at").alias("received_month"),
        )
        .agg(
            count("*").alias("failed"), count_if(col("row_failures") == 1).alias("sole")
        )
    )
    dimensions = ["rule_name", "country", "received_month"]
    return (
        failures_by_source.join(
            sources.select("source_id", "country"), "source_id", "left"
        )
        .fillna("(unknown)", "country")
        .groupingSets([dimensions, dimensions[:2], dimensions[:1]], *dimensions)
        .agg(
            F.sum("failed").alias("failed_rows"),
            F.sum("sole").alias("sole_cause_rows"),
            count_distinct("source_id").alias("sources"),
        )
        .fillna("(all)", dimensions[1:])
    )


def profile_rejected_patterns(staged: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent patterns of rejected values per field, each with an example."""
    violations = explode_violations(
        strip_cells(staged), EMPLOYEES, [], lambda check: not check.is_presence
    )
    frequency_window = Window.partitionBy("field_name").orderBy(
        desc("failed_rows"), "shape"
    )
    return (
        violations.groupBy("field_name", shape("value").alias("shape"))
        .agg(count("*").alias("failed_rows"), F.min("value").alias("example"))
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= top_n)
        .select("field_name", "place", "shape", "failed_rows", "example")
    )


def draw_audit_sample(validation: Validation, rows_per_group: int = 5) -> DataFrame:
    """Return a deterministic sample stratified by source and validity, with each group's size."""
    group_keys = ["source_id", "is_valid"]
    validation_cols = [is_valid().alias("is_valid"), format_errors().alias("errors")]
    rows = materialize(validation.rows.select("row_id", "source_id", *validation_cols))
    # Spark pushes the limit on this rank down into each task, before the shuffle.
    hash_window = Window.partitionBy(*group_keys).orderBy(
        sha2(col("row_id").cast("string"), 256)
    )
    sample = rows.withColumn("draw", row_number().over(hash_window)).filter(
        col("draw") <= rows_per_group
    )
    group_sizes = rows.groupBy(*group_keys).agg(count("*").alias("group_rows"))
    return sample.join(group_sizes, group_keys).select(*rows.columns, "group_rows")


def count_duplicates(staged: DataFrame) -> DataFrame:
    """Count each batch's duplicates in the raw rows, after stripping, and in the typed output records.

    Each of the three aggregations builds on the previous one's groups, so the input is read once.
    """
    raw_rows = staged.drop("row_id", *STAGING_TIMESTAMP_COLUMNS)
    stripped = strip_cells(deduplicate(raw_rows), STAGING_METADATA_COLUMNS)
    deduplicated = with_validation_errors(
        stripped.groupBy(*raw_rows.columns).agg(
            F.sum(COPIES_COLUMN).alias("_rows"), count("*").alias("_spellings")
        ),
        EMPLOYEES,
    )
    record = when(is_valid(), struct(*typed_fields(deduplicated, EMPLOYEES))).alias(
        "record"
    )
    return (
        deduplicated.groupBy(*BATCH_KEY, record)
        .agg(
            expr("sum(_rows - _spellings) AS exact"),
            expr("sum(_rows - 1) AS removed"),
            expr("count(*) - 1 AS look_alikes"),
        )
        .groupBy(*BATCH_KEY)
        .agg(
            expr("sum(exact) AS exact_duplicates"),
            expr("sum(removed) AS duplicates_removed"),
            expr("sum(nvl2(record, look_alikes, 0)) AS left_in_output"),
        )
    )


def find_id_conflicts(records: DataFrame) -> DataFrame:
    """Return the IDs with conflicting records within a batch. ``007`` and ``+7`` count as the same ID."""
    normalized_id = normalize_id("employee_id").alias("id_number")
    return (
        records.groupBy(*BATCH_KEY, normalized_id, *DETAIL_FIELDS)
        .agg(count("*").alias("rows"), F.min("row_id").alias("row_id"))
        .groupBy(*BATCH_KEY, "id_number")
        .agg(
            F.sum("rows").alias("clean_rows"),
            count("*").alias("variants"),
            count_distinct("email").alias("emails"),
            F.min("row_id").alias("first_row_id"),
        )
        .filter("variants > 1")
    )


def find_ambiguous_dates(validation: Validation) -> DataFrame:
    """Return accepted hire dates that also parse with day and month swapped, with the more likely date.

    The day/month order is inferred from unambiguous dates with the same batch and separator.
    """
    year_last_pattern = r"\A([0-9]{1,2})([-/])([0-9]{1,2})[-/][0-9]{4}\z"
    first, separator, second = (
        regexp_extract("hire_date", year_last_pattern, idx) for idx in (1, 2, 3)
    )
    dates = materialize(
        validation.rows.filter(col("hire_date").rlike(year_last_pattern))
        .filter(is_valid())
        .select(
            "row_id",
            *BATCH_KEY,
            separator.alias("separator"),
            first.try_cast("int").alias("a"),
            second.try_cast("int").alias("b"),
            col(parsed_name("hire_date")).alias("parsed_date"),
        )
    )
    group_keys = [*BATCH_KEY, "separator"]
    format_counts = dates.groupBy(*group_keys).agg(
        expr("count_if(a > 12) AS day_first_rows"),
        expr("count_if(b > 12) AS month_first_rows"),
    )
    ambiguous_dates = dates.filter("a != b AND a <= 12 AND b <= 12")
    return lookup_join(
        ambiguous_dates, format_counts, group_keys, id_range_salt("row_id")
    ).selectExpr(
        "row_id",
        "parsed_date",
        "day_first_rows",
        "month_first_rows",
        """CASE WHEN day_first_rows > month_first_rows THEN make_date(year(parsed_date), b, a)
                WHEN day_first_rows < month_first_rows THEN make_date(year(parsed_date), a, b)
                ELSE parsed_date END AS suggested_date""",
    )


def find_quarantine_resolutions(validation: Validation) -> DataFrame:
    """Match each rejected row that has a valid ID to the employee's first valid row in a later batch, if any."""
    rows = materialize(
        validation.rows.filter(
            is_valid() | POSITIVE_INT.accepts(col("employee_id"))
        ).select(
            "row_id",
            *BATCH_KEY,
            "employee_id",
            to_date("received_at").alias("day"),
            is_valid().alias("ok"),
        )
    )
    employee_batch_key = [*EMPLOYEE_KEY, "batch_no"]
    later_batches_window = (
        Window.partitionBy(*EMPLOYEE_KEY)
        .orderBy(desc("batch_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    correction = when(isnotnull("row_id"), struct("batch_no", "row_id", "day"))
    # Aggregate first so the window sees one row per employee and batch, even when IDs are duplicated.
    resolutions = (
        rows.groupBy(*employee_batch_key)
        .agg(
            expr("min(row_id) FILTER (WHERE ok) AS row_id"),
            expr("min_by(day, row_id) FILTER (WHERE ok) AS day"),
            expr("bool_and(ok) AS all_ok"),
        )
        .withColumn("fix", F.min(correction).over(later_batches_window))
        .filter("NOT all_ok AND fix IS NOT NULL")
        .select(*employee_batch_key, "fix")
    )
    return lookup_join(
        rows.filter("NOT ok"),
        resolutions,
        employee_batch_key,
        id_range_salt("row_id"),
        "left",
    ).selectExpr(
        "row_id",
        *BATCH_KEY,
        "employee_id",
        "fix.row_id AS fixed_row_id",
        "fix.batch_no AS fixed_batch_no",
        "datediff(fix.day, day) AS days_open",
    )

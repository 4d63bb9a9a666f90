"""Change detection and reconciliation across successive full exports.

A batch's roster holds the last valid record for each employee ID. It is built by aggregation,
so the window functions here see one row per employee and batch, even when IDs are duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from rostermill.employees import BATCH_KEY, DETAIL_FIELDS, EMPLOYEE_KEY
from rostermill.operators.checks import is_valid
from rostermill.operators.lookup import (
    id_range_salt,
    lookup_join,
    lookup_join_materialized,
)
from rostermill.operators.records import typed_fields
from rostermill.plans.tables import validate_batches
from rostermill.storage.scratch import materialize


def detect_roster_changes(staged: DataFrame) -> DataFrame:
    """Return the employees ``added``, ``removed`` or ``changed`` since their source's previous batch."""
    batches = (
        staged.select(*BATCH_KEY)
        .distinct()
        .select(
            *BATCH_KEY,
            lag("batch_no").over(_batch_window("source_id")).alias("batch_before"),
            lead("batch_no").over(_batch_window("source_id")).alias("batch_after"),
        )
    )
    employee_window = _batch_window(*EMPLOYEE_KEY)
    snapshots = _build_rosters(validate_batches(staged).records).select(
        *EMPLOYEE_KEY,
        "batch_no",
        lag("batch_no").over(employee_window).alias("seen_before"),
        lead("batch_no").over(employee_window).alias("seen_after"),
        "details",
        lag("details").over(employee_window).alias("details_before"),
    )
    diffs = snapshots.withColumn("fields", _changed_fields("details", "details_before"))
    # A snapshot row can emit two changes: one in its own batch, and a removal in the next.
    changes_expr = """inline(array(
        struct(batch_no, batch_before AS previous_batch_no,
               CASE WHEN NOT seen_before <=> batch_before THEN 'added'
                    WHEN batch_before IS NOT NULL AND fields != '' THEN 'changed' END AS change_kind),
        struct(batch_after AS batch_no, batch_no AS previous_batch_no,
               CASE WHEN NOT seen_after <=> batch_after THEN 'removed' END AS change_kind)))"""
    return (
        lookup_join(
            diffs.drop("details", "details_before"),
            batches,
            BATCH_KEY,
            col("employee_id"),
        )
        .selectExpr(*EMPLOYEE_KEY, "fields", changes_expr)
        .filter("change_kind IS NOT NULL")
        .selectExpr(
            *BATCH_KEY,
            "employee_id",
            "previous_batch_no",
            "change_kind",
            "if(change_kind = 'changed', fields, NULL) AS changed_fields",
        )
    )


def build_employee_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each version of an employee's record, with its start and end batch."""
    employee_window = _batch_window(*EMPLOYEE_KEY)
    return (
        _build_rosters(records)
        .withColumn("details_before", lag("details").over(employee_window))
        .filter("NOT details <=> details_before")
        .select(
            *EMPLOYEE_KEY,
            "details.*",
            row_number().over(employee_window).alias("version_no"),
            col("batch_no").alias("from_batch_no"),
            lead("batch_no").over(employee_window).alias("to_batch_no"),
        )
    )


def reconcile_register(staged: DataFrame, register: DataFrame) -> DataFrame:
    """Return the discrepancies between the register and each source's latest batch.

    Only the latest batches are validated.
    The ``finding`` is ``not_registered``, ``differs``, ``quarantined`` or ``not_in_feed``.
    """
    latest_batches = materialize(
        staged.groupBy("source_id").agg(F.max("batch_no").alias("batch_no"))
    )
    validation = validate_batches(
        lookup_join_materialized(
            staged, latest_batches, BATCH_KEY, id_range_salt("row_id"), "left_semi"
        )
    )
    _, *detail_cols = typed_fields(validation.rows, validation.schema)
    delivered = (
        validation.rows.filter("employee_id IS NOT NULL")
        .groupBy(*EMPLOYEE_KEY)
        .agg(
            max_by(struct(*detail_cols), when(is_valid(), col("row_id"))).alias("valid")
        )
        .withColumn("delivered", lit(True))
    )
    registered = lookup_join_materialized(
        register,
        latest_batches.select("source_id"),
        ["source_id"],
        col("employee_id"),
        "left_semi",
    ).select(*EMPLOYEE_KEY, struct(*DETAIL_FIELDS).alias("registered"))
    finding = expr(
        """CASE WHEN registered IS NULL THEN nvl2(valid, 'not_registered', NULL)
                WHEN valid IS NULL THEN if(delivered, 'quarantined', 'not_in_feed')
                WHEN valid != registered THEN 'differs' END"""
    )
    changed_fields = when(
        col("finding") == "differs", _changed_fields("valid", "registered")
    )
    return (
        delivered.join(registered, list(EMPLOYEE_KEY), "full")
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .select(*EMPLOYEE_KEY, "finding", changed_fields.alias("changed_fields"))
    )


def _batch_window(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy("batch_no")


def _build_rosters(records: DataFrame) -> DataFrame:
    last_record = max_by(struct(*DETAIL_FIELDS), "row_id").alias("details")
    return records.groupBy(*EMPLOYEE_KEY, "batch_no").agg(last_record)


def _changed_fields(left: str, right: str) -> Column:
    """Return the comma-separated names of the fields that differ between two struct columns."""
    diff_exprs = ", ".join(
        f"if({left}.{name} <=> {right}.{name}, NULL, '{name}')"
        for name in DETAIL_FIELDS
    )
    return expr(f"concat_ws(',', {diff_exprs})")

"""Data quality gate: hold batches that look corrupt or truncated, and release the rest."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lag, when

from rostermill.employees import BATCH_KEY
from rostermill.operators.lookup import id_range_salt, lookup_join_materialized
from rostermill.plans.tables import validate_batches
from rostermill.storage.outputs import write_tables
from rostermill.storage.scratch import materialize


@dataclass(frozen=True)
class GateLimits:
    """Batch quality thresholds. A batch exactly at a threshold passes; rows are counted after deduplication."""

    max_invalid_share: float = 0.2
    min_share_of_previous: float = 0.5


def evaluate_quality_gate(
    summary: DataFrame, thresholds: GateLimits = GateLimits()
) -> DataFrame:
    """Add ``previous_rows`` and a ``decision``: ``too_many_invalid``, ``shrunk`` or ``released``."""
    # Compare integers to avoid floating-point rounding errors at thresholds such as 0.2.
    max_invalid, min_retained = (
        Fraction(share).limit_denominator(10_000)
        for share in (thresholds.max_invalid_share, thresholds.min_share_of_previous)
    )
    row_count = col("valid_rows") + col("invalid_rows")
    previous_row_count = lag(row_count).over(
        Window.partitionBy("source_id").orderBy("batch_no")
    )
    decision = (
        when(
            col("invalid_rows") * max_invalid.denominator
            > row_count * max_invalid.numerator,
            "too_many_invalid",
        )
        .when(
            row_count * min_retained.denominator
            < col("previous_rows") * min_retained.numerator,
            "shrunk",
        )
        .otherwise("released")
    )
    return summary.withColumn("previous_rows", previous_row_count).withColumn(
        "decision", decision
    )


def apply_quality_gate(
    staged: DataFrame, output_dir: str, thresholds: GateLimits = GateLimits()
) -> DataFrame:
    """Write the records of passing batches to ``released`` and the decisions for failing batches to ``held``.

    Returns the decision for every batch, with ``released_rows`` counted from the written output.
    """
    with validate_batches(staged).cached() as validation:
        decisions = materialize(
            evaluate_quality_gate(
                validation.summary.drop("total_rows", "duplicate_rows"), thresholds
            )
        )
        held_batches = decisions.filter("decision != 'released'")
        passing_records = lookup_join_materialized(
            validation.records,
            held_batches.select(*BATCH_KEY),
            BATCH_KEY,
            id_range_salt("row_id"),
            "left_anti",
        )
        released_records = write_tables(
            output_dir, released=passing_records, held=held_batches
        )["released"]
    released_counts = released_records.groupBy(*BATCH_KEY).agg(
        count("*").alias("released_rows")
    )
    return decisions.join(released_counts, list(BATCH_KEY), "left").fillna(
        0, "released_rows"
    )

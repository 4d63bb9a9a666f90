"""Data profiling for string columns: completeness, cardinality and frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
)

from rostermill.functions.dates import format_year_month
from rostermill.functions.text import strip_to_null, strip
from rostermill.operators.columns import compute_once, melt
from rostermill.operators.frequent import frequent_values
from rostermill.rules import EMAIL

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_completeness(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the null, blank and populated cells of each column per group, aggregating before unpivoting."""
    counts = (
        df.select(*keys, *(strip(name).alias(name) for name in columns))
        .groupBy(*keys)
        .agg(
            *(
                expr(f"""struct(count_if(`{name}` IS NULL) AS null_cells,
                           count_if(`{name}` = '') AS blank_cells,
                           count_if(`{name}` != '') AS present_cells) AS `{name}`""")
                for name in columns
            )
        )
    )
    return melt(counts, keys, columns).select(*keys, "column_name", "value.*")


def profile_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute exact counts, length ranges and the mode of each column's stripped values, per group."""
    frequencies = (
        melt(df, keys, columns)
        .groupBy(*keys, "column_name", strip_to_null("value").alias("value"))
        .count()
        .withColumn("cells", expr("nvl2(value, count, 0)"))
    )
    return frequencies.groupBy(*keys, "column_name").agg(
        expr("sum(cells) AS present_cells"),
        expr("count(value) AS distinct_values"),
        expr("min(length(value)) AS min_length"),
        expr("max(length(value)) AS max_length"),
        expr("min(struct(-cells, value)).value AS top_value"),
        expr("max(cells) AS top_count"),
    )


def find_placeholder_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return likely placeholders: stripped values that make up about ``min_share`` or more of a column."""
    stripped = df.select(*(strip_to_null(name).alias(name) for name in columns))
    return frequent_values(stripped, min_share, tolerance=min_share / 4).selectExpr(
        "column_name AS field_name", "value AS cell_value", "rows AS estimated_rows"
    )


def build_monthly_email_sketches(staged: DataFrame) -> DataFrame:
    """Count the rows with a well-formed email and build an HLL sketch of the addresses, per month received."""
    emails = compute_once(staged, "address", strip("email")).filter(
        EMAIL.accepts(col("address"))
    )
    return emails.groupBy(format_year_month("received_at").alias("received_month")).agg(
        count("*").alias("email_rows"),
        hll_sketch_agg(lower("address"), _SKETCH_BITS).alias("sketch"),
    )


def estimate_coverage_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct email addresses."""
    # The input has one row per month, so the window needs no partitioning.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("received_month"))
    return sketches.select(
        "received_month",
        "email_rows",
        hll_sketch_estimate("sketch").alias("distinct_emails"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def estimate_coverage_between(
    sketches: DataFrame, first_month: str, last_month: str
) -> int:
    """Estimate the number of distinct email addresses in an inclusive range of ``yyyy-MM`` months."""
    sketches_in_range = sketches.filter(
        col("received_month").between(first_month, last_month)
    )
    return sketches_in_range.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[
        0
    ]

"""Deduplicate to one row per group.

Both operators use aggregations rather than window functions. Partial aggregation reduces each
task's rows before the shuffle, so a skewed group costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, max_by, min_by, struct

from rostermill.operators.columns import column

COPIES_COLUMN = "_copies"


def deduplicate(
    table: DataFrame, order: Sequence[str] = (), passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Remove duplicate rows, comparing all columns except ``order`` and ``passthrough_cols``.

    Keeps the first row by ``order``, including its ``passthrough_cols`` values. Nulls match each other
    but not empty strings. Adds ``_copies``, the number of input rows in each group.
    """
    key_cols = [
        column(name)
        for name in table.columns
        if name not in (*order, *passthrough_cols)
    ]
    # A plain column allows hash aggregation; a struct forces sort-based aggregation.
    sort_key = column(order[0]) if len(order) == 1 else struct(*order)
    first_values = [
        min_by(name, sort_key).alias(name) for name in (*order, *passthrough_cols)
    ]
    deduplicated_df = table.groupBy(*key_cols).agg(
        *first_values, count("*").alias(COPIES_COLUMN)
    )
    return deduplicated_df.select(*map(column, table.columns), COPIES_COLUMN)


def latest(table: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row by ``order`` for each combination of ``keys``."""
    value_cols = [column(name) for name in table.columns if name not in keys]
    latest_df = table.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*")

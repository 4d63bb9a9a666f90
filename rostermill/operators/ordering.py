"""Distributed ``row_number`` and ``lag`` for groups that are too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping_id,
    isnotnull,
    lag,
    max_by,
    shiftright,
    spark_partition_id,
    struct,
)

from rostermill.storage.scratch import materialize

# A 64-bit order value is split into three bit ranges: row within block, block within span, and
# span. Each window below covers only one range, which bounds its size for any set of values.
_BLOCK_BITS = 16
_SPAN_BITS = 24


def with_row_numbers(
    table: DataFrame,
    order: str,
    counted_from: DataFrame | None = None,
    **scopes: Sequence[str],
) -> DataFrame:
    """Add a consecutive, zero-based row number column per keyword, partitioned by the columns it lists.

    ``order`` is an integer column that is unique within each scope and may have gaps. All scopes
    share one shuffle, into small blocks of ``order`` values. Each block gets a leading offset row per
    scope with the count of preceding rows, and a running sum yields the row numbers. Counting rescans
    the table, so cache or materialize it, or pass a cheaper table with the same rows as ``counted_from``.
    """
    keys = list(dict.fromkeys(key for scope in scopes.values() for key in scope))
    block_col = {"_block": shiftright(order, _BLOCK_BITS)}
    # ``grouping_id`` sets one bit for each key that is excluded from the grouping set.
    grouping_ids = {
        name: sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in scope
        )
        for name, scope in scopes.items()
    }
    grouping_sets = {
        grouping_ids[name]: ["_block", *scope] for name, scope in scopes.items()
    }
    block_sizes = (
        (table if counted_from is None else counted_from)
        .withColumns(block_col)
        .groupingSets(list(grouping_sets.values()), "_block", *keys)
        .agg(grouping_id().alias("_scope"), count("*").alias("_size"))
    )

    def build_row_number(name: str) -> Column:
        increment = expr(
            f"CASE WHEN _scope IS NULL THEN 1 WHEN _scope = {grouping_ids[name]} THEN _size END"
        )
        return (
            F.sum(increment).over(
                Window.partitionBy(*scopes[name], "_block").orderBy(order)
            )
            - 1
        )

    common_keys = [
        key for key in keys if all(key in scope for scope in scopes.values())
    ]
    return (
        table.withColumns(block_col)
        .unionByName(
            _compute_block_offsets(block_sizes, ["_scope", *keys]),
            allowMissingColumns=True,
        )
        .repartition(*common_keys, "_block")
        .withColumns({name: build_row_number(name) for name in scopes})
        .filter("_scope IS NULL")
        .drop("_scope", "_block", "_size")
    )


def _compute_block_offsets(block_sizes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replace each block's ``_size`` with the total of all earlier blocks, using an offset row per span."""

    def exclusive_prefix_sum(
        counts: DataFrame, order: str, *partition_cols: str
    ) -> DataFrame:
        window = Window.partitionBy(*scope, *partition_cols).orderBy(order)
        return counts.withColumn("_size", F.sum("_size").over(window) - col("_size"))

    blocks = block_sizes.withColumn("_span", shiftright("_block", _SPAN_BITS))
    span_offsets = exclusive_prefix_sum(
        blocks.groupBy(*scope, "_span").agg(F.sum("_size").alias("_size")), "_span"
    )
    blocks_with_offsets = blocks.unionByName(span_offsets, allowMissingColumns=True)
    return (
        exclusive_prefix_sum(blocks_with_offsets, "_block", "_span")
        .filter("_block IS NOT NULL")
        .drop("_span")
    )


def with_previous_row(
    table: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str = "previous",
) -> DataFrame:
    """Add the previous row in each group as a struct column, which is null for the group's first row.

    ``order`` must be unique within a group. The table is range-partitioned so that a large group
    spans many tasks, and only the group's last row in each partition is passed on to the next.
    """
    row = struct(*table.columns)
    # Range boundaries are sampled, so materialize to keep the partitions stable across task retries.
    partitioned_df = materialize(
        table.repartitionByRange(*keys, *order).withColumns(
            {"_slice": spark_partition_id(), "_scope": struct(*keys)}
        )
    )
    cross_partition_window = Window.partitionBy("_scope").orderBy("_slice")
    boundary_rows = (
        partitioned_df.groupBy("_scope", "_slice")
        .agg(max_by(row, struct(*order)).alias("_last"))
        .select(
            "_scope",
            "_slice",
            lag("_last").over(cross_partition_window).alias("_handed_over"),
        )
        .filter(isnotnull("_handed_over"))
    )
    partition_window = Window.partitionBy("_scope", "_slice").orderBy(*order)
    return partitioned_df.join(boundary_rows, ["_scope", "_slice"], "left").select(
        *table.columns,
        coalesce(lag(row).over(partition_window), "_handed_over").alias(output_col),
    )

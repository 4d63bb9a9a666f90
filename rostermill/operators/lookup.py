"""Broadcast and salted joins that stay balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    octet_length,
    pmod,
    shiftright,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rostermill.operators.columns import column
from rostermill.session import get_broadcast_threshold
from rostermill.storage.scratch import materialize

_MAX_SALT_BUCKETS = 1 << 16
_GROUPS_PER_KEY = 1 << 10
_NEIGHBOUR_BITS = 10


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    The table is materialized eagerly; see :func:`lookup_join_materialized` for the join strategy.
    """
    return lookup_join_materialized(rows, materialize(table), on, salt, how)


def lookup_join_materialized(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Run :func:`lookup_join` on an already materialized table. ``how`` is inner or any left join.

    A table within Spark's broadcast threshold is broadcast, so ``rows`` is not shuffled. Otherwise
    the join is salted with the hash of ``salt``, which can be any expression that varies within a
    key. Table rows are replicated only for the salt values that occur, which reads ``rows`` twice.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, salt, how)


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], salt: Column, how: str
) -> DataFrame:
    """Salt and join ``rows`` to a table too large to broadcast; see :func:`lookup_join_materialized`."""
    salted_df = rows.withColumn("_salt", pmod(xxhash64(salt), lit(_MAX_SALT_BUCKETS)))
    replicated_df = (
        salted_df.select(*on, "_salt").distinct().join(table.hint("merge"), list(on))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def fan_out(rows: DataFrame, table: DataFrame, key: str, salt: Column) -> DataFrame:
    """Inner join ``rows`` to a materialized table that may have any number of rows per key.

    If the table is too large to broadcast, each key's table rows are hashed into groups and the join
    runs in two stages: first to the groups, then, in separate tasks, to their members. No single task
    produces all the output for a key that is hot on either side.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key)
    grouped_df = table.withColumn(
        "_group", pmod(xxhash64(*table.columns), lit(_GROUPS_PER_KEY))
    )
    per_group_df = materialize(
        lookup_join(rows, grouped_df.select(key, "_group").distinct(), [key], salt)
    )
    return salted_join(per_group_df, grouped_df, [key, "_group"], salt, "inner").drop(
        "_group"
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table's size is within Spark's broadcast threshold."""
    threshold = get_broadcast_threshold(table.sparkSession)
    return threshold >= 0 and compute_size_bytes(table) <= threshold


def id_range_salt(id_column: str) -> Column:
    """Return a salt shared by a range of consecutive ids, so that small groups are not split."""
    return shiftright(id_column, _NEIGHBOUR_BITS)


def compute_size_bytes(table: DataFrame) -> int:
    """Estimate the table's uncompressed size in bytes from its values."""
    return table.agg(size_bytes_agg(table)).first()[0]


def size_bytes_agg(table: DataFrame) -> Column:
    """Build the aggregate expression used by :func:`compute_size_bytes`."""
    row_bytes = lit(16 * len(table.columns)).cast("bigint")
    for field in table.schema:
        value = column(field.name)
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = to_json(value)
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            continue
        row_bytes += coalesce(octet_length(value), lit(0))
    return coalesce(F.sum(row_bytes), lit(0))

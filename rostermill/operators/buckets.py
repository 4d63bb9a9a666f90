"""Generate candidate pairs from shared signatures (the blocking step of the similarity joins)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    count,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from rostermill.operators.lookup import (
    id_range_salt,
    lookup_join,
    lookup_join_materialized,
    salted_join,
)
from rostermill.session import get_partition_count
from rostermill.storage.scratch import materialize

MAX_BUCKET_SIZE = 100

_PAIR_SALT_BUCKETS = 64


class Candidates(NamedTuple):
    """Candidate ``left``/``right`` pairs from small buckets, plus the entries of oversized buckets."""

    pairs: DataFrame
    crowded: DataFrame | None


def spread(df: DataFrame) -> DataFrame:
    """Repartition by ``id`` ahead of an explode, since the input size understates the work to come."""
    return df.repartition(get_partition_count(df.sparkSession), "id")


def pair_salt(col_name: str) -> Column:
    """Return a many-to-many join salt, with enough values to split a hot key but limit replication."""
    return pmod(xxhash64(col_name), lit(_PAIR_SALT_BUCKETS))


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate ``(left_id, right_id)`` pairs and repartition evenly for the expensive comparison."""
    unique_pairs = pairs.select("left_id", "right_id").distinct()
    return unique_pairs.repartition(
        get_partition_count(pairs.sparkSession), xxhash64("left_id", "right_id")
    )


def join_pair_columns(
    pairs: DataFrame, lookup_df: DataFrame, *col_names: str
) -> DataFrame:
    """Join columns of a materialized table to both ids of each pair, as ``left_<name>`` and ``right_<name>``.

    Each join is salted by the opposite id to handle ids that appear in a large share of the pairs.
    """
    for side, other_side in (("left", "right"), ("right", "left")):
        side_df = lookup_df.selectExpr(
            *(f"{name} AS {side}_{name}" for name in ("id", *col_names))
        )
        pairs = lookup_join_materialized(
            pairs, side_df, [f"{side}_id"], pair_salt(f"{other_side}_id")
        )
    return pairs


def collect_bucket_members(entries: DataFrame, max_bucket_size: int) -> DataFrame:
    """Collect the ``members`` of each ``bucket`` with multiple entries; null above ``max_bucket_size``.

    The rank filter only serves to detect oversized buckets. Spark applies it within each task
    before the shuffle, so a heavily skewed bucket is never collected in full.
    """
    bucket_window = Window.partitionBy("bucket")
    member = struct(*(name for name in entries.columns if name != "bucket"))
    return (
        entries.withColumn("_rank", row_number().over(bucket_window.orderBy("id")))
        .filter(f"_rank <= {max_bucket_size + 1}")
        # Most buckets have a single entry, and counting is cheaper than collecting, so filter first.
        .withColumn("_size", count("*").over(bucket_window))
        .filter("_size > 1")
        .groupBy("bucket")
        .agg(collect_list(member).alias("members"))
        .selectExpr(
            "bucket",
            f"if(size(members) <= {max_bucket_size}, members, NULL) AS members",
        )
    )


def candidate_pairs(
    entries: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> Candidates:
    """Pair entries with different ``id`` values within each ``bucket`` of at most ``max_bucket_size``.

    Pairing is quadratic in the bucket size, so all entries of larger buckets are returned as
    ``crowded`` (None if there are none) for the caller to join on a more selective, exact signature.
    """
    buckets = materialize(collect_bucket_members(entries, max_bucket_size))
    pairs = (
        buckets.selectExpr("members", "explode(members) AS left")
        .selectExpr("left", "explode(members) AS right")
        .filter("left.id < right.id")
    )
    oversized = buckets.filter("members IS NULL").select("bucket")
    if oversized.isEmpty():
        return Candidates(pairs, None)
    return Candidates(
        pairs,
        lookup_join_materialized(
            entries, oversized, ["bucket"], id_range_salt("id"), "left_semi"
        ),
    )


def oversized_bucket_pairs(oversized_entries: DataFrame) -> DataFrame:
    """Return all pairs with ``left_id < right_id`` in each ``bucket`` that no signature can split further.

    The self-join is salted to distribute each bucket across many tasks.
    """
    entries = materialize(oversized_entries.select("bucket", "id").distinct())
    left = entries.toDF("bucket", "left_id")
    right = entries.toDF("bucket", "right_id")
    pairs = salted_join(left, right, ["bucket"], pair_salt("left_id"), "inner")
    return pairs.filter("left_id < right_id").select("left_id", "right_id")


def expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs into row pairs with ``left_row_id < right_row_id``.

    ``group_pairs`` has ``left_id``, ``right_id`` and any passthrough columns; a group may be paired
    with itself. ``members`` maps each group ``id`` to its ``row_id`` values. Both joins are salted
    by row id to split large groups.
    """
    passthrough_cols = group_pairs.drop("left_id", "right_id").columns
    members_df = materialize(members.select("id", "row_id"))
    left_expanded = lookup_join(
        members_df.toDF("left_id", "one"), group_pairs, ["left_id"], pair_salt("one")
    )
    return (
        lookup_join_materialized(
            left_expanded,
            members_df.toDF("right_id", "other"),
            ["right_id"],
            pair_salt("one"),
        )
        .filter("left_id != right_id OR one < other")
        .selectExpr(
            "least(one, other) AS left_row_id",
            "greatest(one, other) AS right_row_id",
            *passthrough_cols,
        )
    )

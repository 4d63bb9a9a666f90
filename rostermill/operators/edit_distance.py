"""Exact edit-distance self-join that avoids an all-pairs comparison within each block.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one segment intact and near
its original position (Li et al., "Pass-Join", VLDB 2011). Strings that share a rare segment are
compared directly. Strings that share a frequent one are matched on their variants with up to ``k``
deletions (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007), which generates more
signatures per string but only pairs strings that are nearly equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from rostermill.operators.buckets import (
    MAX_BUCKET_SIZE,
    candidate_pairs,
    oversized_bucket_pairs,
    distinct_pairs,
    spread,
    join_pair_columns,
)
from rostermill.operators.columns import compute_once
from rostermill.storage.scratch import materialize

_ENTRY_COLUMNS = ("id", "block", "text")


def close_pairs(
    texts: DataFrame, max_edits: int, crowd_size: int | None = None
) -> DataFrame:
    """Find all pairs within a ``block`` whose ``text`` differs by at most ``max_edits`` code point edits.

    ``texts`` should be materialized and have one row per block and text, each with a unique ``id``.
    The result has ``left_id``, ``right_id``, ``block`` and ``distance``.
    """
    block_sizes = texts.groupBy("block").agg(
        expr("min(id) AS id"), expr("count(*) AS size")
    )
    non_singletons = texts.join(block_sizes.filter("size = 1"), "id", "left_anti")
    # Deletion variants multiply with each extra edit, so direct comparison pays off for larger buckets.
    crowd_size = crowd_size or MAX_BUCKET_SIZE * min(max_edits, 3) ** 2
    candidates = candidate_pairs(
        _segment_signatures(spread(non_singletons), max_edits), crowd_size
    )
    sides = ("left", "right")
    pairs = candidates.pairs.selectExpr(
        *(f"{s}.{name} AS {s}_{name}" for s in sides for name in _ENTRY_COLUMNS)
    )
    if candidates.crowded is not None:
        oversized_entries = materialize(
            spread(candidates.crowded.drop("bucket")).distinct()
        )
        deletion_candidates = candidate_pairs(
            _deletion_signatures(oversized_entries, max_edits), crowd_size
        )
        id_pairs = deletion_candidates.pairs.selectExpr(
            "left.id AS left_id", "right.id AS right_id"
        )
        if deletion_candidates.crowded is not None:
            id_pairs = id_pairs.union(
                oversized_bucket_pairs(deletion_candidates.crowded)
            )
        pairs = pairs.unionByName(
            join_pair_columns(
                distinct_pairs(id_pairs), oversized_entries, "block", "text"
            )
        )
    return (
        compute_once(
            pairs, "distance", levenshtein("left_text", "right_text", max_edits)
        )
        .filter("distance >= 0 AND left_block <=> right_block")
        .selectExpr("left_id", "right_id", "left_block AS block", "distance")
        .distinct()
    )


def _segment_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Emit a signature for each substring that could match a segment of an equal-length or shorter string."""
    num_segments = max_edits + 1
    probes = ", ".join(
        f"struct({length_diff} AS shorter, {segment_idx} AS part, {shift} AS shift)"
        for length_diff in range(num_segments)
        for segment_idx in range(num_segments)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_edits - segment_idx
    )
    target_len = "(length(text) - shorter)"
    start = f"(part * {target_len} div {num_segments})"
    end = f"((part + 1) * {target_len} div {num_segments})"
    segment = f"substring(text, {start} + shift + 1, {end} - {start})"
    return texts.selectExpr("*", f"inline(array({probes}))").selectExpr(
        f"xxhash64(block, {target_len}, part, {segment}) AS bucket", *_ENTRY_COLUMNS
    )


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Emit a signature for each variant of a string with up to ``max_edits`` characters deleted."""
    variants = texts.selectExpr("id", "block", "text AS rest", "1 AS first")
    for _ in range(max_edits):
        # Deleting past the end is a no-op. In a run of identical characters, only the first needs deleting.
        variants = (
            variants.selectExpr(
                "*", "explode(sequence(first, length(rest) + 1)) AS cut"
            )
            .filter(
                "cut = first OR substring(rest, cut, 1) != substring(rest, cut - 1, 1)"
            )
            .selectExpr(
                "id",
                "block",
                "overlay(rest PLACING '' FROM cut FOR 1) AS rest",
                "cut AS first",
            )
        )
    return variants.selectExpr("xxhash64(block, rest) AS bucket", "id")

"""Jaccard similarity self-joins for texts (as trigram sets) and for large sets."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from rostermill.operators.buckets import (
    MAX_BUCKET_SIZE,
    candidate_pairs,
    distinct_pairs,
    pair_salt,
    spread,
    join_pair_columns,
)
from rostermill.operators.columns import compute_once
from rostermill.operators.hashing import mix64
from rostermill.operators.lookup import lookup_join, lookup_join_materialized
from rostermill.storage.scratch import materialize

# For a pair exactly at the threshold: the probability of matching in a given LSH band, and in none.
_BAND_MATCH_PROBABILITY = 0.17
_FALSE_NEGATIVE_RATE = 0.005

# Hashes kept per set. Bounds the standard error of the overlap estimate at 0.016.
SKETCH_SIZE = 1000


def similar_texts(
    texts: DataFrame, threshold: float, crowd_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return text pairs whose trigram Jaccard similarity meets the threshold, with exact scores.

    ``texts`` should be materialized and have a unique ``id`` per distinct ``text``. MinHash LSH
    generates the candidates, with a false negative rate of 0.5% at the threshold and less above it.
    Texts in oversized buckets fall back to exact prefix filtering on their rarest trigrams.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    rows_per_band = max(1, round(math.log(_BAND_MATCH_PROBABILITY, threshold)))
    num_bands = math.ceil(math.log(_FALSE_NEGATIVE_RATE, 1 - threshold**rows_per_band))
    band_keys_udf = arrow_udf(
        _make_band_hasher(num_bands, rows_per_band), "array<bigint>"
    )
    hashable_texts = spread(texts.filter("length(text) >= 3"))
    bucket_entries = hashable_texts.select(
        explode(band_keys_udf("text")).alias("bucket"), "id"
    )
    candidates = candidate_pairs(bucket_entries, crowd_size)
    pairs = candidates.pairs.selectExpr("left.id AS left_id", "right.id AS right_id")
    if candidates.crowded is not None:
        fallback_sets = _build_trigram_sets(texts, candidates.crowded)
        pairs = pairs.union(
            _prefix_filter_candidates(fallback_sets, threshold, together=2)
        )
    pairs = materialize(distinct_pairs(pairs))
    trigram_sets = _build_trigram_sets(
        texts, pairs.selectExpr("explode(array(left_id, right_id)) AS id")
    )
    intersection_size = size(array_intersect("left_tokens", "right_tokens"))
    scored = compute_once(
        join_pair_columns(pairs, trigram_sets, "tokens"), "shared", intersection_size
    ).withColumn(
        "similarity", expr("shared / (size(left_tokens) + size(right_tokens) - shared)")
    )
    return scored.filter(col("similarity") >= threshold).select(
        "left_id", "right_id", "similarity"
    )


def find_overlapping_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return set pairs whose estimated Jaccard similarity, ``overlap``, meets the threshold.

    ``members`` has one row per set ``id`` and ``member``; duplicates are allowed. Each set is reduced
    to a bottom-k sketch (Broder, 1997), so comparison cost does not depend on set size. The estimate
    is exact when the union of two sets has at most ``SKETCH_SIZE`` members.
    """
    rank = row_number().over(Window.partitionBy("id").orderBy("token"))
    sketches = materialize(
        members.select("id", xxhash64("member").alias("token"))
        .distinct()
        .withColumn("rank", rank)
        .filter(f"rank <= {SKETCH_SIZE}")
        .groupBy("id")
        .agg(collect_list("token").alias("tokens"))
    )
    # Filter on the lowest Jaccard similarity two sketches can have if their estimate meets the threshold.
    pairs = _prefix_filter_candidates(sketches, threshold / (2 - threshold), together=1)
    union_sql = (
        f"slice(sort_array(array_union(left_tokens, right_tokens)), 1, {SKETCH_SIZE})"
    )
    paired = compute_once(
        join_pair_columns(distinct_pairs(pairs), sketches, "tokens"),
        "either",
        expr(union_sql),
    )
    intersection_sql = (
        "array_intersect(either, array_intersect(left_tokens, right_tokens))"
    )
    scored = compute_once(
        paired, "overlap", expr(f"size({intersection_sql}) / size(either)")
    )
    return scored.filter(col("overlap") >= threshold).select(
        "left_id", "right_id", "overlap"
    )


def _prefix_filter_candidates(
    sets: DataFrame, threshold: float, together: int
) -> DataFrame:
    """Return a superset of the pairs that meet the threshold, possibly with duplicates.

    With ``tokens`` sorted by ascending frequency, similar sets must share ``together`` tokens (1 or 2)
    in their prefixes (Xiao et al., "PPJoin", WWW 2008), so frequent tokens generate no candidates.
    """
    tokens = sets.selectExpr("id", "explode(tokens) AS token")
    tokens_with_counts = lookup_join(
        tokens, tokens.groupBy("token").count(), ["token"], col("id")
    )
    tokens_by_frequency = sort_array(collect_list(struct("count", "token")))["token"]
    sorted_sets = materialize(
        spread(tokens_with_counts)
        .groupBy("id")
        .agg(tokens_by_frequency.alias("tokens"))
    )

    def build_signatures(side: str, min_overlap_ratio: float) -> DataFrame:
        min_overlap_sql = f"ceil({min_overlap_ratio} * size(tokens) - 1e-9)"
        prefix_sql = f"slice(tokens, 1, size(tokens) - {min_overlap_sql} + {together})"
        prefix_tokens = sorted_sets.selectExpr(
            f"struct(size(tokens) AS size, id) AS {side}",
            f"{min_overlap_sql} AS must_share",
            f"{prefix_sql} AS front",
        ).selectExpr("*", "posexplode(front) AS (at, token)")
        if together == 1:
            return prefix_tokens.selectExpr(side, "token AS bucket")
        # When the minimum overlap is one token, also pair each token with itself.
        partners_sql = (
            "explode(slice(front, at + least(must_share, 2), size(front))) AS partner"
        )
        return prefix_tokens.selectExpr("*", partners_sql).selectExpr(
            side, "xxhash64(token, partner) AS bucket"
        )

    larger = build_signatures("larger", threshold)
    smaller = build_signatures("smaller", 2 * threshold / (1 + threshold))
    return (
        lookup_join_materialized(larger, smaller, ["bucket"], pair_salt("larger"))
        .filter("smaller < larger")
        .selectExpr(
            "least(smaller.id, larger.id) AS left_id",
            "greatest(smaller.id, larger.id) AS right_id",
        )
    )


def _build_trigram_sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the distinct 64-bit trigram hashes, as ``tokens``, of each text whose ``id`` is in ``ids``."""
    hashes_sql = "transform(sequence(1, length(text) - 2), at -> xxhash64(substring(text, at, 3)))"
    selected_texts = texts.join(ids.select("id").distinct(), "id", "left_semi")
    return materialize(
        selected_texts.selectExpr("id", f"array_distinct({hashes_sql}) AS tokens")
    )


def _make_band_hasher(
    num_bands: int, rows_per_band: int
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps texts to one LSH key per band of ``rows_per_band`` MinHash values."""

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        strings = [text.ljust(3) for text in texts.to_pylist()]
        trigram_counts = np.array([len(text) - 2 for text in strings])
        codepoints = np.frombuffer(
            "".join(strings).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        pos = np.arange(trigram_counts.sum()) + 2 * np.repeat(
            np.arange(len(strings)), trigram_counts
        )
        trigrams = mix64(
            codepoints[pos] << 42 | codepoints[pos + 1] << 21 | codepoints[pos + 2]
        ).astype(np.uint32)
        starts = np.cumsum(trigram_counts) - trigram_counts
        seeds = np.random.default_rng(0).integers(
            1 << 32, size=(num_bands, rows_per_band, 2), dtype=np.uint32
        )
        keys = np.zeros((num_bands, len(strings)), np.uint64)
        for band in range(num_bands):
            for multiplier, offset in seeds[band]:
                min_hashes = np.minimum.reduceat(
                    trigrams * (multiplier | 1) + offset, starts
                )
                keys[band] = mix64(keys[band] + min_hashes)
        offsets = np.arange(len(strings) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    return compute_band_keys

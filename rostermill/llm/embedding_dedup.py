"""Find near-duplicate embeddings with an epsilon grid order join.

For unit vectors, a cosine threshold is equivalent to a Euclidean distance epsilon. Vectors are
projected onto their leading principal axes, which never increases distances, and sorted by cell in
a grid of width epsilon. Spark splits the sorted sequence into intervals and generates candidate
interval pairs. Each task joins a pair by recursively bisecting the intervals, pruning any two whose
bounding boxes are more than epsilon apart.

The join is exact. Pruning efficiency depends on how much variance the leading axes explain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rostermill.llm.batches import concat_ranges, lengths_to_offsets, iter_runs
from rostermill.llm.frames import join_groups, materialize
from rostermill.llm.links import union_roots, label_components
from rostermill.session import get_partition_count

_GRID_DIMENSIONS = 12
# Fit the principal axes on at most this many leading dimensions to bound the covariance matrix size.
_FITTED_COMPONENTS = 1024
_LEAF_POINTS = 128
_INTERVALS_PER_SALT_BUCKET = 1024

_INTEGERS = pa.list_(pa.int64())
_REALS = pa.list_(pa.float64())
_POINTS_TYPE = pa.struct(
    {"ids": _INTEGERS, "copies": _INTEGERS, "units": _REALS, "coordinates": _REALS}
)
_INTERVAL_SCHEMA = pa.schema(
    {
        "interval": pa.int64(),
        "scope": pa.string(),
        "low": _REALS,
        "high": _REALS,
        "points": _POINTS_TYPE,
    }
)


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.98, interval_values: int = 1 << 17
) -> DataFrame:
    """Cluster embeddings and return one row per id: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their
    ``embedding``, in double precision, is at least ``min_cosine``. ``component_id`` is the smallest
    id in the connected component, and that row is marked ``kept``. Links are counted and contracted
    within tasks, so the full edge list is never materialized, and identical vectors are deduplicated
    before the join. ``interval_values`` controls the interval size and does not affect the result.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite value. Vectors of different lengths are not linked. Rows with a null id are
    ignored. For duplicate ids, only the last row is used, ordered by vector and then by label as a string.
    """
    vectors = materialize(_add_scope_and_digest(embeddings), "vectors")
    points = materialize(
        vectors.where(isnotnull("digest"))
        .groupBy("digest", "scope", "vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("n_rows")),
        "distinct-vectors",
    )
    # Add a tolerance so that rounding errors never prune a pair that is exactly at the threshold.
    epsilon = math.sqrt(max(2 - 2 * min_cosine, 0)) + 1e-6
    intervals = materialize(
        _build_intervals(points, epsilon, interval_values), "grid-intervals"
    )
    local_links = _candidate_interval_pairs(intervals, epsilon).mapInArrow(
        partial(_join_intervals, min_cosine, epsilon),
        "left_id bigint, right_id bigint, n_links bigint",
    )
    links = materialize(
        local_links.groupBy("left_id", "right_id").agg(
            F.sum("n_links").alias("n_links")
        ),
        "links",
    )

    degrees = links.groupBy(col("left_id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = (
        points.join(degrees, "node", "left")
        .join(label_components(links), "node", "left")
        .selectExpr(
            "digest",
            "n_rows",
            "coalesce(n_links, 0) + n_rows - 1 AS n_links",
            "coalesce(component_id, node) AS component_id",
        )
    )
    members = vectors.select("vec_id", "digest")
    invalid_rows = members.where(isnull("digest")).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        join_groups(
            members, materialize(components, "vector-components"), "digest", "vec_id"
        )
        .select(*invalid_rows.columns)
        .union(invalid_rows)
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _add_scope_and_digest(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id, then return each vector with its blocking key ``scope`` and, if valid, a 128-bit ``digest``."""
    is_valid = (
        "scope IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    digest = "named_struct('high', xxhash64(0, scope, vector), 'low', xxhash64(1, scope, vector))"
    return (
        embeddings.where(isnotnull("vec_id"))
        .selectExpr(
            "bigint(vec_id) AS vec_id",
            "concat(size(embedding), ':', string(label)) AS scope",
            "CAST(embedding AS array<double>) AS vector",
        )
        .groupBy("vec_id")
        .agg(F.max(struct("vector", "scope")).alias("last"))
        .select("vec_id", "last.*")
        .selectExpr("*", f"if({is_valid}, {digest}, NULL) AS digest")
    )


def _normalize_vectors(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``n_dims`` dimensions."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    # Scale by the largest absolute value first so that squaring cannot overflow.
    values = values / np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths)
    clipped_lengths = np.minimum(lengths, n_dims)
    normalized = np.zeros((len(lengths), n_dims))
    normalized[np.arange(n_dims) < clipped_lengths[:, None]] = values[
        concat_ranges(starts, clipped_lengths)
    ]
    return normalized


def _principal_axes(points: DataFrame) -> np.ndarray:
    """Return the leading eigenvectors of the normalized vectors' covariance matrix, as columns."""
    n_dims = min(points.agg(F.max(size("vector"))).first()[0] or 1, _FITTED_COMPONENTS)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_normalize_vectors(batch["vector"], n_dims), np.ones(len(batch))]
            )
            gram += augmented.T @ augmented
        nonzero_indices = np.flatnonzero(gram)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": gram.ravel()[nonzero_indices]}
        )

    vectors = points.select("vector").coalesce(get_partition_count(points.sparkSession))
    partial_sums = vectors.mapInArrow(compute_moments, "cell bigint, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.ravel()[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :_GRID_DIMENSIONS].copy()


def _build_intervals(
    points: DataFrame, epsilon: float, interval_values: int
) -> DataFrame:
    """Sort the points in epsilon grid order and split them into intervals with bounding boxes."""
    axes = _principal_axes(points)

    @arrow_udf("array<int>")
    def compute_cells(vectors: pa.Array) -> pa.Array:
        cells = np.floor(
            _normalize_vectors(vectors, len(axes)) @ axes / epsilon
        ).astype(np.int32)
        return pa.FixedSizeListArray.from_arrays(cells.ravel(), axes.shape[1]).cast(
            pa.list_(pa.int32())
        )

    def build_record(rows: pa.RecordBatch, n_dims: int) -> dict:
        coordinates = _normalize_vectors(rows["vector"], len(axes)) @ axes
        return {
            "interval": rows["node"][0].as_py(),
            "scope": rows["scope"][0].as_py(),
            "low": coordinates.min(axis=0),
            "high": coordinates.max(axis=0),
            "points": {
                "ids": rows["node"].to_numpy(),
                "copies": rows["n_rows"].to_numpy(),
                "units": _normalize_vectors(rows["vector"], n_dims).ravel(),
                "coordinates": coordinates.ravel(),
            },
        }

    def split_into_intervals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scope_slice in iter_runs(
                batch["scope"].dictionary_encode().indices.to_numpy()
            ):
                rows = batch[scope_slice]
                n_dims = len(batch["vector"][scope_slice.start])
                step = max(1, interval_values // n_dims)
                for start in range(0, len(rows), step):
                    yield pa.RecordBatch.from_pylist(
                        [build_record(rows[start : start + step], n_dims)],
                        _INTERVAL_SCHEMA,
                    )

    sort_keys = ("scope", "cells", "node")
    grid_points = points.select(
        "scope", "node", "n_rows", "vector", compute_cells("vector").alias("cells")
    )
    sorted_points = grid_points.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_points.mapInArrow(
        split_into_intervals, from_arrow_schema(_INTERVAL_SCHEMA)
    )


def _candidate_interval_pairs(intervals: DataFrame, epsilon: float) -> DataFrame:
    """Pair intervals whose bounding boxes are within epsilon and return their points as ``one`` and ``other``."""
    spark = intervals.sparkSession
    n_salts = 1 + intervals.count() // _INTERVALS_PER_SALT_BUCKET
    first_cell, last_cell = (
        floor(col(bound)[0] / epsilon) for bound in ("low", "high")
    )
    bounding_box = struct(first_cell.alias("cell"), "interval", "low", "high")
    # In grid order, a later match starts at most one cell past this interval's end on the first axis.
    left = intervals.select(
        "scope",
        bounding_box.alias("one"),
        explode(sequence(first_cell, last_cell + 1)).alias("cell"),
    ).withColumn("salt", explode(sequence(lit(0), lit(n_salts - 1))))
    right = intervals.select(
        "scope",
        bounding_box.alias("other"),
        first_cell.alias("cell"),
        pmod(F.hash("interval"), lit(n_salts)).alias("salt"),
    )
    gaps = "transform(one.low, (low, i) -> greatest(0D, low - other.high[i], other.low[i] - one.high[i]))"
    pairs = (
        left.join(right, ["scope", "cell", "salt"])
        .where("(one.cell, one.interval) <= (other.cell, other.interval)")
        .where(
            expr(f"aggregate({gaps}, 0D, (sum, gap) -> sum + gap * gap)") <= epsilon**2
        )
        .selectExpr("one.interval AS one_id", "other.interval AS other_id")
    )
    for side in ("one", "other"):
        points = intervals.selectExpr(f"interval AS {side}_id", f"points AS {side}")
        # Pairs are expensive to process relative to their size, so AQE must not coalesce these partitions.
        pairs = pairs.repartition(get_partition_count(spark), f"{side}_id").join(
            points.hint("merge"), f"{side}_id"
        )
    return pairs.select("one", "other")


@dataclass(frozen=True)
class _Interval:
    """The half-open range ``[start, stop)`` of a sequence of points in grid order."""

    coordinates: np.ndarray
    start: int
    stop: int

    def __len__(self) -> int:
        return self.stop - self.start

    @cached_property
    def box(self) -> tuple[np.ndarray, np.ndarray]:
        points = self.coordinates[self.start : self.stop]
        return points.min(axis=0), points.max(axis=0)

    @cached_property
    def halves(self) -> tuple[_Interval, _Interval]:
        middle = self.start + len(self) // 2
        return _Interval(self.coordinates, self.start, middle), _Interval(
            self.coordinates, middle, self.stop
        )


def _candidate_leaf_pairs(
    left: _Interval, right: _Interval, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    gaps = np.maximum(
        0, np.maximum(left.box[0] - right.box[1], right.box[0] - left.box[1])
    )
    if gaps @ gaps > epsilon**2:
        return
    if max(len(left), len(right)) <= _LEAF_POINTS:
        yield slice(left.start, left.stop), slice(right.start, right.stop)
    elif left is right:
        first, second = left.halves
        for pair in ((first, first), (first, second), (second, second)):
            yield from _candidate_leaf_pairs(*pair, epsilon)
    else:
        shorter, longer = sorted((left, right), key=len)
        for half in longer.halves:
            yield from _candidate_leaf_pairs(shorter, half, epsilon)


def _join_intervals(
    min_cosine: float, epsilon: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked point's union-find root and link count, both local to its interval pair."""
    for batch in batches:
        for left_points, right_points in zip(batch["one"], batch["other"]):
            sides = (
                [left_points]
                if left_points["ids"][0] == right_points["ids"][0]
                else [left_points, right_points]
            )
            ids, row_counts, unit_vectors, coordinates = (
                np.concatenate([side[name].values.to_numpy() for side in sides])
                for name in ("ids", "copies", "units", "coordinates")
            )
            unit_vectors = unit_vectors.reshape(len(ids), -1)
            coordinates = coordinates.reshape(len(ids), -1)
            first = _Interval(coordinates, 0, len(left_points["ids"]))
            second = (
                first
                if len(sides) == 1
                else _Interval(coordinates, first.stop, len(ids))
            )
            roots = np.arange(len(ids))
            n_links = np.zeros(len(ids), np.int64)
            for rows, columns in _candidate_leaf_pairs(first, second, epsilon):
                is_similar = unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine
                left, right = np.nonzero(
                    np.triu(is_similar, 1) if rows == columns else is_similar
                )
                left = left + rows.start
                right = right + columns.start
                np.add.at(n_links, left, row_counts[right])
                np.add.at(n_links, right, row_counts[left])
                union_roots(roots, left, right)
            linked = np.flatnonzero(n_links)
            yield pa.record_batch(
                {
                    "left_id": ids[linked],
                    "right_id": ids[roots[linked]],
                    "n_links": n_links[linked],
                }
            )

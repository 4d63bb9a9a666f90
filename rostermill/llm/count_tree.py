"""An R-tree over the count vectors of sets, used to generate candidate pairs for a similarity join.

Elements are hashed into buckets, and each set is represented by its vector of bucket counts. Within a
bucket, two sets share at most the smaller count, so the sum of the element-wise minima is an upper
bound on their overlap. The upper corners of two bounding boxes give such a bound for all their points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_FAN_OUT = 8
_MIN_GROUPS, _MAX_GROUPS = 32, 4096
_COORDINATE_BATCH_SIZE = 1 << 20


def count_vectors(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one count vector per set, given the sets' concatenated unsigned hashes and their sizes.

    With about one element per bucket, collisions hide few differences and the bound is nearly tight.
    """
    n_buckets = int(np.clip(sizes.mean(), _MIN_GROUPS, _MAX_GROUPS))
    flat_indices = np.repeat(np.arange(len(sizes)) * n_buckets, sizes) + (
        hashes % n_buckets
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_buckets)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, n_buckets)


@dataclass(frozen=True)
class _BoundingBoxes:
    """One tree level: each node's upper corner and the minimum and maximum set size in its subtree."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> _BoundingBoxes:
        child_offsets = np.arange(0, len(self.corners), _FAN_OUT)
        return _BoundingBoxes(
            np.maximum.reduceat(self.corners, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


class CountTree:
    """A packed R-tree, bulk-loaded top-down by splitting each node's points along their widest dimension."""

    def __init__(self, points: np.ndarray) -> None:
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _packing_order(points, sizes, np.arange(len(points)))
        self._levels = [
            _BoundingBoxes(points[self._order], sizes[self._order], sizes[self._order])
        ]
        while len(self._levels[-1].corners) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidates(
        self, threshold_pct: int, cluster_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the pairs of points whose overlap bound allows a Jaccard similarity of ``threshold_pct``.

        Pairs with equal ``cluster_ids`` are skipped. The caller may merge clusters by updating
        that array in place while iterating.
        """
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            level, left, right = stack.pop()
            if level == 0:
                is_cross_cluster = (
                    cluster_ids[self._order[left]] != cluster_ids[self._order[right]]
                )
                left, right = self._promising(
                    level,
                    left[is_cross_cluster],
                    right[is_cross_cluster],
                    threshold_pct,
                )
                pairs = zip(self._order[left].tolist(), self._order[right].tolist())
                yield from (
                    (i, j) for i, j in pairs if cluster_ids[i] != cluster_ids[j]
                )
            else:
                stack.extend(
                    self._child_pairs(
                        level, *self._promising(level, left, right, threshold_pct)
                    )
                )

    def _promising(
        self, level: int, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ):
        boxes = self._levels[level]
        min_overlap = -(
            -threshold_pct
            * (boxes.smallest[left] + boxes.smallest[right])
            // (100 + threshold_pct)
        )
        size_mask = np.minimum(boxes.largest[left], boxes.largest[right]) >= min_overlap
        left = left[size_mask]
        right = right[size_mask]
        min_overlap = min_overlap[size_mask]
        upper_bound = np.minimum(boxes.corners[left], boxes.corners[right]).sum(
            axis=1, dtype=np.uint32
        )
        return left[upper_bound >= min_overlap], right[upper_bound >= min_overlap]

    def _child_pairs(self, level: int, left: np.ndarray, right: np.ndarray):
        n_children, n_buckets = self._levels[level - 1].corners.shape
        left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        left, right = (left[:, None] * _FAN_OUT + left_offsets).ravel(), (
            right[:, None] * _FAN_OUT + right_offsets
        ).ravel()
        is_valid = (left <= right) & (right < n_children)
        left, right, batch_size = (
            left[is_valid],
            right[is_valid],
            _COORDINATE_BATCH_SIZE // n_buckets,
        )
        return [
            (level - 1, left[i : i + batch_size], right[i : i + batch_size])
            for i in range(0, len(left), batch_size)
        ]


def _packing_order(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    if len(indices) <= _FAN_OUT:
        return indices
    extents = np.ptp(points[indices], axis=0)
    sort_key = (
        sizes[indices]
        if np.ptp(sizes[indices]) >= extents.max()
        else points[indices, extents.argmax()]
    )
    indices = indices[np.argsort(sort_key, kind="stable")]
    capacity = _FAN_OUT
    while capacity * _FAN_OUT < len(indices):
        capacity *= _FAN_OUT
    children = (indices[i : i + capacity] for i in range(0, len(indices), capacity))
    return np.concatenate([_packing_order(points, sizes, child) for child in children])

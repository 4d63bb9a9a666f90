"""Vectorized byte-pair encoding of a batch of strings, implemented as a tree reduction.

Encodings form a monoid: joining the encodings of two strings gives the encoding of their
concatenation. A string is therefore encoded by encoding its halves and joining them, and each level
of the recursion is one vectorized step over all strings. A join re-encodes a window around the
boundary and expands the window until its outermost tokens are unchanged.

This is sufficient because a token sequence is the encoding of its bytes if and only if every adjacent
pair is the encoding of that pair's bytes: the first merge to cross a token boundary in the full
sequence would also cross it in the pair. All pairs inside the window are valid encodings, and if its
outermost tokens are unchanged, every other pair comes from one of the two halves.

Encodings are stored *in place*: each token's id is at its first byte, with -1 at its remaining bytes.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from rostermill.llm.batches import concat_ranges, lengths_to_offsets, run_starts
from rostermill.llm.words import hash_spans

# Windows are encoded in lockstep, one merge per step. Longer ones take too many steps and use a heap.
_LONG_WINDOW_BYTES = 64
_NO_MERGE = (1 << 31) - 1


class MergeTree:
    """Apply a vocabulary's BPE merges. Strings are split to ``leaf_bytes``, which does not affect output."""

    def __init__(self, ranks: Mapping[bytes, int], leaf_bytes: int = 4) -> None:
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._ranks, self._leaf_bytes = ranks, leaf_bytes
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(merges, np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE])

    def encode(self, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all strings and each string's offset into them."""
        data = np.frombuffer(b"".join([*strings, bytes(8)]), np.uint8)
        offsets = lengths_to_offsets([len(string) for string in strings])
        width = self._leaf_bytes
        leaf_starts, ends = _strided_positions(offsets, 0, width)
        encoded = self._encode_windows(
            data, leaf_starts, np.minimum(ends - leaf_starts, width)
        )
        while len((boundaries := _strided_positions(offsets, width, 2 * width))[0]):
            midpoints, ends = boundaries
            self._join(
                data,
                encoded,
                midpoints - width,
                midpoints,
                np.minimum(midpoints + width, ends),
            )
            width *= 2
        token_starts = np.flatnonzero(encoded >= 0)
        return encoded[token_starts], np.searchsorted(token_starts, offsets)

    def _join(self, data: np.ndarray, encoded: np.ndarray, *bounds: np.ndarray) -> None:
        """Join pairs of encoded halves in place, given their start, midpoint and end byte offsets."""
        token_starts = np.append(np.flatnonzero(encoded >= 0), len(encoded))
        low, mid, high = (
            np.searchsorted(token_starts, positions) for positions in bounds
        )
        first, stop = mid - 1, mid + 1
        while len(mid):
            starts = token_starts[first]
            lengths = token_starts[stop] - token_starts[first]
            last_starts = token_starts[stop - 1]
            windows = self._encode_windows(data, starts, lengths)
            offsets = lengths_to_offsets(lengths)[:-1]
            left_stable = (first == low) | (windows[offsets] == encoded[starts])
            right_stable = (stop == high) | (
                windows[offsets + last_starts - starts] == encoded[last_starts]
            )
            done = left_stable & right_stable
            encoded[concat_ranges(starts[done], lengths[done])] = windows[
                np.repeat(done, lengths)
            ]
            first = np.where(left_stable, first, np.maximum(2 * first - mid, low))
            stop = np.where(right_stable, stop, np.minimum(2 * stop - mid, high))
            low, first, mid, stop, high = (
                indices[~done] for indices in (low, first, mid, stop, high)
            )

    def _encode_windows(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Encode each window independently and concatenate the results. Duplicates are encoded once."""
        codes, unique_hashes = pd.factorize(hash_spans(data, starts, lengths))
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        sizes = lengths[unique_indices]
        text = data[concat_ranges(starts[unique_indices], sizes)]
        offsets = lengths_to_offsets(sizes)[:-1]
        encoded = np.full(len(text), -1, np.int32)
        is_short = sizes <= _LONG_WINDOW_BYTES
        self._merge_side_by_side(
            text,
            encoded,
            concat_ranges(offsets[is_short], sizes[is_short]),
            np.repeat(offsets[is_short], sizes[is_short]),
        )
        for start, stop in zip(offsets[~is_short], (offsets + sizes)[~is_short]):
            encoded[start:stop] = self._merge_with_heap(text[start:stop].tobytes())
        return encoded[concat_ranges(offsets[codes], lengths)]

    def _merge_side_by_side(
        self,
        text: np.ndarray,
        encoded: np.ndarray,
        positions: np.ndarray,
        window_ids: np.ndarray,
    ) -> None:
        """Merge the lowest-rank pair in each window, leftmost on ties, until no merges remain."""
        ids = self._byte_ids[text[positions]]
        while len(ids):
            window_starts = run_starts(window_ids)
            pair_ranks = self._merged[
                self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ]
            pair_ranks[window_starts - 1] = _NO_MERGE
            min_rank, pair_index = np.divmod(
                np.minimum.reduceat(
                    pair_ranks << 32 | np.arange(len(ids)), window_starts
                ),
                1 << 32,
            )
            can_merge = min_rank < _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(window_starts, append=len(ids)))
            encoded[positions[~is_active]] = ids[~is_active]
            ids[pair_index[can_merge]], is_active[pair_index[can_merge] + 1] = (
                min_rank[can_merge],
                False,
            )
            ids = ids[is_active]
            positions = positions[is_active]
            window_ids = window_ids[is_active]

    def _merge_with_heap(self, text: bytes) -> list[int]:
        size, get_rank = len(text), self._ranks.get
        # The token starting at byte i ends at ends[i], which is 0 once it is merged into its predecessor.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(text[i : i + 2], -1)) >= 0
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            mid = ends[start]
            if not 0 < mid < end or ends[mid] != end:
                continue
            ends[start], ends[mid], prev_starts[end] = end, 0, start
            if (
                start > 0
                and (rank := get_rank(text[prev_starts[start] : end], -1)) >= 0
            ):
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(text[start : ends[end]], -1)) >= 0:
                heapq.heappush(heap, (rank, start, ends[end]))
        return [
            get_rank(text[start:end]) if end else -1 for start, end in enumerate(ends)
        ]


def _strided_positions(
    offsets: np.ndarray, start: int, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return every ``step``-th byte position of each string from ``start``, and that string's end offset."""
    counts = np.maximum(-(-(np.diff(offsets) - start) // step), 0)
    positions = np.repeat(offsets[:-1] + start, counts) + step * concat_ranges(
        0, counts
    )
    return positions, np.repeat(offsets[1:], counts)

"""Elias-Fano encoding of sorted integers, with vectorized lookups.

Each value is split into low and high bits. The low bits are bit-packed at a fixed width. The high
part of value ``i`` sets bit ``high + i`` of a bit vector, which takes at most three bits per value.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from rostermill.llm.batches import concat_ranges, run_starts

# Chunk size small enough to stay in the CPU cache between vectorized operations.
CACHED_VALUES = 1 << 13

_HEADER_BYTES = 24


def encode_ascending(values: np.ndarray) -> np.ndarray:
    """Encode a non-decreasing sequence of non-negative integers below 2^56 as a byte array."""
    count = len(values)
    max_value = int(values[-1]) if len(values) else 0
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    lower = np.zeros(count * width // 64 + 2, "<u8")
    upper = np.zeros(count + (max_value >> width) + 2, bool)
    for start in range(0, count, CACHED_VALUES):
        chunk = values[start : start + CACHED_VALUES]
        positions = np.arange(start, start + len(chunk))
        low_bits = (chunk & (1 << width) - 1).view(np.uint64)
        word_indices = positions * width >> 6
        shifts = (positions * width & 63).view(np.uint64)
        np.add.at(lower, word_indices, low_bits << shifts)
        np.add.at(lower, word_indices + 1, low_bits >> 1 >> 63 - shifts)
        upper[(chunk >> width) + positions] = True
    header = np.array([count, width, lower.nbytes], "<i8")
    return np.concatenate(
        [header.view(np.uint8), lower.view(np.uint8), np.packbits(upper)]
    )


class EliasFano:
    """A view over an encoded sequence. The low bits, which are most of the data, are read without copying."""

    def __init__(self, data: np.ndarray) -> None:
        self._count, self._width, lower_bytes = np.frombuffer(data, "<i8", 3).tolist()
        self._mask = (1 << self._width) - 1
        self._lower = np.ndarray(
            lower_bytes - 7, "<i8", data, _HEADER_BYTES, strides=(1,)
        )
        self._upper = data[_HEADER_BYTES + lower_bytes :]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones[positions] - positions) << self._width | self._lows(
            positions
        )

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or the sequence length if there is none."""
        # Zeros in the bit vector terminate runs of equal high parts. Only the targets' runs are decoded.
        starts = self._run_starts
        high_bits = np.minimum(targets >> self._width, len(starts) - 2)
        target_runs = np.sort(high_bits)
        target_runs = target_runs[run_starts(target_runs)]
        positions = concat_ranges(
            starts[target_runs], starts[target_runs + 1] - starts[target_runs]
        )
        candidates = np.append(positions, len(self))[
            np.searchsorted(self[positions], targets)
        ]
        return np.minimum(candidates, starts[high_bits + 1])

    def _lows(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return self._lower[bit_offsets >> 3] >> (bit_offsets & 7) & self._mask

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._upper).view(bool)).astype(np.uint32)

    @cached_property
    def _run_starts(self) -> np.ndarray:
        zero_positions = np.flatnonzero(np.unpackbits(~self._upper).view(bool))
        return np.concatenate([[0], zero_positions - np.arange(len(zero_positions))])

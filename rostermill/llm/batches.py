"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices that split the array into chunks of about ``target_bytes``, keeping each text intact."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return iter_runs(np.cumsum(sizes) // target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``target_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").decode(errors="replace")


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *boundaries.tolist(), len(values)])
        )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(offsets[-1])
    indices += np.repeat(starts - offsets[:-1], lengths)
    return indices


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

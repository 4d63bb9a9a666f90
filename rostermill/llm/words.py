"""Vectorised tokenization of text batches into 64-bit hashes of words and word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from rostermill.llm.batches import concat_ranges, lengths_to_offsets
from rostermill.operators.hashing import mix64

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48
_SPAN_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Words:
    """Words as byte spans of ``data``. Text ``i`` has the words in ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Lowercase ASCII letters and split on the separators, which are replaced with spaces in ``data``."""
    translation_table = bytes.maketrans(separators, b" " * len(separators))
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    # Trailing padding makes an eight-byte read safe from any position in a word.
    data = np.frombuffer(
        b" ".join([b"", *encoded_texts, b" " * 8]).translate(translation_table.lower()),
        np.uint8,
    )
    is_space = data == ord(" ")
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    text_starts = lengths_to_offsets(
        np.fromiter(map(len, encoded_texts), np.int64, len(encoded_texts)) + 1
    )
    return Words(data, starts, ends - starts, np.searchsorted(starts, text_starts))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit hash of the full contents of each span."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        hashes[batch] = _hash_block(data, starts[batch], lengths[batch])
    return hashes


def _hash_block(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(
        first_chunks + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        next_chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_chunks)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, plus the per-text offsets.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that a short one still forms a full shingle.
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words.hashes()
    rolling_hashes = padded[: starts[-1]].copy()
    for shift in range(1, width):
        rolling_hashes *= np.uint64(0xD1342543DE82EF95)
        rolling_hashes += padded[shift : starts[-1] + shift]

    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingles = mix64(rolling_hashes[concat_ranges(starts[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

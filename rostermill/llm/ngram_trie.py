"""File-backed Elias-Fano trie that stores one shard of a trigram model.

For a trigram ``earlier, last, word`` the levels are::

    heads       last                  back-off weight of (last)
    bigrams     last > word           P(word | last)
    contexts    last > earlier        back-off weight of (earlier, last)
    trigrams    last > earlier > word P(word | earlier, last) / P(word | last)

Each level stores the child lists of its parent level's nodes. Pointers and labels are both monotonic
sequences, because each label is offset by the last stored label of the previous list. A trigram is
labelled with its word's rank among the successors of ``last``, which is much smaller than the word id.
Each value is quantized to a one-byte index into the level's codebook.
"""

from __future__ import annotations

import uuid
from itertools import batched

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem

from rostermill.llm.batches import lengths_to_offsets, run_starts
from rostermill.llm.elias_fano import CACHED_VALUES, EliasFano, encode_ascending
from rostermill.storage.paths import resolve_file_system

_CODEBOOK_SIZE = 256
_LEVELS, _SECTIONS_PER_LEVEL = 4, 4
_EMPTY_COLUMNS = np.zeros((3, 0), np.int64)


def trigram_keys(
    earlier_ids: np.ndarray, last_ids: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Stack word ids into keys, with one column per trigram and rows in trie level order."""
    return np.stack(np.broadcast_arrays(last_ids, earlier_ids, word_ids))


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct key columns and the inverse indices that map the input to them."""
    packed = keys[0]
    for ids in keys[1:]:
        if (int(packed.max(initial=0)) + 1) * (int(ids.max(initial=0)) + 1) >= 1 << 63:
            # Avoid overflow: dense ranks preserve sort order, and two fit in an int64 however large the ids are.
            packed, ids = (
                np.unique(part, return_inverse=True)[1] for part in (packed, ids)
            )
        packed = packed * (ids.max(initial=0) + 1) + ids
    order = np.argsort(packed)
    starts = run_starts(packed[order])
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    return keys.take(order[starts], axis=1), inverse


def segment_totals(
    counts: np.ndarray, segment_ids: np.ndarray, n_segments: int = 0
) -> np.ndarray:
    """Group ``counts`` by ``segment_ids`` and return two rows: each segment's sum and its size."""
    return np.array(
        [
            np.bincount(segment_ids, counts, n_segments),
            np.bincount(segment_ids, minlength=n_segments),
        ],
        np.int64,
    )


def build_trie(
    keys: np.ndarray,
    counts: np.ndarray,
    unigrams: np.ndarray,
    discount: float,
    global_bigram_counts: np.ndarray = _EMPTY_COLUMNS,
    global_head_totals: np.ndarray = _EMPTY_COLUMNS,
) -> np.ndarray:
    """Build a serialized trie from sorted, distinct keys, using interpolated Kneser-Ney smoothing.

    Bigrams use continuation counts (the number of distinct preceding words) and back off to
    ``unigrams``. If ``keys`` holds only some of a word's trigrams, corpus-wide statistics override the
    local ones: ``global_bigram_counts`` has the rows (last, word, count), and ``global_head_totals``
    has the rows (last, total, number of bigrams).
    """
    (last_ids, word_ids), inverse = distinct_keys(
        np.hstack([keys[::2], global_bigram_counts[:2]])
    )
    key_to_bigram, global_bigram_indices = np.split(inverse, [len(counts)])
    bigram_counts = np.bincount(key_to_bigram, minlength=len(word_ids))
    bigram_counts[global_bigram_indices] = global_bigram_counts[2]

    heads, inverse = np.unique(
        np.concatenate([last_ids, global_head_totals[0]]), return_inverse=True
    )
    bigram_to_head, global_head_indices = np.split(inverse, [len(word_ids)])
    head_totals = segment_totals(bigram_counts, bigram_to_head, len(heads))
    head_totals[:, global_head_indices] = global_head_totals[1:]
    bigram_probs, head_weights = _interpolate(
        bigram_counts, bigram_to_head, head_totals, unigrams[word_ids], discount
    )

    contexts, key_to_context = distinct_keys(keys[:2])
    context_totals = segment_totals(counts, key_to_context)
    lower_order_probs = bigram_probs[key_to_bigram]
    trigram_probs, context_weights = _interpolate(
        counts, key_to_context, context_totals, lower_order_probs, discount
    )

    head_starts = np.searchsorted(last_ids, heads)
    ranks = np.arange(len(word_ids)) - head_starts[bigram_to_head]
    sections = [
        *_encode_level(np.zeros(1, np.int64), heads, head_weights),
        *_encode_level(head_starts, word_ids, bigram_probs),
        *_encode_level(
            np.searchsorted(contexts[0], heads), contexts[1], context_weights
        ),
        *_encode_level(
            run_starts(key_to_context),
            ranks[key_to_bigram],
            trigram_probs / lower_order_probs,
        ),
    ]
    return np.concatenate(
        [
            np.array([len(section) for section in sections], "<i8").view(np.uint8),
            *sections,
        ]
    )


def write_trie(data: np.ndarray, uri: str) -> None:
    """Write a trie file atomically. Task retries are idempotent because they write the same bytes."""
    fs, path = resolve_file_system(uri)
    fs.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(data)
    fs.move(temp_path, path)


def open_trie(uri: str) -> Trie:
    """Memory-map a trie file, or read it in full if it is not on a local file system."""
    fs, path = resolve_file_system(uri)
    is_local = isinstance(fs, LocalFileSystem)
    with pa.memory_map(path) if is_local else fs.open_input_file(path) as file:
        return Trie(np.frombuffer(file.read_buffer(), np.uint8))


class Trie:
    def __init__(self, data: np.ndarray) -> None:
        sizes = np.frombuffer(data, "<i8", _LEVELS * _SECTIONS_PER_LEVEL)
        sections = np.split(data[sizes.nbytes :], np.cumsum(sizes)[:-1])
        self._heads, self._bigrams, self._contexts, self._trigrams = (
            _Level(*level_sections)
            for level_sections in batched(sections, _SECTIONS_PER_LEVEL)
        )

    def log_gains(self, keys: np.ndarray, unigrams: np.ndarray) -> np.ndarray:
        """Return ``log10(P(word | context) / P(word))`` for each key."""
        return np.add(*self.log_gains_by_word(keys, unigrams))

    def log_gains_by_word(
        self, keys: np.ndarray, unigrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's log10 gain in two parts: bigram over unigram, and trigram over bigram."""
        keys, input_to_key = distinct_keys(keys)
        bigrams, key_to_bigram = distinct_keys(keys[::2])
        contexts, key_to_context = distinct_keys(keys[:2])
        last_ids, bigram_to_last = np.unique(bigrams[0], return_inverse=True)

        head_nodes, _ = self._heads.find(np.zeros_like(last_ids), last_ids)
        bigram_nodes, ranks = self._bigrams.find(head_nodes[bigram_to_last], bigrams[1])
        context_nodes, _ = self._contexts.find(
            head_nodes[np.searchsorted(last_ids, contexts[0])], contexts[1]
        )
        trigram_nodes, _ = self._trigrams.find(
            context_nodes[key_to_context], ranks[key_to_bigram]
        )

        unigram_log_probs = np.log10(unigrams[bigrams[1]])
        bigram_log_probs = self._bigrams.values(
            bigram_nodes,
            unigram_log_probs + self._heads.values(head_nodes, 0.0)[bigram_to_last],
        )
        trigram_gains = self._trigrams.values(
            trigram_nodes, self._contexts.values(context_nodes, 0.0)[key_to_context]
        )
        return (bigram_log_probs - unigram_log_probs)[key_to_bigram][
            input_to_key
        ], trigram_gains[input_to_key]


class _Level:
    def __init__(
        self,
        pointers: np.ndarray,
        labels: np.ndarray,
        codes: np.ndarray,
        codebook: np.ndarray,
    ) -> None:
        self._pointers = EliasFano(pointers)
        self._labels = EliasFano(labels)
        self._codes = codes
        self._book = np.frombuffer(codebook, "<f8")

    def find(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each parent's child by label. Return its node index and sibling rank, or -1 if not found."""
        nodes, ranks = np.full((2, len(parents)), -1)
        valid_indices = np.flatnonzero((parents >= 0) & (labels >= 0))
        for indices in np.array_split(
            valid_indices, 1 + len(valid_indices) // CACHED_VALUES
        ):
            start = self._pointers[parents[indices]]
            stop = self._pointers[parents[indices] + 1]
            # The stored labels have a leading zero, so entry ``start`` is the previous list's last label.
            targets = self._labels[start] + labels[indices] + 1
            entries = np.minimum(self._labels.successors(targets), stop)
            found = self._labels[entries] == targets
            nodes[indices[found]], ranks[indices[found]] = (
                entries[found] - 1,
                (entries - start)[found] - 1,
            )
        return nodes, ranks

    def values(self, nodes: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        decoded = self._book[self._codes[nodes]] if len(self._codes) else default
        return np.where(nodes >= 0, decoded, default)


def _interpolate(
    counts: np.ndarray,
    segment_ids: np.ndarray,
    segment_stats: np.ndarray,
    lower_order_probs: np.ndarray,
    discount: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interpolated probability of each n-gram and the back-off weight of each context."""
    totals, sizes = segment_stats
    weights = discount * sizes / totals
    return (counts - discount) / totals[segment_ids] + weights[
        segment_ids
    ] * lower_order_probs, weights


def _encode_level(
    starts: np.ndarray, labels: np.ndarray, values: np.ndarray
) -> list[np.ndarray]:
    pointers = np.append(starts, len(labels))
    sizes = np.diff(pointers)
    bases = lengths_to_offsets(labels[pointers[1:][sizes > 0] - 1] + 1)[:-1]
    monotonic_labels = np.concatenate(
        [[0], np.repeat(bases, sizes[sizes > 0]) + labels + 1]
    )
    # Quantize the log values into equal-width bins, each represented by its mean.
    log_values = np.log10(values)
    log_min, log_range = (
        (log_values.min(), np.ptp(log_values)) if len(log_values) else (0, 0)
    )
    codes = (
        ((log_values - log_min) * ((_CODEBOOK_SIZE - 1) / max(log_range, 1e-12)))
        .round()
        .astype(np.uint8)
    )
    codebook = np.bincount(codes, log_values, _CODEBOOK_SIZE) / np.maximum(
        np.bincount(codes, minlength=_CODEBOOK_SIZE), 1
    )
    return [
        encode_ascending(pointers),
        encode_ascending(monotonic_labels),
        codes,
        codebook.astype("<f8").view(np.uint8),
    ]

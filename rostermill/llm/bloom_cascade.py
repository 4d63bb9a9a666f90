"""A Bloom filter cascade that gives exact membership tests for keys in a known universe.

The first level stores the member keys. The second stores the first level's false positives from the
universe, the third stores the members that pass the second, and so on until no false positives
remain. The first level that rejects a key determines whether it is a member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from rostermill.llm.frames import materialize
from rostermill.operators.hashing import mix64

# Each probe halves the false positive rate. With four, level n + 2 holds about 1/16 of level n's keys.
_LATER_LEVEL_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level: a broadcast bit array of 64-bit words and its hashing parameters."""

    words: Broadcast
    probes: int
    seed: int

    def passes(self, keys: pa.Array) -> np.ndarray:
        words = self.words.value
        might_contain = np.ones(len(keys), bool)
        for word_index, bit_mask in _probe_positions(
            keys, self.seed, self.probes, len(words)
        ):
            might_contain &= words[word_index] & bit_mask != 0
        return might_contain


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return whether each key is a member. False positives occur only for keys outside the universe."""
        encoded = keys.dictionary_encode()
        is_member = np.zeros(len(encoded.dictionary), bool)
        pending_indices = np.arange(len(is_member))
        for level in self.levels:
            pending_indices = pending_indices[
                level.passes(encoded.dictionary.take(pending_indices))
            ]
            is_member[pending_indices] = ~is_member[pending_indices]
        return is_member[encoded.indices.to_numpy()]


def first_level_probes(n_members: int, n_universe: int) -> int:
    """Return a probe count at which the first level has fewer false positives than member keys."""
    return (n_universe // max(n_members, 1)).bit_length() + 1


def estimate_cascade_bytes(n_members: int, probes: int) -> int:
    """Return a conservative size estimate for a cascade whose first level uses ``probes`` probes."""
    return 8 * _word_count(n_members, probes + 2 * _LATER_LEVEL_PROBES)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, probes: int
) -> BloomCascade:
    """Build a cascade from a materialized table of distinct ``key`` strings, exact over ``universe_df``.

    The universe is scanned once, and only the keys that pass the first level are shuffled.
    """
    levels = []
    include_df = members_df
    exclude_df = universe_df
    while n_keys := include_df.count():
        level = _build_filter(
            include_df,
            n_keys,
            _LATER_LEVEL_PROBES if levels else probes,
            seed=len(levels),
        )
        false_positives_df = exclude_df.select("key").mapInArrow(
            partial(_filter_keys, level), "key string"
        )
        if not levels:
            false_positives_df = false_positives_df.distinct().join(
                members_df, "key", "anti"
            )
        levels.append(level)
        include_df, exclude_df = (
            materialize(false_positives_df, "false-positives"),
            include_df,
        )
    return BloomCascade(tuple(levels))


def _word_count(n_keys: int, probes: int) -> int:
    return math.ceil(n_keys * probes / math.log(2) / 64)


def _build_filter(keys: DataFrame, n_keys: int, probes: int, seed: int) -> BloomFilter:
    n_words = _word_count(n_keys, probes)

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_index, bit_mask in _probe_positions(
                batch["key"], seed, probes, n_words
            ):
                yield pa.record_batch({"index": word_index, "bits": bit_mask})

    bits_df = keys.select("key").mapInArrow(
        compute_bit_masks, "index bigint, bits bigint"
    )
    nonzero_words = bits_df.groupBy("index").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["index"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(keys.sparkSession.sparkContext.broadcast(words), probes, seed)


def _filter_keys(
    level: BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"].unique()
        yield pa.record_batch({"key": keys.filter(level.passes(keys))})


def _probe_positions(
    keys: pa.Array, seed: int, probes: int, n_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and bit mask of every key, once per probe."""
    hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(key, seed)
            for key in keys.cast("binary").to_pylist()
        ],
        np.uint64,
    )
    for probe in range(probes):
        position = (mix64(hashes + np.uint64(probe)) % np.uint64(64 * n_words)).view(
            np.int64
        )
        yield position >> 6, 1 << (position & 63)

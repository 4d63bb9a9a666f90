"""Encode text to token ids with a byte-level BPE vocabulary, and decode ids back to bytes.

Merges never span two matches of the split pattern, so the encodings of adjacent matches are simply
concatenated. Within a match, encodings are joined as described in :mod:`~rostermill.llm.bpe_tree`.
Decoding likewise splits a list of ids in half recursively and concatenates the resulting bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rostermill.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    iter_strings,
    slice_by_bytes,
)
from rostermill.llm.bpe_tree import MergeTree
from rostermill.llm.frames import text_or_empty

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each task caches encodings for about this many bytes of matched text.
_CACHE_BYTES = 2 << 20
_TEXT_BATCH_BYTES = 1 << 20
_MATCH_BATCH_SIZE = 1 << 17
_DECODE_BATCH_SIZE = 4096


def read_ranks(
    filename: str = "byte_bpe_50k.tiktoken", folder: str | None = None
) -> dict[bytes, int]:
    """Read a vocabulary file of base64 tokens and their ranks. ``folder`` defaults to ``TOKENIZER_DIR``."""
    lines = (
        Path(folder or os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def encode_texts(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    verify: bool = False,
) -> DataFrame:
    """Add ``token_ids``, the encoding of each ``text`` without special tokens.

    Null or empty text yields an empty list. ``verify`` decodes every list in the same pass and fails
    the job if a text does not round-trip, e.g. when the pattern skips characters. No shuffle is needed,
    and the vocabulary is broadcast because its size is independent of the corpus.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    broadcast_ranks = docs_df.sparkSession.sparkContext.broadcast(dict(ranks))

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(broadcast_ranks.value, pattern)
        id_to_token = _tokens_by_id(broadcast_ranks.value)
        for batch in batches:
            for row_slice in slice_by_bytes(batch, _TEXT_BATCH_BYTES):
                encoded = encoder.encode(texts := list(iter_strings(batch[row_slice])))
                if (
                    verify
                    and [_join_tokens(id_to_token, ids).decode() for ids in encoded]
                    != texts
                ):
                    raise ValueError(
                        "Decoding a text's ids does not give the text back."
                    )
                yield to_list_array(
                    np.concatenate(encoded),
                    lengths_to_offsets([len(ids) for ids in encoded]),
                )

    return docs_df.withColumn("token_ids", encode(text_or_empty()))


def decode_ids(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes represented by each list of ``token_ids``.

    The result is null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    tokens = _tokens_by_id(ranks)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        (tokens, np.not_equal(tokens, None))
    )

    def decode_list(id_list: pa.ListScalar) -> bytes | None:
        if not id_list.is_valid or id_list.values.null_count:
            return None
        (id_to_token, in_vocab), ids = broadcast_vocab.value, id_list.values.to_numpy()
        is_valid = ((ids >= 0) & (ids < len(id_to_token))).all() and in_vocab[ids].all()
        return _join_tokens(id_to_token, ids) if is_valid else None

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(map(decode_list, id_lists), pa.binary(), size=len(id_lists))

    return df.withColumn("decoded", decode("token_ids"))


def _tokens_by_id(ranks: Mapping[bytes, int]) -> np.ndarray:
    id_to_token = np.full(max(ranks.values()) + 1, None, object)
    id_to_token[list(ranks.values())] = np.array(list(ranks), object)
    return id_to_token


def _join_tokens(id_to_token: np.ndarray, ids: np.ndarray) -> bytes:
    if len(ids) <= _DECODE_BATCH_SIZE:
        return b"".join(id_to_token[ids].tolist())
    mid = len(ids) // 2
    return _join_tokens(id_to_token, ids[:mid]) + _join_tokens(id_to_token, ids[mid:])


class Encoder:
    """Per-task BPE encoder. Caches the token ids of each pattern match, since most matches repeat."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._tree = MergeTree(ranks)
        self._packed: dict[str, bytes] = {}
        self._remembered_bytes = 0

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text. Matches in very long texts are encoded in chunks."""
        short_text_matches = [
            self._pattern.findall(text)
            for text in texts
            if len(text) <= _TEXT_BATCH_BYTES
        ]
        short_text_ids = iter(self._encode_matches(short_text_matches))

        def encode_in_chunks(text: str) -> np.ndarray:
            chunks = batched(
                (match[0] for match in self._pattern.finditer(text)), _MATCH_BATCH_SIZE
            )
            return np.concatenate(
                [self._encode_matches([chunk])[0] for chunk in chunks]
            )

        return [
            (
                next(short_text_ids)
                if len(text) <= _TEXT_BATCH_BYTES
                else encode_in_chunks(text)
            )
            for text in texts
        ]

    def _encode_matches(self, match_lists: list[Sequence[str]]) -> list[np.ndarray]:
        if self._remembered_bytes > _CACHE_BYTES:
            self._packed, self._remembered_bytes = {}, 0
        cache_misses = {
            match: match.encode()
            for match in set(chain.from_iterable(match_lists))
            if match not in self._packed
        }
        ids, offsets = self._tree.encode(list(cache_misses.values()))
        packed_ids = ids.tobytes()
        for (match, match_bytes), (start, stop) in zip(
            cache_misses.items(), pairwise((offsets * ids.itemsize).tolist())
        ):
            # A match found in the vocabulary is a single token, even if no merge sequence produces it.
            rank = self._ranks.get(match_bytes)
            self._packed[match] = (
                packed_ids[start:stop] if rank is None else np.int32(rank).tobytes()
            )
            self._remembered_bytes += len(match_bytes)
        return [
            np.frombuffer(b"".join(map(self._packed.__getitem__, matches)), np.int32)
            for matches in match_lists
        ]

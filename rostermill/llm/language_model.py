"""Score texts with a trigram language model that is stored as sharded Elias-Fano tries.

Texts are split on ASCII whitespace, A-Z is lower-cased, and one end token is appended. Every trigram
in the training texts is counted, with no pruning. Trigrams are sharded by the last word of their
context. Scoring routes each token to its shard and sums the results, so no task ever loads the full
model.

To handle skew, a word that is too frequent for one shard is salted across several: its trigrams by the
preceding word, and its bigrams by the following word. Its bigram counts are aggregated across those
shards before smoothing, and the token that follows it is looked up in one shard per n-gram order, so
sharding does not affect the model.

Within n-grams, words that occur only once share a single rare-word class, which is how the model learns
to handle out-of-vocabulary words. Every other word gets its own id; the vocabulary size is not capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, zeroifnull

from rostermill.llm.batches import (
    to_list_array,
    concat_ranges,
    split_batches,
    run_starts,
    iter_runs,
)
from rostermill.llm.frames import select_unique_texts, materialize
from rostermill.llm.ngram_trie import (
    build_trie,
    distinct_keys,
    segment_totals,
    open_trie,
    trigram_keys,
    write_trie,
)
from rostermill.llm.words import split_words
from rostermill.operators.hashing import mix64
from rostermill.session import get_partition_count
from rostermill.storage.paths import resolve_file_system
from rostermill.storage.scratch import new_scratch_folder

_END_TOKEN_ID = 0
_MIN_SHARDS = 64
_TEXT_BATCH_BYTES = 4 << 20
_KEY_BATCH_SIZE = 1 << 20
_PAYLOAD_SCHEMA = "shard int, n_keys int, data binary"
_TRIGRAMS, _PAIRS, _HEADS = range(3)


@dataclass(frozen=True)
class _Vocabulary:
    """The frequent words, which tasks load from the table at ``uri``. The rare-word class has the last id."""

    uri: str
    n_tokens: int
    n_words: int
    n_shards: int
    shard_tokens: int

    def index(self) -> pd.Index:
        """Return the word hashes, ordered by word id."""
        return pd.Index(_load_vocabulary(self)[0])

    def counts(self) -> np.ndarray:
        """Return the occurrence count of each id, including the rare-word class."""
        return _load_vocabulary(self)[1]

    def unigrams(self) -> np.ndarray:
        """Return add-one smoothed probabilities by id. The rare-word class also covers unknown words."""
        smoothed = self.counts() + 1.0
        smoothed[-1] += self.n_words - (len(smoothed) - 1)
        return smoothed / (self.n_tokens + self.n_words + 1)

    def spread(self, last_ids: np.ndarray) -> np.ndarray:
        """Return the number of shards that each context word's n-grams are salted across."""
        return np.minimum(
            self.counts()[last_ids] * 8 // self.shard_tokens + 1, self.n_shards
        )

    def nth_shards(self, last_ids: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
        return ((_hash_ids(last_ids) + salts) % self.n_shards).astype(
            np.min_scalar_type(self.n_shards)
        )

    def shards(self, last_ids: np.ndarray, neighbour_ids: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard. Pass the preceding words for trigrams, the following words for bigrams."""
        return self.nth_shards(
            last_ids, _hash_ids(neighbour_ids) % self.spread(last_ids)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a mask of the shards that have a trie in ``folder``, plus the rare-word counts."""

    folder: str
    filled_shards: np.ndarray
    lexicon: _Vocabulary
    rare_words: DataFrame

    @property
    def n_tokens(self) -> int:
        return self.lexicon.n_tokens


def train_language_model(
    docs: DataFrame, discount: float = 0.9, shard_tokens: int = 1 << 21
) -> LanguageModel:
    """Train on all texts, writing roughly one trie per ``shard_tokens`` tokens to scratch storage.

    Duplicate rows are counted every time they occur, and a null text is a single end token. Empty
    input gives an empty vocabulary and a probability of one for every token. Each worker holds the
    hashes and counts of all words that occur more than once in memory.
    """
    if not 0 < discount < 1:
        raise ValueError("The discount must lie between 0 and 1.")
    texts = docs.select(col("text").cast("string"))
    partial_counts = texts.mapInArrow(_count_words, "word bigint, n bigint")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary"
    )

    n_tokens, n_words = word_counts.agg(zeroifnull(F.sum("n")), count("*")).first()
    folder = new_scratch_folder(docs.sparkSession, "language-model")
    n_shards = max(_MIN_SHARDS, -(-n_tokens // shard_tokens))
    vocab = _Vocabulary(f"{folder}/lexicon", n_tokens, n_words, n_shards, shard_tokens)
    word_counts.where("n > 1").write.parquet(vocab.uri, compression="zstd")

    trigrams = texts.mapInArrow(partial(_count_trigrams, vocab, False), _PAYLOAD_SCHEMA)
    payloads = trigrams.withColumn("kind", lit(_TRIGRAMS)).unionByName(
        _global_bigram_counts(texts, vocab)
    )
    written_shards = _partition_by_shard(payloads, vocab).mapInArrow(
        partial(_write_shard, vocab, discount, folder), "shard int"
    )
    has_trie = np.zeros(vocab.n_shards, bool)
    has_trie[
        materialize(written_shards, "written-shards").toArrow()["shard"].to_numpy()
    ] = True
    return LanguageModel(folder, has_trie, vocab, word_counts.where("n = 1"))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per id.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the
    same under an add-one smoothed unigram model. ``n_known`` counts the tokens seen in training. A
    null or blank text is a single end token. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the text that sorts last.
    """
    texts = select_unique_texts(docs)
    vocab = model.lexicon
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, rare array<bigint>"
    frequent_scores = materialize(
        texts.mapInArrow(partial(_sum_frequent_word_scores, vocab), schema),
        "unigram-totals",
    )
    rare_scores = (
        frequent_scores.select("doc_id", explode("rare").alias("word"))
        .join(model.rare_words, "word")
        .selectExpr("doc_id", "1L AS n_known", "log10(n + 1) AS log_counts")
    )
    # Any task can open any trie, so the rebalance is free to split a skewed shard across partitions.
    gains = (
        texts.mapInArrow(partial(_build_score_requests, vocab), _PAYLOAD_SCHEMA)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_score_requests, vocab, model.folder, model.filled_shards),
            "doc_id bigint, gain double",
        )
    )
    partial_scores = (
        frequent_scores.drop("rare")
        .unionByName(rare_scores, True)
        .unionByName(gains, True)
    )
    totals = partial_scores.groupBy("doc_id").agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("n_tokens", "n_known", "log_counts", "gain")
        )
    )
    base_score = (
        col("log_counts")
        - col("n_tokens") * np.log10(vocab.n_tokens + vocab.n_words + 1).item()
    )
    score = base_score + col("gain")
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _partition_by_shard(payloads: DataFrame, vocab: _Vocabulary) -> DataFrame:
    n_partitions = min(vocab.n_shards, get_partition_count(payloads.sparkSession))
    return payloads.repartitionById(n_partitions, "shard").sortWithinPartitions("shard")


def _global_bigram_counts(texts: DataFrame, vocab: _Vocabulary) -> DataFrame:
    """Compute corpus-wide bigram counts and context totals for salted words, keyed by target shard."""
    trigrams = texts.mapInArrow(partial(_count_trigrams, vocab, True), _PAYLOAD_SCHEMA)
    partial_counts = _partition_by_shard(trigrams, vocab).mapInArrow(
        partial(_count_continuations, vocab), _PAYLOAD_SCHEMA
    )
    totals = _partition_by_shard(partial_counts, vocab).mapInArrow(
        partial(_sum_bigram_counts, vocab), f"{_PAYLOAD_SCHEMA}, kind int"
    )
    materialized = materialize(totals, "whole-bigrams")
    head_totals = _partition_by_shard(
        materialized.where(col("kind") == _HEADS), vocab
    ).mapInArrow(partial(_sum_context_counts, vocab), _PAYLOAD_SCHEMA)
    return materialized.where(col("kind") == _PAIRS).unionByName(
        head_totals.withColumn("kind", lit(_HEADS))
    )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return (mix64(ids.view(np.uint64) + 1) >> 2).view(np.int64)


@lru_cache(maxsize=1)
def _load_vocabulary(vocab: _Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Load word hashes and counts, most frequent first. Cached per worker process and reused across tasks."""
    fs, path = resolve_file_system(vocab.uri)
    table = pa.concat_tables(
        pq.ParquetFile(file_info.path, filesystem=fs).read(use_threads=False)
        for file_info in fs.get_file_info(FileSelector(path))
        if file_info.extension == "parquet"
    )
    hashes = table["word"].to_numpy()
    counts = table["n"].to_numpy()
    order = np.lexsort([hashes, -counts])
    return hashes[order], np.append(counts[order], vocab.n_tokens - counts.sum())


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offset into it."""
    words = split_words(texts)
    hashes = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN_ID)
    return hashes, words.offsets + np.arange(len(words.offsets))


def _trigrams(index: pd.Index, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's trigram key and the text offsets. Texts are left-padded with two end tokens."""
    hashes, offsets = _hash_tokens(texts)
    ids = index.get_indexer(np.concatenate([[_END_TOKEN_ID, _END_TOKEN_ID], hashes]))
    ids[ids < 0] = len(index)
    earlier_ids = ids[:-2].copy()
    earlier_ids[offsets[:-1]] = ids[0]
    return trigram_keys(earlier_ids, ids[1:-1], ids[2:]), offsets


def _trie_uri(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07}.trie"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 2 * _TEXT_BATCH_BYTES):
        words, counts = np.unique(_hash_tokens(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"word": words, "n": counts})


def _count_trigrams(
    vocab: _Vocabulary, salted_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = vocab.index()
    for batch in split_batches(batches, _TEXT_BATCH_BYTES):
        keys = _trigrams(index, batch["text"])[0]
        keys, inverse = distinct_keys(
            keys[:, vocab.spread(keys[0]) > 1] if salted_only else keys
        )
        yield _pack_payloads(
            vocab.shards(*keys[:2]), np.vstack([keys, np.bincount(inverse)])
        )


def _count_continuations(
    vocab: _Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each bigram's distinct preceding words per shard. Shards are disjoint, so the counts are additive."""
    for shard, chunks in _portions(batches):
        trigram_counts = np.zeros((4, 0), np.int64)
        for chunk in chunks:
            trigram_counts = _merge_counts(trigram_counts, _unpack_payloads(chunk, 4))
        bigrams, inverse = distinct_keys(trigram_counts[[0, 2]])
        counts = np.bincount(inverse)
        yield _pack_payloads(
            vocab.shards(*bigrams),
            np.vstack([bigrams, counts, np.full_like(counts, shard)]),
        )


def _sum_bigram_counts(
    vocab: _Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each bigram's global count to its own and all contributing shards, plus subtotals by first word."""
    for shard, chunks in _portions(batches):
        partial_counts = np.hstack([_unpack_payloads(chunk, 4) for chunk in chunks])
        bigrams, inverse = distinct_keys(partial_counts[:2])
        global_counts = np.vstack(
            [bigrams, np.bincount(inverse, partial_counts[2]).astype(np.int64)]
        )
        last_ids, bigram_to_last = np.unique(bigrams[0], return_inverse=True)
        from_other_shard = partial_counts[3] != shard
        for kind, shards, values in (
            (_PAIRS, np.full_like(global_counts[2], shard), global_counts),
            (
                _PAIRS,
                partial_counts[3, from_other_shard],
                global_counts[:, inverse[from_other_shard]],
            ),
            (
                _HEADS,
                vocab.nth_shards(last_ids, 0),
                np.vstack([last_ids, segment_totals(global_counts[2], bigram_to_last)]),
            ),
        ):
            payloads = _pack_payloads(shards, values)
            yield payloads.append_column(
                "kind", pa.array(np.full(len(payloads), kind, np.int32))
            )


def _sum_context_counts(
    vocab: _Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each salted word's totals and replicate them to all its shards, since any may score an unseen bigram."""
    for _, chunks in _portions(batches):
        subtotals = np.hstack([_unpack_payloads(chunk, 3) for chunk in chunks])
        last_ids, inverse = np.unique(subtotals[0], return_inverse=True)
        totals = [np.bincount(inverse, row).astype(np.int64) for row in subtotals[1:]]
        shard_counts = vocab.spread(last_ids)
        replicas = np.repeat([last_ids, *totals], shard_counts, axis=1)
        yield _pack_payloads(
            vocab.nth_shards(replicas[0], concat_ranges(0, shard_counts)), replicas
        )


def _pack_payloads(shards: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Group the columns of ``values`` by shard and compress them into one payload row per shard."""
    order = np.argsort(shards, kind="stable")
    shards, values, codec = shards[order], values.take(order, axis=1), pa.Codec("zstd")
    # Byte shuffle: group bytes by significance so the unused high bytes compress to almost nothing.
    byte_planes = values.view(np.uint8).reshape(*values.shape, 8).transpose(2, 0, 1)
    data = [
        codec.compress(byte_planes[:, :, run].ravel(), asbytes=True)
        for run in iter_runs(shards)
    ]
    starts = run_starts(shards)
    return pa.record_batch(
        {
            "shard": shards[starts].astype(np.int32),
            "n_keys": np.diff(starts, append=len(shards)).astype(np.int32),
            "data": pa.array(data, pa.binary()),
        }
    )


def _unpack_payloads(payloads: pa.RecordBatch, n_fields: int) -> np.ndarray:
    """Decode the output of :func:`_pack_payloads` into an array with ``n_fields`` rows and one column per key."""
    codec = pa.Codec("zstd")
    byte_planes = [np.zeros((8, n_fields, 0), np.uint8)]
    for n_keys, data in zip(payloads["n_keys"].to_pylist(), payloads["data"]):
        decompressed = codec.decompress(data.as_buffer(), 8 * n_fields * n_keys)
        byte_planes.append(
            np.frombuffer(decompressed, np.uint8).reshape(8, n_fields, n_keys)
        )
    return np.stack(list(np.concatenate(byte_planes, axis=2)), axis=2).view(np.int64)[
        :, :, 0
    ]


def _merge_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two arrays into sorted, distinct keys, summing the counts stored in the last row."""
    combined = np.hstack([left, right])
    keys, inverse = distinct_keys(combined[:-1])
    return np.vstack([keys, np.bincount(inverse, combined[-1]).astype(np.int64)])


def _portions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows by shard, in chunks with a bounded number of keys. The input must be sorted by shard."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_rows in iter_runs(batch["shard"].to_numpy()):
                sizes = batch["n_keys"][shard_rows].to_numpy()
                yield from (
                    batch[shard_rows][rows]
                    for rows in iter_runs(np.cumsum(sizes) // _KEY_BATCH_SIZE)
                )

    return groupby(iter_chunks(), lambda chunk: chunk["shard"][0].as_py())


def _write_shard(
    vocab: _Vocabulary, discount: float, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, chunks in _portions(batches):
        trigram_counts = np.zeros((4, 0), np.int64)
        bigram_counts = []
        head_totals = []
        for chunk in chunks:
            kinds = chunk["kind"].to_numpy()
            trigram_counts = _merge_counts(
                trigram_counts, _unpack_payloads(chunk.filter(kinds == _TRIGRAMS), 4)
            )
            bigram_counts.append(_unpack_payloads(chunk.filter(kinds == _PAIRS), 3))
            head_totals.append(_unpack_payloads(chunk.filter(kinds == _HEADS), 3))
        trie = build_trie(
            trigram_counts[:3],
            trigram_counts[3],
            vocab.unigrams(),
            discount,
            np.hstack(bigram_counts),
            np.hstack(head_totals),
        )
        write_trie(trie, _trie_uri(folder, shard))
        yield pa.record_batch({"shard": pa.array([shard], pa.int32())})


def _sum_frequent_word_scores(
    vocab: _Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = vocab.index()
    log_counts = np.append(np.log10(vocab.counts()[:-1] + 1), 0)
    for batch in split_batches(batches, _TEXT_BATCH_BYTES):
        hashes, offsets = _hash_tokens(batch["text"])
        ids = index.get_indexer(hashes)
        rare_indices = np.flatnonzero(ids < 0)
        rare_offsets = np.searchsorted(rare_indices, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(offsets - rare_offsets),
                "log_counts": np.add.reduceat(log_counts[ids], offsets[:-1]),
                "rare": to_list_array(hashes[rare_indices], rare_offsets),
            }
        )


def _build_score_requests(
    vocab: _Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build per-shard payloads of the trigram keys to score, each tagged with its document id."""
    index = vocab.index()
    for batch in split_batches(batches, _TEXT_BATCH_BYTES):
        keys, offsets = _trigrams(index, batch["text"])
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        trigram_shards, bigram_shards = (
            vocab.shards(keys[0], neighbour_ids) for neighbour_ids in keys[1:]
        )
        requests = np.vstack([keys, doc_ids])
        shards_differ = trigram_shards != bigram_shards
        yield _pack_payloads(
            np.append(trigram_shards, bigram_shards[shards_differ]),
            np.hstack([requests, requests[:, shards_differ]]),
        )


def _score_requests(
    vocab: _Vocabulary,
    folder: str,
    has_trie: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard, chunks in _portions(batches):
        if not has_trie[shard]:
            continue
        trie = open_trie(_trie_uri(folder, shard))
        unigrams = vocab.unigrams()
        for chunk in chunks:
            requests = _unpack_payloads(chunk, 4)
            bigram_gains, trigram_gains = trie.log_gains_by_word(requests[:3], unigrams)
            trigram_shards, bigram_shards = (
                vocab.shards(requests[0], neighbour_ids)
                for neighbour_ids in requests[1:3]
            )
            gains = bigram_gains * (bigram_shards == shard) + trigram_gains * (
                trigram_shards == shard
            )
            starts = run_starts(requests[3])
            yield pa.record_batch(
                {"doc_id": requests[3, starts], "gain": np.add.reduceat(gains, starts)}
            )

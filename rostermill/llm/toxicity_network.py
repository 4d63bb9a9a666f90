"""The toxicity classifier that runs inside tasks: its inputs, its windows and its training loop.

Each word enters the network as two vectors: an embedding of the word, and the sum of the embeddings
of its character n-grams, which carry over to inflections and compounds that training never saw.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rostermill.llm import recurrent
from rostermill.llm.batches import concat_ranges, lengths_to_offsets
from rostermill.llm.words import Words, hash_spans, shingle_sets, split_words

WINDOW, STRIDE = 32, 24

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NGRAM_BYTES = (4, 6, 7)
_EMBEDDING, _HIDDEN = 6, 12
_TELLING_FEATURES, _COMMON_WORDS = 1 << 15, 256
_TELLING_LOG_RATIOS = (1, 2)
_DECISIVE_LOG_RATIO = 3.5
# A word has many n-grams, so each starts with less weight.
_EVIDENCE_SCALE = {"word": 0.5, "gram": 0.1}
_WINDOWS_AT_ONCE, _KEYS_AT_ONCE = 1024, 1 << 19
_BATCH_TEXTS, _GUIDED_STEPS = 48, 20
_RATE, _EMBEDDING_RATE = 0.02, 0.3


class TokenizedBatch:
    """A batch of texts as overlapping windows of numbered words, and the features of those words."""

    def __init__(self, texts: pa.Array) -> None:
        numbers, offsets, distinct = _index_words(texts)
        self.word_keys = distinct.hashes()
        self.features = {
            "word": (self.word_keys, np.arange(len(self.word_keys))),
            "gram": _extract_ngrams(distinct),
        }

        # Every text has a window. The last one of a text is filled up with a word without features.
        self.n_windows = 1 + -(-np.maximum(np.diff(offsets) - WINDOW, 0) // STRIDE)
        self.first_windows = lengths_to_offsets(self.n_windows)[:-1]
        begins = np.repeat(offsets[:-1], self.n_windows) + STRIDE * concat_ranges(
            0, self.n_windows
        )
        places = begins[:, None] + np.arange(WINDOW)
        places[places >= np.repeat(offsets[1:], self.n_windows)[:, None]] = len(numbers)
        self.windows = np.append(numbers, np.int32(len(self.word_keys)))[places]

    def holders(self, chosen: np.ndarray) -> np.ndarray:
        """For each word, how many of the chosen texts hold it."""
        counts = np.zeros(len(self.word_keys) + 1, np.int32)
        for first, count in zip(self.first_windows[chosen], self.n_windows[chosen]):
            counts[self.windows[first : first + count]] += 1
        return counts[:-1]


@dataclass(frozen=True)
class Network:
    """``keys`` and ``embeddings`` have one row per known feature, for words and for n-grams."""

    keys: dict[str, np.ndarray]
    embeddings: dict[str, np.ndarray]
    weights: recurrent.Weights

    def text_logits(self, texts: pa.Array) -> np.ndarray:
        """The logit of the most toxic window of each text."""
        reading = TokenizedBatch(texts)
        inputs = _EmbeddingInputs(self, reading)
        found = _window_logits(
            self.weights, inputs.vectors(np.arange(inputs.n_words)), reading.windows
        )
        return np.maximum.reduceat(found, reading.first_windows)


def train_network(texts: pa.Array, toxic: np.ndarray, steps: int, seed: int) -> Network:
    """Fit a network to texts of both classes, as if the classes were equally frequent.

    A label belongs to a whole text, so each step learns from the window that it scores highest.
    While those scores are still random, the window with the most telling features stands in.
    """
    chosen = _deduplicate_texts(texts, toxic)
    random = np.random.default_rng(seed)
    reading = TokenizedBatch(texts.take(chosen))
    toxic = toxic[chosen]
    network = Network(
        *_init_embeddings(reading, toxic),
        recurrent.init_weights(2 * _EMBEDDING, _HIDDEN, random),
    )
    inputs = _EmbeddingInputs(network, reading)
    optimiser = recurrent.Adam(network.weights)
    classes = np.flatnonzero(~toxic), np.flatnonzero(toxic)
    targets = np.repeat(np.float32([0, 1]), _BATCH_TEXTS // 2)

    def loss_slope(logits: np.ndarray) -> np.ndarray:
        return (recurrent.sigmoid(logits) - targets) / len(targets)

    for step in range(steps):
        batch = np.concatenate(
            [random.choice(members, _BATCH_TEXTS // 2) for members in classes]
        )
        counts = reading.n_windows[batch]
        windows = reading.windows[concat_ranges(reading.first_windows[batch], counts)]
        numbers, words = pd.factorize(windows.ravel())
        windows = numbers.reshape(-1, WINDOW)
        vectors = inputs.vectors(words)
        if step < _GUIDED_STEPS:
            scores = vectors[:, ::_EMBEDDING].sum(axis=1)[windows].sum(axis=1)
        else:
            scores = _window_logits(network.weights, vectors, windows)
        ranked = np.lexsort([scores, np.repeat(np.arange(len(batch)), counts)])
        highest = windows[ranked[np.cumsum(counts) - 1]]
        by_weights, by_inputs = recurrent.compute_gradients(
            network.weights, _steps(vectors, highest), loss_slope
        )
        remaining = 1 - step / steps
        optimiser.step(by_weights, _RATE * remaining)
        inputs.descend(
            highest.ravel(),
            by_inputs.transpose(2, 0, 1) * (_EMBEDDING_RATE * remaining),
        )
    return network


class _EmbeddingInputs:
    """Which embeddings each word of a reading is made of."""

    def __init__(self, network: Network, reading: TokenizedBatch) -> None:
        self.n_words = len(reading.word_keys) + 1
        self._tables = network.embeddings
        self._lists = {}
        for kind, (keys, owners) in reading.features.items():
            rows = pd.Index(network.keys[kind]).get_indexer(keys)
            rows, owners = rows[rows >= 0], owners[rows >= 0]
            offsets = lengths_to_offsets(np.bincount(owners, minlength=self.n_words))
            self._lists[kind] = rows[np.argsort(owners, kind="stable")], offsets

    def vectors(self, words: np.ndarray) -> np.ndarray:
        vectors = np.zeros((len(words), len(self._lists), _EMBEDDING), np.float32)
        for part, kind in enumerate(self._lists):
            rows, counts = self._rows(kind, words)
            vectors[counts > 0, part] = np.add.reduceat(
                self._tables[kind][rows], lengths_to_offsets(counts)[:-1][counts > 0]
            )
        return vectors.reshape(len(words), -1)

    def descend(self, words: np.ndarray, steps: np.ndarray) -> None:
        """Subtract a step for each word's vector from the embeddings that make it up."""
        steps = steps.reshape(len(words), len(self._lists), _EMBEDDING)
        for part, kind in enumerate(self._lists):
            rows, counts = self._rows(kind, words)
            np.subtract.at(
                self._tables[kind], rows, np.repeat(steps[:, part], counts, axis=0)
            )

    def _rows(self, kind: str, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, offsets = self._lists[kind]
        counts = offsets[words + 1] - offsets[words]
        return rows[concat_ranges(offsets[words], counts)], counts


def _index_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """The number of every word, the offsets of the texts among them, and the words by number."""
    words = split_words(pc.utf8_lower(texts), _SEPARATORS)
    numbers, keys = pd.factorize(words.hashes())
    example = np.empty(len(keys), np.int32)
    example[numbers] = np.arange(len(numbers), dtype=np.int32)
    distinct = Words(
        words.data,
        words.starts[example],
        words.lengths[example],
        np.array([0, len(keys)]),
    )
    return numbers.astype(np.int32), words.offsets, distinct


def _extract_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The key of every n-gram, and the number of its word. The spaces around a word mark its two ends."""
    counts = np.maximum(words.lengths + 3 - np.array(_NGRAM_BYTES)[:, None], 0)
    keys = np.empty(counts.sum(), np.uint64)
    for size, per_word, part in zip(
        _NGRAM_BYTES, counts, np.split(keys, counts.sum(axis=1).cumsum())
    ):
        starts = concat_ranges(words.starts - 1, per_word)
        part[:] = hash_spans(words.data, starts, np.broadcast_to(size, len(starts)))
    owners = np.tile(np.arange(len(words.starts), dtype=np.int32), len(_NGRAM_BYTES))
    return keys, np.repeat(owners, counts.ravel())


def _steps(vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return vectors.take(windows.T, axis=0).transpose(0, 2, 1)


def _window_logits(
    weights: recurrent.Weights, vectors: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    groups = (
        windows[at : at + _WINDOWS_AT_ONCE]
        for at in range(0, len(windows), _WINDOWS_AT_ONCE)
    )
    return np.concatenate(
        [recurrent.compute_logits(weights, _steps(vectors, group)) for group in groups]
    )


def _deduplicate_texts(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """One text per class and smallest shingle, lest every word of a much copied text look telling."""
    shingles, offsets = shingle_sets(texts, 5)
    smallest = np.where(
        np.diff(offsets) > 0,
        np.append(shingles, np.uint64(0))[offsets[:-1]],
        np.uint64(0),
    )
    return np.sort(np.unique(smallest ^ toxic, return_index=True)[1])


def _init_embeddings(reading: TokenizedBatch, toxic: np.ndarray) -> tuple[dict, dict]:
    """The features that get an embedding, and a start from how much each favours the toxic class.

    They are the commonest words, as context, and the features that are more frequent in toxic texts
    than chance explains among so many. All others would only let the network memorise its texts. A
    second search leaves out the texts that are explained by then, so that rarer abuse stands out too.
    """
    numbered = {
        kind: (*_factorize(keys), owners)
        for kind, (keys, owners) in reading.features.items()
    }
    evidence = {
        kind: np.zeros(len(distinct)) for kind, (_, distinct, _) in numbered.items()
    }
    in_clean = reading.holders(~toxic)
    unexplained = toxic
    for least_ratio in _TELLING_LOG_RATIOS:
        in_toxic = reading.holders(unexplained)
        decisive = np.zeros(len(in_clean) + 1, bool)
        share = (in_toxic.sum() + 1) / (in_toxic.sum() + in_clean.sum() + 2)
        for kind, (numbers, distinct, owners) in numbered.items():
            counts = np.zeros((2, len(distinct)), np.int32)
            for sums, texts in zip(counts, (in_toxic, in_clean)):
                np.add.at(sums, numbers, texts[owners])
            log_ratio, surprise = _association_scores(*counts, share)
            telling = (log_ratio > least_ratio) & (surprise > np.log1p(len(distinct)))
            evidence[kind] = np.where(
                telling & (evidence[kind] == 0), log_ratio, evidence[kind]
            )
            decisive[owners[(evidence[kind] > _DECISIVE_LOG_RATIO)[numbers]]] = True
        explained = np.logical_or.reduceat(
            decisive[reading.windows].any(axis=1), reading.first_windows
        )
        unexplained = toxic & ~explained

    known, embeddings = {}, {}
    for kind, (_, distinct, _) in numbered.items():
        strongest = np.argsort(-evidence[kind], kind="stable")[:_TELLING_FEATURES]
        chosen = strongest[evidence[kind][strongest] > 0]
        if kind == "word":
            chosen = np.union1d(
                chosen, np.argsort(-in_clean, kind="stable")[:_COMMON_WORDS]
            )
        known[kind], embeddings[kind] = distinct[chosen], np.zeros(
            (len(chosen), _EMBEDDING), np.float32
        )
        embeddings[kind][:, 0] = evidence[kind][chosen] * _EVIDENCE_SCALE[kind]
    return known, embeddings


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's place among the distinct keys, and those. Blocks keep the working memory small."""
    blocks = np.array_split(keys, 1 + len(keys) // _KEYS_AT_ONCE)
    distinct = pd.Index(
        pd.unique(np.concatenate([pd.unique(block) for block in blocks]))
    )
    return (
        np.concatenate(
            [distinct.get_indexer(block).astype(np.int32) for block in blocks]
        ),
        distinct.values,
    )


def _association_scores(
    in_toxic: np.ndarray, in_clean: np.ndarray, share: float
) -> tuple[np.ndarray, np.ndarray]:
    """The smoothed log ratio of two rates, and the log likelihood ratio against an even ``share``."""
    total = np.maximum(in_toxic + in_clean, 1)
    classes = ((in_toxic, share), (in_clean, 1 - share))
    surprise = sum(
        seen * np.log(np.maximum(seen, 1) / (total * expected))
        for seen, expected in classes
    )
    return np.log((in_toxic / share + 1) / (in_clean / (1 - share) + 1)), surprise

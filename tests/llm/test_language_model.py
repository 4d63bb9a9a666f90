import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostermill.llm import queries
from rostermill.llm.elias_fano import EliasFano, encode_ascending
from rostermill.llm.language_model import score_texts, train_language_model
from rostermill.llm.ngram_trie import (
    build_trie,
    distinct_keys,
    open_trie,
    trigram_keys,
    write_trie,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_text,
    words,
)

END, RARE = " end", " rare"

# Each quantized value is off by at most one bin, and a token's score sums up to two such values.
TOKEN_TOLERANCE = 0.04


def tokenize(text):
    return [*words(text), END]


class ReferenceModel:
    """Dict-based interpolated Kneser-Ney model. Words seen at most once map to the RARE class."""

    def __init__(self, texts):
        self.counts = Counter(token for text in texts for token in tokenize(text))
        self.after = defaultdict(Counter)
        for prev2, prev1, word in (
            trigram for text in texts for trigram in self.trigrams(text)
        ):
            self.after[prev1,][word] += word not in self.after[prev2, prev1]
            self.after[prev2, prev1][word] += 1
        self.total = self.counts.total() + len(self.counts) + 1
        self.rare_mass = 2 * list(self.counts.values()).count(1) + 1

    def trigrams(self, text):
        classes = [
            END,
            END,
            *(token if self.counts[token] > 1 else RARE for token in tokenize(text)),
        ]
        return zip(classes, classes[1:], classes[2:])

    def base(self, text):
        counts = [self.counts[token] for token in tokenize(text)]
        return (
            len(counts),
            sum(map(bool, counts)),
            pytest.approx(self.base_score(text), rel=1e-10),
        )

    def base_score(self, text):
        return sum(
            math.log10((self.counts[token] + 1) / self.total)
            for token in tokenize(text)
        )

    def score(self, text):
        gains = (
            count * math.log10(self.gain(*key))
            for key, count in Counter(self.trigrams(text)).items()
        )
        return self.base_score(text) + sum(gains)

    def gain(self, prev2, prev1, word):
        prob = unigram_prob = (
            self.rare_mass if word == RARE else self.counts[word] + 1
        ) / self.total
        for successors in filter(None, (self.after[prev1,], self.after[prev2, prev1])):
            prob = (
                max(successors[word] - 0.9, 0) + 0.9 * len(successors) * prob
            ) / successors.total()
        return prob / unigram_prob


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 40) | st.integers(0, 2**55), max_size=80)] * 2)
def test_elias_fano_round_trips_and_finds_successors(values, targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        targets + values, np.int64
    )
    encoded = EliasFano(encode_ascending(values))
    assert (encoded[np.arange(len(encoded))] == values).all()
    assert (encoded.successors(targets) == np.searchsorted(values, targets)).all()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 3) | st.integers(0, 2**63 - 1)] * 3), max_size=40
    )
)
def test_distinct_keys_sorts_and_deduplicates_any_bit_width(trigrams):
    keys = np.array(trigrams, np.int64).reshape(-1, 3).T
    distinct, inverse = distinct_keys(keys)
    assert list(map(tuple, distinct.T.tolist())) == sorted(set(trigrams))
    assert (distinct[:, inverse] == keys).all()


def test_trie_is_compact_and_probabilities_sum_to_one(tmp_path):
    ids = np.random.default_rng(0).zipf(1.3, 60_000) % 900
    keys, counts = np.unique(
        trigram_keys(ids[:-2], ids[1:-1], ids[2:]), axis=1, return_counts=True
    )
    unigrams = (np.bincount(ids, minlength=1000) + 1) / (len(ids) + 1000)
    write_trie(build_trie(keys, counts, unigrams, 0.9), f"{tmp_path}/one.trie")
    assert (tmp_path / "one.trie").stat().st_size < 8 * len(counts)
    trie = open_trie(f"{tmp_path}/one.trie")
    for prev2, prev1 in [(1, 1), (2, 7), (999, 1), (1, 999), (450, 451)]:
        gains = trie.log_gains(trigram_keys(prev2, prev1, np.arange(1000)), unigrams)
        assert unigrams @ 10**gains == pytest.approx(1, abs=0.03)


def test_matches_reference_model_on_edge_case_and_typical_rows(spark):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(200), 300) for _ in range(150)),
        "never seen before",
    ]
    model = train_language_model(make_corpus(spark, texts[:120]))
    reference = ReferenceModel(texts[:120])
    docs = make_corpus(
        spark,
        [*texts, texts[20], "a rival of x", "no id"],
        [*range(len(texts)), 20, 3, None],
    )
    actual = collect_by_id(
        score_texts(docs, model), "n_tokens", "n_known", "base_score", "score"
    )
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        assert actual[doc_id][:3] == reference.base(text)
        assert actual[doc_id][3] == pytest.approx(
            reference.score(text), abs=TOKEN_TOLERANCE * actual[doc_id][0]
        )


def test_keeps_exact_counts_and_learns_word_order_with_rare_words_and_sharded_contexts(
    spark, at_scale
):
    rng = Random(1)
    phrases = [random_text(rng, 6, 400) for _ in range(60)]
    texts = [" the ".join(rng.sample(phrases, 12)) for _ in range(120)]
    shuffled_texts = [
        " ".join(rng.sample(text.split(), len(text.split()))) for text in texts[100:]
    ]
    texts[0] += " said only once"
    model = train_language_model(make_corpus(spark, texts[:100]), shard_tokens=600)
    assert model.rare_words.count() > 0
    scores_df = score_texts(make_corpus(spark, texts[100:] + shuffled_texts), model)
    actual = collect_by_id(scores_df, "n_tokens", "n_known", "base_score", "score")
    reference = ReferenceModel(texts[:100])
    for doc_id, text in enumerate(texts[100:]):
        assert actual[doc_id][:3] == reference.base(text)
        assert actual[doc_id][3] > actual[doc_id][2] > actual[doc_id + 20][3]


def test_learns_word_order_with_large_vocabulary(spark):
    texts = [" ".join(f"w{row}x{i}" for i in range(1000)) for row in range(2200)]
    model = train_language_model(make_corpus(spark, texts * 2))
    reversed_text = " ".join(reversed(texts[0].split()))
    scores = collect_by_id(
        score_texts(make_corpus(spark, [texts[0], reversed_text]), model), "score"
    )
    # Each word has a single successor with count 2, so its trigram probability is 0.55 + 0.45 * 0.1.
    assert scores[0] / 1001 == pytest.approx(math.log10(0.595), abs=TOKEN_TOLERANCE)
    assert scores[1] / 1001 == pytest.approx(
        math.log10(0.9 / 2_200_000), abs=TOKEN_TOLERANCE
    )
    assert model.rare_words.count() == 0


@pytest.mark.parametrize("shard_tokens", [24, 600])
def test_scores_are_independent_of_shard_size(spark, at_scale, shard_tokens):
    rng = Random(2)
    texts = [
        " the ".join(random_text(rng, 2, 300) for _ in range(20)) for _ in range(100)
    ]
    # A frequent word with only one distinct neighbour on each side has no n-grams in most of its shards.
    texts = [
        *["up and down"] * 200,
        *texts,
        *(f"and {random_text(rng, 1, 300)}" for _ in range(20)),
        "the new",
    ]
    model = train_language_model(
        make_corpus(spark, texts[:280]), shard_tokens=shard_tokens
    )
    scores = collect_by_id(score_texts(make_corpus(spark, texts), model), "score")
    reference = ReferenceModel(texts[:280])
    errors = [
        abs(scores[doc_id] - reference.score(text)) / len(tokenize(text))
        for doc_id, text in enumerate(texts)
    ]
    assert max(errors) < TOKEN_TOLERANCE


def test_handles_empty_inputs(spark):
    model = train_language_model(make_corpus(spark, []))
    assert collect_by_id(
        score_texts(make_corpus(spark, ["a b"]), model), "n_tokens", "n_known", "score"
    ) == {0: (3, 0, 0)}
    assert score_texts(make_corpus(spark, []), model).count() == 0


def test_query_beats_unigram_baseline_on_held_out_split(spark, sample_tables):
    texts = {row["doc_id"]: row["text"] for row in sample_tables.rows("documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )
    rows = queries.language_model_scores(spark, sample_tables.folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {reference.counts.total()}
    assert all(
        (row.n_tokens, row.n_known, row.base_score) == reference.base(texts[row.doc_id])
        for row in rows
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0

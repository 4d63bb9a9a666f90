import hashlib
from itertools import product
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rostermill.llm import queries
from rostermill.llm.bpe_tree import MergeTree
from rostermill.llm.byte_bpe import (
    SPLIT_PATTERN,
    Encoder,
    decode_ids,
    encode_texts,
    read_ranks,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
)


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def encode_directly(ranks):
    return make_reference_encoder(ranks)


def test_encoder_matches_tiktoken_on_arbitrary_text(ranks, encode_directly):
    encoder = Encoder(ranks)
    edge_case_chars = " \t\n\r\x1c\x1f\x85\xa0\u2028\u180e'stlLed0١.=é漢"

    @settings(deadline=None, database=None, max_examples=400)
    @given(st.text(edge_case_chars) | st.text(st.characters(max_codepoint=0x52F)))
    def check(text):
        assert encoder.encode([text])[0].tolist() == encode_directly(text)

    check()


@pytest.mark.parametrize("seed", range(10))
def test_merge_tree_handles_cascading_merges_at_any_leaf_size(seed):
    rng = Random(seed)
    merged_tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged_tokens, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    strings = [
        b"a" * 337,
        b"ab" * 119,
        *(bytes(rng.choices(b"ab", k=rng.randint(6, 90))) for _ in range(99)),
    ]
    expected = list(map(make_reference_encoder(ranks), map(bytes.decode, strings)))
    for leaf_bytes in (1, 3, 7, 40, 1000):
        ids, offsets = MergeTree(ranks, leaf_bytes).encode(strings)
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_round_trips_edge_case_rows(spark, ranks, encode_directly):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "same",
        "same",
        " " + "a" * 9001,
        "long text " * 120_000,
    ]
    docs = make_corpus(
        spark, texts, [None, 1, 1, *range(2, len(texts) - 1)]
    ).selectExpr("*", "0 AS token_ids")
    rows = decode_ids(encode_texts(docs, ranks), ranks).toArrow().to_pylist()
    assert len(rows) == len(texts) and set(CONFLICTING_COLUMNS) < set(rows[0])
    for row in rows:
        assert row["token_ids"] == encode_directly(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert (
        decode_ids(encode_texts(make_corpus(spark, []), ranks), ranks).collect() == []
    )


def test_verify_raises_on_lossy_split_pattern(spark, ranks):
    with pytest.raises(Exception, match="does not give the text back"):
        encode_texts(
            make_corpus(spark, ["one two"]), ranks, pattern="[a-z]+", verify=True
        ).collect()


def test_invalid_token_ids_decode_to_null(spark, ranks):
    invalid_df = spark.createDataFrame(
        [(None,), ([1, None],), ([-1],), ([50256],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode_ids(invalid_df, ranks).collect()] == [
        None
    ] * 4


def test_query_digests_match_tiktoken(spark, sample_tables, encode_directly):
    def compute_digests(text):
        ids = np.array(encode_directly(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result_df = queries.bpe_round_trip(spark, sample_tables.folder)
    expected = {
        row["doc_id"]: compute_digests(row["text"])
        for row in sample_tables.rows("documents")
    }
    assert (
        collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )

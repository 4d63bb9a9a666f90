"""Tests for the corpus pipeline. The toxic word, secret token and benchmark item are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rostermill.llm.byte_bpe import read_ranks
from rostermill.llm.frames import materialize
from tests.llm.corpora import random_text

BENCHMARK_ITEM = "which of the seven lanterns along the old harbour wall stays lit through the whole of the night"
LONG_TEXT = random_text(Random(1), 5000)
INJECTED_DOCS = {
    1000: LONG_TEXT + " zwarth zwarth",
    1001: LONG_TEXT,
    1002: LONG_TEXT + " and a little more",
    1003: f"some words {BENCHMARK_ITEM} more words",
    1004: 'so token = "0123456789abcdef0123" it is',
    1005: None,
    1006: "",
    None: "a text without an id",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rng = Random(0)
    texts = {
        i: f"{random_text(rng, 40)}{' zwarth' * (i % 4 == 0)} {random_text(rng, 30)}"
        for i in range(200)
    } | INJECTED_DOCS
    columns = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "n_chars": [len(t or "") for t in texts.values()],
    }
    columns |= dict.fromkeys(
        ["row", "toxicity", "leaks", "secrets", "token_ids"], ["extra"] * len(texts)
    )
    pq.write_table(pa.table(columns), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": range(200), "toxic": [1, 0, 0, 0] * 50}),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_changes_only_targeted_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected = {row.doc_id: row.asDict() for row in docs.collect()}
    dropped_ids_by_stage = [[*range(0, 200, 4), 1000], [1002], [1003], []]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, folder), name)
        expected = {
            doc_id: row for doc_id, row in expected.items() if doc_id not in dropped_ids
        }
        if name == "secret_scan":
            expected[1004] |= {"text": 'so [REDACTED]" it is', "n_chars": 20}
        assert (
            docs.dtypes == input_dtypes
            and {row.doc_id: row.asDict() for row in docs.collect()} == expected
        )


def test_pipeline_outputs_token_ids(spark, folder):
    tokens_by_id = {rank: token for token, rank in read_ranks().items()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert all(row.n_tokens == len(row.token_ids) for row in rows)
    texts = {
        row.doc_id: b"".join(map(tokens_by_id.get, row.token_ids)).decode()
        for row in rows
    }
    assert len(rows) == 155 and (texts[1001], texts[1004], texts[1005]) == (
        LONG_TEXT,
        'so [REDACTED]" it is',
        "",
    )


def test_each_stage_handles_empty_input(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.collect() == []

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rostermill.llm import queries, recurrent
from rostermill.llm.toxicity import score_toxicity, train_toxicity_model
from rostermill.llm.toxicity_network import STRIDE, WINDOW, TokenizedBatch
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus, random_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def add_toxic_words(rng, text, endings="aeiou"):
    """Insert two synthetic toxic words with a common stem at random positions in the text."""
    tokens = text.split()
    for _ in range(2):
        tokens.insert(
            rng.randrange(len(tokens) + 1),
            "zwarth" + "".join(rng.choices(endings, k=2)),
        )
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = [random_text(rng, rng.randrange(10, 120)) for _ in range(400)]
    texts = [
        add_toxic_words(rng, text) if i % 5 == 0 else text
        for i, text in enumerate(texts)
    ]
    texts += EDGE_CASE_TEXTS[:5]
    labels = [(i, int(i % 5 == 0 and i < 400)) for i in range(405)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    return train_toxicity_model(
        make_corpus(spark, texts),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        steps=120,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = recurrent.compute_gradients(
        weights, inputs, lambda logits: logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = recurrent.compute_logits(weights, inputs) @ logit_grads
            values[index] += 1e-7
            after = recurrent.compute_logits(weights, inputs) @ logit_grads
            assert (after - before) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


@pytest.mark.parametrize("length", [0, 1, WINDOW, WINDOW + 1, WINDOW + STRIDE, 500])
def test_windows_overlap_and_cover_every_word(length):
    windows = TokenizedBatch(
        pa.array([" ".join(f"w{i}" for i in range(length))])
    ).windows
    assert len(windows) and set(windows.ravel()) - {length} == set(range(length))
    assert (windows[:-1, STRIDE:] == windows[1:, : WINDOW - STRIDE]).all()


def test_detects_unseen_inflections_anywhere_in_text(spark, model):
    rng = Random(1)
    clean_texts = [random_text(rng, length) for length in [20] * 20 + [30_000]]
    toxic_texts = [
        f"{text} {add_toxic_words(rng, 'bo co', endings='xyq').upper()}!"
        for text in clean_texts
    ]
    scores = collect_by_id(
        score_toxicity(make_corpus(spark, clean_texts + toxic_texts), model), "toxicity"
    )
    assert [scores[doc_id] >= 0.3 for doc_id in sorted(scores)] == [False] * len(
        clean_texts
    ) + [True] * len(toxic_texts)


def test_edge_case_rows_get_low_scores(spark, model):
    docs = make_corpus(
        spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)
    ).selectExpr("*", "'old' AS toxicity")
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.toxicity < 0.3 for row in rows
    )
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_scores_are_low_without_positive_labels(spark, labels):
    docs = make_corpus(spark, ["one", "two"])
    untrained_model = train_toxicity_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert all(
        row.toxicity < 0.05 for row in score_toxicity(docs, untrained_model).collect()
    )


def test_duplicate_ids_do_not_change_model(spark):
    texts = ["so zwarth", "so mild"]
    labels_df = spark.createDataFrame([(0, 1), (1, 0)], LABELS_SCHEMA)
    baseline_probs, probs_with_duplicates = (
        train_toxicity_model(docs, labels_df, steps=5).probabilities(pa.array(texts))
        for docs in (
            make_corpus(spark, texts),
            make_corpus(spark, ["a rival", None, *texts], [0, 1, 0, 1], 1),
        )
    )
    assert (baseline_probs == probs_with_duplicates).all()


def test_query_predicts_held_out_labels(spark, sample_tables):
    results = collect_by_id(
        queries.toxicity_scores(spark, sample_tables.folder),
        "held_out",
        "score",
        "predicted",
    )
    assert len(results) == len(sample_tables.rows("documents"))
    for doc_id, (held_out, score, predicted) in results.items():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and predicted == (score >= 0.3)
    label_prediction_pairs = [
        (row["toxic"], results[row["doc_id"]][2])
        for row in sample_tables.rows("labels")
        if results[row["doc_id"]][0]
    ]
    assert (
        2 * label_prediction_pairs.count((1, 1)) / np.sum(label_prediction_pairs) >= 0.7
    )

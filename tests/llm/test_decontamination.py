"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from collections import Counter
from random import Random

import pytest

from rostermill.llm import queries
from rostermill.llm.decontamination import find_benchmark_items
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus, random_text

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market every morning and meets {} on the way. If {} turns back after {} {}, "
    "how far has {} walked by the time both are home again?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "12", "km", "Bob", "Alice", "3", "km", "Bob"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "name the capital of nowhere"),
    (3, "yes or no"),
    (4, None),
    (None, ""),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")


def test_reparameterised_items_match_only_with_consistent_substitutions(
    spark, benchmark
):
    cases = {
        ORIGINAL_QUESTION: [(1, False)],
        ORIGINAL_QUESTION.upper().replace(" ", " |\n"): [(1, False)],
        ORIGINAL_QUESTION[:75]: [(1, False)],
        ORIGINAL_QUESTION.replace("has Bob", "has Lena"): [(1, False)],
        QUESTION_TEMPLATE.format(
            "Zoë", "1,250.5", "miles", "Ravi", "Zoë", "7", "miles", "Ravi"
        ): [(1, True)],
        QUESTION_TEMPLATE.format(
            "Zoë", "5", "miles", "Ravi", "Omar", "7", "miles", "Lena"
        ): [],
        QUESTION_TEMPLATE.format(
            "Zoë", "5", "miles", "Zoë", "Zoë", "7", "miles", "Zoë"
        ): [],
        QUESTION_TEMPLATE.format(
            "Zoë", "5", "miles", "Ravi", "Zoë", "7", "hours", "Ravi"
        ): [],
        "walked by the time both are home again": [],
        "Name the capital of nowhere!": [(2, False)],
        "name the capital of": [],
        "yes or no": [],
    }
    rng = Random(0)
    texts = [
        f"{random_text(rng, 300)} {passage} {random_text(rng, 50)}" for passage in cases
    ]
    leaks_by_id = collect_by_id(
        find_benchmark_items(make_corpus(spark, texts), benchmark), "leaks"
    )
    matches = [
        [(leak.item_id, leak.reparameterised) for leak in leaks_by_id[i]]
        for i in range(len(cases))
    ]
    assert dict(zip(cases, matches)) == cases
    assert (
        leaks_by_id[0][0].matched_words
        == leaks_by_id[0][0].item_words
        == len(ORIGINAL_QUESTION.split())
    )


def test_handles_edge_case_rows(spark, benchmark, without_broadcast):
    rows = [
        *((None, text, 0) for text in EDGE_CASE_TEXTS),
        (None, ORIGINAL_QUESTION, 1),
        (5, ORIGINAL_QUESTION, 1),
        (5, ORIGINAL_QUESTION, 1),
    ]
    rows += [
        (5, "1." * 30_000, 0),
        (6, "filler " * 50_000 + ORIGINAL_QUESTION, 1),
        (7, f"{ORIGINAL_QUESTION} " * 50, 1),
    ]
    ids, texts, _ = zip(*rows)
    docs = make_corpus(spark, texts, ids)
    result_df = find_benchmark_items(docs.selectExpr("*", "1 AS leaks"), benchmark)
    assert result_df.columns == [*docs.columns, "leaks"]
    assert Counter(
        (row.doc_id, row.text, len(row.leaks)) for row in result_df.collect()
    ) == Counter(rows)


def test_handles_empty_inputs(spark, benchmark):
    assert find_benchmark_items(make_corpus(spark, []), benchmark).collect() == []
    assert collect_by_id(
        find_benchmark_items(
            make_corpus(spark, [ORIGINAL_QUESTION]), benchmark.limit(0)
        ),
        "leaks",
    ) == {0: []}


def test_query_flags_documents_containing_benchmark_items(spark, sample_tables):
    items = [row["text"] for row in sample_tables.rows("benchmark")]
    expected = {
        row["doc_id"]: any(item in row["text"] for item in items)
        for row in sample_tables.rows("documents")
    }
    assert any(expected.values())
    assert (
        collect_by_id(
            queries.benchmark_contamination(spark, sample_tables.folder), "contaminated"
        )
        == expected
    )

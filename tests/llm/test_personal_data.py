"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

import numpy as np

from rostermill.llm import queries
from rostermill.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    redact_personal_data,
    train_span_classifier,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted = "".join(
        str(digit * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        13 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(weighted)) % 10 == 0
    )


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_baseline_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((20_000, 5)) < true_reliabilities, 1, -1)
        * (rng.random((20_000, 5)) < 0.7)
    )
    estimates, soft_labels = estimate_reliabilities(
        votes, np.ones(20_000), np.full(5, 0.7)
    )
    assert np.abs(estimates - true_reliabilities).max() < 0.03
    assert np.mean((soft_labels > 0.5) == (true_labels[:, 0] > 0)) > np.mean(
        (votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)
    )


def test_classifier_separates_pii_from_hard_negatives_in_unseen_texts(spark):
    def make_examples(rng):
        number = rng.randrange(1000, 9999)
        surname = rng.choice(["Quill", "Marsh", "Oyelaran"])
        return [
            ("please call {} today", f"212-555-{number}", True),
            ("order {} has shipped", f"212-555-{number}", False),
            ("Dear {}, welcome", f"Maria {surname}", True),
            ("seen by Dr. {} today", f"Zanele {surname}", True),
            ("the {} applies", "Public License", False),
            ("we crossed the {}", f"Great {surname}", False),
            ("born on {}", f"19{number // 100}-04-12", True),
            ("released on {}", f"19{number // 100}-04-12", False),
            ("SSN: {}", f"123-45-{number}", True),
            ("IBAN {} is mine", "DE89 3704 0044 0532 0130 00", True),
            ("lives at {} now", f"{number} {surname} Street", True),
            ("it is {} long", "7000000000000001", False),
        ]

    rng = Random(0)
    train_texts = [
        template.format(value)
        for _ in range(40)
        for template, value, _ in make_examples(rng)
    ]
    classifier = train_span_classifier(make_corpus(spark, train_texts))
    test_examples = make_examples(rng)
    redacted_df = redact_personal_data(
        make_corpus(
            spark, [template.format(value) for template, value, _ in test_examples]
        ),
        classifier,
        "#",
    )
    expected = [
        template.format("#" if is_pii else value)
        for template, value, is_pii in test_examples
    ]
    assert collect_by_id(redacted_df, "text") == dict(enumerate(expected))


def test_baseline_spans_match_brute_force_on_edge_case_rows(spark):
    rng = Random(0)
    fragments = [
        "a",
        "_",
        "@b.c",
        "@",
        ".",
        "1.",
        "25",
        "256",
        "007",
        "+1",
        " ",
        "-",
        "(",
        "4111111111111111",
        "\N{KEY}",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)] + [
        *EDGE_CASE_TEXTS[:5],
        "a@b.c " * 3000,
    ] * 2
    docs = make_corpus(spark, texts, [None if i % 2 else 1 for i in range(len(texts))])
    rows = find_personal_data(
        docs.selectExpr("*", "1 AS personal_data"), train_span_classifier(docs)
    ).collect()
    assert len(rows) == len(texts) and {
        span.kind for row in rows for span in row.personal_data
    } >= set(BASELINE_DETECTORS)
    for row in rows:
        assert [
            span[:3] for span in row.personal_data if span.base
        ] == find_baseline_spans(row.text)


def test_handles_long_character_runs_and_empty_corpus(spark):
    untrained_classifier = train_span_classifier(make_corpus(spark, []))
    assert (
        find_personal_data(make_corpus(spark, []), untrained_classifier).collect() == []
    )
    text = f"{'a' * 300_000} @ {'1' * 300_000}.1.1.1 Dear Maria Quill x@y.test"
    (spans,) = collect_by_id(
        find_personal_data(make_corpus(spark, [text]), untrained_classifier),
        "personal_data",
    ).values()
    assert [text[span.start : span.end] for span in spans] == ["x@y.test"]


def test_query_matches_brute_force(spark, sample_tables):
    def summarize_spans(text):
        spans = find_baseline_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        return (
            *(sum(span[0] == kind for span in spans) for kind in BASELINE_DETECTORS),
            digest,
        )

    result_df = queries.personal_data_spans(spark, sample_tables.folder)
    texts = {row["doc_id"]: row["text"] for row in sample_tables.rows("documents")}
    expected = {doc_id: summarize_spans(text) for doc_id, text in texts.items()}
    assert (
        collect_by_id(result_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
        == expected
    )
    assert all(
        re.search("@|[0-9]{3}|([0-9]+[.]){3}", texts[doc_id])
        for doc_id, spans in collect_by_id(result_df, "spans").items()
        if spans
    )

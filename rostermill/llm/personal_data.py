"""Detect personal data (PII) using weak supervision, with no labelled examples.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts how
often each combination of votes and features occurs. Expectation-maximisation estimates each labeler's
reliability from those counts, and the resulting soft labels are used to train a span classifier.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from rostermill.llm.frames import text_or_empty
from rostermill.llm.personal_data_labelers import (
    PREFILTER_PATTERNS,
    KINDS,
    LABELERS,
    FEATURE_NAMES,
    Candidate,
    Labelers,
)
from rostermill.llm.recurrent import sigmoid
from rostermill.llm.spans import redact

# Strength of the prior on labeler reliability, as a pseudo-count of votes.
_PRIOR_VOTES = 20
_L2_PENALTY = 0.01

_INT8_LIST_TYPE = pa.list_(pa.int8())
_COMBINATION_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "votes": _INT8_LIST_TYPE,
        "traits": _INT8_LIST_TYPE,
        "n": pa.int64(),
    }
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
            "probability": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on a span's kind and features, with the labeler reliabilities used to train it."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def probability(self, kind: str, features: Sequence[int]) -> float:
        return float(sigmoid(_build_feature_vector(kind, features) @ self.weights))


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train on the candidate spans of all texts. With no candidates, the classifier accepts no uncertain span.

    Votes are determined by a candidate's kind and features, so at most a few thousand combinations are
    collected to the driver, regardless of corpus size.
    """
    texts = docs.select(make_valid_utf8(text_or_empty()).alias("text"))
    partial_counts = texts.mapInArrow(
        _count_combinations, from_arrow_schema(_COMBINATION_SCHEMA)
    )
    rows = sorted(
        partial_counts.groupBy("kind", "votes", "traits")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    votes = np.array([row.votes for row in rows]).reshape(-1, len(LABELERS))
    features = np.array(
        [_build_feature_vector(row.kind, row.traits) for row in rows]
    ).reshape(-1, len(KINDS) + len(FEATURE_NAMES))
    counts = np.array([row.n for row in rows], np.float64)
    reliabilities, labels = estimate_reliabilities(
        votes, counts, np.array(list(LABELERS.values()))
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        _fit_logistic(features, labels, counts),
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Add a ``personal_data`` array of spans with ``kind``, ``start``, ``end``, ``base`` and ``probability``.

    Offsets are in code points, and spans are ordered by kind, then start. ``base`` spans are always
    reported: emails, plus IP addresses, card numbers and international phone numbers that pass
    validation. Other candidates, such as names, addresses and local phone numbers, are reported if their
    probability exceeds ``threshold``. A null or empty text has no spans. Document ids are not used.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labelers = Labelers()
        predict_proba = cache(classifier.probability)

        def select_spans(candidates: Iterator[Candidate]) -> list[tuple]:
            scored = (
                (candidate, predict_proba(candidate.kind, candidate.traits))
                for candidate in candidates
            )
            return [
                (
                    candidate.kind,
                    candidate.start,
                    candidate.end,
                    candidate.certain,
                    probability,
                )
                for candidate, probability in scored
                if candidate.certain or probability > threshold
            ]

        for texts in batches:
            yield pa.array(
                [
                    select_spans(candidates)
                    for candidates in _iter_candidates(labelers, texts)
                ],
                _SPANS_TYPE,
            )

    return docs.withColumn(
        "personal_data", find_spans(make_valid_utf8(text_or_empty()))
    )


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier, marker: str = "[PERSONAL]"
) -> DataFrame:
    """Run :func:`find_personal_data` and replace the spans in ``text`` with ``marker``. Null texts stay null."""
    annotated = find_personal_data(docs, classifier)
    return annotated.withColumn(
        "text", redact(col("text"), col("personal_data"), marker)
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it does not abstain, and each row's probability of being positive.

    Assumes independent labeler errors and a uniform class prior.
    """
    reliabilities = priors
    for _ in range(1000):
        labels = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        expected_correct = (counts * labels) @ (votes > 0) + (counts * (1 - labels)) @ (
            votes < 0
        )
        updated = (expected_correct + _PRIOR_VOTES * priors) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        if np.abs(updated - reliabilities).max() < 1e-7:
            break
        reliabilities = updated
    return reliabilities, labels


def _build_feature_vector(kind: str, features: Sequence[int]) -> np.ndarray:
    return np.array(
        [*(kind == known_kind for known_kind in KINDS), *features], np.float64
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft labels. Newton steps use a Hessian upper bound, so they never overshoot."""
    weights = np.zeros(features.shape[1])
    inv_hessian_bound = np.linalg.inv(
        (features.T * counts) @ features / 4 + _L2_PENALTY * np.eye(len(weights))
    )
    for _ in range(500):
        weights -= inv_hessian_bound @ (
            features.T @ (counts * (sigmoid(features @ weights) - labels))
            + _L2_PENALTY * weights
        )
    return weights


def _iter_candidates(
    labelers: Labelers, texts: pa.Array
) -> Iterator[Iterator[Candidate]]:
    prefilter_masks = {
        pattern: pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in set(PREFILTER_PATTERNS.values())
    }
    for text, *kind_mask in zip(
        texts, *(prefilter_masks[PREFILTER_PATTERNS[kind]] for kind in KINDS)
    ):
        kinds = list(compress(KINDS, kind_mask))
        yield labelers.candidates(text.as_py() if kinds else "", kinds)


def _count_combinations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labelers, counts = Labelers(), Counter()
    for batch in batches:
        for candidates in _iter_candidates(labelers, batch["text"]):
            counts.update(
                (candidate.kind, candidate.votes, candidate.traits)
                for candidate in candidates
            )
    rows = [
        dict(zip(_COMBINATION_SCHEMA.names, (*combination, n)))
        for combination, n in counts.items()
    ]
    yield pa.RecordBatch.from_pylist(rows, _COMBINATION_SCHEMA)

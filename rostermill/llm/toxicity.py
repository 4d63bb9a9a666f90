"""Score texts for toxicity with a bidirectional GRU.

The network is trained on a bounded sample of the labelled documents. Scoring is a single pass with no
shuffle: each text is split into overlapping windows and gets the maximum score over its windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from rostermill.llm.batches import slice_by_bytes
from rostermill.llm.frames import materialize, text_or_empty
from rostermill.llm.recurrent import sigmoid
from rostermill.llm.toxicity_network import Network, train_network

_TEXT_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A network trained on balanced classes, plus the prior log odds of the toxic class."""

    network: Network | None
    prior_logit: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        logits = (
            self.network.text_logits(texts) if self.network else np.zeros(len(texts))
        )
        return sigmoid(logits.astype(np.float64) + self.prior_logit)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 16 << 20,
    steps: int = 300,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    The training sample is capped at ``max_rows`` untruncated texts and ``max_bytes`` bytes, split evenly
    between the classes. Sampling uses a seeded hash, so partitioning does not affect the model. Null
    labels are ignored, and a document with conflicting labels counts as toxic. For duplicate ids, the
    text that sorts last is used. If the sample lacks either class, no network is trained and every text
    scores the fraction of toxic labels, or close to 0 if there are none.
    """
    valid_labels = materialize(
        labels.filter(col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi"),
        "toxicity-labels",
    )
    n_toxic, n_clean = valid_labels.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    prior_logit = math.log((n_toxic + 0.01) / (n_clean + 1))
    sample = _sample_training_data(
        docs, valid_labels, max_rows // 2, max_bytes // 2, seed
    )
    is_toxic = sample["toxic"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(None, prior_logit)
    return ToxicityModel(
        train_network(sample["text"].combine_chunks(), is_toxic, steps, seed),
        prior_logit,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1 that depends only on the ``text`` column.

    A null or empty text is scored as one window of out-of-vocabulary words. The model size is fixed.
    """

    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, _TEXT_BATCH_BYTES):
                yield pa.array(model.probabilities(texts[row_slice]))

    return docs.withColumn("toxicity", score_batches(_valid_text()))


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int,
    bytes_per_class: int,
    seed: int,
) -> pa.Table:
    ranked_df = labels.withColumn("rank", xxhash64(lit(seed), "doc_id"))
    clean_df, toxic_df = (
        ranked_df.filter(col("toxic") == label).orderBy("rank").limit(rows_per_class)
        for label in (False, True)
    )
    sample_df = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy("rank", "toxic")
        .agg(F.max(_valid_text()).alias("text"))
        .withColumn("size", octet_length("text")),
        "toxicity-sample",
    )
    remaining_bytes = {False: bytes_per_class, True: bytes_per_class}
    selected_ranks = []
    for rank, label, size in sorted(
        sample_df.select("rank", "toxic", "size").collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ranks.append(rank)
    ranks_df = docs.sparkSession.createDataFrame(
        pa.table({"rank": pa.array(selected_ranks, pa.int64())})
    )
    return sample_df.join(broadcast(ranks_df), "rank", "semi").toArrow().sort_by("rank")

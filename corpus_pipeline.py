"""Corpus preprocessing pipeline: filter toxicity, deduplicate, decontaminate, redact secrets, tokenize.

Each stage takes the session, the output of the previous stage, and the directory of the standard
tables. All stages but the last preserve the input columns. Null texts, empty texts and rows with a
null ID are processed like any other row, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from rostermill.llm.byte_bpe import encode_texts, read_ranks
from rostermill.llm.credentials import redact_secrets
from rostermill.llm.decontamination import find_benchmark_items
from rostermill.llm.frames import materialize
from rostermill.llm.jaccard_join import drop_near_duplicates
from rostermill.llm.queries import TOXICITY_THRESHOLD, fit_toxicity_model
from rostermill.llm.toxicity import score_toxicity
from rostermill.queries.tables import read_table
from rostermill.session import build_session
from rostermill.storage.outputs import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labelled documents in ``sf_dir``."""
    model = fit_toxicity_model(spark, sf_dir, read_table(spark, sf_dir, "documents"))
    return (
        score_toxicity(_packed(docs), model)
        .filter(col("toxicity") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID of each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    annotated_df = find_benchmark_items(
        _packed(docs), read_table(spark, sf_dir, "benchmark")
    )
    return annotated_df.filter(size("leaks") == 0).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the redacted texts."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(size("secrets") > 0, length).otherwise(col("row.n_chars"))
        )
    return redact_secrets(_packed(docs)).select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and verify that they decode back to the original text."""
    encoded_df = encode_texts(docs, read_ranks(), verify=True)
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", hide_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _packed(docs: DataFrame) -> DataFrame:
    """Build the operator input, packing all columns into a ``row`` struct so none is overwritten."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "--tables", required=True, help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="where to write the token ids")
    arguments = parser.parse_args()
    write_table(run(build_session(), arguments.tables), arguments.output)

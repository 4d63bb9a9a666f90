"""Queries that run each corpus operator with production parameters on the standard tables in a folder."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, lit, sha2, size

from rostermill.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from rostermill.llm.credentials import STRONG_KINDS, find_secrets
from rostermill.llm.decontamination import find_benchmark_items
from rostermill.llm.embedding_dedup import find_near_duplicate_vectors
from rostermill.llm.jaccard_join import cluster_by_jaccard
from rostermill.llm.language_model import score_texts, train_language_model
from rostermill.llm.personal_data import find_personal_data, train_span_classifier
from rostermill.llm.personal_data_labelers import BASE_KINDS
from rostermill.llm.sharding import shuffle_into_shards
from rostermill.llm.spans import format_spans
from rostermill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from rostermill.llm.url_filter import classify_urls
from rostermill.queries.tables import read_table
from rostermill.storage.scratch import new_scratch_folder

TOXICITY_THRESHOLD = 0.3

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and component, linking same-label vectors at cosine >= 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), min_cosine=0.98
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with 1/7 of the documents held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(folds=7)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong spans."""
    secrets_df = find_secrets(read_table(spark, folder, "documents"))
    strong_spans = F.filter("secrets", lambda span: span["kind"].isin(*STRONG_KINDS))
    return secrets_df.select(
        "doc_id", *_span_report_columns(STRONG_KINDS, strong_spans, col("secrets"))
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as eight shuffled shards of equal row counts and return the shard assignments."""
    sharded_df = shuffle_into_shards(
        read_table(spark, folder, "documents"), new_scratch_folder(spark, "shards"), 8
    )
    return sharded_df.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's best matching URL rule and verdict. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    return classify_urls(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return the benchmark items that each document contains, verbatim or with different values."""
    leaks_df = find_benchmark_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "aggregate(leaks, 0L, (sum, leak) -> sum + leak.matched_words) AS matched_words",
        "array_join(transform(leaks, leak -> string(leak.item_id)), ',') AS items",
        "exists(leaks, leak -> leak.reparameterised) AS reparameterised",
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return cluster_by_jaccard(
        read_table(spark, folder, "documents"), width=3, percent=90
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of the base spans."""
    docs = read_table(spark, folder, "documents")
    pii_df = find_personal_data(docs, train_span_classifier(docs))
    base_spans = F.filter("personal_data", lambda span: span["base"])
    return pii_df.select(
        "doc_id", *_span_report_columns(BASE_KINDS, base_spans, col("personal_data"))
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in id_lists
        ]
        return pa.array(digests, pa.string())

    ranks = read_ranks()
    return decode_ids(
        encode_texts(read_table(spark, folder, "documents"), ranks), ranks
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a quarter of the labels held out."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, fit_toxicity_model(spark, folder, docs)).select(
        "doc_id",
        _is_held_out(folds=4).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def fit_toxicity_model(
    spark: SparkSession, folder: str, docs: DataFrame
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the folder's labels, excluding the held-out fold."""
    return train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~_is_held_out(folds=4))
    )


def _is_held_out(folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == 2


def _span_report_columns(
    kinds: Sequence[str], base_spans: Column, all_spans: Column
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(base_spans), 256)
    return [
        *map(count_spans, kinds),
        digest.alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]

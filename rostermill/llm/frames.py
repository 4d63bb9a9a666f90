"""Materialization, deduplication and join helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rostermill.operators.columns import column
from rostermill.operators.lookup import compute_size_bytes
from rostermill.session import get_partition_count, setting
from rostermill.storage.scratch import new_scratch_folder

BROADCAST_THRESHOLD_KEY = "spark.rostermill.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 << 20

# Groups with fewer rows than this are not worth salting.
_MIN_PARTITION_ROWS = 64


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, drop null ids and deduplicate with :func:`deduplicate_by_id`."""
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return deduplicate_by_id(texts.filter(isnotnull("doc_id")))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``. Rows with a null id are all kept.

    Only the id column is read unless there are duplicates. Map-side aggregation reduces each
    task's rows to one per id before the shuffle.
    """
    id_counts = docs.filter(isnotnull("doc_id")).groupBy("doc_id").count()
    duplicate_ids = materialize(
        id_counts.filter("count > 1").select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    if _is_broadcastable(duplicate_ids):
        passthrough, candidates = (
            docs.join(broadcast(duplicate_ids), "doc_id", how)
            for how in ("anti", "semi")
        )
    else:
        passthrough = docs.filter(isnull("doc_id"))
        candidates = docs.filter(isnotnull("doc_id"))
    row = struct(*map(column, docs.columns))
    last_row = max_by(row, struct(text_or_empty(), row.cast("string"))).alias("row")
    return materialize(
        candidates.groupBy("doc_id").agg(last_row).select("row.*"), "chosen-rows"
    ).unionByName(passthrough)


def row_key() -> Column:
    """Return a join key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return struct(
        col("doc_id").alias("id"), xxhash64(text_or_empty()).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back to truncate its lineage.

    The write's shuffle files are never reused, so they are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, label)
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized DataFrame is small enough, otherwise a sort-merge join."""
    return broadcast(df) if _is_broadcastable(df) else df.hint("merge")


def _is_broadcastable(df: DataFrame) -> bool:
    threshold_bytes = int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    return compute_size_bytes(df) <= threshold_bytes


def with_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Left-join the array column ``name`` from ``findings``, defaulting to an empty array.

    The ``key`` column of ``findings`` must be a :func:`row_key`.
    """
    join_key = unique_column_name(docs, "key")
    empty_array = array().cast(findings.schema[name].dataType)
    lookup = broadcast_if_small(
        materialize(findings.select(col("key").alias(join_key), name), name)
    )
    joined = (
        docs.drop(name).withColumn(join_key, row_key()).join(lookup, join_key, "left")
    )
    return joined.withColumn(name, coalesce(name, empty_array)).drop(join_key)


def join_groups(
    df: DataFrame, groups: DataFrame, join_key: str, salt_column: str
) -> DataFrame:
    """Join rows to their group's row, salting skewed keys.

    ``groups`` must be materialized and hold each group's row count in ``n_rows``. A group larger
    than a quarter of an average partition is salted by the hash of ``salt_column``. There are at
    most four such groups per partition, which bounds the size of the broadcast list of skewed keys.
    """
    total_rows = groups.agg(F.sum("n_rows")).first()[0] or 0
    skew_threshold = max(
        _MIN_PARTITION_ROWS, total_rows // (4 * get_partition_count(df.sparkSession))
    )
    n_salts = ceil(col("n_rows") / skew_threshold)
    skewed_keys = groups.filter(col("n_rows") > skew_threshold).select(
        join_key, n_salts.alias("splits")
    )
    salted_rows = (
        df.join(broadcast(skewed_keys), join_key, "left")
        .withColumn("salt", pmod(xxhash64(salt_column), coalesce("splits", lit(1))))
        .drop("splits")
    )
    replicated_groups = groups.withColumn(
        "salt", explode(sequence(lit(0).cast("bigint"), n_salts - 1))
    )
    return salted_rows.join(replicated_groups, [join_key, "salt"]).drop("salt")

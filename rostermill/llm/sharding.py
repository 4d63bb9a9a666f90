"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second
shuffles each bucket with the Fisher-Yates algorithm and writes it. Concatenating the buckets gives
a uniformly random permutation of the corpus, which is split into equally sized shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from rostermill.llm.batches import lengths_to_offsets
from rostermill.llm.frames import materialize
from rostermill.operators.columns import column
from rostermill.operators.hashing import mix64
from rostermill.operators.lookup import size_bytes_agg
from rostermill.session import get_partition_count

_COPIES_AT_ONCE = 1024
# Types that Spark cannot hash, or that may contain such a type.
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def shuffle_into_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Shuffle all rows, write them to a new folder as Parquet partitioned by ``shard``, and return them.

    Each row gets a zero-based ``shard`` and a zero-based, contiguous ``slot`` within it. Shard row counts
    differ by at most one. The order depends only on the rows, the seed and ``bucket_bytes``, so it is
    stable across reruns and task retries. Rows with duplicate text are distributed like any other rows.
    Rows with a null id or text are kept, as are duplicate rows. Rows that are equal in every column share
    a bucket unless they would fill more than half of it, in which case they are salted across buckets.
    An empty table writes no rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    rows = docs.drop("shard", "slot")
    row_hash = _row_hash(rows, seed).alias("draw")
    hashed_df = rows.select(row_hash, struct("*").alias("row"))
    hash_stats = materialize(
        rows.groupBy(row_hash).agg(
            count("*").alias("n_rows"), size_bytes_agg(rows).alias("bytes")
        ),
        "draws",
    )
    is_skewed = (col("n_rows") > 1) & (col("bytes") > bucket_bytes // 2)
    n_bytes, n_skewed = hash_stats.agg(
        zeroifnull(F.sum("bytes")), count_if(is_skewed)
    ).first()
    if n_skewed:
        # There are at most twice as many skewed hashes as buckets, which bounds the broadcast size.
        skewed_hashes = broadcast(hash_stats.filter(is_skewed).select("draw"))
        salted_df = materialize(
            _rehash_duplicates(hashed_df.join(skewed_hashes, "draw", "semi")),
            "repeated-rows",
        )
        hashed_df = hashed_df.join(skewed_hashes, "draw", "anti").union(salted_df)
        hash_stats = (
            hash_stats.filter(~is_skewed)
            .drop("bytes")
            .union(salted_df.selectExpr("draw", "1L"))
        )

    n_buckets = 1 + n_bytes // bucket_bytes
    bucket_col = pmod("draw", lit(n_buckets)).cast("int").alias("bucket")
    bucketed_df = hashed_df.select(bucket_col, "draw", "row")

    # Collect and broadcast one count per bucket: 25 MB for 100 TB of input at the default bucket size.
    bucket_counts = (
        hash_stats.groupBy(bucket_col).agg(F.sum("n_rows").alias("count")).toArrow()
    )
    bucket_sizes = np.zeros(n_buckets, np.int64)
    bucket_sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    bucket_starts = spark.sparkContext.broadcast(lengths_to_offsets(bucket_sizes))
    shard_starts = np.array(
        [-(-shard * int(bucket_sizes.sum()) // n_shards) for shard in range(n_shards)]
    )

    def shuffle_bucket(bucket: pa.Table) -> pa.Table:
        bucket_id = bucket["bucket"][0].as_py()
        # Input row order is nondeterministic, so sort by hash before shuffling.
        order = fisher_yates(np.argsort(bucket["draw"].to_numpy()), seed, bucket_id)
        positions = bucket_starts.value[bucket_id] + np.arange(len(bucket))
        shard = (
            np.searchsorted(shard_starts, positions, side="right").astype(np.int32) - 1
        )
        return pa.table(
            {
                "row": bucket["row"].take(order),
                "slot": positions - shard_starts[shard],
                "shard": shard,
            }
        )

    schema = (
        StructType([bucketed_df.schema["row"]])
        .add("slot", "long")
        .add("shard", "integer")
    )
    shuffled_df = (
        bucketed_df.repartitionById(
            min(n_buckets, get_partition_count(spark)), "bucket"
        )
        .groupBy("bucket")
        .applyInArrow(shuffle_bucket, schema)
        .select("row.*", "slot", "shard")
    )
    shuffled_df.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard", compression="zstd"
    )
    return spark.read.schema(shuffled_df.schema).parquet(folder)


def _row_hash(rows: DataFrame, seed: int) -> Column:
    hashable_cols = (
        (
            column(field.name).cast("string")
            if isinstance(field.dataType, _NESTED_TYPES)
            else column(field.name)
        )
        for field in rows.schema
    )
    return xxhash64(lit(seed), *hashable_cols)


def _rehash_duplicates(duplicates_df: DataFrame) -> DataFrame:
    """Salt the ``draw`` hash so that each copy of a duplicate row gets its own value.

    Numbering the copies directly would shuffle them all into one task. Since they are interchangeable,
    they are counted instead and regenerated across many tasks, one block of salt values at a time.
    """
    n_partitions = get_partition_count(duplicates_df.sparkSession)
    block_size = _COPIES_AT_ONCE
    return (
        duplicates_df.groupBy("draw", "row")
        .count()
        .selectExpr(
            "*",
            f"explode(sequence(0L, least(count, {n_partitions * block_size}) - 1, {block_size})) AS lane",
        )
        .repartition(n_partitions, "draw", "lane")
        .selectExpr(
            "*",
            f"explode(sequence(lane, count - 1, {n_partitions * block_size})) AS first",
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(count, first + {block_size}) - 1)) AS number",
        )
        .selectExpr("xxhash64(draw, number) AS draw", "row")
    )


def fisher_yates(items: np.ndarray, seed: int, bucket_id: int) -> list[int]:
    """Return the items shuffled. Swap indices come from hashes, so they are stable across library versions."""
    bucket_seed = mix64(
        mix64(np.array([seed % 2**64], np.uint64)) + np.uint64(bucket_id + 1)
    )
    upper_bounds = np.arange(1, len(items) + 1, dtype=np.uint64)
    swap_indices = (mix64(bucket_seed + mix64(upper_bounds)) % upper_bounds).tolist()
    order = items.tolist()
    for i in range(len(order) - 1, 0, -1):
        order[i], order[swap_indices[i]] = order[swap_indices[i]], order[i]
    return order

"""Candidate filtering and blocking for the Jaccard join. Every similar pair shares at least one block."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr

from rostermill.llm.batches import (
    concat_ranges,
    lengths_to_offsets,
    split_batches,
    run_starts,
)
from rostermill.llm.frames import join_groups, materialize
from rostermill.llm.words import shingle_sets

# A set's size class is the bit length of its size. It is stored in the low bits of a signature.
_CLASS_MASK = 63


def find_candidate_docs(
    texts: DataFrame, sizes: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the ``doc_id`` of each row in ``sizes`` that may be similar to another text.

    Shingles are hashed into buckets, with the bucket count determined by the smaller set of a pair.
    A bucket whose contents are unique to one document implies at least one difference from every
    other document. A document is pruned if it has more such buckets than the maximum number of
    differences between a similar pair.
    """
    signatures = texts.mapInArrow(
        partial(_compute_signatures, width, percent), "doc_id bigint, signature bigint"
    )
    unmatched_counts = (
        signatures.groupBy("signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id", expr(f"signature & {_CLASS_MASK} AS size_class"))
        .agg(count("*").alias("unmatched"))
    )
    min_class = f"length(bin((n_shingles * {percent} + 99) div 100))"
    # In a lower size class, the match is the smaller set. In the document's own class, the match may
    # exceed the class's upper bound.
    max_match_size = (
        "if(size_class < length(bin(n_shingles)),"
        f" shiftleft(1L, int(size_class)) - 1, n_shingles * 100 div {percent})"
    )
    max_differences = (
        f"(n_shingles + {max_match_size}) * {100 - percent} div {100 + percent}"
    )
    return (
        sizes.selectExpr(
            "*",
            f"explode(sequence({min_class}, length(bin(n_shingles)))) AS size_class",
        )
        .join(unmatched_counts, ["doc_id", "size_class"], "left")
        .filter(f"coalesce(unmatched, 0) <= {max_differences}")
        .select("doc_id")
        .distinct()
    )


def build_prefix_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Assign documents to blocks by prefix filtering, so that every similar pair shares a ``leader``.

    Returns ``leader``, ``doc_id``, ``n_shingles`` and ``anchor``. The blocking key ``leader`` is the
    smallest id among the documents containing a shingle.

    With shingles sorted by ascending document frequency, a similar pair's entire overlap lies at or
    after its first shared shingle. Each document therefore only joins the blocks of its rarest
    shingles, and common boilerplate does not group documents together. The smaller document of a
    pair has a shorter prefix, and ``anchor`` indicates whether the block falls within that prefix.
    """
    postings = sets.select("doc_id", "n_shingles", explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("n_rows"), desc("leader")
    )
    return (
        join_groups(
            postings,
            materialize(shared_shingles, "shared-shingles"),
            "shingle",
            "doc_id",
        )
        .groupBy("doc_id", "n_shingles", "n_rows", "leader")
        .count()
        .withColumn("from_here_on", F.sum("count").over(frequency_window))
        .filter(f"from_here_on * 100 >= n_shingles * {percent}")
        .groupBy("leader", "doc_id", "n_shingles")
        .agg(
            expr(
                f"any(from_here_on * {100 + percent} >= n_shingles * {2 * percent}) AS anchor"
            )
        )
    )


def _compute_signatures(
    width: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per non-empty bucket of a document, for each size class in which it can have matches."""
    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        sizes = np.diff(offsets)
        min_class = np.frexp(-(-sizes * percent // 100))[1]
        max_class = np.frexp(sizes)[1]
        doc_indices = np.repeat(np.arange(len(sizes)), max_class - min_class + 1)
        size_classes = concat_ranges(min_class, max_class - min_class + 1)
        # Use 25% more buckets than the maximum number of differences for the largest sets in a class.
        n_buckets = 2 + (5 << size_classes) * (100 - percent) // (4 * percent)

        hashes = shingles[concat_ranges(offsets[doc_indices], sizes[doc_indices])]
        entry_indices = np.repeat(np.arange(len(doc_indices)), sizes[doc_indices])
        # Sorted hashes map to non-decreasing buckets, so each bucket's hashes are contiguous.
        buckets = (hashes >> 36).view(np.int64) * n_buckets[entry_indices] >> 28
        bucket_starts = run_starts(
            buckets + lengths_to_offsets(n_buckets)[entry_indices]
        )
        checksums = np.add.reduceat(hashes, bucket_starts).view(np.int64)
        entry_indices = entry_indices[bucket_starts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].to_numpy()[doc_indices[entry_indices]],
                "signature": checksums & ~_CLASS_MASK | size_classes[entry_indices],
            }
        )

"""Cluster documents by the Jaccard similarity of their word shingles, using count-vector R-trees.

1. Documents with identical shingle sets are deduplicated to one representative.
2. :mod:`~rostermill.llm.jaccard_routing` assigns the representatives to blocks, which are packed or
   split into tiles of bounded size.
3. Each tile is indexed by a :class:`~rostermill.llm.count_tree.CountTree`. Candidate pairs that pass
   its bound are verified against their shingle sets. No link between distinct sets is missed.
4. Connected components are computed from the links.

Pairs that are already connected are never compared, so a large cluster of near-duplicates costs
about one comparison per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    some,
    when,
    xxhash64,
)

from rostermill.llm.batches import to_list_array, lengths_to_offsets, split_batches
from rostermill.llm.count_tree import CountTree, count_vectors
from rostermill.llm.frames import (
    broadcast_if_small,
    select_unique_texts,
    join_groups,
    deduplicate_by_id,
    materialize,
)
from rostermill.llm.jaccard_routing import build_prefix_blocks, find_candidate_docs
from rostermill.llm.links import label_components
from rostermill.llm.words import shingle_sets
from rostermill.operators.columns import column

# Fixed overhead added to each document's shingle count, which bounds the number of documents per chunk.
_DOCUMENT_WEIGHT = 64


def cluster_by_jaccard(
    docs: DataFrame, width: int = 5, percent: int = 80, chunk_shingles: int = 1 << 18
) -> DataFrame:
    """Return one row per id: ``doc_id``, ``n_shingles``, ``component_id``, ``representative_id``, ``kept``.

    Each document is represented by its distinct shingles of ``width`` words, split on ASCII whitespace
    with A-Z lowercased, and compared by their 64-bit hashes. Two documents are linked when their
    intersection is at least ``percent`` percent of their union. ``component_id`` is the smallest id
    in the connected component, and that document is marked ``kept``. ``representative_id`` is the
    smallest id with an identical shingle set. ``chunk_shingles`` controls the tile size and does not
    affect the result.

    A text with fewer than ``width`` words yields one shingle. A null or blank text yields none and is
    never linked, even to another such text. Rows with a null id are ignored. For duplicate ids, only
    the row whose text sorts last is used.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be positive, and the similarity between 1 and 100 percent."
        )
    texts = select_unique_texts(docs)
    fingerprints = materialize(
        _build_shingle_sets(texts, width, with_shingles=False), "set-profiles"
    )
    distinct_sets = materialize(
        fingerprints.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("node"), count("*").alias("n_rows")),
        "equal-sets",
    )
    candidate_ids = find_candidate_docs(
        texts, distinct_sets.selectExpr("node AS doc_id", "n_shingles"), width, percent
    )
    candidate_texts = texts.join(
        broadcast_if_small(materialize(candidate_ids, "possible-partners")),
        "doc_id",
        "semi",
    )
    # Near-duplicates are often concentrated in a few files, so repartition their sets to avoid skew.
    candidate_sets = _build_shingle_sets(
        candidate_texts, width, with_shingles=True
    ).drop("digest")
    sets = materialize(candidate_sets.repartition("doc_id"), "sets")

    representative_id = coalesce("node", "doc_id")
    component_id = coalesce("component_id", representative_id)
    members = join_groups(
        fingerprints, distinct_sets.drop("n_shingles"), "digest", "doc_id"
    ).drop("n_rows")
    labels = distinct_sets.select("node", "n_rows").join(
        _find_components(sets, percent, chunk_shingles), "node", "left"
    )
    return (
        join_groups(members, materialize(labels, "set-components"), "node", "doc_id")
        .unionByName(fingerprints.filter("n_shingles = 0"), allowMissingColumns=True)
        .select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            representative_id.alias("representative_id"),
            (col("doc_id") == component_id).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Drop documents that :func:`cluster_by_jaccard` clusters with a smaller id.

    Rows with a null id are all kept. For duplicate ids, at most the row whose text sorts last is kept.
    """
    unique_docs = deduplicate_by_id(docs)
    drop_ids = materialize(
        cluster_by_jaccard(unique_docs, width, percent)
        .filter("NOT kept")
        .select("doc_id"),
        "surplus",
    )
    return unique_docs.join(broadcast_if_small(drop_ids), "doc_id", "anti").select(
        *map(column, docs.columns)
    )


def _build_shingle_sets(texts: DataFrame, width: int, with_shingles: bool) -> DataFrame:
    schema = (
        "doc_id bigint, n_shingles bigint, digest struct<high: bigint, low: bigint>"
    )
    return texts.mapInArrow(
        partial(_shingle_batches, width, with_shingles),
        schema + ", shingles array<bigint>" * with_shingles,
    )


def _shingle_batches(
    width: int, with_shingles: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        digests = b"".join(
            map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
        )
        digest_halves = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": pa.StructArray.from_arrays(list(digest_halves), ["high", "low"]),
        }
        if with_shingles:
            columns["shingles"] = to_list_array(shingles.view(np.int64), offsets)
        yield pa.record_batch(columns)


def _find_components(sets: DataFrame, percent: int, chunk_shingles: int) -> DataFrame:
    """Return ``node`` and ``component_id`` for each set with at least one link."""
    # Cap the weight so that a chunk always fits several documents, regardless of their length.
    weight = (
        least(col("n_shingles") + _DOCUMENT_WEIGHT, lit(chunk_shingles / 4))
        / chunk_shingles
    )
    members = materialize(
        build_prefix_blocks(sets, percent).withColumn("weight", weight), "neighbours"
    )
    block_sizes = materialize(
        members.groupBy("leader")
        .agg(
            count("*").alias("n_rows"),
            F.sum("weight").alias("chunks"),
            some("anchor").alias("anchor"),
        )
        .filter("n_rows > 1 AND anchor")
        .drop("anchor"),
        "neighbourhoods",
    )
    total_chunks, max_chunks = (
        block_sizes.agg(F.sum("chunks"), F.max("chunks")).fillna(0).first()
    )
    blocks = join_groups(members, block_sizes, "leader", "doc_id")

    links = materialize(
        _find_tile_edges(
            _build_initial_tiles(blocks, 1 + int(total_chunks)), sets, percent
        ),
        "links",
    )
    components = label_components(links)
    if max_chunks <= 1:
        return components
    remaining_tiles = _build_remaining_tiles(blocks.filter("chunks > 1"), components)
    extra_links = materialize(_find_tile_edges(remaining_tiles, sets, percent), "links")
    return (
        components
        if extra_links.isEmpty()
        else label_components(links.union(extra_links))
    )


def _assign_chunk(seed: int, n_chunks: Column | str) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), ceil(n_chunks))


def _build_initial_tiles(blocks: DataFrame, n_tiles: int) -> DataFrame:
    """Pack small blocks into tiles whole. Hash-partition large blocks with two seeds so their chunks overlap."""
    packed_tiles = array(pmod(xxhash64("leader"), lit(n_tiles)))
    split_tiles = array(
        *(
            xxhash64("leader", lit(seed), _assign_chunk(seed, "chunks"))
            for seed in range(2)
        )
    )
    tiles = when(col("chunks") <= 1, packed_tiles).otherwise(split_tiles)
    return blocks.select(
        "doc_id", col("doc_id").alias("component_id"), explode(tiles).alias("tile")
    )


def _build_remaining_tiles(large_blocks: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside a large block's main component with all other members."""
    labelled_members = materialize(
        large_blocks.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).select(
            "leader",
            "doc_id",
            "weight",
            coalesce("component_id", "doc_id").alias("component_id"),
        ),
        "crowded-neighbours",
    )
    block_stats = (
        labelled_members.groupBy("leader", "component_id")
        .agg(F.sum("weight").alias("weight"), count("*").alias("n_rows"))
        .groupBy("leader")
        .agg(
            max_by("component_id", "weight").alias("main"),
            ceil(F.max("weight")).alias("main_chunks"),
            greatest(ceil(F.sum("weight") - F.max("weight")), lit(1)).alias(
                "other_chunks"
            ),
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_components"),
        )
        .filter("n_components > 1")
    )
    in_main = col("component_id") == col("main")
    other_chunks = col("other_chunks")
    chunk_id = when(in_main, other_chunks + _assign_chunk(2, "main_chunks")).otherwise(
        _assign_chunk(2, other_chunks)
    )
    n_paired_chunks = when(in_main, other_chunks).otherwise(
        other_chunks + col("main_chunks")
    )
    return (
        join_groups(
            labelled_members,
            materialize(block_stats, "crowded-neighbourhoods"),
            "leader",
            "doc_id",
        )
        .withColumn(
            "partner", explode(sequence(lit(0).cast("bigint"), n_paired_chunks - 1))
        )
        .withColumn(
            "tile",
            xxhash64(
                "leader", least(chunk_id, "partner"), greatest(chunk_id, "partner")
            ),
        )
        .select("doc_id", "component_id", "tile")
    )


def _find_tile_edges(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return a minimal set of verified links that connects all similar documents within each tile."""

    def find_links(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        shingles = (
            tile["shingles"].combine_chunks().flatten().to_numpy().view(np.uint64)
        )
        doc_sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        labels = tile["component_id"].to_numpy().copy()
        links = []
        for i, j in CountTree(count_vectors(shingles, sizes)).candidates(
            percent, labels
        ):
            overlap = len(np.intersect1d(doc_sets[i], doc_sets[j], assume_unique=True))
            if 100 * overlap >= percent * (sizes[i] + sizes[j] - overlap):
                labels[labels == labels[j]] = labels[i]
                links.append((i, j))
        left_ids, right_ids = ids[np.array(links, np.int64).reshape(-1, 2)].T
        return pa.table({"left_id": left_ids, "right_id": right_ids})

    tiles_with_sets = tiles.distinct().join(sets, "doc_id")
    return tiles_with_sets.groupBy("tile").applyInArrow(
        find_links, "left_id bigint, right_id bigint"
    )

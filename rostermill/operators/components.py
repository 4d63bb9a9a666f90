"""Find connected components by iterative contraction, for graphs of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from rostermill.operators.hashing import mix64
from rostermill.operators.lookup import id_range_salt, lookup_join_materialized
from rostermill.storage.scratch import materialize

# Arrow batches contracted at a time. Caps a chunk at a few million edges regardless of partition size.
_BATCHES_PER_CHUNK = 400


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(left_id, right_id)`` edge list with its ``component``.

    The label is an arbitrary node of the component. In each pass, every task contracts its locally
    connected nodes into randomly chosen roots. A node assigned several roots creates edges between
    them, and those edges form the smaller graph for the next pass. The number of passes is logarithmic
    in the longest chain, and a high-degree node emits one row per task rather than one per edge.
    """
    levels = []
    for seed in count():
        # Sort the input so that a retried task deterministically picks the same roots.
        local_roots = (
            edges.selectExpr("bigint(left_id) AS one", "bigint(right_id) AS other")
            .sortWithinPartitions("one", "other")
            .mapInArrow(partial(_contract_edges, seed), "node bigint, root bigint")
        )
        roots = materialize(
            local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        levels.append(roots.selectExpr("node", "array_min(roots) AS component"))
        root_edges = roots.selectExpr(
            "array_min(roots) AS left_id", "explode(roots) AS right_id"
        )
        root_edges = root_edges.filter("left_id != right_id")
        if root_edges.isEmpty():
            break
        edges = root_edges.distinct()

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.toDF("component", "merged_into")
        joined = lookup_join_materialized(
            level, parent_labels, ["component"], id_range_salt("node"), "left"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(merged_into, component) AS component")
        )
    return labels


def _contract_edges(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = np.concatenate(
            [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
        )
        # Index the nodes in hash order so that each component's lowest index, its root, is random.
        hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        parent = np.arange(len(first_indices))
        left, right = node_indices.reshape(2, -1)
        while (left != right).any():
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            left, right = parent[left], parent[right]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})

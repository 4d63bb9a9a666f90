"""Group linked ids into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rostermill.llm.frames import join_groups, materialize
from rostermill.operators.components import connected_components

_EDGES_PER_TASK = 1 << 20


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component_id``, the smallest id in its connected component.

    ``edges`` should be materialized and have the columns ``left_id`` and ``right_id``.
    """
    # Coalesce first: a few full partitions contract more of the graph per pass than many small ones.
    labels = connected_components(edges.coalesce(1 + edges.count() // _EDGES_PER_TASK))
    components = labels.groupBy("component").agg(
        F.min("node").alias("component_id"), count("*").alias("n_rows")
    )
    return join_groups(
        labels, materialize(components, "components"), "component", "node"
    ).select("node", "component_id")


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place on the given edges, so ``roots`` maps each index to the smallest in its set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]

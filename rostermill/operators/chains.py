"""Resolve chains of links, such as redirects, to their final targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, when

from rostermill.operators.lookup import salted_join, size_bytes_agg
from rostermill.session import get_broadcast_threshold
from rostermill.storage.scratch import materialize

# Joins per pass when the table is broadcast, since reusing a broadcast needs no extra shuffle.
_BROADCAST_ITERATIONS = 5


def resolve_chains(
    nodes: DataFrame, max_hops: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the final ``target`` of each ``origin``, that target's ``value`` and the number of ``hops``.

    ``nodes`` has one row per ``origin`` within each ``scope``, with a ``value`` and an optional link
    ``target``. ``marked_hops`` counts the hops before the first link that is not ``marked``. The value
    is null if the target is not in ``nodes``, and both are null for chains longer than ``max_hops``.

    Uses pointer jumping: each pass joins the unresolved paths to the paths starting at their current
    target, which at least doubles their length. Iteration stops as soon as all paths are resolved.
    """
    paths = materialize(
        nodes.selectExpr(
            *scope,
            "origin",
            "coalesce(target, origin) AS target",
            "value",
            "int(target IS NOT NULL) AS hops",
            "int(target IS NOT NULL AND marked) AS marked_hops",
            "target IS NULL AS ended",
        )
    )
    join_keys, hops_covered = [*scope, "target"], 1
    while hops_covered <= max_hops:
        size_bytes, unresolved_count = paths.agg(
            size_bytes_agg(paths), count_if(~col("ended"))
        ).first()
        if not unresolved_count:
            break
        unresolved = paths.filter("NOT ended")
        next_paths = paths.toDF(
            *join_keys, "further", "further_value", "more", "more_marked", "ends"
        )
        if size_bytes <= get_broadcast_threshold(nodes.sparkSession):
            for _ in range(_BROADCAST_ITERATIONS):
                unresolved = _extend_chains(
                    unresolved.join(broadcast(next_paths), join_keys, "left"), scope
                )
            hops_covered *= _BROADCAST_ITERATIONS + 1
        else:
            unresolved = _extend_chains(
                salted_join(unresolved, next_paths, join_keys, col("origin"), "left"),
                scope,
            )
            hops_covered *= 2
        paths = paths.filter("ended").union(materialize(unresolved))
    within_limit = col("hops") <= max_hops
    return paths.drop("ended").withColumns(
        {name: when(within_limit, col(name)) for name in ("target", "value")}
    )


def _extend_chains(joined: DataFrame, scope: Sequence[str]) -> DataFrame:
    return joined.selectExpr(
        *scope,
        "origin",
        "coalesce(further, target) AS target",
        "further_value AS value",
        "hops + coalesce(more, 0) AS hops",
        "marked_hops + if(marked_hops = hops, coalesce(more_marked, 0), 0) AS marked_hops",
        "coalesce(ends, true) AS ended",
    )

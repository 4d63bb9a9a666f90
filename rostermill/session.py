"""SparkSession setup and helpers, with the configuration that the jobs are tuned for."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# None of these settings affects results; every job also runs in an externally created session.
_DEFAULT_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed text is expensive to parse for its size, so allow small partitions to stay uncoalesced.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A multi-pass job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("rostermill").config(
        map=_DEFAULT_CONFIG | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_task_count(
    spark: SparkSession, work_units: int = 0, units_per_task: int = 1
) -> int:
    """Return the task count for a workload whose cost is not reflected in row size; at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-work_units // units_per_task))


def get_partition_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return the session's shuffle partition count, with a minimum of ``per_core`` partitions per core."""
    return max(
        per_core * get_task_count(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch("(-?[0-9]+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)

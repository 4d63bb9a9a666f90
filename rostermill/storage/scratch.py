"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rostermill.session import setting

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder inside the shared one that ``spark.checkpoint.dir`` names.

    Only a local session, where one machine runs everything, may leave the setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None)
        if shared_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="rostermill-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared scratch storage."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared scratch storage, truncating its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    # The cache is only read a few times, so compressing its strings is not worth the cost. Cached
    # partitions become output files, so let AQE coalesce small ones.
    with (
        setting(df.sparkSession, "spark.sql.inMemoryColumnarStorage.compressed", False),
        setting(
            df.sparkSession,
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
            True,
        ),
    ):
        try:
            df.persist().select().write.format("noop").mode("append").save()
            yield df
        finally:
            df.unpersist()

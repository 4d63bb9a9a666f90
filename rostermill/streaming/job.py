"""Base classes for streaming jobs that read from a landing folder and keep their state in one folder."""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rostermill.session import get_partition_count, setting
from rostermill.sources.payloads import BATCH_SIZE_CONF, PAYLOADS_PER_BATCH

# Keep state on executor disks instead of the JVM heap, and upload only each micro-batch's changelog.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a landing folder using an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamJob(ABC):
    """A job that stores its outputs and ``progress`` checkpoint under ``folder``, on shared storage.

    Restarting with the same folder resumes from the checkpoint.
    """

    spark: SparkSession
    folder: str

    def start(
        self, stream: DataFrame, trigger_interval: str = "1 minute"
    ) -> StreamingQuery:
        """Process new input every ``trigger_interval`` until the returned query is stopped."""
        return self._launch(stream, processingTime=trigger_interval)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self._launch(stream, availableNow=True).awaitTermination()

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _settings(self, stream: DataFrame) -> dict[str, object]:
        """Return session config overrides. A query retains the config it was started with."""
        return (
            {BATCH_SIZE_CONF: PAYLOADS_PER_BATCH}
            if "binary" in dict(stream.dtypes).values()
            else {}
        )

    def _launch(
        self, stream: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with ExitStack() as stack:
            for name, value in self._settings(stream).items():
                stack.enter_context(setting(self.spark, name, value))
            return writer.trigger(**trigger_options).start()

    def _portions(self, table_name: str) -> DataFrame:
        """Read an output table partitioned by micro-batch. A replayed batch overwrites its partition."""
        return self.spark.read.parquet(f"{self.folder}/{table_name}").drop("portion")


@dataclass(frozen=True)
class StatefulJob(StreamJob):
    """A job with a RocksDB state store, whose partition count is fixed on the first run.

    Every state partition commits on every micro-batch, so about one per core is best. The default is
    the session's shuffle partition count.
    """

    state_partitions: int | None = None

    def _settings(self, stream: DataFrame) -> dict[str, object]:
        num_partitions = self.state_partitions or get_partition_count(self.spark)
        return (
            super()._settings(stream)
            | _STATE_STORE_CONFIG
            | {"spark.sql.shuffle.partitions": num_partitions}
        )

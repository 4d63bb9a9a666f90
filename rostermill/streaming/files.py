"""Clean employee files as they arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rostermill.employees import EMPLOYEES
from rostermill.plans.files import validate_each_file
from rostermill.schema import RecordSchema
from rostermill.sources.files import ReadOptions, open_files
from rostermill.storage.outputs import write_tables
from rostermill.storage.scratch import cached
from rostermill.streaming.job import StreamJob


@dataclass(frozen=True)
class FileCleaner(StreamJob):
    """Cleans each file in a payload stream once, independently. Bad files are recorded as failures."""

    schema: RecordSchema = EMPLOYEES
    options: ReadOptions = ReadOptions()

    def records(self) -> DataFrame:
        return self._portions("records")

    def quarantine(self) -> DataFrame:
        return self._portions("quarantine")

    def failures(self) -> DataFrame:
        return self._portions("failures")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Idempotent: a replay overwrites its outputs with the same data."""
        opened_files = open_files(
            batch_df, ["file_id", "source_id"], self.options
        ).requiring(self.schema)
        validation = validate_each_file(opened_files.contents(self.schema), self.schema)
        with cached(opened_files.table), validation.cached() as validated:
            write_tables(
                self.folder,
                f"portion={batch_id}",
                records=validated.records,
                quarantine=validated.quarantine,
                failures=opened_files.failures,
            )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply)

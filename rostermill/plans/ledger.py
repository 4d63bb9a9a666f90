"""Load files incrementally and exactly once, so an interrupted job never loses or duplicates records."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from rostermill.employees import EMPLOYEES
from rostermill.operators.lookup import lookup_join_materialized
from rostermill.plans.files import validate_each_file
from rostermill.schema import RecordSchema
from rostermill.sources.files import ReadOptions, read_files
from rostermill.storage.outputs import write_table, write_tables
from rostermill.storage.paths import Folder
from rostermill.storage.scratch import materialize


class UncommittedRun(NamedTuple):
    """A run whose records have been written, with the ledger entries needed to commit it."""

    number: int
    entries: DataFrame


@dataclass(frozen=True)
class FileLoader:
    """Loads each ``file_id`` once into the ``records``, ``quarantine`` and ``ledger`` tables in a folder.

    Each run writes a ``run=N`` partition to all three, the ledger last. A run is committed only once
    its ledger partition is complete. Readers ignore an uncommitted run, and the next run overwrites it.
    """

    spark: SparkSession
    folder: str
    schema: RecordSchema = EMPLOYEES
    options: ReadOptions = ReadOptions()

    def load(self, files: DataFrame) -> None:
        """Clean the files not yet in the ledger and record them there, including those that fail."""
        run = self.write_records(files)
        if run is not None:
            self.finish(run)

    def write_records(self, files: DataFrame) -> UncommittedRun | None:
        """Run the write phase of :meth:`load`. Returns None if there are no new files."""
        committed_runs = self._finished_runs()
        new_files = self._unlisted(files) if committed_runs else files
        if new_files is None:
            return None
        run_number = max(committed_runs, default=0) + 1
        file_rows = read_files(new_files, ["file_id"], self.schema, self.options)
        with validate_each_file(file_rows, self.schema).cached() as validation:
            output_tables = write_tables(
                self.folder,
                f"run={run_number}",
                records=validation.records,
                quarantine=validation.quarantine,
            )
        counts = (
            output_tables["records"]
            .selectExpr("file_id", "true AS clean")
            .union(output_tables["quarantine"].selectExpr("file_id", "false"))
            .groupBy("file_id")
            .agg(
                count_if("clean").alias("clean_rows"),
                count_if(~col("clean")).alias("quarantined_rows"),
            )
        )
        outcomes = file_rows.files.selectExpr(
            "file_id",
            "coalesce(failure.stage, 'ok') AS outcome",
            "failure.error",
            "failure.detail",
        )
        return UncommittedRun(
            run_number, outcomes.join(counts, "file_id", "left").fillna(0)
        )

    def finish(self, run: UncommittedRun) -> None:
        """Run the commit phase of :meth:`load`: record the run's files in the ledger."""
        write_table(run.entries, f"{self.folder}/ledger/run={run.number}")

    def read(self, table: str) -> DataFrame:
        """Read the ``records``, ``quarantine`` or ``ledger`` table across all committed runs."""
        runs = self._finished_runs()
        if not runs:
            raise FileNotFoundError(f"No run has finished in {self.folder}.")
        return self.spark.read.parquet(
            *(f"{self.folder}/{table}/run={run}" for run in runs)
        )

    def _finished_runs(self) -> list[int]:
        ledger = Folder(self.spark, f"{self.folder}/ledger")
        runs = ledger.numbers("run=")
        return runs if runs and ledger.has(f"run={runs[-1]}/_SUCCESS") else runs[:-1]

    def _unlisted(self, files: DataFrame) -> DataFrame | None:
        """Find new files by ID alone, then filter on their ID range so the scan can skip old payloads."""
        new_ids = materialize(
            files.select("file_id").join(self.read("ledger"), "file_id", "left_anti")
        )
        min_id, max_id = new_ids.agg(F.min("file_id"), F.max("file_id")).first()
        if min_id is None:
            return None
        files_in_range = files.filter(col("file_id").between(min_id, max_id))
        return lookup_join_materialized(
            files_in_range, new_ids, ["file_id"], col("file_id"), "left_semi"
        )

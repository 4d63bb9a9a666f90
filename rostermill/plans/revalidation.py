"""Store a clean table and its quarantine, and revalidate both when the rules change."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rostermill.employees import BATCH_KEY
from rostermill.operators.checks import ERRORS_COLUMN, with_validation_errors, is_valid
from rostermill.operators.validation import Validation
from rostermill.plans.tables import write_split
from rostermill.schema import RecordSchema
from rostermill.storage.paths import Folder

MOVED_COL = "_moved"

_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class VersionedSplit:
    """The ``clean`` and ``quarantine`` tables in ``<folder>/version=N``, replaced together atomically.

    A version is committed once both are written, so an interrupted run leaves the previous version
    readable. ``_moved`` flags rows that were previously in the other table. ``run`` names the columns
    that identify a delivery, and ``order`` the column that sorts its rows.
    """

    spark: SparkSession
    folder: str
    run: tuple[str, ...] = BATCH_KEY
    order: str = "row_id"

    def write(self, validation: Validation) -> None:
        """Write the results of a fresh validation as a new version."""
        self._publish(
            replace(validation, rows=validation.rows.withColumn(MOVED_COL, lit(False)))
        )

    def revalidate(self, schema: RecordSchema) -> None:
        """Revalidate every row's stored text against a new schema, without rereading the raw input."""
        stored_rows = self.read("clean").unionByName(
            self.read("quarantine").drop("row_index")
        )
        validated = with_validation_errors(
            stored_rows.withColumn(MOVED_COL, is_valid()).drop(ERRORS_COLUMN), schema
        )
        self._publish(
            Validation(
                validated.withColumn(MOVED_COL, col(MOVED_COL) != is_valid()),
                schema,
                run=self.run,
            )
        )

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of the ``clean`` or ``quarantine`` table."""
        folder = Folder(self.spark, self.folder)
        for version in reversed(folder.numbers("version=")):
            if folder.has(f"version={version}/{_COMMIT_MARKER}"):
                return self.spark.read.parquet(
                    f"{self.folder}/version={version}/{table}"
                )
        raise FileNotFoundError(f"Nothing has been stored in {self.folder}.")

    def _publish(self, validation: Validation) -> None:
        folder = Folder(self.spark, self.folder)
        version = max(folder.numbers("version="), default=0) + 1
        write_split(validation, f"{self.folder}/version={version}", self.order)
        folder.touch(f"version={version}/{_COMMIT_MARKER}")

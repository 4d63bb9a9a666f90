"""An append-only, merge-on-read Parquet table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostermill.storage.paths import Folder

# Commit markers: a snapshot (_WHOLE) supersedes all earlier parts; a delta (_ADDED) appends to them.
_WHOLE, _ADDED = "_WHOLE", "_ADDED"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table stored under ``<path>/part=N``. Writes are incremental and atomic.

    ``resolve`` merges the rows of the current parts, each tagged with its ``part`` number, into the
    table's rows. After ``compact_after`` deltas the result is compacted into a new snapshot, which
    bounds read cost. Superseded parts are not deleted. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    resolve: Callable[[DataFrame], DataFrame]
    compact_after: int = 32

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.current_parts():
            self._write(df, _WHOLE)

    def add(self, df: DataFrame) -> None:
        """Append ``df`` as a new delta. Its columns must match those the table was created with."""
        if len(self._existing_parts()) > self.compact_after:
            self._write(self.read().select(*df.columns), _WHOLE)
        self._write(df, _ADDED)

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """Read the table as of the latest commit, or as of an earlier :meth:`current_parts` result."""
        part_paths = (
            f"{self.path}/part={part}" for part in parts or self._existing_parts()
        )
        parts_df = self.spark.read.option("basePath", self.path).parquet(*part_paths)
        return self.resolve(parts_df.withColumn("part", col("part").cast("int")))

    def current_parts(self) -> list[int]:
        """Return the part numbers of the latest snapshot and later deltas. Others may be archived."""
        folder = Folder(self.spark, self.path)
        delta_parts = []
        for part in reversed(folder.numbers("part=")):
            if folder.has(f"part={part}/{_WHOLE}"):
                return [part, *reversed(delta_parts)]
            if folder.has(f"part={part}/{_ADDED}"):
                delta_parts.append(part)
        return []

    def _existing_parts(self) -> list[int]:
        if parts := self.current_parts():
            return parts
        raise FileNotFoundError(f"There is no table at {self.path}.")

    def _write(self, df: DataFrame, commit_marker: str) -> None:
        folder = Folder(self.spark, self.path)
        part = max(folder.numbers("part="), default=0) + 1
        df.write.parquet(f"{self.path}/part={part}")
        folder.touch(f"part={part}/{commit_marker}")

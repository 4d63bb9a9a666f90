"""Publish the latest cleaned roster for each source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.employees import BATCH_KEY, FIELDS
from rostermill.operators.lookup import id_range_salt, lookup_join_materialized
from rostermill.plans.tables import validate_batches
from rostermill.storage.outputs import (
    batched_listing,
    cluster_for_write,
    overwrite_writer,
)
from rostermill.storage.paths import Folder
from rostermill.storage.scratch import materialize

_COLUMNS = ("row_id", *BATCH_KEY, *FIELDS)
_STORED_SCHEMA = (
    "row_id bigint, batch_no int, employee_id string, first_name string, last_name string, "
    "email string, job_title string, phone_number string, hire_date date, source_id bigint"
)


@dataclass(frozen=True)
class PublishedRosters:
    """A Parquet table partitioned by source and updated with dynamic partition overwrite.

    In addition to its records, each partition has one marker row with a null ``row_id``. The marker
    stores the published ``batch_no`` and allows a batch with no valid rows to overwrite an older one.
    """

    spark: SparkSession
    path: str

    def publish(self, staged_df: DataFrame, complete: DataFrame | None = None) -> None:
        """Overwrite each source's roster with its latest complete batch, unless a newer one is published.

        Republishing the current batch therefore picks up late or corrected rows. If some batches are
        still arriving, pass the fully received ones as ``complete``. Older batches and other
        sources are neither validated nor rewritten.
        """
        published_batches = (
            self._stored()
            .filter("row_id IS NULL")
            .selectExpr("source_id", "batch_no AS held")
        )
        complete_batches = staged_df if complete is None else complete
        latest_batches = complete_batches.groupBy("source_id").agg(
            F.max("batch_no").alias("batch_no")
        )
        pending_batches = materialize(
            latest_batches.join(published_batches, "source_id", "left")
            .filter("held IS NULL OR batch_no >= held")
            .select(*BATCH_KEY)
        )
        if pending_batches.isEmpty():
            return
        rows = lookup_join_materialized(
            staged_df, pending_batches, BATCH_KEY, id_range_salt("row_id"), "left_semi"
        )
        rosters = validate_batches(rows).records.select(*_COLUMNS)
        output_df = cluster_for_write(
            rosters.unionByName(pending_batches, allowMissingColumns=True),
            "source_id",
            "row_id",
        )
        overwrite_writer(output_df, self.path, partitions="dynamic").partitionBy(
            "source_id"
        ).parquet(self.path)

    def read(self) -> DataFrame:
        """Return the published records for all sources, excluding marker rows."""
        return self._stored().filter("row_id IS NOT NULL").select(*_COLUMNS)

    def _stored(self) -> DataFrame:
        paths = [] if Folder(self.spark, self.path).is_empty() else [self.path]
        with batched_listing(self.spark):
            return self.spark.read.schema(_STORED_SCHEMA).parquet(*paths)

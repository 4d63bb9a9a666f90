"""Streaming jobs over staged employee rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from rostermill.operators.checks import (
    ERRORS_COLUMN,
    format_errors,
    is_valid,
    strip_cells,
)
from rostermill.operators.columns import column
from rostermill.operators.dedup import latest
from rostermill.operators.records import typed_fields
from rostermill.plans.register import StaffRegister
from rostermill.plans.tables import STAGING_TIMESTAMP_COLUMNS, validate_staged_rows
from rostermill.storage.merged_table import MergeOnReadTable
from rostermill.storage.outputs import run_concurrently, write_table
from rostermill.streaming.job import StatefulJob, StreamJob


class RowRouter(StreamJob):
    """Routes valid rows to the clean output as typed records, and invalid rows to quarantine with errors.

    Both are partitions of one file sink, so each micro-batch is validated once and committed atomically.
    """

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        validated = validate_staged_rows(stream)
        routed_df = validated.rows.select(
            *validated.labels,
            when(
                is_valid(), struct(*typed_fields(validated.rows, validated.schema))
            ).alias("record"),
            when(~is_valid(), struct(*map(column, validated.data_columns))).alias(
                "rejected"
            ),
            ERRORS_COLUMN,
            when(is_valid(), "clean").otherwise("quarantine").alias("destination"),
        )
        return routed_df.writeStream.partitionBy("destination").option(
            "path", f"{self.folder}/rows"
        )

    def records(self) -> DataFrame:
        valid_df = self._routed().filter("destination = 'clean'")
        return valid_df.select("*", "record.*").drop(
            "record", "rejected", ERRORS_COLUMN, "destination"
        )

    def quarantine(self) -> DataFrame:
        invalid_df = self._routed().filter("destination = 'quarantine'")
        return invalid_df.select("*", "rejected.*").drop(
            "record", "rejected", "destination"
        )

    def routes(self) -> DataFrame:
        """Return the label columns, ``destination`` and ``errors`` for every row."""
        return (
            self._routed()
            .withColumn("errors", format_errors())
            .drop("record", "rejected", ERRORS_COLUMN)
        )

    def _routed(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/rows")


class RowDeduplicator(StatefulJob):
    """Trims and deduplicates the rows of each input batch, writing only the first occurrence.

    Duplicates can arrive arbitrarily late, so there is no watermark: the state store keeps one 32-byte
    digest per distinct row.
    """

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        trimmed_df = strip_cells(stream.drop("row_id", *STAGING_TIMESTAMP_COLUMNS))
        deduplicated_df = (
            trimmed_df.mapInArrow(_deduplicate_locally, trimmed_df.schema)
            .withColumn("_digest", unhex(sha2(to_json(struct("*")), 256)))
            .dropDuplicates(["_digest"])
            .drop("_digest")
        )
        return deduplicated_df.writeStream.option("path", f"{self.folder}/rows")

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/rows")


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, which streaming ``dropDuplicates`` does not do."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


@dataclass(frozen=True)
class DailyQuality(StatefulJob):
    """Maintains counts of valid, invalid and late rows per source and export day.

    Lateness is computed from each row's own timestamps. There is no watermark, because it would drop
    the late rows that need to be counted.
    """

    late_after: timedelta = timedelta(days=7)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        export_ts = coalesce("exported_at", "received_at")
        is_late = col("received_at") - export_ts > lit(self.late_after)
        counts = (
            validate_staged_rows(stream)
            .rows.groupBy("source_id", to_date(export_ts).alias("export_day"))
            .agg(
                count_if(~is_late & is_valid()).alias("valid_rows"),
                count_if(~is_late & ~is_valid()).alias("invalid_rows"),
                count_if(is_late).alias("late_rows"),
            )
        )
        table = self._table
        table.create(self.spark.createDataFrame([], counts.schema).limit(0))
        # Running totals are upserted rather than added to the stored counts, so replays are idempotent.
        return counts.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.add(batch_df)
        )

    def counts(self) -> DataFrame:
        return self._table.read().drop("part")

    @property
    def _table(self) -> MergeOnReadTable:
        keep_latest = partial(latest, keys=["source_id", "export_day"], order=["part"])
        return MergeOnReadTable(self.spark, f"{self.folder}/counts", keep_latest)


class RegisterUpdater(StreamJob):
    """Upserts each micro-batch's valid rows into ``register`` and quarantines the invalid ones.

    Initialize the register from the existing staff table before the first run.
    """

    @property
    def register(self) -> StaffRegister:
        return StaffRegister(self.spark, f"{self.folder}/register")

    def quarantine(self) -> DataFrame:
        return self._portions("quarantine")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Idempotent: a replay leaves all records unchanged."""
        with validate_staged_rows(batch_df).cached() as validated:
            path = f"{self.folder}/quarantine/portion={batch_id}"
            write_quarantine = partial(write_table, validated.quarantine, path)
            run_concurrently(
                self.spark,
                [partial(self.register.merge, validated.records), write_quarantine],
            )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply)

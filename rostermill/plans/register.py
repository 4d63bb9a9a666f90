"""Upsert records into the downstream staff register without letting stale data overwrite newer rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, struct, when

from rostermill.employees import DETAIL_FIELDS, EMPLOYEE_KEY, EMPLOYEES
from rostermill.operators.dedup import latest
from rostermill.operators.records import export_fields
from rostermill.storage.merged_table import MergeOnReadTable
from rostermill.storage.outputs import write_partitioned_csv

_REGISTER_COLUMNS = (*EMPLOYEE_KEY, *DETAIL_FIELDS, "batch_no")


@dataclass(frozen=True)
class StaffRegister:
    """A table with one row per employee, from the latest batch that has a valid record for them.

    Each merge writes only its own latest records. After ``compact_after`` merges, the next merge
    first compacts the whole register.
    """

    spark: SparkSession
    path: str
    compact_after: int = MergeOnReadTable.compact_after

    @property
    def table(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark, self.path, _resolve_latest_records, self.compact_after
        )

    def start_from(self, register: DataFrame) -> None:
        """Seed from an existing register, keeping its values as is. No-op if already initialized."""
        self.table.create(
            register.selectExpr(*_REGISTER_COLUMNS, "bigint(NULL) AS row_id")
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert valid typed records. Merges are idempotent and order-independent."""
        self.table.add(
            latest(
                records.select(*_REGISTER_COLUMNS, "row_id"),
                EMPLOYEE_KEY,
                ["batch_no", "row_id"],
            )
        )

    def read(self) -> DataFrame:
        """Return the current rows with their source record's ``row_id``, which is null for seed rows.

        ``action`` indicates whether the last merge ``inserted``, ``updated`` or ``kept`` the row.
        """
        parts = self.table.current_parts()
        last_merge_part = parts[-1] if len(parts) > 1 else None
        is_changed = col("part").eqNullSafe(last_merge_part)
        existed_before = col("part") > col("first_part")
        action = (
            when(~is_changed, "kept")
            .when(existed_before, "updated")
            .otherwise("inserted")
        )
        return self.table.read(parts).select(
            *_REGISTER_COLUMNS, "row_id", action.alias("action")
        )


def export_per_source(register: DataFrame, path: str) -> DataFrame:
    """Write the seven employee fields as CSV partitioned by source, and return the data as read back."""
    export_df = register.select("source_id", *export_fields(EMPLOYEES))
    return write_partitioned_csv(export_df, path, "source_id", order=["employee_id"])


def _resolve_latest_records(stored: DataFrame) -> DataFrame:
    """Keep each employee's row with the highest ``batch_no``, preferring seed rows, then the highest ``row_id``.

    If a record is merged again, its first copy is kept, so ``part`` identifies where the row last changed.
    """
    sort_key = struct("batch_no", isnull("row_id"), "row_id", -col("part"))
    latest_record = max_by(
        struct(*DETAIL_FIELDS, "batch_no", "row_id", "part"), sort_key
    ).alias("winner")
    return (
        stored.groupBy(*EMPLOYEE_KEY)
        .agg(latest_record, F.min("part").alias("first_part"))
        .select("*", "winner.*")
    )

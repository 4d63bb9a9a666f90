"""Write job outputs as Parquet or CSV in overwrite mode and read them back from storage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rostermill.session import get_partition_count, setting, get_task_count
from rostermill.storage.paths import Folder

# Standard CSV. By default, Spark escapes with backslashes and trims values on write.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet and read it back."""
    overwrite_writer(table, path).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_tables(
    folder: str, subfolder: str = "", /, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Write each table to ``<folder>/<keyword name>/<subfolder>`` and read it back."""
    spark = next(iter(tables.values())).sparkSession
    write_fns = [
        partial(write_table, df, f"{folder}/{name}/{subfolder}")
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_fns)))


def run_concurrently(
    spark: SparkSession, write_fns: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent writes as concurrent Spark jobs, so small ones can use idle task slots.

    Blocks until all writes finish, and raises if any of them failed.
    """
    with ThreadPoolExecutor(len(write_fns)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
        return [future.result() for future in futures]


def write_csv(
    table: DataFrame, path: str, single_file_order: Sequence[str] = ()
) -> DataFrame:
    """Write a table as UTF-8 CSV with a header, even if it is empty, and read it back.

    Nulls and empty strings both become empty fields; all other values round-trip exactly. The output
    is a folder of part files. Pass ``single_file_order`` to write one file sorted by those columns.
    """
    if single_file_order:
        table = to_single_partition(table, *single_file_order)
    _csv_writer(table, path, len(table.columns)).csv(path)
    return read_written_csv(table.sparkSession, path, table.schema)


def write_partitioned_csv(
    table: DataFrame, path: str, partition_col: str, order: Sequence[str]
) -> DataFrame:
    """Like :func:`write_csv`, but partitioned by ``partition_col``, which is omitted from the files."""
    if table.isEmpty():
        write_csv(table.drop(partition_col), path)
        return table.limit(0)
    writer = _csv_writer(
        cluster_for_write(table, partition_col, *order), path, len(table.columns) - 1
    )
    writer.partitionBy(partition_col).csv(path)
    with batched_listing(table.sparkSession):
        return read_written_csv(table.sparkSession, path, table.schema).select(
            *table.columns
        )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`. Only empty fields are null; ``NA`` stays a string."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path, lineSep="\n")


def to_single_partition(table: DataFrame, *order: str) -> DataFrame:
    """Repartition into one sorted partition. A single task writes it, so use for small exports only."""
    return table.repartition(1).sortWithinPartitions(*order)


def cluster_for_write(table: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort rows for a write partitioned by the first of ``columns``.

    This writes one file for a small partition and spreads a large one across many tasks.
    """
    num_partitions = get_partition_count(table.sparkSession, per_core=3)
    return table.repartitionByRange(num_partitions, *columns).sortWithinPartitions(
        *columns
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit partition discovery to one task per core instead of one per folder."""
    return setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        get_task_count(spark),
    )


def overwrite_writer(
    table: DataFrame, path: str, partitions: str = "static"
) -> DataFrameWriter:
    """Return a writer that only overwrites output previously written by this library.

    ``partitions`` is the partition overwrite mode, ``static`` or ``dynamic``. A hidden marker file is
    created next to the path before the first write. A non-empty path with no marker, such as an input
    table passed by mistake, raises ``FileExistsError``.
    """
    target = Folder(table.sparkSession, path)
    marker = f".{target.name}.output"
    if not target.parent.has(marker):
        if not target.is_empty():
            raise FileExistsError(f"{path} holds something other than earlier output.")
        target.parent.touch(marker)
    return table.write.mode("overwrite").option("partitionOverwriteMode", partitions)


def _csv_writer(table: DataFrame, path: str, num_columns: int) -> DataFrameWriter:
    # Quote empty values in single-column output, or they become blank lines that readers skip.
    empty = '""' if num_columns == 1 else ""
    return overwrite_writer(table, path).options(
        **CSV_OPTIONS, lineSep="\n", emptyValue=empty, nullValue=empty
    )

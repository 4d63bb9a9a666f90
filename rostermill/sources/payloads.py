"""Read and emit binary file payloads in small batches to bound memory use."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Spark's vectorized Parquet reader defaults to 4,096 rows per batch, which overflows with megabyte payloads.
BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"
PAYLOADS_PER_BATCH = 4

_FLUSH_BYTES = 16 << 20


def read_payloads(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table of file payloads, using a small batch size for every scan.

    A scan takes its batch size from the session that loaded the table. The table is therefore
    loaded in a separate session, so the batch size of the caller's other tables is unaffected.
    """
    reader_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        # Application-wide configs cannot be set at runtime, and the new session already inherits them.
        with suppress(AnalysisException):
            reader_session.conf.set(key, value)
    reader_session.conf.set(BATCH_SIZE_CONF, PAYLOADS_PER_BATCH)
    df = reader_session.read.load(path, "parquet", schema)
    # Rebind to the caller's session: a union uses the session of its left side, which is empty and optimized away.
    return spark.read.schema(df.schema).parquet().limit(0).union(df)


def to_payload_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows with a ``payload`` to Arrow batches of bounded size, for use as task output."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["payload"] or b"")
        if buffered_bytes > _FLUSH_BYTES:
            yield from pa.Table.from_pylist(buffer, schema).to_batches()
            buffer, buffered_bytes = [], 0
    yield from pa.Table.from_pylist(buffer, schema).to_batches()

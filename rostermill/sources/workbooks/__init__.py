"""Extract the first worksheet of Excel workbooks, for which Spark has no built-in reader.

Python only converts each worksheet to CSV parts. Headers, rows, cells and null tokens are then handled
by the same Spark transformations as for CSV files, so all three formats behave consistently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rostermill.sources.formats import XLS, XLSX
from rostermill.sources.payloads import to_payload_batches
from rostermill.sources.workbooks.grid import Grid
from rostermill.sources.workbooks.xls import xls_cells
from rostermill.sources.workbooks.xlsx import xlsx_cells

_CELL_READERS = {XLSX: xlsx_cells, XLS: xls_cells}
WORKBOOK_FORMATS = tuple(_CELL_READERS)


def unpack_workbooks(
    parts: DataFrame,
    part_bytes: int,
    load_payload: Callable[[dict], bytes] = itemgetter("payload"),
) -> DataFrame:
    """Replace each workbook row with the CSV parts of its first worksheet.

    An unreadable workbook gets a ``problem`` and a null payload. Other rows pass through unchanged.
    ``load_payload`` returns the workbook bytes for a row.
    """
    return parts.mapInArrow(
        partial(_unpack_batches, part_bytes, load_payload), parts.schema.toNullable()
    )


def _unpack_batches(
    part_bytes: int,
    load_payload: Callable[[dict], bytes],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_workbook = pc.is_in(batch["file_format"], pa.array(WORKBOOK_FORMATS))
        yield batch.filter(pc.invert(is_workbook))
        files = batch.filter(is_workbook).to_pylist()
        parts = (
            part
            for file in files
            for part in _unpack_workbook(file, load_payload(file), part_bytes)
        )
        yield from to_payload_batches(parts, batch.schema)


def _unpack_workbook(file: dict, payload: bytes, part_bytes: int) -> Iterator[dict]:
    try:
        grid = Grid(_CELL_READERS[file["file_format"]](payload), part_bytes)
    except MemoryError:
        # Running out of memory does not mean the workbook is corrupt, so let the task fail and be retried.
        raise
    except Exception as error:
        # Corrupt workbooks raise many exception types, and none should block the other files.
        yield file | {"payload": None, "problem": f"{type(error).__name__}: {error}"}
    else:
        for part_no, (first_row, text) in enumerate(grid.csv_parts()):
            yield file | {
                "part_no": part_no,
                "first_row": first_row,
                "payload": text.encode("utf-8-sig"),
            }

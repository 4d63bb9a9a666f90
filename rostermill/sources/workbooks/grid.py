"""Helpers shared by the XLS and XLSX readers: number formatting and conversion of cells to CSV."""

from __future__ import annotations

import csv
import marshal
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import chain
from types import SimpleNamespace

import numpy as np

# Zero-based row and column indexes, and the cell text (None for an error such as #DIV/0!).
Cell = tuple[int, int, str | None]

# IDs of Excel's built-in date formats and time-only formats.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)}
_TIME_FORMAT_IDS = {*range(18, 22), 32, 33, *range(45, 48)}

# Quoted text, colours, locales and escaped characters, which are ignored when classifying a format.
_FORMAT_DECORATION = re.compile(r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].|general')

# Maximum dimensions of an Excel worksheet.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384

_ROWS_PER_BAND = 256

DATE, TIME = "date", "time"


def classify_number_format(format_id: int, format_code: str | None) -> str | None:
    """Classify a number format as DATE, TIME or None. ``format_code`` is None for built-in formats."""
    if format_code is None:
        return (
            DATE
            if format_id in _DATE_FORMAT_IDS
            else TIME if format_id in _TIME_FORMAT_IDS else None
        )
    symbols = set(_FORMAT_DECORATION.sub("", format_code.lower()))
    if symbols & set("hs") and not symbols & set("dy"):
        return TIME
    return DATE if symbols & set("dmy") else None


def format_cell_number(
    number: float, format_type: str | None, is_1904: bool
) -> str | None:
    """Format a number as ``yyyy-MM-dd``, ``HH:mm:ss`` or a decimal. Out-of-range dates return None."""
    if format_type == TIME and 0 <= number < 1:
        return (
            datetime.min + timedelta(milliseconds=round(number * 86_400_000))
        ).strftime("%H:%M:%S")
    if format_type != DATE:
        return (
            str(int(number))
            if number.is_integer()
            else np.format_float_positional(number)
        )
    # The 1900 date system treats 1900 as a leap year, so dates before 29 February are off by one.
    epoch = (
        datetime(1904, 1, 1)
        if is_1904
        else datetime(1899, 12, 31 if 1 <= number < 60 else 30)
    )
    try:
        return (
            (epoch + timedelta(milliseconds=round(number * 86_400_000)))
            .date()
            .isoformat()
        )
    except (OverflowError, ValueError):
        return None


class Grid:
    """A worksheet's cell range, from A1 to the last non-empty row and column.

    The width and the workbook's integrity are unknown until the last cell is read. Cells are therefore
    buffered in compressed bands of rows, using about as much memory as the workbook itself.
    """

    def __init__(self, cells: Iterable[Cell], part_size: int) -> None:
        self._part_size = part_size
        self._height = 0
        self._width = 0
        self._loose = defaultdict(list)
        self._packed = defaultdict(list)
        buffered_size = 0
        for row, column, text in cells:
            if not (0 <= row < _MAX_ROWS and 0 <= column < _MAX_COLUMNS):
                raise ValueError("a cell lies outside the sheet")
            if text == "":
                continue
            self._height, self._width = max(self._height, row + 1), max(
                self._width, column + 1
            )
            self._loose[row // _ROWS_PER_BAND].append((row, column, text))
            buffered_size += 16 + len(text or "")
            if buffered_size > part_size:
                for band, band_cells in self._loose.items():
                    self._packed[band].append(
                        zlib.compress(marshal.dumps(band_cells), 1)
                    )
                self._loose, buffered_size = defaultdict(list), 0

    def csv_parts(self) -> Iterator[tuple[int, str]]:
        """Yield ``(data row offset, CSV text)`` chunks, each starting with the header."""
        lines = self._lines()
        header = next(lines, "")
        row_offset, chunk, chunk_size = 0, [], 0
        for line in lines:
            if chunk_size > self._part_size:
                yield row_offset, header + "".join(chunk)
                row_offset = row_offset + len(chunk)
                chunk = []
                chunk_size = 0
            chunk.append(line)
            chunk_size += len(line)
        yield row_offset, header + "".join(chunk)

    def _lines(self) -> Iterator[str]:
        """Yield CSV lines. Only the header is padded to full width, which keeps sparse sheets cheap."""
        pseudo_buffer = SimpleNamespace(write=str)
        rows = defaultdict(dict)
        # Quote single-field records so that an empty one is distinguishable from a blank line.
        writer = csv.writer(pseudo_buffer)
        quoting_writer = csv.writer(pseudo_buffer, quoting=csv.QUOTE_ALL)
        for row in range(self._height):
            band, band_offset = divmod(row, _ROWS_PER_BAND)
            if band_offset == 0:
                decompressed = (
                    marshal.loads(zlib.decompress(block))
                    for block in self._packed[band]
                )
                for cell_row, column, text in chain(*decompressed, self._loose[band]):
                    rows[cell_row][column] = text
            row_cells = rows.pop(row, {})
            num_fields = max(row_cells, default=0) + 1 if row else self._width
            yield (quoting_writer if num_fields == 1 else writer).writerow(
                map(row_cells.get, range(num_fields))
            )

"""Read stored cell values from the first sheet of an Excel 97-2003 workbook ([MS-CFB] and [MS-XLS])."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from io import BytesIO
from struct import iter_unpack, pack, unpack, unpack_from

from rostermill.sources.workbooks.grid import (
    Cell,
    format_cell_number,
    classify_number_format,
)

# BIFF record types for workbook metadata and cell values.
_BOF = 0x809
_EOF = 0x0A
_CONTINUE = 0x3C
_PASSWORD = 0x2F
_DATE_MODE = 0x22
_FORMAT = 0x41E
_STYLE = 0xE0
_TAB = 0x85
_SHARED_STRINGS = 0xFC
_SHARED_TEXT = 0xFD
_TEXT = 0x204
_RICH_TEXT = 0xD6
_FORMULA_TEXT = 0x207
_NUMBER = 0x203
_SHORT_NUMBER = 0x27E
_SHORT_NUMBERS = 0xBD
_BOOL_OR_ERROR = 0x205
_FORMULA = 0x06

# Sector and mini sector sizes, keyed by the header's byte order mark and two sector shift fields.
_SECTOR_SIZES = {
    bytes.fromhex("FEFF 0900 0600"): (512, 64),
    bytes.fromhex("FEFF 0C00 0600"): (4096, 64),
}

_BIFF8 = 0x600
_LAST_SECTOR_ID = 0xFFFFFFFA


def xls_cells(payload: bytes) -> Iterator[Cell]:
    stream = _read_workbook_stream(payload)
    is_1904, format_codes, format_ids, sheet_offsets, shared_strings = (
        False,
        {},
        [],
        [],
        [],
    )
    for record_type, body, boundaries in _records(stream, 0):
        if record_type == _PASSWORD:
            raise ValueError("the workbook is encrypted")
        if record_type == _DATE_MODE:
            is_1904 = body[0] == 1
        elif record_type == _FORMAT:
            format_codes[unpack_from("<H", body)[0]] = _read_string(
                BytesIO(body), boundaries, 2
            )
        elif record_type == _STYLE:
            format_ids.append(unpack_from("<H", body, 2)[0])
        elif record_type == _TAB and body[5] == 0:
            sheet_offsets.append(unpack_from("<I", body)[0])
        elif record_type == _SHARED_STRINGS:
            buffer = BytesIO(body)
            _, count = unpack("<II", buffer.read(8))
            shared_strings = [_read_string(buffer, boundaries) for _ in range(count)]
    styles = {
        i: classify_number_format(fmt_id, format_codes.get(fmt_id))
        for i, fmt_id in enumerate(format_ids)
    }

    def format_number(value: float, style_index: int) -> str | None:
        return format_cell_number(value, styles.get(style_index), is_1904)

    for record_type, body, boundaries in _records(stream, sheet_offsets[0]):
        if record_type == _SHARED_TEXT:
            row, column, _, string_index = unpack_from("<HHHI", body)
            yield row, column, shared_strings[string_index]
        elif record_type in (_TEXT, _RICH_TEXT):
            yield *unpack_from("<HH", body), _read_string(BytesIO(body), boundaries, 6)
        elif record_type in (_SHORT_NUMBER, _SHORT_NUMBERS):
            row, first_column = unpack_from("<HH", body)
            values = iter_unpack(
                "<Hi", body[4:] if record_type == _SHORT_NUMBER else body[4:-2]
            )
            for column, (style_index, rk) in enumerate(values, first_column):
                yield row, column, format_number(_decode_rk_number(rk), style_index)
        elif record_type == _BOOL_OR_ERROR:
            row, column, _, value, is_error = unpack_from("<HHH??", body)
            yield row, column, None if is_error else str(value)
        elif record_type == _FORMULA and body[12:14] == b"\xff\xff":
            # The result is a boolean (1), an error (2), or a string stored in a following record.
            row, column, _, result_type, value = unpack_from("<HHHBx?", body)
            yield row, column, {1: str(value), 2: None}.get(result_type, "")
        elif record_type == _FORMULA_TEXT:
            yield row, column, _read_string(BytesIO(body), boundaries)
        elif record_type in (_NUMBER, _FORMULA):
            row, column, style_index, value = unpack_from("<HHHd", body)
            yield row, column, format_number(value, style_index)


def _read_workbook_stream(payload: bytes) -> bytes:
    """Reassemble the compound file's ``Workbook`` stream from its sector chain."""
    if payload[28:34] not in _SECTOR_SIZES:
        raise ValueError("the file is not a compound file")
    sector_size, mini_sector_size = _SECTOR_SIZES[payload[28:34]]
    dir_start, _, mini_cutoff, mini_fat_start, _, difat_sector, difat_count = (
        unpack_from("<7I", payload, 48)
    )
    sectors = payload[sector_size:]

    def read_sector_ids(sector: int) -> tuple[int, ...]:
        if (sector + 1) * sector_size > len(sectors):
            raise ValueError("the file is cut off")
        return unpack_from(f"<{sector_size // 4}I", sectors, sector * sector_size)

    fat_sectors = list(unpack_from("<109I", payload, 76))
    for _ in range(min(difat_count, len(sectors) // sector_size)):
        *difat_entries, difat_sector = read_sector_ids(difat_sector)
        fat_sectors += difat_entries
    fat = [
        n
        for sector in dict.fromkeys(fat_sectors)
        if sector <= _LAST_SECTOR_ID
        for n in read_sector_ids(sector)
    ]
    dir_entries = list(
        iter_unpack(
            "<64sH50xII4x", _read_sector_chain(sectors, sector_size, fat, dir_start)
        )
    )
    for name, name_length, start_sector, stream_size in dir_entries:
        if name[: name_length - 2].decode("utf-16-le").lower() != "workbook":
            continue
        if stream_size < mini_cutoff:
            mini_fat = [
                n
                for (n,) in iter_unpack(
                    "<I", _read_sector_chain(sectors, sector_size, fat, mini_fat_start)
                )
            ]
            mini_stream = _read_sector_chain(
                sectors, sector_size, fat, dir_entries[0][2]
            )
            return _read_sector_chain(
                mini_stream, mini_sector_size, mini_fat, start_sector
            )[:stream_size]
        return _read_sector_chain(sectors, sector_size, fat, start_sector)[:stream_size]
    raise ValueError("the file holds no Excel 97-2003 workbook")


def _read_sector_chain(
    sectors: bytes, sector_size: int, fat: Sequence[int], sector_id: int
) -> bytes:
    chunks = []
    while sector_id <= _LAST_SECTOR_ID:
        if max(sector_id, len(chunks)) * sector_size >= len(sectors):
            raise ValueError("the file is cut off or its sectors form a loop")
        chunks.append(sectors[sector_id * sector_size : (sector_id + 1) * sector_size])
        sector_id = fat[sector_id]
    return b"".join(chunks)


def _records(stream: bytes, offset: int) -> Iterator[tuple[int, bytes, list[int]]]:
    """Yield each record of a substream as (type, body, fragment end offsets in descending order)."""
    if unpack_from("<H2xH", stream, offset) != (_BOF, _BIFF8):
        raise ValueError("the workbook is not in the Excel 97-2003 format")
    depth = 0
    while True:
        record_type = unpack_from("<H", stream, offset)[0]
        body = bytearray()
        boundaries = []
        while not boundaries or stream[offset : offset + 2] == pack("<H", _CONTINUE):
            end = offset + 4 + unpack_from("<H", stream, offset + 2)[0]
            body += stream[offset + 4 : end]
            boundaries.append(len(body))
            offset = end
        # Skip embedded charts, which are nested substreams with their own value records.
        depth += (record_type == _BOF) - (record_type == _EOF)
        if depth == 0:
            return
        if depth == 1:
            yield record_type, bytes(body), boundaries[::-1]


def _read_string(body: BytesIO, boundaries: list[int], skip_bytes: int = 0) -> str:
    """Read one string. If it spans CONTINUE records, each one redeclares the character width."""
    body.read(skip_bytes)
    remaining, flags = unpack("<HB", body.read(3))
    trailer_size = 4 * unpack("<H", body.read(2))[0] if flags & 8 else 0
    trailer_size += unpack("<I", body.read(4))[0] if flags & 4 else 0
    utf16_bytes = b""
    while True:
        while boundaries[-1] < body.tell():
            boundaries.pop()
        char_width = 1 + (flags & 1)
        count = min(remaining, (boundaries[-1] - body.tell()) // char_width)
        chunk = body.read(count * char_width)
        utf16_bytes += (
            chunk if char_width == 2 else chunk.decode("latin-1").encode("utf-16-le")
        )
        remaining -= count
        if not remaining:
            body.read(trailer_size)
            return utf16_bytes.decode("utf-16-le", "replace")
        (flags,) = body.read(1)


def _decode_rk_number(rk: int) -> float:
    """Decode an RK number: a 30-bit integer or the high 30 bits of a double, optionally scaled by 100."""
    value = float(rk >> 2) if rk & 2 else unpack("<d", pack("<4xi", rk & ~3))[0]
    return value / 100 if rk & 1 else value

"""Build small XLSX and XLS workbooks from rows of Python values."""

import io
import struct
import zipfile
from dataclasses import dataclass
from xml.sax.saxutils import escape

# Number formats by style index: general, built-in date, custom date, number with a text prefix, time of day.
GENERAL, SHORT_DATE, LONG_DATE, LABELLED, CLOCK = range(5)
_FORMAT_IDS = (0, 14, 164, 165, 166)
_FORMAT_CODES = {164: "[$-409]d mmmm yyyy", 165: '"id "0;[Red]0', 166: "h:mm"}

ERROR = object()


@dataclass(frozen=True)
class StyledCell:
    number: float
    style: int


@dataclass(frozen=True)
class FormulaCell:
    result: object


def build_zip(parts):
    output = io.BytesIO()
    with zipfile.ZipFile(output, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return output.getvalue()


def xlsx(rows, from_1904=False):
    """Build an XLSX workbook from ``rows``.

    Text is stored as shared strings, each with two rich-text runs and a phonetic run.
    Every third column uses inline strings instead.
    """
    shared_strings, row_elements = [], []

    def build_cell(column, row, value):
        open_tag = f'<c r="{"" if column < 26 else chr(64 + column // 26)}{chr(65 + column % 26)}{row}"'
        formula = "<f>X()</f>" if isinstance(value, FormulaCell) else ""
        value = value.result if formula else value
        if value is None:
            return f'{open_tag} s="1"/>'
        if value is ERROR:
            return f'{open_tag} t="e">{formula}<v>#DIV/0!</v></c>'
        if isinstance(value, bool):
            return f'{open_tag} t="b">{formula}<v>{int(value)}</v></c>'
        if not isinstance(value, str):
            value = (
                value if isinstance(value, StyledCell) else StyledCell(value, GENERAL)
            )
            return f'{open_tag} s="{value.style}">{formula}<v>{value.number!r}</v></c>'
        if formula:
            return f'{open_tag} t="str">{formula}<v>{_escape_xml(value)}</v></c>'
        if column % 3 == 2:
            return f'{open_tag} t="inlineStr"><is><t>{_escape_xml(value)}</t></is></c>'
        runs = "".join(
            f"<r><t>{_escape_xml(part)}</t></r>" for part in (value[:2], value[2:])
        )
        shared_strings.append(f"<si>{runs}<rPh><t>hint</t></rPh></si>")
        return f'{open_tag} t="s"><v>{len(shared_strings) - 1}</v></c>'

    for row_no, row in enumerate(rows, 1):
        if row:
            cells = "".join(
                build_cell(column, row_no, value) for column, value in enumerate(row)
            )
            row_elements.append(f'<row r="{row_no}">{cells}</row>')
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_relationships(**targets):
        entries = "".join(
            f'<Relationship Id="{name}" Type="{rels_ns}/{name.rstrip("12")}" Target="{target}"/>'
            for name, target in targets.items()
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{entries}</Relationships>'

    number_formats = "".join(
        f"<numFmt numFmtId='{n}' formatCode='{c}'/>" for n, c in _FORMAT_CODES.items()
    )
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in _FORMAT_IDS)
    return build_zip(
        {
            "_rels/.rels": build_relationships(officeDocument="xl/workbook.xml"),
            # The first tab is deliberately not the first sheet file.
            "xl/workbook.xml": (
                f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
                '<sheet sheetId="2" r:id="worksheet2"/><sheet sheetId="1" r:id="worksheet1"/>'
                "</sheets></workbook>"
            ),
            "xl/_rels/workbook.xml.rels": build_relationships(
                worksheet1="worksheets/sheet1.xml",
                worksheet2="/xl/worksheets/sheet2.xml",
                styles="styles.xml",
                sharedStrings="sharedStrings.xml",
            ),
            "xl/styles.xml": (
                f"<styleSheet {main_xmlns}><numFmts>{number_formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>"
            ),
            "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
            "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
            "xl/worksheets/sheet2.xml": (
                f"<worksheet {main_xmlns}><sheetData>{''.join(row_elements)}</sheetData></worksheet>"
            ),
        }
    )


def _escape_xml(text):
    return "".join(
        f"_x{ord(c):04X}_" if c < " " and c not in "\t\n" else c for c in escape(text)
    )


def xls(rows, from_1904=False, part_bytes=64):
    """Build an XLS (BIFF8) workbook from ``rows``.

    The shared string table is split into records of about ``part_bytes`` bytes,
    so that many strings span a record boundary.
    """
    shared_strings = []

    def build_cell(row, column, value):
        is_formula = isinstance(value, FormulaCell)
        value = value.result if is_formula else value
        style = value.style if isinstance(value, StyledCell) else GENERAL
        value = value.number if isinstance(value, StyledCell) else value
        cell_header = struct.pack("<HHH", row, column, style)
        if value is None:
            return _build_biff_record(0x201, cell_header)
        if isinstance(value, str):
            if is_formula:
                return _build_biff_record(
                    0x06, cell_header + bytes(6) + b"\xff\xff" + bytes(8)
                ) + _build_biff_record(0x207, _encode_biff_string(value))
            if column % 3 == 2:
                return _build_biff_record(
                    0x204, cell_header + _encode_biff_string(value)
                )
            shared_strings.append(value)
            return _build_biff_record(
                0xFD, cell_header + struct.pack("<I", len(shared_strings) - 1)
            )
        if value is ERROR or isinstance(value, bool):
            code, is_error = (7, 1) if value is ERROR else (int(value), 0)
            if is_formula:
                return _build_biff_record(
                    0x06,
                    cell_header
                    + bytes([1 + is_error, 0, code, 0, 0, 0, 255, 255])
                    + bytes(8),
                )
            return _build_biff_record(0x205, cell_header + bytes([code, is_error]))
        if not is_formula and abs(value) < 1e6 and value * 4 == int(value * 4):
            rk_value = struct.pack("<i", int(value * 100) << 2 | 3)
            if row % 2:
                return _build_biff_record(
                    0xBD, cell_header + rk_value + cell_header[2:4]
                )
            return _build_biff_record(0x27E, cell_header + rk_value)
        return _build_biff_record(
            0x06 if is_formula else 0x203,
            cell_header + struct.pack("<d", value) + bytes(8 * is_formula),
        )

    cells = b"".join(
        build_cell(r, c, value)
        for r, row in enumerate(rows)
        for c, value in enumerate(row)
    )
    chart = _build_biff_substream(
        0x20, _build_biff_record(0x203, struct.pack("<HHHd", 900, 0, 0, 1.0))
    )
    global_records = (
        _build_biff_record(0x22, struct.pack("<H", from_1904))
        + b"".join(
            _build_biff_record(0x41E, struct.pack("<H", n) + _encode_biff_string(c))
            for n, c in _FORMAT_CODES.items()
        )
        + b"".join(
            _build_biff_record(0xE0, struct.pack("<HH16x", 0, format_id))
            for format_id in _FORMAT_IDS
        )
        + _build_shared_string_table(shared_strings, part_bytes)
    )

    def build_globals(sheet_offset):
        return _build_biff_substream(
            0x05,
            global_records
            + _build_biff_record(
                0x85, struct.pack("<IBBBB", sheet_offset, 0, 0, 1, 0) + b"A"
            ),
        )

    return _build_compound_file(
        build_globals(len(build_globals(0)))
        + _build_biff_substream(0x10, chart + cells)
    )


def _build_biff_record(record_type, body):
    return struct.pack("<HH", record_type, len(body)) + body


def _build_biff_substream(substream_type, body):
    return (
        _build_biff_record(0x809, struct.pack("<HH12x", 0x600, substream_type))
        + body
        + _build_biff_record(0x0A, b"")
    )


def _encode_biff_string(value):
    encoded = value.encode("utf-16-le")
    return struct.pack("<HB", len(encoded) // 2, 1) + encoded


def _build_shared_string_table(strings, part_bytes):
    parts = [bytearray(struct.pack("<II", len(strings), len(strings)))]
    for index, value in enumerate(strings):
        is_utf16 = int(max(value, default="") > "\xff")
        is_rich_text = index % 2
        encoded = value.encode("utf-16-le" if is_utf16 else "latin-1")
        if len(parts[-1]) >= part_bytes:
            parts.append(bytearray())
        parts[-1] += (
            struct.pack("<HB", len(encoded) >> is_utf16, is_utf16 | 8 * is_rich_text)
            + b"\1\0" * is_rich_text
        )
        for offset in range(0, len(encoded), 1 + is_utf16):
            if len(parts[-1]) >= part_bytes:
                parts.append(bytearray([is_utf16]))
            parts[-1] += encoded[offset : offset + 1 + is_utf16]
        parts[-1] += bytes(4 * is_rich_text)
    return b"".join(
        _build_biff_record(0x3C if i else 0xFC, bytes(part))
        for i, part in enumerate(parts)
    )


def _build_compound_file(stream):
    """Wrap a workbook stream in an OLE2 compound file.

    As in Excel, a stream under 4096 bytes is stored in the root entry's mini stream (64-byte sectors).
    """
    end_of_chain = 0xFFFFFFFE
    free_sector = 0xFFFFFFFF
    fat = []
    body = bytearray()

    def append_sectors(data):
        start, count = len(fat), -(-len(data) // 512)
        fat.extend([*range(start + 1, start + count), end_of_chain])
        body.extend(data.ljust(count * 512, b"\xff"))
        return start

    def build_dir_entry(name, start, length):
        return struct.pack(
            "<64sH50xII4x", name.encode("utf-16-le"), 2 * len(name) + 2, start, length
        )

    def pack_uint32s(values):
        return struct.pack(f"<{len(values)}I", *values)

    use_mini_stream = len(stream) < 4096
    append_sectors(stream)
    mini_fat_start = (
        append_sectors(pack_uint32s([*range(1, -(-len(stream) // 64)), end_of_chain]))
        if use_mini_stream
        else end_of_chain
    )
    root_entry = build_dir_entry(
        "Root Entry",
        0 if use_mini_stream else end_of_chain,
        len(stream) * use_mini_stream,
    )
    directory_start = append_sectors(
        (root_entry + build_dir_entry("Workbook", 0, len(stream))).ljust(512, b"\0")
    )
    fat_sectors = list(range(len(fat), len(fat) + -(-len(fat) // 128)))
    append_sectors(pack_uint32s(fat))
    version = struct.pack("<16x5H10x", 0x3E, 3, 0xFFFE, 9, 6)
    sector_layout = pack_uint32s(
        [
            len(fat_sectors),
            directory_start,
            0,
            4096,
            mini_fat_start,
            use_mini_stream,
            end_of_chain,
            0,
        ]
    )
    header = bytes.fromhex("D0CF11E0A1B11AE1") + version + sector_layout
    return (
        header + pack_uint32s((fat_sectors + [free_sector] * 109)[:109]) + bytes(body)
    )

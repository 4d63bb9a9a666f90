"""Read stored cell values from the first sheet of an XLSX workbook (ECMA-376)."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import Element, fromstring, iterparse

from rostermill.sources.workbooks.grid import (
    Cell,
    format_cell_number,
    classify_number_format,
)

# Escape sequences for control characters and the underscore in XML text.
_ESCAPE_PATTERN = re.compile("_x(00[01][0-9A-Fa-f]|005[Ff])_")


def xlsx_cells(payload: bytes) -> Iterator[Cell]:
    archive = zipfile.ZipFile(io.BytesIO(payload))
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    workbook = fromstring(archive.read(workbook_path))
    part_paths = _read_relationships(archive, workbook_path)
    # Workbooks use one of two XML namespaces. Matching it explicitly is much faster than a wildcard.
    namespace = workbook.tag.removesuffix("workbook")
    is_1904 = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )
    has_strings = part_paths.get("sharedStrings") in archive.namelist()
    string_items = (
        _iter_elements(archive, part_paths["sharedStrings"], namespace + "si")
        if has_strings
        else ()
    )
    shared_strings = [_read_rich_text(item, namespace) for item in string_items]
    styles = _read_styles(archive, part_paths.get("styles"))

    def read_cell_text(cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            return "".join(
                _read_rich_text(item, namespace)
                for item in cell.findall(namespace + "is")
            )
        if not value:
            return ""
        if cell_type == "s":
            return shared_strings[int(value)]
        if cell_type == "n":
            return format_cell_number(
                float(value), styles.get(int(cell.get("s", 0))), is_1904
            )
        if cell_type == "b":
            return str(value in ("1", "true"))
        if cell_type == "d":
            return value.partition("T")[0]
        return None if cell_type == "e" else _unescape(value)

    first_sheet = workbook.find("{*}sheets/{*}sheet")
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    row_number = 0
    for row in _iter_elements(archive, part_paths[rel_id], namespace + "row"):
        row_number = int(row.get("r", row_number + 1))
        column_number = 0
        for cell in row.findall(namespace + "c"):
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            yield row_number - 1, column_number - 1, read_cell_text(cell)


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return a part's relationship target paths, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    paths = {}
    for rel in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/")
        paths[rel.get("Id")] = paths[posixpath.basename(rel.get("Type"))] = path
    return paths


def _iter_elements(archive: zipfile.ZipFile, path: str, tag: str) -> Iterator[Element]:
    """Stream the elements with the given tag, without loading the full XML tree into memory."""
    with archive.open(path) as xml_file:
        for _, element in iterparse(xml_file):
            if element.tag == tag:
                yield element
                element.clear()


def _read_styles(archive: zipfile.ZipFile, path: str | None) -> dict[int, str | None]:
    if path not in archive.namelist():
        return {}
    styles = fromstring(archive.read(path))
    custom_formats = styles.iterfind("{*}numFmts/{*}numFmt")
    format_codes = {
        int(entry.get("numFmtId")): entry.get("formatCode") for entry in custom_formats
    }
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        i: classify_number_format(fmt_id, format_codes.get(fmt_id))
        for i, fmt_id in enumerate(format_ids)
    }


def _read_rich_text(item: Element, namespace: str) -> str:
    """Concatenate the text runs of a string item, excluding phonetic hints."""
    runs = (item, *item.findall(namespace + "r"))
    return _unescape("".join(run.findtext(namespace + "t", "") for run in runs))


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference such as ``AB12``, or 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number

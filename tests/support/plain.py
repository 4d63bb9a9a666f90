"""Row-by-row Python reference implementations of parsing and validation, used to verify the Spark jobs."""

import re
from dataclasses import dataclass, field
from datetime import date

from rostermill.employees import EMPLOYEES, FIELDS
from rostermill.functions.dates import DATE_FORMATS
from rostermill.operators.conform import map_column_names
from rostermill.sources.csv_text import NULL_TOKENS
from rostermill.sources.workbooks.xls import xls_cells
from rostermill.sources.workbooks.xlsx import xlsx_cells


def parse_date(text):
    for date_format in DATE_FORMATS:
        parts = dict(
            zip(date_format.split(date_format[1]), text.split(date_format[1], 2))
        )
        if re.fullmatch(
            "[0-9]{4} [0-9]{1,2} [0-9]{1,2}", " ".join(parts.get(p, "") for p in "YMD")
        ):
            try:
                return date(*(int(parts[part]) for part in "YMD"))
            except ValueError:
                pass
    return None


_RULES = {
    "employee_id": (
        lambda text: re.fullmatch(r"\+?[0-9]+(_[0-9]+)*", text) and int(text) > 0,
        "must be a positive integer, got",
    ),
    "email": (
        re.compile(r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}", re.I).fullmatch,
        "is invalid",
    ),
    "phone_number": (re.compile(r"\+?[\d\s.()-]{7,20}").fullmatch, "is invalid"),
    "hire_date": (parse_date, "is not a valid date"),
}


def get_row_errors(row):
    missing = [name for name in FIELDS if not row[name] and name != "phone_number"]
    return [f"'{name}' is required but missing or empty." for name in missing] + [
        f"'{name}' {message}: '{row[name]}'."
        for name, (is_valid, message) in _RULES.items()
        if row[name] and not is_valid(row[name])
    ]


@dataclass
class DedupedRow:
    key: object
    row: dict
    copies: int = 0

    @property
    def errors(self):
        return get_row_errors(self.row)

    @property
    def record(self):
        return (
            *(self.row[name] or None for name in FIELDS[:-1]),
            parse_date(self.row["hire_date"]),
        )


def deduplicate_rows(keyed_rows):
    """Strip whitespace and deduplicate rows, keeping the lowest key and counting the copies of each."""
    groups = {}
    for key, row in sorted(keyed_rows, key=lambda entry: entry[0]):
        row = {name: value and value.strip() for name, value in row.items()}
        dedup_key = frozenset(item for item in row.items() if item[1] is not None)
        groups.setdefault(dedup_key, DedupedRow(key, row)).copies += 1
    return list(groups.values())


def compute_counters(deduped_rows):
    total = sum(row.copies for row in deduped_rows)
    invalid = sum(bool(row.errors) for row in deduped_rows)
    return total, len(deduped_rows) - invalid, invalid, total - len(deduped_rows)


def cells_to_dict(names, cells):
    return dict(zip(names, [*(cells or []), *[None] * len(names)]))


def missing_fields(headers, schema=EMPLOYEES):
    return [
        name for name in FIELDS if name not in map_column_names(headers or [], schema)
    ]


def split_csv(text):
    """Parse CSV text into records, character by character. Return None on an unterminated quote."""
    records = []
    record = []
    value = ""
    line = ""
    state = "start"
    for character in text + "\n":
        line += character
        if state == "quoted":
            state, value = (
                ("closed", value) if character == '"' else (state, value + character)
            )
        elif character == '"' and state in ("start", "closed"):
            state, value = "quoted", value + '"' * (state == "closed")
        elif character in ",\r\n":
            record = [*record, value]
            value = ""
            state = "start"
            if character != ",":
                records += [record] if line.strip(" \t\r\n") else []
                record, line = [], ""
        else:
            state, value = "plain", value + character
    return None if state == "quoted" else records


def detect_format(file_name, payload):
    if not payload:
        return None
    if payload.startswith((b"PK\3\4", bytes.fromhex("D0CF11E0A1B11AE1"))):
        return "xlsx" if payload.startswith(b"PK") else "xls"
    if (file_name or "").lower().endswith((".csv", ".xls", ".xlsx")):
        return file_name.lower().rpartition(".")[2]
    return "csv" if 0 not in payload and is_utf8(payload) else None


def is_utf8(payload):
    return payload.decode(errors="ignore").encode() == payload


@dataclass
class ParsedFile:
    file_format: str | None
    readable: bool = False
    headers: list = field(default_factory=list)
    cells: list = field(default_factory=list)

    @property
    def outcome(self):
        if not self.readable:
            return "parse" if self.file_format else "detect"
        return "columns" if missing_fields(self.headers) else "ok"

    @property
    def numbered_cells(self):
        return [
            (row_no, col_no, self.headers[col_no], cell)
            for row_no, row in enumerate(self.cells)
            for col_no, cell in enumerate(row)
        ]

    @property
    def rows(self):
        names = map_column_names(self.headers, EMPLOYEES)
        return (
            [cells_to_dict(names, cells) for cells in self.cells]
            if self.outcome == "ok"
            else []
        )

    @property
    def kept(self):
        return deduplicate_rows(enumerate(self.rows))


def read_file(file_name, payload, encoding="utf-8-sig"):
    file_format = detect_format(file_name, payload)
    try:
        grid = (
            split_csv(payload.decode(encoding))
            if file_format == "csv"
            else _read_cell_grid(file_format, payload)
        )
    except Exception:
        grid = None
    if not grid or max(map(len, grid)) > len(grid[0]):
        return ParsedFile(file_format)
    headers = [header or "" for header in grid[0]]
    cells = [
        [None if cell in ("", *NULL_TOKENS) else cell for cell in row]
        for row in grid[1:]
    ]
    return ParsedFile(
        file_format,
        True,
        headers,
        [row + [None] * (len(headers) - len(row)) for row in cells],
    )


def clean_combined_files(files):
    """Return the valid records from a dict of parsed files, deduplicated across all files."""
    rows = [
        ((key, row_no), row)
        for key, file in files.items()
        for row_no, row in enumerate(file.rows)
    ]
    return [
        (*deduped.key, deduped.copies, *deduped.record)
        for deduped in deduplicate_rows(rows)
        if not deduped.errors
    ]


def read_files_by_id(tables, table_name="feed_files"):
    return {
        f["file_id"]: read_file(f["file_name"], f["payload"])
        for f in tables.rows(table_name)
    }


def _read_cell_grid(file_format, payload):
    reader = {"xlsx": xlsx_cells, "xls": xls_cells}[file_format]
    cells = {(row, column): text for row, column, text in reader(payload) if text != ""}
    if not cells:
        return [[]]
    height, width = (max(axis) + 1 for axis in zip(*cells))
    return [
        [cells.get((row, column)) for column in range(width)] for row in range(height)
    ]


def bounded_edit_distance(left, right, max_distance):
    """Return the Levenshtein distance if it is at most ``max_distance``, else any value above that bound."""
    if abs(len(left) - len(right)) > max_distance or max_distance < 0:
        return max(max_distance, 0) + 1
    prefix_len = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if prefix_len is None:
        return abs(len(left) - len(right))
    edits = ((1, 0), (0, 1), (1, 1))
    return 1 + min(
        bounded_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_distance - 1
        )
        for a, b in edits
    )


def trigrams(text):
    return {text[i : i + 3] for i in range(len(text) - 2)}


def jaccard_similarity(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def groups_of(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components

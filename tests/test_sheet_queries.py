"""Check the sheet queries against a plain Python reference that processes each sheet independently."""

from collections import Counter, defaultdict
from itertools import pairwise

from rostermill.employees import EMPLOYEES, FIELDS
from rostermill.functions.headers import normalize_names
from rostermill.operators.conform import map_column_names
from rostermill.queries import sheets
from tests.support import plain
from tests.support.compare import assert_rows_equal


def get_all_sheets(tables):
    return [
        sheet | {"headers": sheet["headers"] or []}
        for sheet in tables.rows("sheet_headers")
    ]


def get_valid_rows_by_sheet(tables, schema):
    """Return the deduplicated rows of each sheet that has all the columns the schema requires."""
    rows_by_sheet = defaultdict(list)
    for row in tables.rows("sheet_rows"):
        rows_by_sheet[row["sheet_id"]].append(row)
    return {
        sheet["sheet_id"]: plain.deduplicate_rows(
            (
                row["row_id"],
                plain.cells_to_dict(
                    map_column_names(sheet["headers"], schema), row["cells"]
                ),
            )
            for row in rows_by_sheet[sheet["sheet_id"]]
        )
        for sheet in get_all_sheets(tables)
        if not plain.missing_fields(sheet["headers"], schema)
    }


def test_normalize_headers(spark, tables):
    expected = [
        (sheet["sheet_id"], col_no, sheet["headers"][col_no], name)
        for sheet in get_all_sheets(tables)
        for col_no, name in enumerate(normalize_names(sheet["headers"]))
    ]
    assert_rows_equal(sheets.normalize_headers(spark, tables.folder), expected)


def test_map_aliases(spark, tables):
    expected = [
        (sheet["sheet_id"], col_no, name, name not in FIELDS)
        for sheet in get_all_sheets(tables)
        for col_no, name in enumerate(map_column_names(sheet["headers"], EMPLOYEES))
    ]
    assert_rows_equal(sheets.map_aliases(spark, tables.folder), expected)


def test_missing_columns(spark, tables):
    expected = [
        (sheet["sheet_id"], sheet["source_id"], ",".join(missing), len(missing))
        for sheet in get_all_sheets(tables)
        if (missing := plain.missing_fields(sheet["headers"]))
    ]
    assert_rows_equal(sheets.missing_columns(spark, tables.folder), expected)


def test_validate_table(spark, tables):
    expected = [
        (
            deduped.key,
            sheet_id,
            deduped.copies,
            *map(deduped.row.get, FIELDS),
            "; ".join(deduped.errors),
            not deduped.errors,
        )
        for sheet_id, rows in get_valid_rows_by_sheet(tables, EMPLOYEES).items()
        for deduped in rows
    ]
    assert_rows_equal(sheets.validate_table(spark, tables.folder), expected)


def test_reprocess_refused_sheets(spark, tables):
    schema = EMPLOYEES.with_aliases(sheets.ADDITIONAL_ALIASES)
    counts = {
        sheet_id: plain.compute_counters(rows)[1:]
        for sheet_id, rows in get_valid_rows_by_sheet(tables, schema).items()
    }
    expected = [
        (
            sheet["sheet_id"],
            ",".join(plain.missing_fields(sheet["headers"], schema)),
            *counts.get(sheet["sheet_id"], [None] * 3),
        )
        for sheet in get_all_sheets(tables)
        if plain.missing_fields(sheet["headers"])
    ]
    assert_rows_equal(sheets.reprocess_refused_sheets(spark, tables.folder), expected)


def test_header_drift(spark, tables):
    sorted_sheets = sorted(
        get_all_sheets(tables),
        key=lambda s: (s["source_id"], s["received_at"], s["sheet_id"]),
    )
    expected = []
    for previous, sheet in pairwise(sorted_sheets):
        old_names, new_names = normalize_names(previous["headers"]), normalize_names(
            sheet["headers"]
        )
        if previous["source_id"] == sheet["source_id"] and old_names != new_names:
            added = "|".join(name for name in new_names if name not in old_names)
            removed = "|".join(name for name in old_names if name not in new_names)
            is_breaking = bool(
                plain.missing_fields(new_names)
            ) and not plain.missing_fields(old_names)
            ids = (sheet["sheet_id"], sheet["source_id"], previous["sheet_id"])
            expected.append((*ids, added, removed, is_breaking))
    assert_rows_equal(sheets.header_drift(spark, tables.folder), expected)


def test_unmapped_headers(spark, tables):
    row_counts = Counter(row["sheet_id"] for row in tables.rows("sheet_rows"))
    sheets_by_header = defaultdict(list)
    for sheet in get_all_sheets(tables):
        for name in set(map_column_names(sheet["headers"], EMPLOYEES)) - set(FIELDS):
            sheets_by_header[name].append(sheet)
    expected = []
    for name, matching_sheets in sheets_by_header.items():
        rejected_row_counts = [
            row_counts[sheet["sheet_id"]]
            for sheet in matching_sheets
            if plain.missing_fields(sheet["headers"])
        ]
        expected.append(
            (
                name,
                len(matching_sheets),
                len({s["source_id"] for s in matching_sheets}),
                len(rejected_row_counts),
                sum(rejected_row_counts),
            )
        )
    assert_rows_equal(sheets.unmapped_headers(spark, tables.folder), expected)

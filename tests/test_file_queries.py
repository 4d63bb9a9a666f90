"""Check the file and feed queries against a plain Python reference that reads each file independently."""

from collections import defaultdict
from datetime import datetime
from hashlib import sha256

import pytest

from rostermill.employees import EMPLOYEES, FIELDS
from rostermill.operators.conform import map_column_names
from rostermill.queries import feeds, files, loading
from tests.support import plain
from tests.support.compare import assert_rows_equal
from tests.support.plain import read_files_by_id


def collect_cells(parsed_files, file_format):
    cells = [
        (file_id, *cell)
        for file_id, file in parsed_files.items()
        if file.file_format == file_format
        for cell in file.numbered_cells
    ]
    assert cells
    return cells


@pytest.mark.parametrize(
    ("query", "table", "file_format"),
    [
        (files.read_csv, "feed_files", "csv"),
        (files.read_xlsx, "feed_files", "xlsx"),
        (files.read_xls, "legacy_workbooks", "xls"),
    ],
)
def test_cells_match_reference(spark, tables, query, table, file_format):
    assert_rows_equal(
        query(spark, tables.folder),
        collect_cells(read_files_by_id(tables, table), file_format),
    )


# First rows of selected sample workbooks, hard-coded so they do not depend on the library's decoders.
EXPECTED_FIRST_ROWS = {
    files.read_xlsx: {
        20: "16450|Driio|Dedrander|driio.dedrander8@mubribrer.example|Pticingg nalyst"
        "|+999 120 150 1796|2022-10-12",
        46: "9668|Brabulyn|Bretethorp|brabulyn.bretethorp63@linobor.example|Senior Fleet Planner"
        "|1526493517|11/13/2023",
    },
    files.read_xls: {
        1000003: "19410|Hoquoric|Drodrudale|hoquoric.drodrudale@linobor.example|Harbour Planner||2022-08-22",
        1000012: "00066392|Nuwen|Fuquaford|nuwen.fuquaford83@gruragron.example|Senior Studio Trainer"
        "|+1-185-476-0106|2023-06-12",
    },
}


@pytest.mark.parametrize("query", EXPECTED_FIRST_ROWS, ids=lambda query: query.__name__)
def test_workbook_first_rows_match_known_values(spark, sample_tables, query):
    cells = sorted(query(spark, sample_tables.folder).filter("row_no = 0").collect())
    for file_id, expected in EXPECTED_FIRST_ROWS[query].items():
        assert (
            "|".join(row.cell or "" for row in cells if row.file_id == file_id)
            == expected
        )


def test_read_latin1_csv(spark, tables):
    parsed_files = {
        file["file_id"]: plain.read_file(file["file_name"], file["payload"], "latin-1")
        for file in tables.rows("feed_files")
        if file["payload"]
        and 0 not in file["payload"]
        and not plain.is_utf8(file["payload"])
    }
    assert_rows_equal(
        files.read_latin1_csv(spark, tables.folder), collect_cells(parsed_files, "csv")
    )


def test_ragged_csv_records(spark, tables):
    expected = []
    for file in tables.rows("feed_files"):
        if plain.detect_format(
            file["file_name"], file["payload"]
        ) == "csv" and plain.is_utf8(file["payload"]):
            header, *records = plain.split_csv(file["payload"].decode("utf-8-sig")) or [
                []
            ]
            expected += [
                (file["file_id"], row_no, len(header), len(record))
                for row_no, record in enumerate(records)
                if len(record) != len(header)
            ]
    assert_rows_equal(files.ragged_csv_records(spark, tables.folder), expected)


def test_ingest_files(spark, tables):
    def format_extra_columns(row):
        return "|".join(
            f"{k}={v}" for k, v in row.items() if k not in FIELDS and v is not None
        )

    expected = [
        (file_id, row_no, *(row[name] for name in FIELDS), format_extra_columns(row))
        for file_id, file in read_files_by_id(tables).items()
        for row_no, row in enumerate(file.rows)
    ]
    assert_rows_equal(files.ingest_files(spark, tables.folder), expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (files.file_errors, "feed_files"),
        (files.legacy_workbook_errors, "legacy_workbooks"),
    ],
)
def test_file_errors(spark, tables, query, table):
    def get_error_message(file):
        missing = plain.missing_fields(file.headers)
        return {
            "parse": f"Parsing error for type '{file.file_format}'",
            "columns": f"DataFrame is missing required column(s): {missing}. Validation cannot continue.",
        }.get(file.outcome)

    parsed_files = read_files_by_id(tables, table)
    actual_df = query(spark, tables.folder).selectExpr(
        "file_id", "stage", "if(stage = 'detect', NULL, error)"
    )
    assert_rows_equal(
        actual_df,
        [
            (n, file.outcome, get_error_message(file))
            for n, file in parsed_files.items()
            if file.outcome != "ok"
        ],
    )


def test_resume_file_ingest(spark, tables):
    expected = [
        (n, file.outcome, *plain.compute_counters(file.kept)[1:3])
        for n, file in read_files_by_id(tables).items()
    ]
    assert_rows_equal(files.resume_file_ingest(spark, tables.folder), expected)


def test_clean_legacy_workbooks(spark, tables):
    expected = plain.clean_combined_files(read_files_by_id(tables, "legacy_workbooks"))
    assert_rows_equal(files.clean_legacy_workbooks(spark, tables.folder), expected)


def read_fetched_feeds(tables):
    payloads = [response["payload"] or b"" for response in tables.rows("http_replies")]
    payloads_by_digest = {sha256(payload).hexdigest(): payload for payload in payloads}
    return {
        run["request_id"]: (
            plain.read_file(run["file_name"], payloads_by_digest[run["payload_sha256"]])
            if run["fetched"]
            else None
        )
        for run in tables.stated("fetch_files")
    }


def test_clean_employee_feeds(spark, tables):
    expected = [
        (request_id, record_no, *row.record[:-1], row.record[-1].isoformat())
        for request_id, file in read_fetched_feeds(tables).items()
        if file
        for record_no, row in enumerate(row for row in file.kept if not row.errors)
    ]
    assert expected
    assert_rows_equal(feeds.clean_employee_feeds(spark, tables.folder), expected)


def test_feed_run_report(spark, tables):
    def build_report_row(file):
        if not file:
            return "download", None, *[None] * 4
        counts = (
            plain.compute_counters(file.kept) if file.outcome == "ok" else [None] * 4
        )
        return file.outcome, file.file_format, *counts

    expected = [
        (request_id, *build_report_row(file))
        for request_id, file in read_fetched_feeds(tables).items()
    ]
    assert_rows_equal(feeds.feed_run_report(spark, tables.folder), expected)


def get_clean_records_by_route(tables):
    """Return the clean records per ingestion route as (metadata, delivery_id, row_ref, fields) tuples.

    The metadata row holds the record's source and timestamp.
    """

    def index_by(table_name, key):
        return {row[key]: row for row in tables.rows(table_name)}

    def filter_valid(rows):
        return [row for row in rows if not row.errors]

    def get_file_records(table_name):
        files_by_id = index_by(table_name, "file_id")
        return [
            (files_by_id[n], n, row.key, row.record)
            for n, file in read_files_by_id(tables, table_name).items()
            for row in filter_valid(file.kept)
        ]

    def get_sheet_records(sheet):
        names = map_column_names(sheet["headers"] or [], EMPLOYEES)
        sheet_rows = sorted(
            (row["row_id"], row["cells"] or [])
            for row in all_sheet_rows
            if row["sheet_id"] == sheet["sheet_id"]
        )
        has_all_fields = set(FIELDS) <= set(names)
        return (
            filter_valid(
                plain.deduplicate_rows(
                    (n, plain.cells_to_dict(names, row)) for n, row in sheet_rows
                )
            )
            if has_all_fields
            else []
        )

    staged_by_id = index_by("employee_rows", "row_id")
    requests_by_id = index_by("feed_urls", "request_id")
    all_sheet_rows = tables.rows("sheet_rows")
    return {
        "staged": [
            (
                staged_by_id[row["row_id"]],
                row["batch_no"],
                row["row_id"],
                [row[name] for name in FIELDS],
            )
            for row in tables.stated("latest_rows")
        ],
        "url": [
            (requests_by_id[n], n, record_no, row.record)
            for n, file in read_fetched_feeds(tables).items()
            for record_no, row in enumerate(filter_valid(file.kept) if file else [])
        ],
        "file": get_file_records("feed_files"),
        "workbook": get_file_records("legacy_workbooks"),
        "sheet": [
            (sheet, sheet["sheet_id"], row.key, row.record)
            for sheet in tables.rows("sheet_headers")
            for row in get_sheet_records(sheet)
        ],
        "typed": [
            (row, None, row["row_id"], [row[name] for name in FIELDS])
            for row in tables.stated("clean_typed_rows")
        ],
    }


def test_consolidate_staff_feeds(spark, tables):
    candidates = defaultdict(list)
    for route_index, (route, records) in enumerate(
        get_clean_records_by_route(tables).items()
    ):
        for metadata, delivery_id, row_ref, record in records:
            rank = (
                metadata.get("received_at")
                or metadata.get("listed_at")
                or datetime.min,
                -route_index,
                delivery_id,
                row_ref,
            )
            candidates[metadata["source_id"], record[0]].append((rank, route, record))
    expected = [
        (source_id, *record, route, *rank[2:], len({entry[1] for entry in entries}))
        for (source_id, _), entries in candidates.items()
        for rank, route, record in [max(entries)]
    ]
    assert_rows_equal(loading.consolidate_staff_feeds(spark, tables.folder), expected)

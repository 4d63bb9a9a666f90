"""Test reading CSV and Excel payloads and folders. All corrupt files are synthetic test data."""

import io
import random
import zipfile

import pytest

from rostermill import EMPLOYEES, Field, RecordSchema
from rostermill.employees import FIELDS
from rostermill.operators.conform import map_column_names
from rostermill.plans.files import BadInputError, clean_folder
from rostermill.plans.tables import sum_counters
from rostermill.sources.files import ReadOptions, detect_formats, open_files
from rostermill.sources.folders import read_folder
from tests.support import plain
from tests.support import workbooks as books
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.staff import (
    CSV_HEADER,
    make_csv_bytes,
    make_files_df,
    line,
    make_employee,
)
from tests.support.workbooks import ERROR, FormulaCell, StyledCell, xls, xlsx


def read_cell_grid(spark, payload, options=ReadOptions()):
    rows = {}
    for cell in sorted(
        open_files(make_files_df(spark, {1: payload}), ["file_id"], options)
        .cells()
        .collect()
    ):
        rows.setdefault(cell.row_no, []).append(cell.cell)
    assert list(rows) == list(range(len(rows)))
    return list(rows.values())


@pytest.mark.parametrize(
    ("name", "payload", "verdict"),
    [
        ("a.csv", b"PK\3\4", "xlsx"),
        (None, bytes.fromhex("D0CF11E0A1B11AE100"), "xls"),
        ("A.XLSX", b"text", "xlsx"),
        ("a.csv", b"\0\xff", "csv"),
        ("a.xls\n", b"id,name", "csv"),
        ("a.csv", b"", "Empty file content received."),
        (
            None,
            b"\x7fELF\0",
            "Unsupported binary format detected (null bytes present).",
        ),
        (None, b"\xed\xa0\x80", "Unsupported file type: format could not be detected."),
    ],
)
def test_format_detection_prefers_magic_bytes_then_extension_then_content(
    spark, name, payload, verdict
):
    file = detect_formats(make_files_df(spark, {1: payload}, name)).first()
    assert {file.file_format, file.error} == {verdict, None}


def test_random_csv_input_matches_reference_parser(spark):
    rng = random.Random(1)
    tokens = [*'aé😀,,"\n\n\r \t\0\x85', "NA", '""', '"x,\n"', "\r\n"]
    payloads = {
        file_id: (
            rng.choice(["", "a,b,c\n"])
            + "".join(rng.choices(tokens, k=rng.randint(1, 16)))
        ).encode()
        for file_id in range(6000)
    }
    expected_files = {
        file_id: plain.read_file("a.csv", payload)
        for file_id, payload in payloads.items()
    }
    opened_files = open_files(make_files_df(spark, payloads, "a.csv"), ["file_id"])
    assert_rows_equal(
        opened_files.failures.select("file_id"),
        [(n,) for n, file in expected_files.items() if not file.readable],
    )
    assert_rows_equal(
        opened_files.cells(),
        [
            (n, *cell)
            for n, file in expected_files.items()
            for cell in file.numbered_cells
        ],
    )


def test_large_file_preserves_row_numbers_across_blocks(spark):
    records = [f'{number},"two\nlines"\n \n' for number in range(3500)]
    payload = (
        "n,text\n" + "".join(records) + '3500,"' + 'a""' * 300_000 + '"'
    ).encode()
    expected = [[str(number), "two\nlines"] for number in range(3500)]
    assert read_cell_grid(spark, payload) == [*expected, ["3500", 'a"' * 300_000]]


def test_null_values_and_encoding_are_configurable(spark):
    assert read_cell_grid(spark, b'a,b,c\nNA,"null", NA') == [[None, None, " NA"]]
    options = ReadOptions("ISO-8859-1", null_words=("-",))
    assert read_cell_grid(spark, "a,b,c\nNA,-,é".encode(), options) == [
        ["NA", None, "Ã©"]
    ]
    with pytest.raises(ValueError, match="encoding"):
        ReadOptions("EBCDIC")


@pytest.mark.parametrize("build", [xlsx, xls])
def test_workbook_values(spark, build):
    cases = [
        (" padded\r\n", " padded\r\n"),
        ('q"uote, ザ😀' * 30, 'q"uote, ザ😀' * 30),
        ("é" * 300, "é" * 300),
        ("N/A", None),
        (None, None),
        (ERROR, None),
        (True, "True"),
        (1001.0, "1001"),
        (-37.25, "-37.25"),
        (1e20, "100000000000000000000"),
        (1e-7, "0.0000001"),
        (StyledCell(43845.75, books.SHORT_DATE), "2020-01-15"),
        (StyledCell(1, books.LONG_DATE), "1900-01-01"),
        (StyledCell(61, books.LONG_DATE), "1900-03-01"),
        (StyledCell(1e12, books.SHORT_DATE), None),
        (StyledCell(42, books.LABELLED), "42"),
        (StyledCell(0.5 + 61 / 86_400, books.CLOCK), "12:01:01"),
        (StyledCell(1.5, books.CLOCK), "1.5"),
        (FormulaCell("text"), "text"),
        (FormulaCell(2.5), "2.5"),
        (FormulaCell(False), "False"),
        (FormulaCell(ERROR), None),
    ]
    payload = build([["a", "b", "c"], *([value] * 3 for value, _ in cases)])
    assert read_cell_grid(spark, payload) == [[expected] * 3 for _, expected in cases]


@pytest.mark.parametrize("build", [xlsx, xls])
@pytest.mark.parametrize(
    ("stored", "grid"),
    [
        ([["a"], [], [None, "x", None], [None], [""]], [[None, None], [None, "x"]]),
        ([[], [" "], [], ["x"]], [[" "], [None], ["x"]]),
        ([["a"], [*[None] * 27, "far"]], [[*[None] * 27, "far"]]),
        (
            [["a"], *([f"row {n}"] for n in range(5000))],
            [[f"row {n}"] for n in range(5000)],
        ),
        ([["only a header"]], []),
    ],
)
def test_workbook_grid_spans_a1_to_last_non_empty_cell(spark, build, stored, grid):
    assert read_cell_grid(spark, build(stored)) == grid


@pytest.mark.parametrize("build", [xlsx, xls])
def test_workbook_1904_date_system(spark, build):
    payload = build([["a"], [StyledCell(42383, books.SHORT_DATE)]], from_1904=True)
    assert read_cell_grid(spark, payload) == [["2020-01-15"]]


@pytest.mark.parametrize("build", [xlsx, xls])
def test_corrupt_workbooks_do_not_fail_the_job(spark, build):
    rng = random.Random(2)
    payload = build([list(FIELDS), list(make_employee(1).values())])
    truncated = {-size: payload[:size] for size in range(8, len(payload), 37)}
    corrupted = {
        offset: payload[:offset] + rng.randbytes(4) + payload[offset + 4 :]
        for offset in range(8, len(payload), 3)
    }
    failures = open_files(
        make_files_df(spark, truncated | corrupted), ["file_id"]
    ).failures.collect()
    assert set(truncated) <= {row.file_id for row in failures}
    assert all(row.stage == "parse" and row.detail for row in failures)


@pytest.mark.parametrize("build", [xlsx, xls])
def test_sheet_is_read_in_size_bounded_parts(spark, build):
    rows = [
        [f"row {number}", "a,\nb"] if number % 7 else [None, None]
        for number in range(1, 900)
    ]
    options = ReadOptions(part_bytes=1000)
    payload = build([["\N{ZERO WIDTH NO-BREAK SPACE}a"], *rows])
    assert read_cell_grid(spark, payload, options) == rows
    parts = open_files(
        make_files_df(spark, {1: payload}), ["file_id"], options
    ).table.collect()
    assert len(parts) > 10 and max(len(part.text) for part in parts) < 1100
    assert all(part.headers == ["\N{ZERO WIDTH NO-BREAK SPACE}a", ""] for part in parts)


def test_partially_corrupt_workbook_yields_one_failure_and_no_rows(spark):
    valid_archive = zipfile.ZipFile(
        io.BytesIO(xlsx([[number] for number in range(900)]))
    )
    corrupt_buffer = io.BytesIO()
    with zipfile.ZipFile(corrupt_buffer, "w") as archive:
        for name in valid_archive.namelist():
            archive.writestr(name, valid_archive.read(name).replace(b">800", b"><800"))
    opened_files = open_files(
        make_files_df(spark, {1: corrupt_buffer.getvalue()}),
        ["file_id"],
        ReadOptions(part_bytes=100),
    )
    assert (
        collect_tuples(opened_files.failures.select("stage")) == [("parse",)]
        and opened_files.cells().isEmpty()
    )


@pytest.mark.parametrize("part_bytes", [16, 1 << 20])
def test_clean_folder_accounts_for_every_input_file(spark, tmp_path, part_bytes):
    reordered_rows = [
        [*reversed(FIELDS), "note"],
        [*reversed(make_employee(1).values()), None],
    ]
    contents = {
        "_first.csv": make_csv_bytes(line(1), line(0)),
        ".hidden": make_csv_bytes(line(2)),
        "deep/er/copy [1].xlsx": xlsx(reordered_rows),
        "deep/noted.csv.gz": make_csv_bytes(
            line(1) + ",new", header=CSV_HEADER + ",note"
        ),
        "_march/b.csv": make_csv_bytes(line(3), line(3)),
        "_march/_SUCCESS": b"",
        "_march/.b.csv.crc": b"crc\0",
        "empty.csv": b"",
        "narrow.csv": b"id\n1",
    }
    for name, content in contents.items():
        (tmp_path / "a drop" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "a drop" / name).write_bytes(content)
    result = clean_folder(
        spark,
        f"{tmp_path}/a drop/",
        f"{tmp_path}/out",
        options=ReadOptions(part_bytes=part_bytes),
    )
    expected_copies = {
        "_first.csv": 2,
        ".hidden": 1,
        "deep/noted.csv.gz": 1,
        "_march/b.csv": 2,
    }
    assert_rows_equal(result.records.select("path", "_copies"), expected_copies.items())
    assert_rows_equal(
        result.failures.select("path", "stage"),
        [("empty.csv", "detect"), ("narrow.csv", "columns")],
    )
    assert collect_tuples(result.quarantine.select("path", "row_no")) == [
        ("_first.csv", 1)
    ]
    assert list(sum_counters(result.summary).values()) == [7, 4, 1, 2]
    with pytest.raises(BadInputError, match="csv failed at the"):
        clean_folder(spark, f"{tmp_path}/a drop", f"{tmp_path}/out", fail_fast=True)


@pytest.mark.parametrize("part_bytes", [8, 13, 1 << 20])
def test_csv_folder_matches_per_file_reference(spark, tmp_path, part_bytes):
    schema = RecordSchema([Field("a"), Field("b", ["bee"])])
    rng = random.Random(3)
    expected_rows = []
    expected_failures = []
    headers = [
        "a,b",
        "Bee,c,A",
        '\N{ZERO WIDTH NO-BREAK SPACE}"a","x,\ny",b',
        " \n" * 9 + "a,b",
        "a,c",
    ]
    valid_values = [
        "",
        "x",
        "NA",
        " é ",
        '"q"""',
        '"a,"',
        '"1\n2\r3\r\n"',
        'in"side',
        "#😀😀",
        "\\",
        "\0",
    ]
    malformed_values = ['"open', '"x"y', "1,2,3", "\n \n", "\r", "\udcff", "\x1c"]
    folder = tmp_path / "in put+1%"
    folder.mkdir()
    (folder / "_SUCCESS").touch()
    for file_no in range(400):
        values = valid_values + malformed_values * (file_no % 2)
        records = [
            ",".join(rng.choices(values, k=rng.randint(1, 2)))
            for _ in range(rng.randrange(6))
        ]
        text = rng.choice(["\n", "\r\n", "\r"]).join([rng.choice(headers), *records])
        file_name = rng.choice(["{} a.csv"] * 9 + ["[{}].gz"]).format(file_no)
        payload = text.encode(errors="surrogateescape") if file_no else b""
        (folder / file_name).write_bytes(payload)
        file = plain.read_file(file_name, payload)
        column_names = map_column_names(file.headers, schema)
        if "b" in column_names:
            a_index, b_index = column_names.index("a"), column_names.index("b")
            expected_rows += [
                (file_name, row_no, cells[a_index], cells[b_index])
                for row_no, cells in enumerate(file.cells)
            ]
        else:
            expected_failures.append((file_name, file.outcome))
    result = read_folder(spark, str(folder), schema, ReadOptions(part_bytes=part_bytes))
    assert_rows_equal(result.rows.select("path", "row_no", "a", "b"), expected_rows)
    assert_rows_equal(result.failures.select("path", "stage"), expected_failures)


def test_multiline_csv_file_is_split_across_partitions(spark, tmp_path):
    titles = ["two\nlines"] * 2000 + ["a,b\n" * 9000] + ["two\nlines"] * 2000
    records = (
        line(number, job_title=f'"{title}"') for number, title in enumerate(titles)
    )
    (tmp_path / "staff.csv").write_bytes(make_csv_bytes(*records))
    rows_df = read_folder(
        spark, str(tmp_path), EMPLOYEES, ReadOptions(part_bytes=2000)
    ).rows
    actual = sorted(
        rows_df.selectExpr(
            "row_no", "employee_id", "job_title", "spark_partition_id() AS task"
        ).collect()
    )
    assert [row[:3] for row in actual] == [
        (number, str(number), title) for number, title in enumerate(titles)
    ]
    assert len({row.task for row in actual}) >= min(
        4, spark.sparkContext.defaultParallelism
    )

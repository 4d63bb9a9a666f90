"""Small versions of the standard tables, populated with edge cases.

All people, addresses and corrupt files here are synthetic test data.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from rostermill.employees import FIELDS
from tests.support.workbooks import xls, xlsx, build_zip

NAN, INF = float("nan"), float("inf")
PADDING = ["", "", "", "", " ", "\t", "\xa0", "\x1f\r\n", "\N{IDEOGRAPHIC SPACE}"]
EDGE_CASE_VALUES = {
    "employee_id": [
        "007",
        "+7",
        "0_7",
        "1_000",
        "9" * 20,
        "0",
        "-3",
        "7.00",
        "1e3",
        "1__0",
        "٣",
        "N/A",
    ],
    "first_name": [
        "Zoë",
        "NA",
        "\N{ZERO WIDTH SPACE}",
        'A "B", C',
        "😀",
        "#1",
        "back\\slash",
    ],
    "last_name": ["O'Neil", "None", "two\nlines", "cr\rlf\r\n.", '"', "ザウバ"],
    "email": [
        "a..b@-x..com",
        "A.B+x@EX.COM",
        "a@b.c",
        "a b@c.com",
        "ſ@x.example",
        "é@x.example",
    ],
    "job_title": [
        "Clerk",
        "Clerks",
        "clerk",
        "Clark",
        "Cl😀rk",
        "Lead " * 900,
        "Lead " * 899 + "Leed",
    ],
    "phone_number": [
        ".......",
        "123456",
        "1" * 21,
        "555-0100 ext. 4",
        "555-0100x12",
        "٠١٢٣٤٥٦٧",
    ],
    "hire_date": [
        *(
            "03/04/2020",
            "13/04/2020",
            "04/13/2020",
            "03-04-2020",
            "04-13-2020",
            "13-04-2020",
        ),
        *(
            "2020/4/3",
            "0001-01-01",
            "9999-12-31",
            "1582-10-10",
            "2011-12-30",
            "2021-02-29",
        ),
        *(
            "0000-01-01",
            "2020-01-15 00:00:00",
            "03/04/20",
            "2020-001-005",
            "2020-01/15",
        ),
    ],
    "user_id": ["u1", "U1"],
    "sex": ["Female", "Male"],
}
LAYOUTS = [
    list(FIELDS),
    [*FIELDS, "sex", "user_id"],
    ["user_id", "sex", *reversed(FIELDS)],
    [
        "Index",
        "First",
        "Last",
        "Email Address",
        "Role",
        "Cell",
        "Hired",
        "User Id",
        "",
        "Notes",
        "notes",
    ],
    [
        "Staff No",
        "Given-Name",
        "Surname",
        "E.Mail",
        "Position",
        "Mobile",
        "Start Date",
        "Dept",
    ],
    ["id", "first", "last", "title", "phone"],
]
_HEADER_TO_COLUMN = dict(zip(LAYOUTS[3], (*FIELDS, "user_id"))) | dict(
    zip(LAYOUTS[4], FIELDS)
)
_SOURCE_IDS = [-4, 1, 1, 1, 2, 3, 1 << 40]


def write_edge_case_tables(template_folder, folder):
    """Write the edge-case tables to ``folder``, using the schemas of the tables in ``template_folder``."""
    rng = random.Random(7)
    files = _files(rng)
    tables = {
        "employee_rows": _make_employee_rows(rng),
        "feed_sources": [
            (1, "A", "XA", None),
            (2, "B", None, None),
            (3, "C", "XA", "x"),
            (9, "D", "", "x"),
        ],
        "feed_files": files,
        "legacy_workbooks": files,
        "typed_rows": _make_typed_rows(rng),
        "staff_register": _make_register_rows(rng),
        "orders": [
            (
                key,
                *map(
                    rng.choice,
                    (
                        [None, -1, 0, 5],
                        "O",
                        [None, NAN, 1.5],
                        [None, _random_timestamp(rng)],
                    ),
                ),
                priority,
            )
            for key, priority in enumerate(
                [None, "", " 1-HIGH\n", "1-high", "4-NOT SET", "6-X"] * 3, -2
            )
        ],
        **_make_download_tables(rng, files),
        **_make_sheet_tables(rng),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(template_folder / f"{name}.parquet")
        rng.shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")


def _random_ids(rng, count):
    """Return unique IDs sampled from dense clusters across the signed 64-bit range."""
    starts = [-(1 << 63), -300, 65_400, (1 << 40) - 200, (1 << 63) - 1000]
    return rng.sample(
        [start + offset for start in starts for offset in range(1000)], count
    )


def _random_timestamp(rng):
    return datetime(2025, 1, 31, 23, 59, 59) + timedelta(
        days=rng.choice([0, 0, 1, 7, 30, 200])
    )


def _make_person(rng, noise_rate=0.09):
    number = rng.randrange(1, 30)
    person = {
        "employee_id": str(number),
        "first_name": ["Ada", "Adam", "Ida", "Åda"][number % 4],
        "last_name": ["Lund", "Lundt", "Blund"][number % 3],
        "email": (
            f"person{number // 2}@firm.example" if number < 24 else "none@firm.example"
        ),
        "job_title": "Clerk",
        "phone_number": f"555-010-{(number + 1) // 2:04}" if number % 7 else None,
        "hire_date": f"2020-01-{number % 2 + 1:02}",
        "user_id": None,
        "sex": None,
    }
    for name, edge_cases in EDGE_CASE_VALUES.items():
        if rng.random() < noise_rate:
            person[name] = rng.choice([None, "", *edge_cases])
        if person[name] is not None and rng.random() < noise_rate:
            person[name] = rng.choice(PADDING) + person[name] + rng.choice(PADDING)
    return person


def _make_employee_rows(rng):
    rows = []
    for row_id in _random_ids(rng, 1500):
        source_id = rng.choice(_SOURCE_IDS)
        batch_no = rng.choice([1, 2, 2, 2, 5, 9])
        received_at = _random_timestamp(rng)
        delay = rng.choice(
            [None, timedelta(-3), timedelta(7), timedelta(7, microseconds=1)]
        )
        person = _make_person(rng, 0.02 if source_id == 2 else 0.09)
        if (source_id, batch_no) in ((3, 9), (1, 5)):
            person["email"] = "broken throughout"
        rows.append(
            (
                row_id,
                source_id,
                batch_no,
                delay and received_at - delay,
                received_at,
                *person.values(),
            )
        )
    return [*rows, (5000, 77, 1, None, _random_timestamp(rng), *[None] * 9)]


def _make_grid(rng, headers):
    people = [_make_person(rng) for _ in range(rng.choice([0, 3, 25]))]
    return [
        [person.get(_HEADER_TO_COLUMN.get(name, name)) for name in headers]
        for person in people
    ]


def _files(rng):
    header = ",".join(FIELDS).encode()
    payloads = [
        (None, None),
        ("empty.csv", b""),
        ("blank.csv", b"\n \t\r\n"),
        ("_only.CSV", header),
        ("long.csv", header + b"\n1,2,3,4,5,6,7,\n"),
        ("open.csv", header + b'\n1,"never closed\n'),
        ("latin.csv", header + b"\n1,Zo\xeb\n"),
        ("latin.txt", header + b"\n1,Zo\xeb\n"),
        ("wide.csv", "id,first\n".encode("utf-16")),
        ("program", b"\x7fELF\0\0"),
        ("page.xlsx", b"<html></html>"),
        ("page.xls ", b"<html></html>"),
        ("archive.csv", build_zip({"staff.csv": "id"})),
        ("nothing.xlsx", xlsx([])),
        ("cut.xls", xls([["a"]])[:700]),
        (
            "../odd/" + "é" * 200 + ".csv",
            b"\xef\xbb\xbf \n" + header + b'\r1,"A"da,Lu"nd\r\r  ',
        ),
    ]
    for index in range(36):
        headers = LAYOUTS[index % len(LAYOUTS)]
        grid = [headers, *_make_grid(rng, headers)]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\r"])).writerows(
            grid
        )
        encoded = [buffer.getvalue().encode()] * 2 + [xlsx(grid), xls(grid)]
        payloads.append((rng.choice([None, "staff.csv"]), rng.choice(encoded)))
    payloads += rng.choices(payloads, k=15)
    return [
        (file_id, rng.choice(_SOURCE_IDS), name, payload, _random_timestamp(rng))
        for file_id, (name, payload) in zip(_random_ids(rng, len(payloads)), payloads)
    ]


def _make_download_tables(rng, files):
    def make_response(url, attempt, status, location=None, wait_ms=5):
        _, _, name, payload, _ = rng.choice(files)
        return (
            url,
            attempt,
            status,
            wait_ms,
            location,
            name and f"inline; filename='{name}'",
            payload,
        )

    redirect_chain = [f"https://chain.example/{hop}" for hop in range(34)]
    site_urls = [
        f"http://{rng.choice(['a.example', 'A.example:80'])}?{index}"
        for index in range(50)
    ]
    responses = [
        make_response(url, 1, 302, location)
        for url, location in zip(redirect_chain, redirect_chain[1:])
    ]
    responses += [
        make_response(redirect_chain[-1], 1, 200),
        make_response(redirect_chain[1], 3, 200),
    ]
    responses.append(make_response("http://loop", 1, 308, "http://loop"))
    for url in site_urls:
        for attempt in rng.sample([0, 1, 1, 2, 4, 5], 3):
            status = rng.choice(
                [200, 200, 200, 204, 301, 304, 307, 404, 599, 600, None]
            )
            location, wait_ms = rng.choice(
                [None, "ftp://gone", *site_urls[:9]]
            ), rng.choice([None, 5, 15_000, 15_001])
            responses.append(make_response(url, attempt, status, location, wait_ms))
    responses = list({row[:2]: row for row in responses}.values())
    edge_case_urls = [None, "", " http://a", "HTTP://a", "http://", "http://loop"]
    feed_urls = [
        *edge_case_urls,
        *redirect_chain[:6],
        redirect_chain[-2],
        *site_urls,
        *site_urls[:5],
    ]
    return {
        "http_replies": responses + responses[::5],
        "feed_urls": [
            (n, 1, url, _random_timestamp(rng))
            for n, url in zip(_random_ids(rng, len(feed_urls)), feed_urls)
        ],
    }


def _make_sheet_tables(rng):
    edge_case_headers = [
        None,
        [],
        [None, "", "--", "unnamed_0"],
        ["a", "A", "a_1", "a.", "a_1", "ΟΔΟΣ", "İd"],
    ]
    sheets, cells = [], [(4242, ["no", "header"])]
    for sheet_id in _random_ids(rng, 60):
        headers = rng.choice(LAYOUTS * 2 + edge_case_headers)
        sheets.append(
            (sheet_id, rng.choice(_SOURCE_IDS), _random_timestamp(rng), headers)
        )
        for row in _make_grid(rng, headers or []):
            cells.append(
                (
                    sheet_id,
                    rng.choice([row] * 6 + [None, [], row[:7], [*row, "surplus"]]),
                )
            )
    rows = [
        (row_id, *entry) for row_id, entry in zip(_random_ids(rng, len(cells)), cells)
    ]
    return {"sheet_headers": sheets, "sheet_rows": rows}


def _make_typed_rows(rng):
    def sample_value(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.3 else default

    return [
        (
            row_id,
            rng.choice([1, 2]),
            sample_value(
                1001.0,
                None,
                NAN,
                0.0,
                -0.0,
                -5.0,
                1001.5,
                1e20,
                1e23,
                2.0**63,
                INF,
                -INF,
            ),
            sample_value(None, "", " "),
            sample_value("Ada", " Ada\t", "", None),
            "Lund",
            sample_value("ada@firm.example", "ada@", None),
            "Clerk",
            sample_value(None, NAN, 8005550100.0, 1234567890.25, 5.0, 1e21, INF),
            sample_value(
                datetime(2020, 1, 1),
                None,
                datetime(2020, 1, 1, 9),
                datetime(1899, 12, 31, 23),
            ),
            sample_value(None, date(1990, 1, 1)),
            True,
            Decimal("37.50"),
        )
        for row_id in _random_ids(rng, 400)
    ]


def _make_register_rows(rng):
    return [
        (
            source_id,
            employee_id,
            "Ada",
            rng.choice(["Lund", ' L,"\r\n', ""]),
            "person6@firm.example",
            "Clerk",
        )
        + (
            rng.choice(["555-010-0006", "", None]),
            rng.choice([date(2020, 1, 1), date(7, 1, 2)]),
        )
        + (rng.choice([0, 2, 9, 13]),)
        for source_id in (-4, 1, 3, 8, 1 << 40)
        for employee_id in ("12", "7", "007", " 7", "", "-3", "29", "500")
    ]

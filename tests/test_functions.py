"""Test column expressions against fixed examples and Python's string, number and date handling."""

import itertools
import math
import random
import struct
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rostermill import EMAIL, EMPLOYEES, PHONE, POSITIVE_INT
from rostermill.functions import cells, web
from rostermill.functions.dates import parse_date
from rostermill.functions.headers import normalize_headers, normalize_names
from rostermill.functions.text import shape, strip
from rostermill.operators.conform import map_column_names, with_layout
from tests.support import plain


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
        return [
            result
            for _, result in sorted(df.select("n", function(F.col("value"))).collect())
        ]

    return evaluate


def test_strip_matches_python_strip(apply):
    texts = [
        f"{chr(code)}a{chr(code)}b{chr(code) * 2}"
        for code in (*range(0x3100), 0xFEFF, 0x1F600)
    ]
    assert apply(strip, [*texts, " \t", None]) == [
        *(text.strip() for text in texts),
        "",
        None,
    ]


@pytest.mark.parametrize(
    ("rule", "passing", "failing"),
    [
        (
            POSITIVE_INT,
            ["+5", "007", "1_000", "9" * 20, "1_" * 50_000 + "1"],
            ["0", "0_0", "-3", "1.0", "1e3", "1__0", "_1", "1\n", "٣"],
        ),
        (
            EMAIL,
            ["A.B+x@EX.COM", "a..b@-x..com", "İıſ\N{KELVIN SIGN}@x.ſſ"],
            ["a@b.c", "a@b", "a b@c.com", "o'n@x.com", "é@x.com"],
        ),
        (
            PHONE,
            ["(800) 555-0100", ".......", "+" + "1" * 20, "٠١٢\x1c٣٤٥", "𝟙" * 20],
            ["123456", "1" * 21, "555-0100x12", "1+8005550100", "555–0100"],
        ),
    ],
)
def test_validation_rules(apply, rule, passing, failing):
    assert apply(rule.accepts, passing + failing) == [True] * len(passing) + [
        False
    ] * len(failing)


def test_parse_date_reads_slashes_month_first_and_dashes_day_first(apply):
    assert apply(parse_date, ["03/04/2020", "03-04-2020"]) == [
        date(2020, 3, 4),
        date(2020, 4, 3),
    ]


def test_parse_date_matches_reference_for_all_part_combinations(apply):
    parts = "0,00,1,02,12,13,29,31,32,001,0000,0001,1900,2000,+1, 1".split(",")
    texts = [
        separator.join(date_parts)
        for date_parts in itertools.product(parts, repeat=3)
        for separator in "-/"
    ]
    texts += [
        "2020-01/15",
        "20200115",
        "2020-01-15 00:00:00",
        "2020-01-15\n",
        "1582-10-10",
        "2011-12-30",
        "",
    ]
    assert apply(parse_date, texts) == [plain.parse_date(text) for text in texts]


def test_floats_are_formatted_as_exact_integers_or_shortest_decimals(apply):
    def format_expected(number):
        if not math.isfinite(number):
            return None if math.isnan(number) else str(number)
        return (
            str(int(number))
            if number.is_integer()
            else format(Decimal(repr(number)), "f")
        )

    rng = random.Random(1)
    numbers = [
        1001.0,
        -0.0,
        1e20,
        1e23,
        -(2.0**63),
        2.0**63,
        0.1,
        1e-7,
        math.inf,
        -math.inf,
        math.nan,
    ]
    numbers += [2.0**power for power in range(-1074, 1024, 3)]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randint(-8, 17) for _ in range(5000)]
    numbers += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(500)]
    actual = apply(
        lambda col: cells.to_canonical_text(
            cells.normalize_cell(col, DoubleType()), DoubleType()
        ),
        numbers,
        "double",
    )
    assert actual == [format_expected(number) for number in numbers]


def test_shape(apply):
    assert apply(shape, ["TMP-104", "é٣ a9"]) == ["a-999", "é٣ a9"]


def test_attachment_name(apply):
    expected_by_header = {
        'attachment; filename="staff list.csv"': "staff",
        "filename=a.xls;filename=b.xls": "a.xls",
        'filename=""; filename=b%20.csv\xa0': "b%20.csv",
        "filename*=UTF-8''a.csv": None,
        "FILENAME=a.csv": None,
        None: None,
    }
    assert apply(web.attachment_name, expected_by_header) == list(
        expected_by_header.values()
    )


@pytest.mark.parametrize(
    ("headers", "names"),
    [
        (
            ["  Employee.ID--  ", "Job/Grade", "firstName"],
            ["employee_id", "job/grade", "firstname"],
        ),
        ([None, "--", "unnamed_0"], ["unnamed_0", "unnamed_1", "unnamed_0_1"]),
        (
            ["Email", "email", "email 1", "EMAIL"],
            ["email", "email_2", "email_1", "email_3"],
        ),
        (["Index", "User Id"], ["employee_id", "user_id"]),
        (["User Id", "Index"], ["employee_id", "index"]),
        (["id", "employee_id", "Date of birth"], ["id", "employee_id", "hire_date"]),
    ],
)
def test_header_mapping(headers, names):
    assert (
        map_column_names(headers, EMPLOYEES)
        == names
        == map_column_names(names, EMPLOYEES)
    )


def test_header_array_mapping_matches_column_name_mapping(spark):
    rng = random.Random(4)
    header_pool = [
        None,
        *",a,A,a_1,a.2,a_1_1,unnamed_1,id,Index,employee id,ΟΔΟΣ,İ".split(","),
    ]
    header_lists = [rng.choices(header_pool, k=rng.randrange(12)) for _ in range(1500)]
    sheets_df = spark.createDataFrame(
        [(headers,) for headers in header_lists], "headers array<string>"
    )
    for sheet in with_layout(sheets_df, EMPLOYEES).collect():
        assert sheet.normalized == normalize_names(sheet.headers)
        assert sheet.mapped == map_column_names(sheet.headers, EMPLOYEES)


def test_duplicate_names_in_very_wide_header_are_made_unique(apply):
    (names,) = apply(normalize_headers, [["x", "y"] * 100_000], "array<string>")
    assert len(set(names)) == 200_000 and names[-1] == "y_99999"

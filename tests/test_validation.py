"""Test table validation on small, hand-written examples."""

from datetime import date
from decimal import Decimal

import pytest

from rostermill import EMPLOYEES, Field, MissingColumnsError, RecordSchema, validate
from rostermill.employees import FIELDS
from rostermill.operators.checks import ERRORS_COLUMN
from rostermill.operators.records import build_failures, build_records
from rostermill.plans.gate import GateLimits, evaluate_quality_gate
from rostermill.plans.repair import recover_quarantined
from rostermill.plans.tables import (
    clean_table,
    sum_counters,
    validate_batches,
    write_split,
)
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.staff import (
    REFERENCE_TIME,
    make_employee,
    staged,
    make_staged_df,
    make_string_df,
)


def test_validate_splits_casts_and_counts_rows(spark):
    df = make_string_df(
        spark,
        make_employee(1, phone_number=" "),
        make_employee(2, email=""),
        make_employee(2, email="\t"),
    )
    result = validate(df, EMPLOYEES)
    assert_rows_equal(result.records, [make_employee(1, hire_date=date(2020, 1, 15))])
    assert result.clean.first()[ERRORS_COLUMN] == []
    assert result.quarantine.first()[ERRORS_COLUMN] == [
        "'email' is required but missing or empty."
    ]
    assert collect_tuples(result.summary) == [(3, 1, 1, 1)]


def test_reports_all_rule_violations_in_order(spark):
    invalid_row = make_employee(
        0, job_title=None, email=" nobody ", phone_number="CALL-ME", hire_date="soon"
    )
    assert validate(make_string_df(spark, invalid_row), EMPLOYEES).quarantine.first()[
        ERRORS_COLUMN
    ] == [
        "'job_title' is required but missing or empty.",
        "'employee_id' must be a positive integer, got: '0'.",
        "'email' is invalid: 'nobody'.",
        "'phone_number' is invalid: 'CALL-ME'.",
        "'hire_date' is not a valid date: 'soon'.",
    ]


def test_deduplicates_only_rows_matching_on_all_columns(spark):
    variants = [
        {},
        {"first_name": " Ada"},
        {"phone_number": ""},
        {"hire_date": "2020-1-15"},
        {"sex": "F"},
    ]
    df = make_string_df(
        spark, *(make_employee(1, sex=None) | overrides for overrides in variants)
    )
    assert collect_tuples(validate(df, EMPLOYEES).summary) == [(5, 4, 0, 1)]


@pytest.mark.parametrize(
    "headers",
    [
        ["id", "first", "last", "email_address", "role", "cell", "hired", "My `Note`"],
        "  employee.id-- ,first name,last-name,Email,Job_Title,phone.number,Birth date,my.`note`".split(
            ","
        ),
    ],
)
def test_maps_headers_and_preserves_extra_columns(spark, headers):
    result = validate(
        make_string_df(spark, make_employee(1, note=" keep ")).toDF(*headers), EMPLOYEES
    )
    assert result.clean.first()["my_`note`"] == "keep"
    assert tuple(result.records.columns) == FIELDS


def test_missing_required_columns_raise_error(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        validate(
            make_string_df(spark, make_employee(1)).drop("hire_date", "email"),
            EMPLOYEES,
        )
    assert str(exc_info.value) == (
        "DataFrame is missing required column(s): ['email', 'hire_date']. Validation cannot continue."
    )


def test_empty_input_produces_empty_outputs_and_zero_counts(spark, tmp_path):
    result = clean_table(make_string_df(spark), str(tmp_path))
    assert (
        tuple(result.records.columns) == FIELDS
        and result.records.isEmpty()
        and result.quarantine.isEmpty()
    )
    assert set(sum_counters(result.summary).values()) == {0}


@pytest.mark.parametrize(
    ("data_type", "value", "shown"),
    [
        ("bigint", -3, "-3"),
        ("double", -3.0, "'-3'"),
        ("double", 1.5, "1.5"),
        ("float", float("inf"), "inf"),
    ],
)
def test_quarantine_preserves_column_types(spark, tmp_path, data_type, value, shown):
    string_columns = "first string, last string, email string, role string"
    schema = f"id {data_type}, {string_columns}, cell double, hired timestamp_ntz, hours decimal(4,1)"
    row = (
        value,
        "Ada",
        "Lund",
        "a@firm.example",
        "Clerk",
        8005550100.0,
        REFERENCE_TIME,
        Decimal("37.5"),
    )
    rejected_row = clean_table(
        spark.createDataFrame([row], schema), str(tmp_path)
    ).quarantine.first()
    assert rejected_row[:8] == row
    assert rejected_row[ERRORS_COLUMN] == [
        f"'employee_id' must be a positive integer, got: {shown}."
    ]


def test_rejects_numeric_value_as_date(spark):
    df = make_string_df(spark, make_employee(1)).selectExpr(
        *FIELDS[:-1], "20200115 AS hired"
    )
    rejected_row = validate(df, EMPLOYEES).quarantine.first()
    assert rejected_row[ERRORS_COLUMN] == ["'hire_date' is not a valid date: 20200115."]


def test_build_records_skips_value_rules(spark):
    staged_df = make_staged_df(
        spark,
        staged(5, 1, email="malformed"),
        staged(70_000, 2, first_name=" ", email=None),
        staged(1 << 50, 3, hire_date=" soon "),
    )
    assert collect_tuples(build_records(staged_df, EMPLOYEES).select("email")) == [
        ("malformed",)
    ]
    assert_rows_equal(
        build_failures(staged_df, EMPLOYEES, [], "row_id").select(
            "row_position", "error"
        ),
        [
            (1, "'first_name' is missing or empty in row."),
            (2, "Cannot parse date from value: ' soon '"),
        ],
    )


def test_builds_schema_from_config(spark):
    schema = RecordSchema.from_config(
        [
            {
                "name": "part",
                "aliases": ["part_no"],
                "rules": ["positive_int"],
                "kind": "native",
            },
            {
                "name": "grade",
                "rules": [{"pattern": "A|B", "complaint": "is no grade"}],
            },
            {"name": "sold", "kind": "date", "required": False},
        ]
    )
    df = spark.createDataFrame(
        [(1, "A", ""), (2, "AB", "1/2/2020")], ["Part No", "grade", "sold"]
    )
    result = validate(df, schema)
    assert collect_tuples(result.records) == [(1, "A", None)]
    assert result.quarantine.first()[ERRORS_COLUMN] == ["'grade' is no grade: 'AB'."]


def test_schema_rejects_conflicting_aliases_and_unknown_rules():
    with pytest.raises(ValueError, match="'id'"):
        RecordSchema([Field("a", ["id"]), Field("b", ["id"])])
    with pytest.raises(ValueError, match="Unknown rule"):
        RecordSchema.from_config([{"name": "a", "rules": ["prime"]}])


def test_write_split_assigns_row_index_when_group_key_is_null(spark, tmp_path):
    staged_df = make_staged_df(
        spark, staged(3, 1, None), staged(4, 1, None), staged(9, 0, None)
    )
    outputs = write_split(validate_batches(staged_df), str(tmp_path), "row_id")
    assert collect_tuples(outputs["clean"].select("row_id", ERRORS_COLUMN)) == [(3, [])]
    assert collect_tuples(outputs["quarantine"].select("row_id", "row_index")) == [
        (9, 1)
    ]


def test_recovers_repaired_rows_and_keeps_invalid_rows_quarantined(spark, tmp_path):
    staged_df = make_staged_df(
        spark,
        staged(1, 7, employee_id="7.0"),
        staged(2, 8, employee_id="8.0", email="x"),
    )
    result = validate_batches(staged_df)
    recover_quarantined(result.quarantine, result.labels, str(tmp_path))
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/records").select("row_id", "employee_id")
    ) == [(1, "7")]
    assert spark.read.parquet(f"{tmp_path}/quarantine").first()[ERRORS_COLUMN] == [
        "'email' is invalid: 'x'."
    ]


def test_quality_gate_passes_batch_exactly_at_threshold(spark):
    counts = [
        (1, 1, 71, 29),
        (1, 2, 70, 30),
        (1, 3, 7, 0),
        (1, 4, 100, 0),
        (1, 9, 6, 0),
    ]
    summary_df = spark.createDataFrame(
        counts, ["source_id", "batch_no", "valid_rows", "invalid_rows"]
    )
    decisions = [
        row.decision
        for row in sorted(
            evaluate_quality_gate(summary_df, GateLimits(0.29, 0.07)).collect()
        )
    ]
    assert decisions == [
        "released",
        "too_many_invalid",
        "released",
        "released",
        "shrunk",
    ]

"""Builders for hand-written test input. All people and addresses are fictional."""

from datetime import datetime

from rostermill.employees import FIELDS
from rostermill.queries.tables import SCHEMAS

CSV_HEADER = ",".join(FIELDS)
REFERENCE_TIME = datetime(2025, 3, 10, 12)


def make_employee(number, **overrides):
    """Build an employee record from valid defaults, then apply ``overrides``, which may be invalid."""
    values = (
        str(number),
        "Ada",
        "Lund",
        f"p{number}@firm.example",
        "Clerk",
        None,
        "2020-01-15",
    )
    return dict(zip(FIELDS, values)) | overrides


def line(number, **overrides):
    return ",".join(
        value or "" for value in make_employee(number, **overrides).values()
    )


def make_csv_bytes(*lines, header=CSV_HEADER):
    return "\n".join([header, *lines, ""]).encode()


def make_string_df(spark, *employees):
    columns = list(employees[0]) if employees else FIELDS
    return spark.createDataFrame(
        list(employees), ", ".join(f"{name} string" for name in columns)
    )


def staged(row_id, number, source_id=1, batch_no=1, **overrides):
    metadata = {
        "row_id": row_id,
        "source_id": source_id,
        "batch_no": batch_no,
        "received_at": REFERENCE_TIME,
    }
    return metadata | make_employee(number, **overrides)


def make_staged_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS["employee_rows"])


def make_files_df(spark, payloads, file_name=None):
    """Build a ``feed_files`` DataFrame from a dict of payloads keyed by ``file_id``."""
    rows = [
        (file_id, 1, file_name, payload, REFERENCE_TIME)
        for file_id, payload in payloads.items()
    ]
    return spark.createDataFrame(rows, SCHEMAS["feed_files"])

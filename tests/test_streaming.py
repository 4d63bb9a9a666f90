"""Test that streaming jobs produce the same results across crashes, restarts and replays."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from rostermill.operators.checks import ERRORS_COLUMN
from rostermill.queries.tables import SCHEMAS
from rostermill.streaming.files import FileCleaner
from rostermill.streaming.job import read_landing_stream
from rostermill.streaming.rows import (
    DailyQuality,
    RegisterUpdater,
    RowDeduplicator,
    RowRouter,
)
from tests.support.compare import assert_rows_equal
from tests.support.staff import (
    REFERENCE_TIME,
    make_csv_bytes,
    make_files_df,
    line,
    staged,
    make_staged_df,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a runner that processes each micro-batch, simulates a crash just before its commit, and restarts."""

    def run_with_replay(job, *batches):
        landing_dir = str(tmp_path / "landing")
        for batch_id, batch_df in enumerate(batches):
            batch_df.coalesce(1).write.mode("append").parquet(landing_dir)
            job.catch_up(read_landing_stream(spark, landing_dir, batch_df.schema))
            commits_dir = Path(job.folder, "progress", "commits")
            (commits_dir / str(batch_id)).unlink()
            (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)
            job.catch_up(read_landing_stream(spark, landing_dir, batch_df.schema))

    return run_with_replay


def test_routes_each_row_exactly_once(spark, tmp_path, feed):
    job = RowRouter(spark, f"{tmp_path}/job")
    invalid_row = staged(2, 5, email=None, sex="F")
    feed(
        job,
        make_staged_df(spark, staged(1, 5), invalid_row),
        make_staged_df(spark, staged(3, 5)),
    )
    assert_rows_equal(
        job.records().select("row_id", "hire_date"),
        [(n, date(2020, 1, 15)) for n in (1, 3)],
    )
    rejected_df = job.quarantine().select("row_id", "sex", ERRORS_COLUMN)
    assert_rows_equal(
        rejected_df, [(2, "F", ["'email' is required but missing or empty."])]
    )


def test_drops_duplicates_regardless_of_arrival_delay(spark, tmp_path, feed):
    job = RowDeduplicator(spark, f"{tmp_path}/job")
    late_duplicate = staged(
        3, 5, first_name=" Ada", received_at=REFERENCE_TIME + timedelta(days=900)
    )
    feed(
        job,
        make_staged_df(spark, staged(1, 5), staged(2, 5)),
        make_staged_df(
            spark,
            late_duplicate,
            staged(4, 5, phone_number=""),
            staged(5, 5, batch_no=2),
        ),
    )
    assert_rows_equal(
        job.rows().select("batch_no", "phone_number"), [(1, None), (1, ""), (2, None)]
    )
    assert any(tmp_path.glob("job/progress/state/**/*.changelog"))


def test_daily_counts_accumulate_and_track_late_rows_separately(spark, tmp_path, feed):
    job = DailyQuality(spark, f"{tmp_path}/job")
    week = timedelta(days=7)
    on_time_row = staged(
        4, 5, exported_at=REFERENCE_TIME, received_at=REFERENCE_TIME + week
    )
    late_row = staged(
        5,
        0,
        exported_at=REFERENCE_TIME,
        received_at=REFERENCE_TIME + week + timedelta(microseconds=1),
    )
    first_batch_df = make_staged_df(
        spark, staged(1, 5), staged(2, 0), staged(3, 5, source_id=2)
    )
    feed(job, first_batch_df, make_staged_df(spark, on_time_row, late_row))
    assert_rows_equal(
        job.counts(),
        [(1, REFERENCE_TIME.date(), 2, 1, 1), (2, REFERENCE_TIME.date(), 1, 0, 0)],
    )


def test_register_keeps_latest_batch_regardless_of_arrival_order(spark, tmp_path, feed):
    job = RegisterUpdater(spark, f"{tmp_path}/job")
    initial_rows = [
        (1, "1", "Old", "Name", "a@firm.example", "Clerk", None, date(2000, 1, 1), 3)
    ]
    job.register.start_from(
        spark.createDataFrame(initial_rows, SCHEMAS["staff_register"])
    )
    feed(
        job,
        make_staged_df(
            spark, staged(1, 1, batch_no=3), staged(2, 2, batch_no=3), staged(3, 3)
        ),
        make_staged_df(
            spark,
            staged(4, 2, batch_no=2),
            staged(5, 3),
            staged(6, 3, batch_no=9, email="x"),
        ),
    )
    assert_rows_equal(
        job.register.read().select("employee_id", "row_id"),
        [("1", None), ("2", 2), ("3", 5)],
    )
    assert_rows_equal(job.quarantine().select("row_id"), [(6,)])


def test_cleans_files_exactly_once_and_continues_after_corrupt_file(
    spark, tmp_path, feed
):
    job = FileCleaner(spark, f"{tmp_path}/job")
    content = make_csv_bytes(line(0), line(1), line(1))
    feed(
        job,
        make_files_df(spark, {1: content, 2: b"PK\3\4"}),
        make_files_df(spark, {3: content}),
    )
    assert_rows_equal(job.records().select("file_id", "row_no"), [(1, 1), (3, 1)])
    assert_rows_equal(job.quarantine().select("file_id", "row_no"), [(1, 0), (3, 0)])
    assert_rows_equal(job.failures().select("file_id", "stage"), [(2, "parse")])

"""Test output writers and the crash recovery of persisted tables."""

import csv
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from rostermill.plans.ledger import FileLoader
from rostermill.plans.register import StaffRegister, export_per_source
from rostermill.plans.revalidation import MOVED_COL, VersionedSplit
from rostermill.plans.rosters import PublishedRosters
from rostermill.plans.tables import validate_batches
from rostermill.queries.loading import REVISED_EMPLOYEES
from rostermill.queries.tables import SCHEMAS
from rostermill.rules import Rule
from rostermill.storage.outputs import write_csv, write_table, write_tables
from rostermill.storage.scratch import get_scratch_root
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.staff import (
    CSV_HEADER,
    make_csv_bytes,
    make_files_df,
    line,
    staged,
    make_staged_df,
)


def read_part_files(folder):
    return [path.read_text() for path in sorted(Path(folder).rglob("part-*"))]


def test_special_characters_round_trip_as_standard_csv(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        "a",
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "\\",
        "\0",
        "#",
        "NA",
        "é",
        "\x85",
        "😀",
    ]

    def make_random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    rows = [(make_random_text(), str(i), make_random_text()) for i in range(5000)]
    written_df = write_csv(
        spark.createDataFrame(rows, ["a", "n", "b"]), f"{tmp_path}/new/folder"
    )
    assert_rows_equal(
        written_df, [tuple(value or None for value in row) for row in rows]
    )
    parsed_rows = []
    for path in tmp_path.rglob("part-*"):
        with path.open(newline="", encoding="utf-8") as part_file:
            parsed_rows += [
                tuple(record.values()) for record in csv.DictReader(part_file)
            ]
    assert sorted(parsed_rows) == sorted(rows)


def test_write_csv_overwrites_output_with_single_sorted_file(spark, tmp_path):
    write_csv(spark.range(100, 200).repartition(5), str(tmp_path))
    write_csv(spark.range(12).repartition(5), str(tmp_path), single_file_order=["id"])
    assert read_part_files(tmp_path) == ["id\n" + "".join(f"{i}\n" for i in range(12))]


def test_write_csv_preserves_single_column_null_rows(spark, tmp_path):
    rows = [("a",), (None,), (None,)]
    assert_rows_equal(
        write_csv(spark.createDataFrame(rows, "text string"), str(tmp_path)), rows
    )


def test_export_writes_header_with_and_without_records(spark, tmp_path):
    row = (4, "007", "Ada", "Lund", "a@firm.example", "Clerk", None, date(7, 1, 2), 1)
    export_per_source(
        spark.createDataFrame([row], SCHEMAS["staff_register"]), str(tmp_path)
    )
    assert read_part_files(tmp_path / "source_id=4") == [
        f"{CSV_HEADER}\n007,Ada,Lund,a@firm.example,Clerk,,0007-01-02\n"
    ]
    assert export_per_source(
        spark.createDataFrame([], SCHEMAS["staff_register"]), str(tmp_path)
    ).isEmpty()
    assert read_part_files(tmp_path) == [f"{CSV_HEADER}\n"]


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    spark.range(3).write.parquet(f"{tmp_path}/input")
    for path in (tmp_path, tmp_path / "notes.txt", tmp_path / "input"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"
    assert spark.read.parquet(f"{tmp_path}/input").count() == 3


def test_write_tables_propagates_write_failure(spark, tmp_path):
    failing_df = spark.range(1).select(
        raise_error("made to fail").cast("int").alias("n")
    )
    with pytest.raises(Exception, match="made to fail"):
        write_tables(str(tmp_path), good=spark.range(1), bad=failing_df)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_merge_writes_only_incoming_rows_and_marks_others_kept(spark, tmp_path):
    register = StaffRegister(spark, str(tmp_path), compact_after=2)
    register.start_from(spark.createDataFrame([], SCHEMAS["staff_register"]))

    def merge_rows(*rows):
        register.merge(validate_batches(make_staged_df(spark, *rows)).records)
        latest_part = register.table.current_parts()[-1]
        assert spark.read.parquet(f"{tmp_path}/part={latest_part}").count() == len(rows)
        return dict(register.read().select("source_id", "action").collect())

    all_kept = dict.fromkeys(range(20), "kept")
    assert set(
        merge_rows(*(staged(n, 1, source_id=n) for n in range(20))).values()
    ) == {"inserted"}
    assert merge_rows(staged(20, 1, source_id=7, batch_no=2)) == all_kept | {
        7: "updated"
    }
    updated_row = staged(21, 1, 8, 2)
    new_row = staged(22, 1, 20)
    stale_row = staged(23, 1, 7)
    assert merge_rows(updated_row, new_row, stale_row) == all_kept | {
        8: "updated",
        20: "inserted",
    }
    assert register.table.current_parts() == [4, 5]


def test_failed_revalidation_keeps_previous_version_and_retry_reclassifies_rows(
    spark, tmp_path
):
    def read_tables():
        return [
            sorted(collect_tuples(split.read(name).select("row_id", MOVED_COL, "sex")))
            for name in ("clean", "quarantine")
        ]

    rows = (
        staged(1, 1),
        staged(2, 2, email="o'neil@firm.example", sex="F"),
        staged(3, 3, hire_date="1949-12-31"),
    )
    split = VersionedSplit(spark, str(tmp_path))
    split.write(validate_batches(make_staged_df(spark, *rows)))
    failing_rule = Rule(
        "failing", lambda text: raise_error("made to fail").cast("boolean")
    )
    with pytest.raises(Exception, match="made to fail"):
        split.revalidate(REVISED_EMPLOYEES.with_field("email", rules=[failing_rule]))
    assert read_tables() == [[(1, False, None), (3, False, None)], [(2, False, "F")]]
    split.revalidate(REVISED_EMPLOYEES)
    assert read_tables() == [[(1, False, None), (2, True, "F")], [(3, True, None)]]


def test_failed_merge_leaves_register_readable_and_retry_is_idempotent(spark, tmp_path):
    def read_entries():
        return sorted(
            collect_tuples(
                register.read().select(
                    "employee_id", "batch_no", "phone_number", "action"
                )
            )
        )

    details = ("Old", "Name", "a@firm.example", "Clerk", "5550100", date(2000, 1, 1))
    initial_rows = [(1, str(n), *details, n) for n in (1, 2)]
    register = StaffRegister(spark, str(tmp_path))
    register.start_from(spark.createDataFrame(initial_rows, SCHEMAS["staff_register"]))
    staged_df = make_staged_df(spark, *(staged(n, n, batch_no=2) for n in range(4)))
    records_df = validate_batches(staged_df).records
    with pytest.raises(Exception, match="made to fail"):
        register.merge(records_df.withColumn("email", raise_error("made to fail")))
    assert read_entries() == [("1", 1, "5550100", "kept"), ("2", 2, "5550100", "kept")]
    register.merge(records_df)
    merged_entries = read_entries()
    assert merged_entries == [
        ("1", 2, None, "updated"),
        ("2", 2, "5550100", "kept"),
        ("3", 2, None, "inserted"),
    ]
    register.merge(records_df)
    assert read_entries() == [(*entry[:3], "kept") for entry in merged_entries]


def test_publish_overwrites_source_partition_only_with_same_or_newer_batch(
    spark, tmp_path
):
    rosters = PublishedRosters(spark, str(tmp_path))
    assert rosters.read().isEmpty()
    rosters.publish(
        make_staged_df(
            spark, *(staged(n, 1, source_id=n, batch_no=2) for n in (1, 2, 3, 4))
        )
    )
    unchanged_files = sorted(tmp_path.glob("source_id=[14]/part-*"))
    stale_row = staged(11, 5, 1, 1)
    newer_row = staged(12, 5, 2, 3)
    invalid_row = staged(13, 0, 3, 3)
    for _ in range(2):
        rosters.publish(make_staged_df(spark, stale_row, newer_row, invalid_row))
    rosters.publish(
        make_staged_df(
            spark, staged(3, 1, source_id=3, batch_no=2), staged(14, 6, 2, 3)
        )
    )
    assert_rows_equal(rosters.read().select("row_id"), [(1,), (14,), (4,)])
    assert sorted(tmp_path.glob("source_id=[14]/part-*")) == unchanged_files


def test_uncommitted_load_is_not_visible_and_retry_adds_no_duplicates(spark, tmp_path):
    initial_files = {1: make_csv_bytes(line(1), line(0)), 2: b""}
    all_files = initial_files | {3: initial_files[1], 4: make_csv_bytes()}
    loader = FileLoader(spark, str(tmp_path))
    loader.load(make_files_df(spark, initial_files))
    pending_load = loader.write_records(make_files_df(spark, all_files))
    failing_df = pending_load.entries.withColumn(
        "outcome", raise_error("made to fail").cast("string")
    )
    with pytest.raises(Exception, match="made to fail"):
        loader.finish(pending_load._replace(entries=failing_df))
    # Unlike a failed job, a killed job also leaves its temporary files behind.
    (tmp_path / "ledger/run=2/_temporary").mkdir(parents=True, exist_ok=True)
    assert collect_tuples(loader.read("records").select("file_id")) == [(1,)]

    loader.load(make_files_df(spark, all_files | {1: make_csv_bytes(line(8), line(9))}))
    assert_rows_equal(
        loader.read("ledger").drop("error", "detail"),
        [(1, "ok", 1, 1), (2, "detect", 0, 0), (3, "ok", 1, 1), (4, "ok", 0, 0)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/records").select("file_id", "run"),
        [(1, 1), (3, 2)],
    )
    assert loader.write_records(make_files_df(spark, all_files)) is None

"""Test that each CLI subcommand runs its job and reports the result."""

import json

import pytest

from rostermill.cli import main
from rostermill.queries.tables import SCHEMAS
from tests.support.staff import (
    make_csv_bytes,
    make_files_df,
    line,
    staged,
    make_staged_df,
)

EXPECTED_COUNTS = {
    "total_rows": 3,
    "valid_rows": 1,
    "invalid_rows": 1,
    "duplicate_rows": 1,
}
CSV_CONTENT = make_csv_bytes(line(1), line(1), line(0))


@pytest.fixture
def run(spark, tmp_path, capsys):
    def invoke(command, exit_code=0):
        args = [token.replace("@", f"{tmp_path}/") for token in command.split()]
        assert main(args) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else json.loads(captured.out or "null")

    make_staged_df(spark, staged(1, 1), staged(2, 1), staged(3, 0)).write.parquet(
        f"{tmp_path}/staged"
    )
    return invoke


def test_clean_batches_and_clean_table(run, tmp_path):
    assert run("clean-batches --input @staged --output @out") == EXPECTED_COUNTS
    assert (
        run("clean-table --input @staged --output @out --order row_id")
        == EXPECTED_COUNTS
    )
    (tmp_path / "schema.json").write_text('[{"name": "salary"}]')
    assert "['salary']" in run(
        "clean-batches --input @staged --output @out --schema @schema.json", 1
    )


def test_clean_folder(run, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/staff.csv").write_bytes(CSV_CONTENT)
    (tmp_path / "drop/empty.csv").touch()
    assert run("clean-folder --input @drop --output @out") == EXPECTED_COUNTS | {
        "failed_inputs": 1
    }
    assert "empty.csv" in run("clean-folder --input @drop --output @out --fail-fast", 1)


def test_clean_feeds_respects_timeout(run, spark, tmp_path):
    response = ("http://site.example", 1, 200, 3000, None, None, CSV_CONTENT)
    spark.createDataFrame([response], SCHEMAS["http_replies"]).write.parquet(
        f"{tmp_path}/replies"
    )
    command = "clean-feeds --url http://site.example --replies @replies --output @out"
    assert run(command) == EXPECTED_COUNTS | {"failed_inputs": 0}
    assert "after 2 attempt(s)" in run(
        f"{command} --timeout 2 --retries 1 --fail-fast", 1
    )


def test_clean_sheets(run, spark, tmp_path):
    header, *records = (text.split(",") for text in CSV_CONTENT.decode().splitlines())
    headers_df = spark.createDataFrame(
        [(1, header), (2, ["id"])], ["sheet_id", "headers"]
    )
    headers_df.write.parquet(f"{tmp_path}/headers")
    rows = [(row_id, 1, cells) for row_id, cells in enumerate(records)]
    spark.createDataFrame(rows, ["row_id", "sheet_id", "cells"]).write.parquet(
        f"{tmp_path}/cells"
    )
    counts = run("clean-sheets --headers @headers --input @cells --output @out")
    assert counts == EXPECTED_COUNTS | {"failed_inputs": 1}


def test_load_files(run, spark, tmp_path):
    make_files_df(spark, {1: CSV_CONTENT, 2: None}).write.parquet(f"{tmp_path}/files")
    assert run("load-files --input @files --output @out") == {"detect": 1, "ok": 1}


def test_downstream_commands_write_output(run, spark, tmp_path):
    assert run("gate --input @staged --output @gate") == {"too_many_invalid": 1}
    assert run("gate --input @staged --output @gate --max-invalid-share 0.5") == {
        "released": 1
    }
    run("export --input @gate/released --output @export")
    run("publish --input @staged --output @rosters")
    run("upsert --input @staged --output @register")
    run("stream register --input @staged --output @stream")
    upsert_dirs = ("register/part=2", "stream/register/part=2")
    for output_dir in ("export/source_id=1", "rosters/source_id=1", *upsert_dirs):
        assert any((tmp_path / output_dir).rglob("part-*"))


def test_query_writes_result(run, spark, tmp_path, sample_tables):
    run(f"query screen_urls --tables {sample_tables.folder} --output @out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(
        sample_tables.rows("feed_urls")
    )

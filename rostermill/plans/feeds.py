"""End-to-end job for a URL manifest: download, read, conform, validate and export.

Each distinct response body is stored, read and validated once, however many manifest entries
resolve to it. Only the final rows are joined back to the entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from rostermill.employees import EMPLOYEES
from rostermill.operators.lookup import id_range_salt, lookup_join
from rostermill.operators.ordering import with_row_numbers
from rostermill.operators.records import export_fields
from rostermill.plans.files import (
    raise_on_bad_input,
    report_columns,
    validate_each_file,
)
from rostermill.plans.tables import CleanRun
from rostermill.schema import RecordSchema
from rostermill.sources.download import (
    BODY_ID_COL,
    Downloads,
    RetryPolicy,
    Transport,
    fetch,
)
from rostermill.sources.files import ReadOptions, make_failure, get_failed_files
from rostermill.sources.live_http import HttpTransport
from rostermill.storage.outputs import (
    to_single_partition,
    run_concurrently,
    write_csv,
    write_table,
    write_tables,
)


def join_request_outcomes(downloads: Downloads, files: DataFrame) -> DataFrame:
    """Left-join requests to ``files`` on body ID, also recording download errors in ``failure``."""
    download_failure = when(isnotnull("error"), make_failure("download", col("error")))
    joined = lookup_join(
        downloads.requests, files, [BODY_ID_COL], id_range_salt("request_id"), "left"
    )
    return joined.withColumn("failure", coalesce(download_failure, "failure"))


def build_feed_report(
    downloads: Downloads,
    schema: RecordSchema = EMPLOYEES,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Return each request's row counts, or the stage at which it failed."""
    file_rows = downloads.read(schema, options)
    files_with_counts = file_rows.files.join(
        validate_each_file(file_rows, schema).summary, BODY_ID_COL, "left"
    )
    return join_request_outcomes(downloads, files_with_counts).select(
        "request_id", *report_columns()
    )


def clean_feeds(
    manifest: DataFrame,
    output_dir: str,
    transport: Transport = HttpTransport(),
    policy: RetryPolicy = RetryPolicy(),
    schema: RecordSchema = EMPLOYEES,
    options: ReadOptions = ReadOptions(),
    fail_fast: bool = False,
    single_file: bool = False,
) -> CleanRun:
    """Process each manifest entry independently and write all cleaned records as CSV.

    Each record has its ``request_id`` and a consecutive ``record_no`` in file order. With
    ``single_file``, the output is one file in that order containing only the schema fields. The
    summary has one row per entry. A failed entry does not stop the job unless ``fail_fast`` is set,
    in which case the job raises before overwriting any output.
    """
    downloads = fetch(manifest.select("request_id", "url"), transport, policy)
    file_rows = downloads.read(schema, options)
    if fail_fast:
        raise_on_bad_input(
            get_failed_files(
                join_request_outcomes(downloads, file_rows.files), ["request_id"]
            )
        )

    with validate_each_file(file_rows, schema).cached() as validation:

        def write_records() -> DataFrame:
            numbered = downloads.per_request(
                with_row_numbers(validation.records, "row_no", record_no=[BODY_ID_COL])
            )
            export_df = numbered.select(
                "request_id", "record_no", *export_fields(schema)
            )
            if single_file:
                export_df = to_single_partition(
                    export_df, "request_id", "record_no"
                ).select(*schema.names)
            return write_csv(export_df, f"{output_dir}/records")

        def write_quarantine() -> DataFrame:
            return write_table(
                downloads.per_request(validation.quarantine), f"{output_dir}/quarantine"
            )

        def write_reports() -> dict[str, DataFrame]:
            outcomes = join_request_outcomes(
                downloads, file_rows.files.join(validation.summary, BODY_ID_COL, "left")
            )
            summary = outcomes.select("request_id", *report_columns())
            return write_tables(
                output_dir,
                summary=summary,
                failures=get_failed_files(outcomes, ["request_id"]),
            )

        write_tasks = [write_records, write_quarantine, write_reports]
        records, quarantine, reports = run_concurrently(
            manifest.sparkSession, write_tasks
        )
        return CleanRun(records, quarantine, **reports)

"""Command-line interface with one subcommand per job. Input tables are Parquet paths."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rostermill.employees import EMPLOYEES
from rostermill.operators.conform import MissingColumnsError
from rostermill.plans.feeds import clean_feeds
from rostermill.plans.files import BadInputError, clean_folder
from rostermill.plans.gate import GateLimits, apply_quality_gate
from rostermill.plans.ledger import FileLoader
from rostermill.plans.register import StaffRegister, export_per_source
from rostermill.plans.rosters import PublishedRosters
from rostermill.plans.sheets import validate_sheets
from rostermill.plans.tables import (
    clean_batches,
    clean_table,
    sum_counters,
    validate_batches,
)
from rostermill.queries import (
    feeds,
    files,
    learning,
    loading,
    people,
    quality,
    rows,
    sheets,
)
from rostermill.queries.tables import SCHEMAS
from rostermill.schema import RecordSchema
from rostermill.session import build_session
from rostermill.sources.csv_text import NULL_TOKENS
from rostermill.sources.download import RetryPolicy
from rostermill.sources.files import LATIN_1, UTF_8, ReadOptions
from rostermill.sources.live_http import HttpTransport
from rostermill.sources.payloads import read_payloads
from rostermill.sources.recorded_http import RecordedReplies
from rostermill.storage.outputs import write_table
from rostermill.streaming.files import FileCleaner
from rostermill.streaming.job import read_landing_stream
from rostermill.streaming.rows import (
    DailyQuality,
    RegisterUpdater,
    RowDeduplicator,
    RowRouter,
)

Arguments = argparse.Namespace

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (feeds, files, sheets, rows, loading, quality, people, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_STREAMING_JOBS = {
    "files": FileCleaner,
    "route": RowRouter,
    "dedup": RowDeduplicator,
    "quality": DailyQuality,
    "register": RegisterUpdater,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print any counts as a JSON line. Return exit status 1 if the input is rejected."""
    args = _build_parser().parse_args(argv)
    try:
        counts = args.job(build_session(args.master), args)
    except (BadInputError, MissingColumnsError, FileExistsError) as error:
        print(f"rostermill: {error}", file=sys.stderr)
        return 1
    if counts is not None:
        print(json.dumps(counts))
    return 0


def _clean_feeds(spark: SparkSession, args: Arguments) -> dict:
    """Download, parse and validate every URL in a manifest, and write the cleaned CSV."""
    if args.manifest:
        manifest_df = spark.read.parquet(args.manifest)
    else:
        manifest_df = spark.createDataFrame(
            list(enumerate(args.url, 1)), "request_id long, url string"
        )
    transport = (
        RecordedReplies(read_payloads(spark, args.replies))
        if args.replies
        else HttpTransport()
    )
    retry_policy = RetryPolicy(args.retries, args.delay, args.timeout)
    result = clean_feeds(
        manifest_df,
        args.output,
        transport,
        retry_policy,
        args.schema,
        _build_read_options(args),
        fail_fast=args.fail_fast,
        single_file=args.single_file,
    )
    return sum_counters(result.summary) | {"failed_inputs": result.failures.count()}


def _clean_folder(spark: SparkSession, args: Arguments) -> dict:
    """Clean a drop folder of CSV and Excel files of any size as one dataset."""
    result = clean_folder(
        spark,
        args.input,
        args.output,
        args.schema,
        _build_read_options(args),
        args.fail_fast,
    )
    return sum_counters(result.summary) | {"failed_inputs": result.failures.count()}


def _clean_batches(spark: SparkSession, args: Arguments) -> dict:
    """Clean staged rows, processing each batch independently."""
    return sum_counters(
        clean_batches(spark.read.parquet(args.input), args.output, args.schema).summary
    )


def _clean_table(spark: SparkSession, args: Arguments) -> dict:
    """Clean any table with string or typed columns and recognised headers."""
    df = spark.read.parquet(args.input)
    return sum_counters(
        clean_table(
            df, args.output, args.schema, args.run, args.order, args.carry
        ).summary
    )


def _clean_sheets(spark: SparkSession, args: Arguments) -> dict:
    """Validate parsed sheet rows using each sheet's own headers."""
    headers_df = spark.read.parquet(args.headers)
    cells_df = spark.read.parquet(args.input)
    result = validate_sheets(headers_df, cells_df, args.output, args.schema)
    return sum_counters(result.summary) | {"failed_inputs": result.refused.count()}


def _load_files(spark: SparkSession, args: Arguments) -> dict:
    """Incrementally clean the files in a payload table, skipping those already in the output's ledger."""
    loader = FileLoader(spark, args.output, args.schema, _build_read_options(args))
    loader.load(read_payloads(spark, args.input))
    return _count_by(loader.read("ledger"), "outcome")


def _gate(spark: SparkSession, args: Arguments) -> dict:
    """Release the valid rows of staged batches that pass the error-rate and row-count checks."""
    thresholds = GateLimits(args.max_invalid_share, args.min_share_of_previous)
    return _count_by(
        apply_quality_gate(spark.read.parquet(args.input), args.output, thresholds),
        "decision",
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Replace the published roster of each source that has a newer staged batch."""
    PublishedRosters(spark, args.output).publish(spark.read.parquet(args.input))


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert the valid staged rows into the staff register in the output folder."""
    register = StaffRegister(spark, args.output)
    staged_df = spark.read.parquet(args.input)
    _bootstrap_register(register, args)
    register.merge(validate_batches(staged_df).records)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export typed records as one seven-column CSV output per source."""
    export_per_source(spark.read.parquet(args.input), args.output)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run or resume a streaming job over the Parquet files in a landing folder."""
    job = _STREAMING_JOBS[args.kind](spark, args.output)
    if isinstance(job, RegisterUpdater):
        _bootstrap_register(job.register, args)
    table_name = "feed_files" if isinstance(job, FileCleaner) else "employee_rows"
    stream_df = read_landing_stream(
        spark, args.input, SCHEMAS[table_name], args.files_per_portion
    )
    if args.every:
        job.start(stream_df, args.every).awaitTermination()
    else:
        job.catch_up(stream_df)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query over a folder of the standard tables."""
    result_df = QUERIES[args.name](spark, args.tables)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show(truncate=60)


def _bootstrap_register(register: StaffRegister, args: Arguments) -> None:
    paths = [args.start_from] if args.start_from else []
    initial_df = register.spark.read.schema(SCHEMAS["staff_register"]).parquet(*paths)
    register.start_from(initial_df)


def _build_read_options(args: Arguments) -> ReadOptions:
    return ReadOptions(args.encoding, tuple(args.null_words))


def _count_by(df: DataFrame, group_col: str) -> dict[str, int]:
    return dict(sorted(df.groupBy(group_col).count().collect()))


def _schema_file(path: str) -> RecordSchema:
    return RecordSchema.from_config(json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    input_opts, output_opts, schema_opts, read_opts, fail_fast_opts, register_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    input_opts.add_argument("--input", required=True)
    output_opts.add_argument("--output", required=True)
    schema_opts.add_argument(
        "--schema",
        type=_schema_file,
        default=EMPLOYEES,
        help="a JSON list of fields; default: employees",
    )
    read_opts.add_argument("--encoding", choices=(UTF_8, LATIN_1), default=UTF_8)
    read_opts.add_argument(
        "--null-words", nargs="*", default=NULL_TOKENS, help="texts read as null"
    )
    fail_fast_opts.add_argument(
        "--fail-fast", action="store_true", help="fail if any input is unusable"
    )
    register_opts.add_argument(
        "--start-from", help="the staff table that a new register starts as"
    )

    parser = argparse.ArgumentParser(
        prog="rostermill", description="Ingest and clean employee feeds."
    )
    parser.add_argument("--master", help="a Spark master, if spark-submit gives none")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        return sub

    sub = add_command(
        "clean-feeds", _clean_feeds, output_opts, schema_opts, read_opts, fail_fast_opts
    )
    url_source_group = sub.add_mutually_exclusive_group(required=True)
    url_source_group.add_argument("--manifest", help="a table of request_id and url")
    url_source_group.add_argument("--url", nargs="+")
    sub.add_argument(
        "--replies", help="a table of recorded replies to use instead of the network"
    )
    sub.add_argument(
        "--single-file",
        action="store_true",
        help="write one ordered CSV of only the fields",
    )
    sub.add_argument("--retries", type=int, default=RetryPolicy.retries)
    sub.add_argument(
        "--delay", type=float, default=RetryPolicy.delay_seconds, help="in seconds"
    )
    sub.add_argument(
        "--timeout", type=float, default=RetryPolicy.timeout_seconds, help="in seconds"
    )

    add_command(
        "clean-folder",
        _clean_folder,
        input_opts,
        output_opts,
        schema_opts,
        read_opts,
        fail_fast_opts,
    )
    add_command("clean-batches", _clean_batches, input_opts, output_opts, schema_opts)

    sub = add_command("clean-table", _clean_table, input_opts, output_opts, schema_opts)
    sub.add_argument(
        "--run", nargs="+", default=(), help="columns that tell deliveries apart"
    )
    sub.add_argument(
        "--order", nargs="+", default=(), help="columns that say which repeat is first"
    )
    sub.add_argument(
        "--carry", nargs="+", default=(), help="other columns that are not data"
    )

    sub = add_command(
        "clean-sheets", _clean_sheets, input_opts, output_opts, schema_opts
    )
    sub.add_argument("--headers", required=True, help="a table of sheet_id and headers")

    add_command(
        "load-files", _load_files, input_opts, output_opts, schema_opts, read_opts
    )

    sub = add_command("gate", _gate, input_opts, output_opts)
    sub.add_argument(
        "--max-invalid-share", type=float, default=GateLimits.max_invalid_share
    )
    sub.add_argument(
        "--min-share-of-previous", type=float, default=GateLimits.min_share_of_previous
    )

    add_command("publish", _publish, input_opts, output_opts)
    add_command("upsert", _upsert, input_opts, output_opts, register_opts)
    add_command("export", _export, input_opts, output_opts)

    sub = add_command("stream", _stream, input_opts, output_opts, register_opts)
    sub.add_argument("kind", choices=_STREAMING_JOBS)
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    sub.add_argument("--files-per-portion", type=int, default=1000)

    sub = add_command("query", _query)
    sub.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    sub.add_argument(
        "--tables", required=True, help="the folder of the standard tables"
    )
    sub.add_argument(
        "--output", help="write the result here instead of showing its first rows"
    )
    return parser

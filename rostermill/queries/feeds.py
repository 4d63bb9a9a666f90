"""Queries over the URL manifest that replay recorded HTTP responses instead of using the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostermill.functions.web import attachment_name
from rostermill.plans.feeds import clean_feeds, build_feed_report
from rostermill.queries.tables import read_table
from rostermill.reports import hosts
from rostermill.sources import download
from rostermill.sources.recorded_http import RecordedReplies
from rostermill.storage.scratch import new_scratch_folder


def clean_employee_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Download, parse, conform and validate the CSV at each manifest URL and return the clean records."""
    output_path = new_scratch_folder(spark, "feeds")
    return clean_feeds(
        _read_manifest(spark, folder),
        output_path,
        _load_recorded_transport(spark, folder),
    ).records


def feed_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the failed stage, or the accepted and rejected record counts, for each manifest URL."""
    return build_feed_report(
        download.fetch(
            _read_manifest(spark, folder), _load_recorded_transport(spark, folder)
        )
    )


def screen_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the manifest URLs and flag those that will be rejected before any request is sent."""
    return download.validate_urls(_read_manifest(spark, folder)).select(
        "request_id", "fetchable", "error"
    )


def fetch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final download status of each manifest entry after redirects, timeouts and retries."""
    return download.fetch(
        _read_manifest(spark, folder), _load_recorded_transport(spark, folder)
    ).requests.selectExpr(
        "request_id",
        "error IS NULL AS fetched",
        "attempts",
        "payload_bytes",
        "payload_sha256",
        "file_name",
        "error",
    )


def response_filenames(spark: SparkSession, folder: str) -> DataFrame:
    """The file name that each recorded reply offers in its Content-Disposition header."""
    file_name = attachment_name("content_disposition").alias("file_name")
    return (
        read_table(spark, folder, "http_replies")
        .select("url", "from_attempt", file_name)
        .distinct()
    )


def resolve_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve redirected manifest entries to their final URLs, to update stale entries and detect loops."""
    return _load_recorded_transport(spark, folder).resolve_redirects(
        _read_manifest(spark, folder)
    )


def host_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize download failures and successful retries per host."""
    downloads = download.fetch(
        _read_manifest(spark, folder),
        _load_recorded_transport(spark, folder),
        keep_bodies=False,
    )
    return hosts.summarize_host_reliability(downloads.requests)


def approx_reply_times(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate typical and worst-case response times per host, to help tune the download timeout."""
    return hosts.summarize_response_times(read_table(spark, folder, "http_replies"))


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_urls")


def _load_recorded_transport(spark: SparkSession, folder: str) -> RecordedReplies:
    return RecordedReplies(read_table(spark, folder, "http_replies"))

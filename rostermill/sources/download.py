"""Download every URL in a manifest, over live HTTP or from recorded responses."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    when,
    zeroifnull,
)

from rostermill.functions.web import is_fetchable, scheme_error
from rostermill.operators.lookup import fan_out, id_range_salt, lookup_join_materialized
from rostermill.schema import RecordSchema
from rostermill.sources.files import FileRows, ReadOptions
from rostermill.storage.scratch import materialize

BODY_ID_COL = "body_id"

# Reads the stored response bodies as files, keyed by ``body_id``.
BodyReader = Callable[[RecordSchema, ReadOptions], FileRows]


@dataclass(frozen=True)
class RetryPolicy:
    """The retry count, delay between attempts and response timeout for downloads."""

    retries: int = 3
    delay_seconds: float = 2.0
    timeout_seconds: float = 15.0

    def __post_init__(self) -> None:
        if self.retries < 0 or self.delay_seconds < 0 or self.timeout_seconds <= 0:
            raise ValueError(
                "Retries and delay cannot be negative; the timeout must be positive."
            )

    @property
    def attempts(self) -> int:
        return 1 + self.retries


class FetchResult(NamedTuple):
    """A transport's download result. The materialized ``outcomes`` have one row per ``url`` and no payloads.

    Each row counts the ``attempts``, and the last attempt's ``requests`` and ``authenticated_requests``.
    A failure has a ``last_error``. A success has a ``body_id``, the decoded body's ``payload_bytes`` and
    ``payload_sha256``, and the response's ``file_name`` and ``content_encoding``.
    """

    outcomes: DataFrame
    read: BodyReader


class Transport(Protocol):
    """Interface for fetching live or recorded HTTP responses."""

    def download(
        self, urls: DataFrame, policy: RetryPolicy, keep_bodies: bool
    ) -> FetchResult:
        """Eagerly fetch each of the distinct ``url`` values. Bodies are written to shared scratch storage."""


@dataclass(frozen=True)
class Downloads:
    """The manifest's ``requests`` with their outcomes, and a function to ``read`` each distinct body once."""

    requests: DataFrame
    read: BodyReader

    def per_request(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Fan out each body's rows to its requests, adding ``request_id`` and the given request ``columns``."""
        requests_with_body = self.requests.filter(isnotnull(BODY_ID_COL)).select(
            BODY_ID_COL, "request_id", *columns
        )
        row_columns = [name for name in rows.columns if name != BODY_ID_COL]
        return fan_out(
            rows, requests_with_body, BODY_ID_COL, id_range_salt("row_no")
        ).select("request_id", *columns, *row_columns)


def validate_urls(manifest: DataFrame) -> DataFrame:
    """Add ``fetchable`` and ``error`` columns for each ``url`` without making any requests."""
    url = col("url")
    return manifest.withColumns(
        {"fetchable": is_fetchable(url), "error": scheme_error(url)}
    )


def fetch(
    manifest: DataFrame,
    transport: Transport,
    policy: RetryPolicy = RetryPolicy(),
    keep_bodies: bool = True,
) -> Downloads:
    """Eagerly download the ``url`` of each ``request_id``. Duplicate URLs are fetched once.

    Each request gets the :class:`FetchResult` outcome columns, with ``error`` replacing ``last_error``.
    Each body is stored once, so neither downstream steps nor lost executors trigger new requests. Reports
    that only need body sizes can disable ``keep_bodies``; the result then has no digests or bodies to read.
    """
    url = col("url")
    result = transport.download(
        manifest.filter(is_fetchable(url)).select("url").distinct(), policy, keep_bodies
    )
    error_template = (
        "Failed to download file from '%s' after %d attempt(s). Last error: %s"
    )
    download_error = when(
        isnotnull("last_error"),
        format_string(error_template, url, "attempts", "last_error"),
    )
    counts = {
        name: zeroifnull(name)
        for name in ("attempts", "requests", "authenticated_requests")
    }
    manifest_rows = manifest.drop(
        *(name for name in result.outcomes.columns if name != "url")
    )
    requests = lookup_join_materialized(
        manifest_rows, result.outcomes, ["url"], id_range_salt("request_id"), "left"
    ).withColumns(counts | {"error": coalesce(scheme_error(url), download_error)})
    return Downloads(materialize(requests.drop("last_error")), result.read)

"""Download from live HTTP servers on the executors, streaming response bodies to shared scratch storage."""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from base64 import b64encode
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException, HTTPResponse
from string import punctuation
from urllib import request
from urllib.parse import quote, unquote_to_bytes, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rostermill.functions.web import (
    CREDENTIALS_PATTERN,
    DEFAULT_PORTS,
    MAX_REDIRECTS,
    attachment_name,
)
from rostermill.schema import RecordSchema
from rostermill.session import get_task_count
from rostermill.sources.content_coding import CHUNK_BYTES, decode_chunks
from rostermill.sources.download import BODY_ID_COL, FetchResult, RetryPolicy
from rostermill.sources.files import FileRows, ReadOptions
from rostermill.sources.folders import read_listed_files
from rostermill.storage.paths import resolve_file_system
from rostermill.storage.scratch import materialize, new_scratch_folder

HandlerFactory = Callable[[], Sequence[request.BaseHandler]]

_OUTCOME_SCHEMA = pa.schema(
    [
        ("url", pa.string()),
        ("attempts", pa.int32()),
        ("requests", pa.int32()),
        ("authenticated_requests", pa.int32()),
        ("last_error", pa.string()),
        (BODY_ID_COL, pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_sha256", pa.string()),
        ("content_disposition", pa.string()),
        ("content_encoding", pa.string()),
    ]
)


@dataclass(frozen=True)
class HttpTransport:
    """A transport that runs at most ``threads`` concurrent requests per core.

    Each task handles about ``urls_per_task`` URLs, which limits what is downloaded again if it fails.
    ``handlers`` creates extra ``urllib`` handlers for each attempt, such as a proxy handler.
    """

    urls_per_task: int = 256
    threads: int = 8
    handlers: HandlerFactory = tuple

    def download(
        self, urls: DataFrame, policy: RetryPolicy, keep_bodies: bool
    ) -> FetchResult:
        spark = urls.sparkSession
        num_threads = self.threads
        folder = new_scratch_folder(spark, "downloads") if keep_bodies else None
        fetch = partial(
            download_one, policy=policy, handlers=self.handlers, folder=folder
        )

        def download_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(num_threads) as pool:
                for batch in batches:
                    yield pa.RecordBatch.from_pylist(
                        list(pool.map(fetch, batch["url"].to_pylist())), _OUTCOME_SCHEMA
                    )

        urls_df = materialize(urls)
        outcomes = materialize(
            urls_df.repartition(
                get_task_count(spark, urls_df.count(), self.urls_per_task), "url"
            )
            .mapInArrow(download_batches, from_arrow_schema(_OUTCOME_SCHEMA))
            .withColumn("file_name", attachment_name("content_disposition"))
            .drop("content_disposition")
        )

        def read_bodies(schema: RecordSchema, options: ReadOptions) -> FileRows:
            listing_df = outcomes.selectExpr(
                f"{BODY_ID_COL} AS path", "file_name", "payload_bytes AS size"
            )
            result = read_listed_files(
                listing_df.where("path IS NOT NULL"), folder, schema, options
            )
            files, rows = (
                df.withColumnRenamed("path", BODY_ID_COL)
                for df in (result.files, result.rows)
            )
            return FileRows(files, rows, (BODY_ID_COL,))

        return FetchResult(outcomes, read_bodies)


def download_one(
    url: str,
    policy: RetryPolicy,
    handlers: HandlerFactory = tuple,
    folder: str | None = None,
) -> dict:
    """Download one URL, retrying up to the policy's limit. Every request failure is retried, including 4xx."""
    cookie_handler = request.HTTPCookieProcessor()
    credentials_match = re.match(CREDENTIALS_PATTERN, url)
    request_url = quote(re.sub(CREDENTIALS_PATTERN, r"\1", url), punctuation)
    for attempt in range(1, policy.attempts + 1):
        if attempt > 1:
            time.sleep(policy.delay_seconds)
        handler = _AttemptHandler(credentials_match and credentials_match[2])
        opener = request.build_opener(handler, cookie_handler, *handlers())
        try:
            with _wrap_network_errors():
                response = opener.open(request_url, timeout=policy.timeout_seconds)
            with response:
                outcome = _save_body(response, folder)
            break
        except _DownloadError as error:
            outcome = {"last_error": str(error)}
    counts = {
        "attempts": attempt,
        "requests": handler.requests,
        "authenticated_requests": handler.authenticated,
    }
    return {"url": url} | counts | outcome


def should_forward_credentials(source_url: str, target_url: str) -> bool:
    """Return whether a redirect keeps the same host, scheme and port, or only upgrades to HTTPS."""
    source = urlsplit(source_url)
    target = urlsplit(target_url)
    before, after = (
        (url.scheme, url.port or DEFAULT_PORTS.get(url.scheme))
        for url in (source, target)
    )
    return source.hostname == target.hostname and (
        before == after or [before, after] == [*DEFAULT_PORTS.items()]
    )


class _AttemptHandler(request.HTTPRedirectHandler):
    """Adds headers to and counts the requests of one attempt. Follows only HTTP and HTTPS redirects."""

    max_redirections = max_repeats = MAX_REDIRECTS

    def __init__(self, login: str | None) -> None:
        self._login = login
        self.requests = 0
        self.authenticated = 0

    def http_request(self, req: request.Request) -> request.Request:
        self.requests += 1
        req.add_unredirected_header("Accept-Encoding", "gzip, deflate")
        if self._login:
            self.authenticated += 1
            user, _, password = self._login.partition(":")
            token = b64encode(unquote_to_bytes(f"{user}:{password}")).decode()
            req.add_unredirected_header("Authorization", f"Basic {token}")
        return req

    https_request = http_request

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        if not newurl.lower().startswith(("http://", "https://")):
            return None
        if not should_forward_credentials(req.full_url, newurl):
            self._login = None
        return super().redirect_request(
            req, fp, code, msg, headers, re.sub(CREDENTIALS_PATTERN, r"\1", newurl)
        )


class _DownloadError(Exception):
    """A network or response error. Errors writing the body to storage are not wrapped and fail the task."""


@contextmanager
def _wrap_network_errors() -> Iterator[None]:
    try:
        yield
    except (OSError, HTTPException, ValueError) as error:
        raise _DownloadError(f"{type(error).__name__}: {error}") from error


def _iter_body_chunks(response: HTTPResponse, encoding: str | None) -> Iterator[bytes]:
    with _wrap_network_errors():
        yield from decode_chunks(
            iter(partial(response.read, CHUNK_BYTES), b""), encoding
        )
        # Reading in chunks does not raise if the connection closes early, so check for truncation.
        if getattr(response, "length", None):
            raise HTTPException(
                f"the last {response.length} bytes of the body never came"
            )


def _save_body(response: HTTPResponse, folder: str | None) -> dict:
    """Stream the decoded response body to a new file in ``folder``, if given, and return its metadata.

    Partial files left by failed attempts are never referenced.
    """
    encoding = ", ".join(response.headers.get_all("Content-Encoding", ())) or None
    chunks = _iter_body_chunks(response, encoding)
    metadata = {
        "content_encoding": encoding,
        "content_disposition": response.headers.get("Content-Disposition"),
    }
    if folder is None:
        metadata["payload_bytes"] = sum(map(len, chunks))
    else:
        (fs, root), body_id, digest = (
            resolve_file_system(folder),
            uuid.uuid4().hex,
            hashlib.sha256(),
        )
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{body_id}") as output:
            for chunk in chunks:
                output.write(chunk)
                digest.update(chunk)
            metadata |= {
                BODY_ID_COL: body_id,
                "payload_bytes": output.tell(),
                "payload_sha256": digest.hexdigest(),
            }
    return metadata

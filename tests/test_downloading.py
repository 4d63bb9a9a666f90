"""Test downloads with mock HTTP handlers in place of the network. All passwords are fake."""

import gzip
import io
import zlib
from base64 import b64encode
from email.message import Message
from hashlib import sha256
from types import SimpleNamespace
from urllib import request
from urllib.response import addinfourl

import pytest

from rostermill.operators import lookup
from rostermill.plans.feeds import clean_feeds
from rostermill.plans.files import BadInputError
from rostermill.plans.tables import sum_counters
from rostermill.queries.tables import SCHEMAS
from rostermill.sources.content_coding import decode_chunks
from rostermill.sources.download import RetryPolicy, fetch
from rostermill.sources.live_http import HttpTransport, download_one
from rostermill.sources.recorded_http import RecordedReplies
from tests.support.compare import assert_rows_equal
from tests.support.staff import make_csv_bytes, line

FEED_CSV = make_csv_bytes(line(1), line(1), line(0), line(2))
FEED_SHA256 = sha256(FEED_CSV).hexdigest()
NO_DELAY_RETRY_POLICY = RetryPolicy(retries=2, delay_seconds=0)


def make_mock_site_handlers(log_path):
    """Return a handler factory for a mock site that logs each request to ``log_path``."""
    feed = FEED_CSV

    class MockSiteHandler(request.BaseHandler):
        handler_order = 1

        def https_open(self, req):
            path = req.selector
            with log_path.open("a") as log_file:
                log_file.write(f"{path} {req.timeout}\n")
            if path == "/flaky" and log_path.read_text().count(path) < 3:
                raise TimeoutError("no answer")
            headers = Message()
            status = int(path[1:]) if path[1:].isdigit() else 200
            if path.startswith("/hops/") and path != "/hops/0":
                headers["Location"], status = str(int(path[6:]) - 1), 302
            if path == "/escape":
                headers["Location"], status = "ftp://site.example/a", 302
            if path == "/named":
                headers["Content-Disposition"] = 'attachment; filename="staff.csv"'
            response = addinfourl(io.BytesIO(feed), headers, req.full_url, status)
            response.msg = "scripted"
            return response

    log_path.touch()
    return lambda: [MockSiteHandler()]


def manifest(spark, *paths):
    urls = [
        f"https://site.example{path}" if path and path[0] == "/" else path
        for path in paths
    ]
    return spark.createDataFrame(list(enumerate(urls)), "request_id long, url string")


def test_fetch_retries_failures_and_downloads_each_url_once(spark, tmp_path):
    log_path = tmp_path / "requests"
    manifest_df = manifest(
        spark, "/named", "/named", "/flaky", "/503", "ftp://site.example/a", None
    )
    downloads = fetch(
        manifest_df,
        HttpTransport(handlers=make_mock_site_handlers(log_path)),
        NO_DELAY_RETRY_POLICY,
    )
    retries_exhausted_error = (
        "Failed to download file from 'https://site.example/503' after 3 attempt(s). "
        "Last error: HTTPError: HTTP Error 503: scripted"
    )
    for _ in range(2):
        assert_rows_equal(
            downloads.requests.select(
                "request_id", "attempts", "payload_sha256", "file_name", "error"
            ),
            [
                (0, 1, FEED_SHA256, "staff.csv", None),
                (1, 1, FEED_SHA256, "staff.csv", None),
                (2, 3, FEED_SHA256, None, None),
                (3, 3, None, None, retries_exhausted_error),
                (4, 0, None, None, "Invalid URL scheme: 'ftp://site.example/a'"),
                (5, 0, None, None, "Invalid URL scheme: 'None'"),
            ],
        )
    assert len(log_path.read_text().splitlines()) == 7


def test_sleeps_between_attempts_and_sets_timeout_per_attempt(tmp_path, monkeypatch):
    log_path, delays = tmp_path / "requests", []
    # Patch only the downloader's time module, because other threads in the process also call sleep.
    monkeypatch.setattr(
        "rostermill.sources.live_http.time", SimpleNamespace(sleep=delays.append)
    )
    assert (
        download_one(
            "https://site.example/404", RetryPolicy(), make_mock_site_handlers(log_path)
        )["attempts"]
        == 4
    )
    assert delays == [2, 2, 2] and log_path.read_text() == "/404 15.0\n" * 4


@pytest.mark.parametrize(
    ("path", "fetched"),
    [("/hops/30", True), ("/hops/31", False), ("/escape", False), ("/é quipe", True)],
)
def test_follows_redirects_within_limits(tmp_path, path, fetched):
    result = download_one(
        f"https://site.example{path}",
        NO_DELAY_RETRY_POLICY,
        make_mock_site_handlers(tmp_path / "requests"),
    )
    assert ("payload_bytes" in result) == fetched != ("last_error" in result)


def test_clean_feeds_end_to_end_with_http_transport(spark, tmp_path):
    transport = HttpTransport(handlers=make_mock_site_handlers(tmp_path / "requests"))
    output = f"{tmp_path}/a/b"
    clean_feeds(
        manifest(spark, "/a", "/b", "/c"), output, transport, NO_DELAY_RETRY_POLICY
    )
    result = clean_feeds(
        manifest(spark, "/404", "/named"), output, transport, NO_DELAY_RETRY_POLICY
    )
    with pytest.raises(
        BadInputError, match="request_id 0 failed at the download stage"
    ):
        clean_feeds(
            manifest(spark, "/404"),
            output,
            transport,
            NO_DELAY_RETRY_POLICY,
            fail_fast=True,
        )
    assert_rows_equal(
        result.records.select("request_id", "record_no", "employee_id"),
        [(1, 0, "1"), (1, 1, "2")],
    )
    assert_rows_equal(result.quarantine.select("request_id", "row_no"), [(1, 2)])
    assert_rows_equal(result.failures.select("request_id", "stage"), [(0, "download")])
    assert list(sum_counters(result.summary).values()) == [4, 2, 1, 1]


def test_single_file_option_writes_one_csv(spark, tmp_path):
    transport = HttpTransport(handlers=make_mock_site_handlers(tmp_path / "requests"))
    clean_feeds(
        manifest(spark, "/a", "/b"), f"{tmp_path}/out", transport, single_file=True
    )
    (csv_path,) = tmp_path.glob("out/records/*.csv")
    assert csv_path.read_bytes() == make_csv_bytes(line(1), line(2), line(1), line(2))


def make_transport(spark, kind, pages, credentials=None):
    """Build a live or recorded transport that serves ``pages``.

    ``pages`` maps each URL to a redirect target or a ``(body, content_encoding)`` pair.
    """
    if kind == "recorded":
        rows = [
            (
                (url, 1, 302, 1, page, None, None, None)
                if isinstance(page, str)
                else (url, 1, 200, 1, None, None, *page)
            )
            for url, page in pages.items()
        ]
        schema = f"{SCHEMAS['http_replies']}, content_encoding string"
        return RecordedReplies(spark.createDataFrame(rows, schema), credentials)
    expected_auth = credentials and f"Basic {b64encode(credentials.encode()).decode()}"

    class MockSiteHandler(request.BaseHandler):
        handler_order, is_first = 1, True

        def http_open(self, req):
            headers = Message()
            page = pages[req.full_url]
            auth_header = req.get_header("Authorization")
            assert not (auth_header and "elsewhere" in req.host)
            (
                status,
                body,
                headers["Location" if isinstance(page, str) else "Content-Encoding"],
            ) = (
                (302, b"", page)
                if isinstance(page, str)
                else (200, page[0], page[1] or "")
            )
            unauthorized, self.is_first = (
                self.is_first and auth_header != expected_auth,
                False,
            )
            response = addinfourl(
                io.BytesIO(body), headers, req.full_url, 401 if unauthorized else status
            )
            response.msg = "scripted"
            return response

        https_open = http_open

    return HttpTransport(handlers=lambda: [MockSiteHandler()])


ENCODED_BODIES = [
    (FEED_CSV, None),
    (gzip.compress(FEED_CSV), "gzip"),
    (gzip.compress(FEED_CSV[:9]) + gzip.compress(FEED_CSV[9:]), "GZIP"),
    (zlib.compress(FEED_CSV), "deflate"),
    (zlib.compress(FEED_CSV, wbits=-15), "deflate"),
    (gzip.compress(zlib.compress(FEED_CSV)), "deflate, gzip"),
]
UNDECODABLE_BODIES = [(b"broken", "gzip"), (gzip.compress(FEED_CSV)[:-5], "gzip")]


def test_decode_chunks_handles_any_chunking_and_bounds_chunk_size():
    for body, encoding in ENCODED_BODIES:
        assert (
            b"".join(decode_chunks((bytes([byte]) for byte in body), encoding))
            == FEED_CSV
        )
    sizes = [
        len(chunk) for chunk in decode_chunks([gzip.compress(bytes(9 << 20))], "gzip")
    ]
    assert sum(sizes) == 9 << 20 and max(sizes) <= 1 << 20


@pytest.mark.parametrize("kind", ["live", "recorded"])
def test_fetch_decompresses_responses(spark, kind):
    pages = {
        f"http://site.example/{index}": page
        for index, page in enumerate(ENCODED_BODIES + UNDECODABLE_BODIES)
    }
    requests_df = fetch(
        manifest(spark, *pages),
        make_transport(spark, kind, pages),
        NO_DELAY_RETRY_POLICY,
    ).requests
    expected = [(1, FEED_SHA256, encoding) for _, encoding in ENCODED_BODIES] + [
        (3, None, None)
    ] * len(UNDECODABLE_BODIES)
    assert_rows_equal(
        requests_df.select("attempts", "payload_sha256", "content_encoding"), expected
    )


@pytest.mark.parametrize("kind", ["live", "recorded"])
def test_credentials_are_not_leaked_on_redirect(spark, kind):
    pages = {
        "http://site.example/a": "http://SITE.example:80/b",
        "http://SITE.example:80/b": "https://site.example/c",
        "https://site.example/c": "https://elsewhere.example/d",
        "https://elsewhere.example/d": "https://site.example/feed",
        "https://site.example/feed": (FEED_CSV, None),
        "https://site.example/down": "http://site.example/a",
        "http://site.example:8080/up": "https://site.example/feed",
        "https://site.example/loop": "https://site.example/loop",
    }
    expected = {
        "http://me:p%40s+s@site.example/a": (FEED_SHA256, 5, 3),
        "https://me:p%40s+s@site.example/down": (FEED_SHA256, 6, 1),
        "http://me:p%40s+s@site.example:8080/up": (FEED_SHA256, 2, 1),
        "https://me:p%40s+s@site.example/loop": (None, 31, 31),
        "https://me:old@site.example/feed": (None, 1, 1),
        "https://site.example/feed": (None, 1, 0),
    }
    requests_df = fetch(
        manifest(spark, *expected),
        make_transport(spark, kind, pages, "me:p@s+s"),
        NO_DELAY_RETRY_POLICY,
    ).requests
    actual_df = requests_df.select(
        "url", "payload_sha256", "requests", "authenticated_requests"
    )
    assert_rows_equal(actual_df, [(url, *outcome) for url, outcome in expected.items()])


def test_download_partitions_scale_with_manifest_size(spark, tmp_path):
    urls_df = manifest(spark, *(f"/page{index}" for index in range(40))).select("url")
    transport = HttpTransport(
        urls_per_task=2, handlers=make_mock_site_handlers(tmp_path / "requests")
    )
    assert (
        transport.download(
            urls_df, NO_DELAY_RETRY_POLICY, keep_bodies=False
        ).outcomes.rdd.getNumPartitions()
        >= 20
    )


def test_skewed_url_uses_salted_join_without_replicating_payloads(
    spark, tmp_path, at_scale, monkeypatch
):
    salted_columns = set()
    original_salted_join = lookup.salted_join

    def spy_salted_join(df, lookup_df, *args):
        salted_columns.update(df.columns, lookup_df.columns)
        return original_salted_join(df, lookup_df, *args)

    monkeypatch.setattr(lookup, "salted_join", spy_salted_join)
    pages = {f"http://site.example/{index}": (FEED_CSV, None) for index in range(50)}
    manifest_df = spark.range(6000).selectExpr(
        "id AS request_id", "'http://site.example/' || if(id < 2000, 0, id % 50) AS url"
    )
    result = clean_feeds(
        manifest_df, str(tmp_path), make_transport(spark, "recorded", pages)
    )
    assert_rows_equal(
        result.records.select("request_id", "record_no"),
        [(n, record_no) for n in range(6000) for record_no in (0, 1)],
    )
    assert list(sum_counters(result.summary).values()) == [24_000, 12_000, 6000, 6000]
    assert "request_id" in salted_columns and not {"payload", "text"} & salted_columns

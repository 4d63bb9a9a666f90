"""Replay downloads by joining against a table of recorded HTTP responses, with no real delays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    format_string,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    struct,
    when,
)

from rostermill.functions import web
from rostermill.functions.web import MAX_REDIRECTS, REDIRECT_STATUSES
from rostermill.operators.chains import resolve_chains
from rostermill.operators.dedup import latest
from rostermill.operators.lookup import (
    fits_broadcast,
    id_range_salt,
    lookup_join_materialized,
)
from rostermill.sources.content_coding import decode_chunks
from rostermill.sources.download import BODY_ID_COL, FetchResult, RetryPolicy
from rostermill.sources.files import read_files
from rostermill.sources.payloads import to_payload_batches
from rostermill.storage.scratch import materialize

_RESPONSE_KEY = ["target", "from_attempt"]
_BODY_METADATA_COLUMNS = (
    BODY_ID_COL,
    "payload_bytes",
    "payload_sha256",
    "file_name",
    "content_encoding",
)


@dataclass(frozen=True)
class RecordedReplies:
    """A transport that replays the recorded responses in ``replies``.

    Each response applies to its ``url`` from attempt ``from_attempt`` onward. The other columns are
    ``status_code`` (null if the connection failed), ``wait_ms``, ``redirect_to``,
    ``content_disposition``, ``payload`` and, if any payload is compressed, ``content_encoding``.
    Duplicate rows are allowed.

    ``login`` is the ``user:password`` that the recorded URLs require. If set, URLs are looked up with
    their credentials stripped, and an initial request without matching credentials gets a 401.
    """

    replies: DataFrame
    login: str | None = None

    def download(
        self, urls: DataFrame, policy: RetryPolicy, keep_bodies: bool
    ) -> FetchResult:
        """Replay all attempts in parallel without payloads, then load each requested body once."""
        attempts = materialize(self._tries(urls, policy))
        bodies = materialize(
            self._bodies(
                attempts.filter("last_error IS NULL").select(*_RESPONSE_KEY),
                keep_bodies,
            )
        )
        results = lookup_join_materialized(
            attempts, bodies.drop("payload"), _RESPONSE_KEY, col("url"), "left"
        ).selectExpr(
            "url",
            "attempt AS attempts",
            "requests",
            "authenticated AS authenticated_requests",
            "coalesce(last_error, problem) AS last_error",
            *(
                f"if(problem IS NULL, {name}, NULL) AS {name}"
                for name in _BODY_METADATA_COLUMNS
            ),
        )
        # Keep each URL's first successful attempt, or its last attempt if all of them failed.
        rank = expr(
            f"if(last_error IS NULL, {2 * policy.attempts + 1} - attempts, attempts)"
        )
        outcomes = latest(results.withColumn("rank", rank), ["url"], ["rank"]).drop(
            "rank"
        )
        return FetchResult(
            materialize(outcomes),
            partial(read_files, bodies.filter("problem IS NULL"), [BODY_ID_COL]),
        )

    def resolve_redirects(self, manifest: DataFrame) -> DataFrame:
        """Resolve the manifest's redirecting URLs using the first-attempt responses.

        Returns ``request_id``, ``resolved``, ``final_url``, ``hops`` and ``final_status``. The last
        three are null for a redirect loop or a chain that exceeds the redirect limit.
        """
        requests = manifest.filter(web.is_fetchable(col("url"))).selectExpr(
            "request_id", "url AS origin"
        )
        first_responses = (
            self._reachable(requests)
            .filter("from_attempt = 1")
            .withColumn("target", _redirect_target())
            .selectExpr(
                "url AS origin", "target", "status_code AS value", "false AS marked"
            )
        )
        resolved_chains = resolve_chains(
            first_responses.distinct(), MAX_REDIRECTS
        ).filter("hops > 0")
        return lookup_join_materialized(
            requests, resolved_chains, ["origin"], id_range_salt("request_id")
        ).selectExpr(
            "request_id",
            "target IS NOT NULL AS resolved",
            "target AS final_url",
            "nvl2(target, hops, NULL) AS hops",
            "value AS final_status",
        )

    def _reachable(self, requests: DataFrame) -> DataFrame:
        """Return the responses whose URL is a request's ``origin`` or the target of any redirect."""
        candidate_urls = (
            requests.selectExpr("origin AS url")
            .union(self.replies.select("redirect_to"))
            .distinct()
        )
        return self.replies.join(candidate_urls, "url", "left_semi")

    def _tries(self, urls: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return one row per URL and attempt, with the key of the final response or a ``last_error``."""
        origin = url = col("url")
        credentials = web.extract_credentials(url)
        if self.login is not None:
            origin = when(credentials == self.login, web.strip_credentials(url))
        requests = urls.select(
            "url", origin.alias("origin"), credentials.isNotNull().alias("has_login")
        )
        resolved_chains = resolve_chains(
            _responses_by_attempt(self._reachable(requests), policy),
            MAX_REDIRECTS,
            ["attempt"],
        )
        error = (
            when(isnull("origin"), "HTTP status 401")
            .when(col("hops") > MAX_REDIRECTS, f"more than {MAX_REDIRECTS} redirects")
            .when(isnull("value"), "no reply")
            .otherwise(col("value.error"))
        )
        return (
            requests.withColumn(
                "attempt", explode(sequence(lit(1), lit(policy.attempts)))
            )
            .join(resolved_chains, ["attempt", "origin"], "left")
            .withColumn("last_error", error)
            .selectExpr(
                "url",
                "attempt",
                "target",
                "value.from_attempt",
                "last_error",
                f"least(zeroifnull(hops), {MAX_REDIRECTS}) + 1 AS requests",
                f"if(has_login, least(zeroifnull(marked_hops), {MAX_REDIRECTS}) + 1, 0) AS authenticated",
            )
        )

    def _bodies(self, response_keys: DataFrame, keep_bodies: bool) -> DataFrame:
        """Return the deduplicated, decoded response bodies for the given keys.

        ``body_id`` is non-deterministic, so the caller must materialize the result.
        """
        has_encoding = "content_encoding" in self.replies.columns
        responses = self.replies.select(
            col("url").alias("target"),
            "from_attempt",
            coalesce("payload", lit(b"")).alias("payload"),
            expr("bigint(zeroifnull(length(payload))) AS payload_bytes"),
            web.attachment_name("content_disposition").alias("file_name"),
            expr(
                "content_encoding"
                if has_encoding
                else "string(NULL) AS content_encoding"
            ),
            expr("string(NULL) AS problem"),
        )
        # Both branches shuffle the payloads once, or not at all if only their sizes are needed.
        if fits_broadcast(response_keys):
            bodies = responses.join(
                broadcast(response_keys), _RESPONSE_KEY, "left_semi"
            ).dropDuplicates(_RESPONSE_KEY)
        else:
            bodies = responses.dropDuplicates(_RESPONSE_KEY).join(
                response_keys.distinct(), _RESPONSE_KEY, "left_semi"
            )
        if has_encoding:
            bodies = bodies.mapInArrow(_decode_bodies, bodies.schema.toNullable())
        digest = sha2("payload", 256) if keep_bodies else lit(None).cast("string")
        bodies_with_ids = bodies.withColumns(
            {BODY_ID_COL: monotonically_increasing_id(), "payload_sha256": digest}
        )
        return bodies_with_ids if keep_bodies else bodies_with_ids.drop("payload")


def _responses_by_attempt(responses: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Return the response for each URL and attempt, as redirect chain nodes."""
    status = col("status_code")
    max_attempts = lit(policy.attempts)
    error = (
        when(status.isNull(), "the connection failed")
        .when(col("wait_ms") > policy.timeout_seconds * 1000, "the request timed out")
        .when(status.between(400, 599), format_string("HTTP status %d", status))
    )
    candidates = responses.filter(col("from_attempt") <= max_attempts).select(
        col("url").alias("origin"),
        explode(sequence(greatest("from_attempt", lit(1)), max_attempts)).alias(
            "attempt"
        ),
        struct("from_attempt", error.alias("error")).alias("value"),
        when(error.isNull(), _redirect_target()).alias("target"),
    )
    latest_responses = latest(candidates, ["origin", "attempt"], ["value.from_attempt"])
    return latest_responses.withColumn("marked", _should_forward_credentials())


@cache
def _should_forward_credentials() -> Column:
    return web.should_forward_credentials(col("origin"), col("target"))


def _redirect_target() -> Column:
    return when(col("status_code").isin(*REDIRECT_STATUSES), col("redirect_to"))


def _decode_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def decode_body(response: dict) -> dict:
        try:
            payload = b"".join(
                decode_chunks([response["payload"]], response["content_encoding"])
            )
        except ValueError as error:
            return response | {"payload": b"", "problem": str(error)}
        return response | {"payload": payload, "payload_bytes": len(payload)}

    for batch in batches:
        yield from to_payload_batches(map(decode_body, batch.to_pylist()), batch.schema)

"""Reliability and latency reports for the hosts that serve the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    percentile_approx,
)

from rostermill.functions.web import host, is_fetchable
from rostermill.sources.download import RetryPolicy


def summarize_host_reliability(downloads: DataFrame) -> DataFrame:
    """Count the downloads per manifest host that succeeded on the first attempt, succeeded on retry, or failed."""
    return (
        downloads.filter(is_fetchable(col("url")))
        .groupBy(host("url").alias("host"))
        .agg(
            expr("count(*) AS requests"),
            expr("count_if(error IS NULL AND attempts = 1) AS first_try"),
            expr("count_if(error IS NULL AND attempts > 1) AS after_retry"),
            expr("count(error) AS failed"),
            expr("sum(attempts) AS attempts"),
            expr("coalesce(sum(payload_bytes), 0) AS bytes_fetched"),
        )
    )


def summarize_response_times(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return the number of responses over the timeout and approximate latency percentiles per host."""
    return (
        responses.filter(is_fetchable(col("url")) & isnotnull("wait_ms"))
        .select("url", "from_attempt", "wait_ms")
        .distinct()
        .groupBy(host("url").alias("host"))
        .agg(
            count("*").alias("replies"),
            count_if(col("wait_ms") > policy.timeout_seconds * 1000).alias(
                "over_timeout"
            ),
            percentile_approx("wait_ms", [0.5, 0.95, 0.99]).alias("ms"),
        )
        .selectExpr(
            "host",
            "replies",
            "over_timeout",
            "ms[0] AS p50_ms",
            "ms[1] AS p95_ms",
            "ms[2] AS p99_ms",
        )
    )

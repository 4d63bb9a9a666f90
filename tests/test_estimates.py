"""Test that sketch-based queries stay within their documented error bounds."""

import math
import re
from collections import Counter, defaultdict

from rostermill.operators.frequent import frequent_values
from rostermill.queries import feeds, quality
from rostermill.queries.tables import read_staged_rows
from rostermill.reports.profiles import (
    estimate_coverage_between,
    build_monthly_email_sketches,
)
from tests.support.compare import collect_tuples


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def group_emails_by_month(tables):
    malformed_row_ids = {row["row_id"] for row in tables.stated("rule_email")}
    emails_by_month = defaultdict(list)
    for row in tables.stated("stripped_rows"):
        if row["email"] and row["row_id"] not in malformed_row_ids:
            emails_by_month[f"{row['received_at']:%Y-%m}"].append(row["email"].lower())
    return emails_by_month


def test_approx_distinct_profile(spark, tables):
    emails_by_month = group_emails_by_month(tables)
    seen_emails = set()
    actual = sorted(
        collect_tuples(quality.approx_distinct_profile(spark, tables.folder))
    )
    assert [row[0] for row in actual] == sorted(emails_by_month)
    for month, row_count, distinct, cumulative in actual:
        seen_emails.update(emails_by_month[month])
        assert row_count == len(emails_by_month[month])
        assert is_close(distinct, len(set(emails_by_month[month]))) and is_close(
            cumulative, len(seen_emails)
        )


def test_sketches_estimate_distinct_count_for_month_range(spark, sample_tables):
    emails_by_month = group_emails_by_month(sample_tables)
    sketches_df = build_monthly_email_sketches(
        read_staged_rows(spark, sample_tables.folder)
    )
    exact = len({*emails_by_month["2025-03"], *emails_by_month["2025-04"]})
    assert is_close(estimate_coverage_between(sketches_df, "2025-03", "2025-04"), exact)
    assert estimate_coverage_between(sketches_df, "1999-01", "1999-12") == 0


def test_approx_reply_times(spark, tables):
    latencies_by_host = defaultdict(list)
    for response in tables.run(
        "SELECT DISTINCT url, from_attempt, wait_ms FROM http_replies"
    ):
        if (match := re.match("https?://([^/?#]*)", response["url"])) and response[
            "wait_ms"
        ] is not None:
            latencies_by_host[match[1].lower()].append(response["wait_ms"])
    actual = collect_tuples(feeds.approx_reply_times(spark, tables.folder))
    assert sorted(row[0] for row in actual) == sorted(latencies_by_host)
    for host, response_count, slow_count, *quantiles in actual:
        latencies = sorted(latencies_by_host[host])
        assert (response_count, slow_count) == (
            len(latencies),
            sum(latency > 15_000 for latency in latencies),
        )
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * response_count), 1)
            assert (
                value
                in latencies[
                    min_rank - 1 : math.ceil((probability + 0.01) * response_count)
                ]
            )


def test_frequent_values(spark, tables):
    actual = collect_tuples(quality.frequent_values(spark, tables.folder))
    rows = tables.stated("stripped_rows")
    for name in ("email", "phone_number", "hire_date"):
        exact = Counter(row[name] for row in rows if row[name])
        error_bound = 0.001 * exact.total()
        estimates = {
            value: estimate for field, value, estimate in actual if field == name
        }
        assert {
            value for value, count in exact.items() if count >= 2 * error_bound
        } <= set(estimates)
        assert all(
            exact[v] >= error_bound and abs(exact[v] - n) <= error_bound
            for v, n in estimates.items()
        )


def test_frequent_values_finds_heavy_hitter_in_high_cardinality_column(spark):
    df = spark.range(0, 600_000, 1, 2).selectExpr(
        "if(id % 100 = 0, 'common', string(id)) AS a", "string(NULL) AS b"
    )
    ((name, value, estimate),) = collect_tuples(
        frequent_values(df, share=0.01, tolerance=0.001)
    )
    assert (name, value) == ("a", "common") and 5400 < estimate <= 6000

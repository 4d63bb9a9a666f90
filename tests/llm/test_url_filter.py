import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from rostermill.llm import queries
from rostermill.llm.bloom_cascade import build_cascade
from rostermill.llm.url_filter import classify_urls
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_by_id, make_df

RESULT_COLUMNS = ("host", "path", "rule", "verdict")
RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://example.com?x=/en/",
        "x://com/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/a",
        "http://example.com/EN/",
        "http://notexample.com/en/",
        "http://É.net/fr/",
    ),
    *(
        "http://example.com:80/en/",
        "http://a..net/es/#x",
        "http://.com/",
        "http://a.org/?to=http://b.net/es/",
    ),
    *("http://a\nb.net/es/\n", "http://" + "a." * 20_000 + "net/es/" + "b" * 50_000),
]


def brute_force(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def make_pages(spark, urls):
    return make_df(spark, pa.table({"url": pa.array(urls, pa.string())})).selectExpr(
        "*", "1 AS host", "2 AS rule"
    )


def test_multi_level_cascade_is_exact_on_its_universe(spark):
    universe_df = spark.range(6000).selectExpr("id", "'key ' || id AS key")
    cascade = build_cascade(
        universe_df.filter("id % 5 = 0").select("key"), universe_df, probes=1
    )
    assert len(cascade.levels) > 3
    is_member = cascade.contains(pa.array([f"key {i}" for i in range(6000)]))
    assert is_member.tolist() == [i % 5 == 0 for i in range(6000)]


@pytest.mark.parametrize(
    "max_cascade_bytes", [1 << 20, 0], ids=["cascade", "too many rules"]
)
def test_matches_brute_force(spark, max_cascade_bytes):
    rng = Random(0)

    def random_host_and_path():
        labels = [*rng.choices("abcdef", k=rng.randint(1, 3)), "org"]
        return ".".join(labels), "".join(
            rng.choices(["/a", "/bb", "/"], k=rng.randrange(4))
        )

    rules = [
        *queries.URL_RULES,
        *(
            (*random_host_and_path(), rng.choice(["allow", "block"]))
            for _ in range(150)
        ),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *EDGE_CASE_URLS,
        *("https://" + "".join(random_host_and_path()) for _ in range(1500)),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("org", "a", "block"),
        ("org", "/", None),
        ("", "", "block"),
    ]
    rules_df = spark.createDataFrame(rules + invalid_rules, RULES_SCHEMA)
    classified_df = classify_urls(
        make_pages(spark, urls), rules_df, max_cascade_bytes=max_cascade_bytes
    )
    assert set(classified_df.columns) == {"url", *CONFLICTING_COLUMNS, *RESULT_COLUMNS}
    assert (
        "Join" in classified_df._jdf.queryExecution().optimizedPlan().toString()
    ) == (max_cascade_bytes == 0)
    actual = Counter(map(tuple, classified_df.select("url", *RESULT_COLUMNS).collect()))
    assert actual == Counter((url, *brute_force(url, rules)) for url in urls)


def test_handles_empty_inputs(spark):
    rules_df = spark.createDataFrame(queries.URL_RULES, RULES_SCHEMA)
    assert classify_urls(make_pages(spark, []), rules_df).collect() == []
    unmatched_df = classify_urls(
        make_pages(spark, ["http://a.com/"]), rules_df.limit(0), default="block"
    )
    assert collect_by_id(unmatched_df, "rule", "verdict") == {
        "http://a.com/": (None, "block")
    }

"""Allow or block URLs by host and path rules, using Bloom filter cascades instead of a join.

A URL's lookup keys are the rules that could match it: every combination of a host suffix and a path
prefix. One cascade tests whether a key is a rule, with the keys of all URLs as its universe. A second
tests whether a rule blocks, with all rules as its universe. Both are exact and use a few bytes per rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    left,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
)

from rostermill.llm.batches import run_starts
from rostermill.llm.bloom_cascade import (
    build_cascade,
    estimate_cascade_bytes,
    first_level_probes,
)
from rostermill.llm.frames import materialize, unique_column_name
from rostermill.operators.columns import compute_once
from rostermill.operators.lookup import lookup_join, lookup_join_materialized

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_cascade_bytes: int = 256 << 20,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule``, and the ``verdict``.

    Each row of ``rules`` needs a ``host``, a ``path`` that is empty or starts with a slash, and a
    ``verdict`` of allow or block. Invalid rows are ignored, and a null path is treated as empty. A rule
    matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by the longer host, and a rule with conflicting verdicts blocks. Unmatched
    URLs get the ``default`` verdict. A null URL, or one without ``://``, has an empty host and path and
    matches no rule.

    Falls back to a join if the cascades would exceed ``max_cascade_bytes``.
    """
    rule_table = _build_rule_table(rules)
    n_rules, max_labels, path_lengths = rule_table.agg(
        count("*"), F.max("labels"), collect_set("path_length")
    ).first()
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_df = pages.withColumns(
        {
            "host": _lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    keys = _build_lookup_keys(max_labels or 1, path_lengths)
    match_col = unique_column_name(parsed_df, "found")
    universe = parsed_df.select(explode(keys).alias("key"))
    n_probes = first_level_probes(
        n_rules, universe.agg(approx_count_distinct("key")).first()[0]
    )
    if 2 * estimate_cascade_bytes(n_rules, n_probes) <= max_cascade_bytes:
        # Spark cannot plan a UDF whose argument has nested lambdas, so compute the keys as a column first.
        keyed_df = compute_once(parsed_df, match_col, keys)
        matched_df = keyed_df.withColumn(
            match_col,
            _match_with_cascade(col(match_col), rule_table, universe, n_probes),
        )
    else:
        matched_df = _match_with_join(parsed_df, keys, rule_table, match_col)
    verdict = coalesce(col(match_col)["verdict"], lit(default))
    return matched_df.withColumns(
        {"rule": col(match_col)["key"], "verdict": verdict}
    ).drop(match_col)


def _lower(text: Column | str) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _build_rule_table(rules: DataFrame) -> DataFrame:
    valid_rules = rules.withColumns(
        {"host": _lower("host"), "path": coalesce("path", lit(""))}
    ).filter(
        "host RLIKE '^[^/]+$' AND (path = '' OR path LIKE '/%') AND verdict IN ('allow', 'block')"
    )
    deduplicated_rules = valid_rules.groupBy(
        concat("host", "path").alias("key"),
        size(split("host", "[.]")).alias("labels"),
        F.length("path").alias("path_length"),
    ).agg(F.max("verdict").alias("verdict"))
    return materialize(deduplicated_rules, "url-rules")


def _build_lookup_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Return a URL's lookup keys in precedence order, limited to the rules' host depth and path lengths."""
    host_suffixes = transform(
        sequence(lit(1), lit(max_labels)),
        lambda n_labels: call_function("substring_index", "host", lit("."), -n_labels),
    )
    prefix_lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda length: length <= F.length("path")
    )

    def build_host_keys(host: Column) -> Column:
        return transform(
            prefix_lengths,
            lambda length: struct(
                (F.length(host) + length).alias("length"),
                F.length(host).alias("host_length"),
                concat(host, left("path", length)).alias("key"),
            ),
        )

    return sort_array(
        flatten(transform(array_distinct(host_suffixes), build_host_keys)), asc=False
    )["key"]


def _match_with_cascade(
    keys: Column, rule_table: DataFrame, universe: DataFrame, n_probes: int
) -> Column:
    rule_cascade = build_cascade(rule_table, universe, n_probes)
    block_cascade = build_cascade(
        rule_table.filter("verdict = 'block'"), rule_table, n_probes
    )

    @arrow_udf("struct<key: string, verdict: string>")
    def find_first_match(key_lists: pa.Array) -> pa.Array:
        candidates = key_lists.flatten()
        hits = np.flatnonzero(rule_cascade.contains(candidates))
        hit_rows = np.repeat(
            np.arange(len(key_lists)), key_lists.value_lengths().to_numpy()
        )[hits]
        first_hits = run_starts(hit_rows)
        matched_keys = candidates.take(hits[first_hits])
        verdicts = pa.array(
            np.where(block_cascade.contains(matched_keys), "block", "allow"),
            pa.string(),
        )
        match_indices = np.full(len(key_lists), -1)
        match_indices[hit_rows[first_hits]] = np.arange(len(first_hits))
        matches = pa.StructArray.from_arrays(
            [matched_keys, verdicts], ["key", "verdict"]
        )
        return matches.take(pa.array(match_indices, mask=match_indices < 0))

    return find_first_match(keys)


def _match_with_join(
    parsed_df: DataFrame, keys: Column, rule_table: DataFrame, match_col: str
) -> DataFrame:
    keys_col = unique_column_name(parsed_df, "keys")
    key_lists = parsed_df.select(keys.alias(keys_col)).distinct()
    candidates = key_lists.select(keys_col, posexplode(keys_col).alias("rank", "key"))
    best_matches = (
        lookup_join_materialized(candidates, rule_table, ["key"], col(keys_col))
        .groupBy(keys_col)
        .agg(min_by(struct("key", "verdict"), "rank").alias(match_col))
    )
    return lookup_join(
        parsed_df.withColumn(keys_col, keys),
        best_matches,
        [keys_col],
        col("url"),
        "left",
    ).drop(keys_col)

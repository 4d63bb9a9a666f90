"""Test the physical plan properties that determine scalability, and query behaviour on empty input."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rostermill import EMPLOYEES
from rostermill.cli import QUERIES
from rostermill.operators import chains
from rostermill.operators.buckets import (
    collect_bucket_members,
    oversized_bucket_pairs,
    expand_group_pairs,
    join_pair_columns,
)
from rostermill.operators.lookup import fan_out, id_range_salt, lookup_join
from rostermill.operators.ordering import with_row_numbers, with_previous_row
from rostermill.queries import quality, rows
from rostermill.queries.tables import SCHEMAS, read_table, validate_staged_batches
from rostermill.session import setting
from rostermill.sources.files import ReadOptions, open_files
from rostermill.sources.payloads import PAYLOADS_PER_BATCH
from rostermill.storage.scratch import materialize
from tests.support.staff import make_csv_bytes, make_files_df, line


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text, name):
    return len(re.findall(rf"^\(\d+\) {name}", plan_text, re.MULTILINE))


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the DataFrame's final stage."""
    sizes = [len(partition) for partition in df.rdd.glom().collect()]
    return max(sizes) / sum(sizes)


def test_validation_runs_in_jvm_with_one_shuffle_and_evaluates_each_rule_once(
    spark, sample_tables, plan
):
    plan_text = plan(validate_staged_batches(spark, sample_tables.folder).records)
    assert (
        count_plan_nodes(plan_text, "Scan"),
        count_plan_nodes(plan_text, "Exchange"),
        count_plan_nodes(plan_text, "HashAggregate"),
    ) == (1, 1, 2)
    assert (
        "Python" not in plan_text and plan_text.count("must be a positive integer") == 1
    )


@pytest.mark.parametrize(
    ("query", "exchanges"),
    [
        (rows.strip_strings, 0),
        (rows.annotate_errors, 0),
        (quality.frequent_values, 2),
        (rows.row_positions, 6),
        (rows.mapping_failures, 6),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffle_count(
    spark, sample_tables, plan, query, exchanges
):
    plan_text = plan(query(spark, sample_tables.folder))
    assert count_plan_nodes(plan_text, "Exchange") == exchanges and not re.search(
        "Python|Arrow", plan_text
    )


@pytest.mark.parametrize("name", SCHEMAS)
def test_only_payload_tables_are_scanned_in_small_batches(spark, sample_tables, name):
    df = read_table(spark, sample_tables.folder, name)
    row_count = len(df.toArrow())
    batch_count = (
        df._jdf.queryExecution()
        .executedPlan()
        .child()
        .metrics()
        .apply("numInputBatches")
        .value()
    )
    assert (row_count / batch_count <= PAYLOADS_PER_BATCH) == ("payload" in df.columns)


def test_resolve_chains_stops_early_and_materializes_only_unresolved_chains(
    spark, at_scale, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        chains,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    nodes = [
        (1, 2, "a", True),
        (2, 3, "b", False),
        (3, None, "c", True),
        (8, 9, "d", True),
    ]
    resolved_df = chains.resolve_chains(
        spark.createDataFrame(nodes, ["origin", "target", "value", "marked"]), 30
    )
    expected = [
        (1, 3, "c", 2, 1),
        (2, 3, "c", 1, 0),
        (3, 3, "c", 0, 0),
        (8, 9, None, 1, 1),
    ]
    assert sorted(resolved_df.collect()) == expected and [
        df.count() for df in materialized
    ] == [4, 3, 1]


def test_single_rule_query_prunes_unused_columns(spark, sample_tables, plan):
    plan_text = plan(rows.rule_email(spark, sample_tables.folder))
    assert "ReadSchema: struct<row_id:bigint,email:string>" in plan_text


def test_mixed_formats_are_scanned_and_decoded_once_and_csv_runs_in_jvm(
    spark, sample_tables, plan
):
    files_df = read_table(spark, sample_tables.folder, "feed_files")
    mixed_plan = plan(
        open_files(files_df, ["file_id"]).requiring(EMPLOYEES).fields(EMPLOYEES)
    )
    assert (
        count_plan_nodes(mixed_plan, "Scan"),
        count_plan_nodes(mixed_plan, "MapInArrow"),
    ) == (1, 1)
    assert "Arrow" not in plan(
        open_files(files_df, ["file_id"], ReadOptions(formats=("csv",))).cells()
    )


def test_oversized_bucket_is_truncated_before_shuffle(spark, plan):
    plan_text = plan(
        collect_bucket_members(spark.range(99).selectExpr("id", "id % 2 AS bucket"), 10)
    )
    assert re.search(r"row_number\(\), 11, Partial", plan_text)


def test_lookup_table_is_broadcast_only_below_size_threshold(spark, plan):
    facts_df = spark.range(100_000).selectExpr("id", "if(id < 9, id, 0) AS key")
    lookup_df = spark.range(9).selectExpr("id AS key", "repeat('x', 1000) AS text")
    assert (
        count_plan_nodes(
            plan(lookup_join(facts_df, lookup_df, ["key"], id_range_salt("id"))),
            "Exchange",
        )
        == 0
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "8k"):
        assert "_salt" in plan(
            lookup_join(facts_df, lookup_df, ["key"], id_range_salt("id"))
        )


def test_lookup_join_spreads_hot_key_across_partitions(spark, at_scale):
    facts_df = spark.range(100_000).selectExpr("id", "if(id < 9, id, 0) AS key")
    joined_df = lookup_join(
        facts_df, spark.range(5).toDF("key"), ["key"], id_range_salt("id")
    )
    assert joined_df.count() == 99_996 and max_partition_fraction(joined_df) < 0.25


def test_fan_out_spreads_hot_key_across_partitions(spark, at_scale):
    requests_df = spark.range(30_000).selectExpr(
        "id AS asker", "if(id < 9, id, 0) AS key"
    )
    replicated_df = fan_out(
        spark.range(2).selectExpr("id", "id div 5 AS key"),
        requests_df,
        "key",
        id_range_salt("id"),
    )
    assert (
        replicated_df.count() == 59_984 and max_partition_fraction(replicated_df) < 0.25
    )


def test_pair_join_spreads_hot_id_across_partitions(spark, at_scale):
    pairs_df = spark.range(9000).selectExpr(
        "id AS left_id", "greatest(id, 9000) AS right_id"
    )
    joined_df = join_pair_columns(
        pairs_df, spark.range(9001).selectExpr("id", "-id AS value"), "value"
    )
    assert (
        joined_df.filter("left_value = -left_id AND right_value = -9000").count()
        == 9000
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_oversized_bucket_pairs_are_spread_across_partitions(spark, at_scale):
    pairs_df = oversized_bucket_pairs(
        spark.range(600).selectExpr("id % 300 AS id", "id div 999 AS bucket")
    )
    assert (
        pairs_df.count() == pairs_df.distinct().count() == 300 * 299 // 2
        and max_partition_fraction(pairs_df) < 0.3
    )


def test_large_group_expansion_is_spread_across_partitions(spark, at_scale):
    members_df = spark.range(9001).selectExpr("id div 9000 AS id", "id AS row_id")
    pairs_df = expand_group_pairs(
        spark.range(1).selectExpr("id AS left_id", "id + 1 AS right_id"), members_df
    )
    assert (
        pairs_df.filter("right_row_id = 9000").distinct().count()
        == pairs_df.count()
        == 9000
    )
    assert max_partition_fraction(pairs_df) < 0.3


def test_ordering_spreads_hot_key_across_partitions(spark, at_scale):
    skewed_df = spark.range(-20_000_000, 20_000_000, 1000).selectExpr(
        "id", "id div 99999999 AS key"
    )
    numbered_df = with_row_numbers(skewed_df, "id", position=["key"])
    assert (
        numbered_df.filter("position != id / 1000 + 20000").isEmpty()
        and max_partition_fraction(numbered_df) < 0.2
    )
    lagged_df = with_previous_row(skewed_df, ["key"], ["id"])
    assert (
        lagged_df.filter("NOT previous.id <=> id - 1000").count() == 1
        and max_partition_fraction(lagged_df) < 0.55
    )


def test_large_file_parsing_is_spread_across_partitions(spark, at_scale):
    files_df = make_files_df(spark, {1: make_csv_bytes(*map(line, range(60_000)))})
    parsed_df = open_files(files_df, ["file_id"]).requiring(EMPLOYEES).fields(EMPLOYEES)
    assert parsed_df.filter(col("row_no") == col("employee_id")).count() == 60_000
    assert max_partition_fraction(parsed_df) < 0.25


@pytest.fixture(scope="module")
def empty_tables(sample_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in (*SCHEMAS, "orders"):
        schema = pq.read_schema(f"{sample_tables.folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_empty_results(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).collect() == []


def test_setting_restores_spark_conf_on_exit(spark):
    for name in ("spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"):
        original_value = spark.conf.get(name)
        with setting(spark, name, 3):
            assert spark.conf.get(name) == "3"
        assert spark.conf.get(name) == original_value

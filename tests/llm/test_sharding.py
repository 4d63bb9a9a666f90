import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from rostermill.llm import queries, sharding
from rostermill.llm.sharding import fisher_yates, shuffle_into_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_fisher_yates_permutations_are_uniform():
    permutation_counts = Counter(
        tuple(fisher_yates(np.arange(4), 7, bucket)) for bucket in range(12_000)
    )
    assert len(permutation_counts) == 24 and all(
        400 < count < 600 for count in permutation_counts.values()
    )


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, tmp_path):
    texts = ["a much copied text"] * 700 + [f"text {i}" for i in range(1303)]

    def get_shard_positions(dir_name, seed, num_partitions):
        docs = make_corpus(spark, texts, partitions=num_partitions)
        sharded_df = shuffle_into_shards(
            docs, str(tmp_path / dir_name), 5, seed, bucket_bytes=50_000
        )
        assert_balanced_and_contiguous(sharded_df.collect(), 5)
        return collect_by_id(sharded_df, "shard", "slot")

    positions = get_shard_positions("first", 1, 2)
    assert (
        positions
        == get_shard_positions("again", 1, 7)
        != get_shard_positions("other", 2, 2)
    )
    assert (
        abs(np.corrcoef(sorted(positions, key=positions.get), range(len(texts)))[0, 1])
        < 0.1
    )
    assert all(
        100 < count < 180
        for count in Counter(positions[doc_id][0] for doc_id in range(700)).values()
    )
    for file in (tmp_path / "first").glob("shard=*/*.parquet"):
        assert (np.diff(pq.read_table(file)["slot"].to_numpy()) == 1).all()


def test_heavily_duplicated_row_is_distributed_across_all_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "_COPIES_AT_ONCE", 7)
    texts = [None] * 1000 + [f"text {i}" for i in range(2000)]

    def get_shuffled_texts(dir_name, num_partitions):
        docs = make_corpus(
            spark, texts, [None] * len(texts), num_partitions
        ).selectExpr("*", "map('a', 1) AS tags")
        rows = shuffle_into_shards(
            docs, str(tmp_path / dir_name), 10, bucket_bytes=30_000
        ).collect()
        assert_balanced_and_contiguous(rows, 10)
        return [row.text for row in sorted(rows, key=lambda row: (row.shard, row.slot))]

    shuffled_texts = get_shuffled_texts("first", 2)
    assert Counter(shuffled_texts) == Counter(
        texts
    ) and shuffled_texts == get_shuffled_texts("again", 7)
    assert all(
        60 < shuffled_texts[start : start + 300].count(None) < 140
        for start in range(0, 3000, 300)
    )


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, "same", "same"], ["fewer rows than shards"], []]
)
def test_writes_all_edge_case_rows(spark, tmp_path, texts):
    docs = make_corpus(
        spark, texts, [None, *[1] * len(texts)][: len(texts)]
    ).selectExpr("*", "'old' AS shard")
    rows = shuffle_into_shards(docs, str(tmp_path / "shards"), 4).collect()
    assert_balanced_and_contiguous(rows, 4)
    assert Counter(row.text for row in rows) == Counter(texts)
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)


def test_raises_if_output_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException):
        shuffle_into_shards(make_corpus(spark, ["text"]), str(tmp_path), 2)


def test_query_lists_written_rows(spark, sample_tables):
    result_df = queries.shuffled_shards(spark, sample_tables.folder)
    assert_balanced_and_contiguous(result_df.collect(), 8)
    texts = {
        row["doc_id"]: row["text"].encode() for row in sample_tables.rows("documents")
    }
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(result_df, "size", "text_crc32", "law", "grown_shard") == expected
    )

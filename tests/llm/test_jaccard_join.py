from itertools import combinations
from random import Random

import numpy as np
import pytest

from rostermill.llm.count_tree import CountTree, count_vectors
from rostermill.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_text,
    connected_components,
    words,
)
from tests.support.compare import assert_rows_equal


def brute_force(texts, width, percent):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(text)
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingles[doc_id] = {" ".join(tokens[start : start + width]) for start in starts}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)

    components = connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return {doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in shingles}


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(tokens)


def make_near_duplicate_texts(rng):
    """Generate near-duplicates above and below any threshold, a chain of edits, and texts sharing a passage."""
    texts = []
    for length in (6, 17, 34, 66, 130, 260):
        base = random_text(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randrange(2 + length // 16))
            for _ in range(25)
        ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    passage = random_text(rng, 120)
    texts += [f"{passage} {random_text(rng, rng.randrange(60))}" for _ in range(70)]
    texts += [random_text(rng, rng.randrange(1, 9), vocabulary=4) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, chunk_shingles", [(3, 90, 2000), (5, 80, 1 << 18), (1, 45, 4000)]
)
def test_matches_brute_force(spark, without_broadcast, width, percent, chunk_shingles):
    texts = make_near_duplicate_texts(Random(percent))
    result_df = cluster_by_jaccard(
        make_corpus(spark, texts), width, percent, chunk_shingles
    )
    expected = brute_force(dict(enumerate(texts)), width, percent)
    assert 5 < len({component for _, component in expected.values()}) < len(texts) - 50
    assert collect_by_id(result_df, "n_shingles", "component_id") == expected


@pytest.mark.parametrize(
    "width, percent, sizes", [(3, 90, (63, 70)), (5, 80, (31, 38))]
)
def test_links_pairs_across_power_of_two_size_boundary(spark, width, percent, sizes):
    texts = [
        " ".join(f"p{pair}w{i}" for i in range(size + width - 1))
        for pair in range(300)
        for size in sizes
    ]
    expected = brute_force(dict(enumerate(texts)), width, percent)
    actual = collect_by_id(
        cluster_by_jaccard(make_corpus(spark, texts), width, percent),
        "n_shingles",
        "component_id",
    )
    assert len({component for _, component in actual.values()}) == 300
    assert actual == expected


def test_handles_edge_case_rows(spark):
    borderline_texts = [
        "a b c d e f g h i j k",
        "a b c d e f g h i j k l",
        "a b c d e f g h i j x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  TWO",
        "one\ttwo",
        "one",
        "É",
        "é",
        *borderline_texts,
        *["hot copy"] * 200,
    ]
    ids = [i * 2**33 - 2**36 for i in range(len(texts))]
    docs = make_corpus(spark, [*texts, texts[3], "hot copy"], [*ids, ids[3], None])
    expected = brute_force(dict(zip(ids, texts)), 3, 90)
    actual = collect_by_id(
        cluster_by_jaccard(docs, 3, 90), "n_shingles", "component_id", "kept"
    )
    assert actual == {
        doc_id: (size, component, component == doc_id)
        for doc_id, (size, component) in expected.items()
    }


def test_keeps_one_document_per_cluster(spark):
    docs = make_corpus(
        spark, ["same"] * 5 + ["other", None], [2, 1, 1, None, None, 3, 4]
    ).select("text", "doc_id")
    expected = [("same", 1), ("same", None), ("same", None), ("other", 3), (None, 4)]
    assert_rows_equal(drop_near_duplicates(docs), expected)


def test_duplicate_id_does_not_mask_a_match(spark):
    text, other_text = (random_text(Random(seed), 200) for seed in range(2))
    docs = make_corpus(
        spark, [f"z {text}", f"a {other_text}", f"z {text} end"], [1, 1, 2]
    )
    assert collect_by_id(cluster_by_jaccard(docs), "component_id") == {1: 1, 2: 1}


def test_empty_input_preserves_columns(spark):
    docs = make_corpus(spark, [])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and deduped_df.count() == 0


def test_count_tree_candidates_match_overlap_bound():
    rng = np.random.default_rng(0)
    pools = rng.integers(0, 2**63, (12, 60)).astype(np.uint64)
    sets = [
        rng.choice(pools[i % 12], rng.integers(40, 60), replace=False)
        for i in range(300)
    ]
    vectors = count_vectors(
        np.concatenate(sets), np.array([len(members) for members in sets])
    )
    expected = {
        (left, right)
        for left, right in combinations(range(300), 2)
        if int(np.minimum(vectors[left], vectors[right]).sum()) * 180
        >= 80 * (len(sets[left]) + len(sets[right]))
    }
    actual = [
        tuple(sorted(pair))
        for pair in CountTree(vectors).candidates(80, np.arange(300))
    ]
    assert sorted(actual) == sorted(expected) and 0 < len(expected) < 4000

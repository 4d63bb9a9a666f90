"""Test similarity joins and clustering against brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from rostermill.operators.components import connected_components
from rostermill.operators.edit_distance import close_pairs
from rostermill.operators.set_similarity import find_overlapping_sets, similar_texts
from rostermill.queries import people
from tests.support import plain
from tests.support.compare import assert_rows_equal, collect_tuples


def latest_rows(tables):
    return sorted(tables.stated("latest_rows"), key=lambda row: row["row_id"])


def assert_high_recall(actual, texts, threshold):
    trigram_sets = [(key, plain.trigrams(text)) for key, text in texts]
    expected = {
        (left_id, right_id, similarity)
        for (left_id, left_set), (right_id, right_set) in combinations(trigram_sets, 2)
        if (similarity := plain.jaccard_similarity(left_set, right_set)) >= threshold
    }
    assert expected and len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(expected) - len(actual) <= math.ceil(0.02 * len(expected))


def assert_overlap_estimates(actual, sets):
    estimates = {
        (left_id, right_id): estimate for left_id, right_id, estimate in actual
    }
    assert estimates and len(estimates) == len(actual)
    for pair in combinations(sorted(sets), 2):
        overlap = plain.jaccard_similarity(*map(sets.get, pair))
        if pair in estimates:
            assert overlap >= 0.3 and abs(estimates.pop(pair) - overlap) <= 0.1
        else:
            assert overlap < 0.5
    assert not estimates


def test_near_duplicate_people(spark, tables):
    blocks = defaultdict(list)
    for row in latest_rows(tables):
        name = f"{row['first_name']} {row['last_name']}".lower()
        blocks[row["source_id"], row["hire_date"]].append((row["row_id"], name))
    expected = [
        (left_id, right_id, source_id, distance)
        for (source_id, _), block in blocks.items()
        for (left_id, left_name), (right_id, right_name) in combinations(block, 2)
        if (distance := plain.bounded_edit_distance(left_name, right_name, 2)) <= 2
    ]
    assert expected
    assert_rows_equal(people.near_duplicate_people(spark, tables.folder), expected)


def test_title_variant_groups(spark, tables):
    counts = Counter(
        row["job_title"].lower() for row in tables.stated("clean_staged_batches")
    )
    edges = [
        pair
        for pair in combinations(counts, 2)
        if plain.bounded_edit_distance(*pair, 1) == 1
    ]
    expected = [
        (title, counts[title], min(group, key=lambda t: (-counts[t], t)), len(group))
        for title, group in plain.groups_of(counts, edges).items()
    ]
    assert_rows_equal(people.title_variant_groups(spark, tables.folder), expected)


def test_similar_people(spark, tables):
    def build_match_text(row):
        digits = re.sub("[^0-9]", "", row["phone_number"] or "")
        return f"{row['first_name']} {row['last_name']} {row['email'].split('@')[0]} {digits}".lower()

    texts = [(row["row_id"], build_match_text(row)) for row in latest_rows(tables)]
    assert_high_recall(
        collect_tuples(people.similar_people(spark, tables.folder)), texts, 0.8
    )


def test_overlapping_sources(spark, tables):
    emails_by_source = defaultdict(set)
    for row in tables.stated("clean_staged_batches"):
        emails_by_source[row["source_id"]].add(row["email"].lower())
    assert_overlap_estimates(
        collect_tuples(people.overlapping_sources(spark, tables.folder)),
        emails_by_source,
    )


@pytest.mark.parametrize("crowd_size", [1, 8, 900])
@pytest.mark.parametrize("max_edits", [1, 2])
def test_close_pairs_are_exact_regardless_of_bucket_skew(spark, max_edits, crowd_size):
    rng = random.Random(max_edits)
    samples = {
        (rng.randrange(2), "".join(rng.choices("aaé😀", k=rng.randrange(11))))
        for _ in range(350)
    }
    rows = [(row_id, *sample) for row_id, sample in enumerate(sorted(samples))]
    expected = [
        (left[0], right[0], left[1], distance)
        for left, right in combinations(rows, 2)
        if left[1] == right[1]
        if (distance := plain.bounded_edit_distance(left[2], right[2], max_edits))
        <= max_edits
    ]
    texts_df = spark.createDataFrame(rows, "id long, block int, text string")
    assert_rows_equal(close_pairs(texts_df, max_edits, crowd_size), expected)


@pytest.mark.parametrize("crowd_size", [1, 5, 900])
@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_texts_has_high_recall_with_skewed_bands(spark, threshold, crowd_size):
    rng = random.Random(3)
    samples = {
        "one shared long beginning " + "".join(rng.choices("01😀", k=8))
        for _ in range(250)
    }
    rows = list(enumerate(sorted(samples | {"aaa", "aaaa", "aaab"})))
    pairs_df = similar_texts(
        spark.createDataFrame(rows, "id long, text string"), threshold, crowd_size
    )
    assert_high_recall(collect_tuples(pairs_df), rows, threshold)
    assert (0, 1, 1.0) in collect_tuples(pairs_df)


def test_overlap_estimates_for_sets_much_larger_than_sketch_size(spark):
    sets = {
        1: range(20_000),
        2: range(10_000),
        3: range(6_000, 26_000),
        4: range(19_000, 60_000),
    }
    sets = {key: {*members, -1} for key, members in sets.items()}
    members_df = spark.createDataFrame(
        [(k, m) for k in sets for m in sets[k]], "id long, member long"
    )
    assert_overlap_estimates(
        collect_tuples(find_overlapping_sets(members_df, 0.4)), sets
    )


def test_connected_components_with_long_chain_hub_and_random_edges(spark, at_scale):
    rng = random.Random(5)
    edges = [
        *pairwise(range(-1500, 0)),
        *((1 << 62, spoke) for spoke in range(5000, 6000)),
        *((rng.randrange(2000), rng.randrange(2000)) for _ in range(900)),
        (7777, 7777),
    ]
    edges_df = spark.createDataFrame(edges, "left_id long, right_id long").repartition(
        8
    )
    actual = defaultdict(list)
    for node, component in collect_tuples(connected_components(edges_df)):
        actual[component].append(node)
    expected = plain.groups_of({node for edge in edges for node in edge}, edges)
    assert {tuple(sorted(nodes)) for nodes in actual.values()} == {
        tuple(sorted(g)) for g in expected.values()
    }

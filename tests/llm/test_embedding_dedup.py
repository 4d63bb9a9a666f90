import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rostermill.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpora import collect_by_id, make_df, connected_components

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
RESULT_COLUMNS = ("n_links", "component_id", "kept")


def make_table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def brute_force(rows):
    normalized = {
        row["vec_id"]: (
            row["label"],
            len(vector),
            np.array(vector) / math.hypot(*vector),
        )
        for row in rows
        if row["label"] is not None and (vector := row["embedding"])
        if None not in vector and any(vector) and all(map(math.isfinite, vector))
    }
    edges = [
        (left, right)
        for left, right in combinations(normalized, 2)
        if normalized[left][:2] == normalized[right][:2]
        and normalized[left][2] @ normalized[right][2] >= 0.98
    ]
    components = connected_components([row["vec_id"] for row in rows], edges)
    endpoints = np.array(edges).ravel()
    return {
        node: (int((endpoints == node).sum()), component, node == component)
        for node, component in components.items()
    }


@pytest.mark.parametrize(
    "dimensions, noise, interval_values", [(4, 0.3, 1 << 17), (32, 0.14, 32 * 40)]
)
def test_matches_brute_force(spark, at_scale, dimensions, noise, interval_values):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(60, dimensions))[
        np.minimum(rng.integers(0, 90, 1500), 59)
    ]
    vectors = (centroids + noise * rng.normal(size=centroids.shape)) * rng.uniform(
        0.1, 9, (1500, 1)
    )
    table = make_table(
        (i, vector, i % 7 // 6) for i, vector in enumerate(vectors.tolist())
    )
    expected = brute_force(table.to_pylist())
    assert 20 < sum(is_kept for *_, is_kept in expected.values()) < 1000
    assert (
        collect_by_id(
            find_near_duplicate_vectors(make_df(spark, table), 0.98, interval_values),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2],
        [2, 4],
        [1, 2, 0],
        [-1, -2],
    ]
    vectors += [[1e38, 2e38], [1e-40, 2e-40], *[[5, -1]] * 150]
    labelled = [(vector, label) for vector in vectors for label in (1, 1, None, 2)]
    table = make_table((i * 2**33 - 2**35, *row) for i, row in enumerate(labelled))
    duplicate_id_row = (table["vec_id"][24].as_py(), [-1, -2], 1)
    with_duplicates = pa.concat_tables(
        [table, table[24:28], make_table([(None, [1, 2], 1), duplicate_id_row])]
    )
    result_df = find_near_duplicate_vectors(make_df(spark, with_duplicates))
    assert collect_by_id(result_df, *RESULT_COLUMNS) == brute_force(table.to_pylist())


def test_handles_empty_input(spark):
    result_df = find_near_duplicate_vectors(make_df(spark, make_table([])))
    assert result_df.columns == ["vec_id", *RESULT_COLUMNS] and result_df.count() == 0

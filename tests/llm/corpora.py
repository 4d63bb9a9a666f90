"""Small test corpora and brute-force reference implementations that share no code with the library."""

import re

import pyarrow as pa

# Column names that operators use internally. Extra input columns with these names must not affect results.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "row",
    "found",
    "count",
    "salt",
    "hash",
    "node",
    "bucket",
    "rank",
    "size",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\N{GRINNING FACE} \N{NO-BREAK SPACE}é\0 ÉCOLE",
    "a" * 70_000,
    "w " * 40_000,
]


def make_df(spark, table, partitions=3):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def make_corpus(spark, texts, ids=None, partitions=3):
    """Build a document DataFrame with extra conflicting columns. IDs default to a sequence from 0."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return make_df(spark, table, partitions)


def collect_by_id(df, *columns):
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique.

    Values are scalars if one column is given, and tuples otherwise.
    """
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def random_text(rng, n_words, vocabulary=5000):
    """Generate synthetic lowercase words with a skewed, Zipf-like frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("bcdfgklmnp"[int(digit)] + "o" for digit in str(word_id))
        for word_id in word_ids
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

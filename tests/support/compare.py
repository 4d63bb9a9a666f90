"""Compare DataFrames with expected rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from rostermill.queries.sql import build_statement


class Tables:
    """Expose a folder of the standard tables as DuckDB views and as plain Python rows."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self._database.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")

    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def run(self, sql):
        result = self._database.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    def stated(self, name):
        """Run the library's named SQL statement in DuckDB and return its rows."""
        return self.run(build_statement(name))


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(df, expected):
    """Assert that ``df`` has exactly the expected rows, in any order.

    Rows may be tuples or dicts. For dicts, column names and column order are also checked.
    """
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0])
        expected = [tuple(row.values()) for row in expected]
    actual_counts = Counter(map(repr, collect_tuples(df)))
    expected_counts = Counter(map(repr, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {sorted(unexpected)[:4]}\nlacking: {sorted(missing)[:4]}"

"""Check that corpus queries expressible in SQL return exactly the same rows as DuckDB."""

import pytest

from rostermill.llm import queries, sql
from tests.support.compare import assert_rows_equal

REFERENCE_SQL = {
    queries.embedding_near_duplicates: sql.EMBEDDING_NEAR_DUPLICATES_SQL,
    queries.jaccard_components: sql.JACCARD_COMPONENTS_SQL,
    queries.url_verdicts: sql.URL_VERDICTS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_tables, query):
    assert_rows_equal(
        query(spark, sample_tables.folder), sample_tables.run(REFERENCE_SQL[query])
    )

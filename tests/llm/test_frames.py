import pytest

from rostermill.llm.frames import BROADCAST_THRESHOLD_KEY, deduplicate_by_id
from rostermill.session import setting
from tests.llm.corpora import make_corpus
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_deduplicate_by_id_keeps_max_text_per_id(spark, broadcast_bytes):
    rows = [
        (1, "b"),
        (1, "a"),
        (1, None),
        (2, None),
        (2, None),
        (3, "c"),
        (None, "d"),
        (None, "d"),
    ]
    ids, texts = zip(*rows, *[(4, "hot")] * 500)
    docs = make_corpus(spark, texts, ids).selectExpr("map('a', 1) AS tags", "*")
    with setting(spark, BROADCAST_THRESHOLD_KEY, broadcast_bytes):
        deduped_df = deduplicate_by_id(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(1, "b"), (2, None), (3, "c"), (4, "hot"), (None, "d"), (None, "d")]
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)

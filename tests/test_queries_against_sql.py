"""Check that every query expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from rostermill.queries import feeds, files, loading, people, quality, rows
from tests.support.compare import assert_rows_equal

QUERIES = [
    feeds.fetch_files,
    feeds.host_reliability,
    feeds.resolve_redirects,
    feeds.response_filenames,
    feeds.screen_urls,
    files.detect_formats,
    files.identical_files,
    loading.clean_staged_batches,
    loading.clean_typed_rows,
    loading.export_records,
    loading.publish_latest_rosters,
    loading.quality_gate,
    loading.repair_quarantine,
    loading.revalidate_stored_rows,
    loading.split_quarantine,
    loading.typed_row_quarantine,
    loading.upsert_staff_register,
    loading.write_csv,
    people.employee_history,
    people.golden_records,
    people.person_clusters,
    people.reconcile_register,
    people.roster_changes,
    quality.ambiguous_dates,
    quality.audit_sample,
    quality.column_profile,
    quality.duplicate_count,
    quality.employee_id_conflicts,
    quality.error_rollup,
    quality.is_missing,
    quality.overdue_sources,
    quality.quarantine_resolution,
    quality.rejected_value_shapes,
    quality.run_summary,
    quality.source_scorecard,
    rows.annotate_errors,
    rows.canonical_text,
    rows.custom_contract_check,
    rows.dedup_rows,
    rows.mapping_failures,
    rows.parse_dates,
    rows.row_positions,
    rows.rule_date,
    rows.rule_email,
    rows.rule_phone,
    rows.rule_positive_int,
    rows.rule_required,
    rows.strip_strings,
    rows.typed_records,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    expected = tables.stated(query.__name__)
    assert expected
    assert_rows_equal(query(spark, tables.folder), expected)

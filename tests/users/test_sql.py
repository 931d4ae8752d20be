"""Compare each query's output with its reference SQL."""

import pytest

from loadwright.plans.users import queries, sql, steps
from tests.compare import assert_query_matches_sql

CASES = [
    (queries.users_load, sql.LOADED_USERS),
    (queries.users_load_audit, sql.PULL_AUDIT),
    (queries.users_crawl, sql.CRAWLED_CALLS),
    (queries.users_upsert, sql.UPSERTED_USERS),
    (queries.user_records_flatten, sql.RECORDS_WITH_LINEAGE),
    (queries.users_pull_diff, sql.PULL_DIFFERENCES),
    (queries.users_change_history, sql.USER_VERSIONS),
    (queries.response_rejects, sql.REJECTED_RESPONSES),
    (queries.envelope_summary, sql.ENVELOPE_SUMMARIES),
    (queries.user_key_violations, sql.KEY_VIOLATIONS),
    (queries.user_field_drift, sql.FIELD_DRIFT),
    (queries.pages_to_refetch, sql.PENDING_PAGES),
    (queries.http_page_fetch, sql.RESPONSES_AFTER_RETRIES),
    (queries.users_column_profile, sql.COLUMN_PROFILE),
    (queries.user_identity_clusters, sql.IDENTITY_CLUSTERS),
    (steps.http_get_source, sql.FIRST_RESPONSES),
    (steps.filter_ok_responses, sql.VALID_PAGES),
    (steps.json_envelope_records, sql.RECORD_POSITIONS),
    (steps.flatten_nested, sql.FLAT_RECORDS),
    (steps.primary_key_check, sql.DUPLICATE_IDS),
    (steps.replace_table_declared, sql.FLAT_RECORDS),
    (steps.checked_load, sql.RECORDS_IF_UNIQUE_IDS),
    (steps.table_scan, sql.STORED_USERS),
    (steps.preview, sql.FIRST_USERS),
]


@pytest.mark.parametrize(
    "query, statement", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data_dirs, query, statement):
    assert_query_matches_sql(spark, query, data_dirs, statement)

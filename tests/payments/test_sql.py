"""Check each payments query against its reference SQL."""

import pytest

from loadwright.plans.payments import queries, sql, steps
from tests.compare import assert_query_matches_sql

CASES = [
    (queries.payments_intake, sql.INTAKE_RUNS),
    (queries.payments_folder_poll, sql.POLLED_VERSIONS),
    (queries.payments_table_replace, sql.TABLE_CONTENT),
    (queries.payments_weekend_archive, sql.ARCHIVE_CONTENT),
    (queries.payments_quarantine_load, sql.RECORD_VERDICTS),
    (queries.payments_merge_history, sql.MERGED_PAYMENTS),
    (queries.payments_never_loaded, sql.WEEKEND_ONLY_PAYMENTS),
    (queries.payments_backfill_routing, sql.ROUTED_DAYS),
    (queries.payment_schema_inference, sql.SCHEMA_DRIFT),
    (queries.payment_repeated_drops, sql.DUPLICATE_DROPS),
    (queries.payment_arrival_calendar, sql.ARRIVAL_CALENDAR),
    (queries.payments_by_user_state, sql.PAYMENTS_BY_STATE),
    (steps.csv_scan, sql.VALID_FILE_FIELDS),
    (steps.normalize_headers, sql.HEADER_LAYOUTS),
    (steps.is_business_day, sql.BUSINESS_DAYS),
    (steps.route_by_weekday, sql.ROUTED_RECEIPTS),
    (steps.archive_name, sql.ARCHIVE_NAMES),
    (steps.archive_csv, sql.HISTORY),
    (steps.replace_table_inferred, sql.VALID_FILE_PAYMENTS),
    (steps.skip_empty_batch, sql.LAST_WEEKDAY_FILE_OR_HISTORY),
    (steps.load_row_count, sql.HISTORY_COUNTS),
]


@pytest.mark.parametrize(
    "query, statement", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data_dirs, query, statement):
    assert_query_matches_sql(spark, query, data_dirs, statement)

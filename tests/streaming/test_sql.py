"""Check each streaming query against its reference SQL."""

import pytest

from loadwright.streaming import queries, sql
from tests.compare import assert_query_matches_sql

CASES = [
    (queries.stream_payments_intake, sql.SINK_SUMMARIES),
    (queries.stream_routed_sink, sql.ROUTED_PAYMENTS),
    (queries.stream_file_arrival, sql.LANDED_PAYMENTS),
    (queries.stream_payment_dedup, sql.DISTINCT_PAYMENTS),
    (queries.stream_payment_totals, sql.PAYMENT_TOTALS),
    (queries.stream_users_upsert, sql.CURRENT_USERS),
    (queries.stream_indicators, sql.CURRENT_INDICATORS),
    (queries.stream_locality_assembly, sql.ASSEMBLED_LOCALITIES),
    (queries.stream_reconciliation, sql.MIGRATION_PROGRESS),
]


@pytest.mark.parametrize(
    "query, statement", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data_dirs, query, statement):
    assert_query_matches_sql(spark, query, data_dirs, statement)

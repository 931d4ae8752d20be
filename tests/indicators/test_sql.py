"""Check each query against its reference SQL."""

import pytest

from loadwright.plans.indicators import queries, sql, steps
from tests.compare import assert_query_matches_sql

CASES = [
    (queries.indicators_build, sql.LABELLED_INDICATORS),
    (queries.users_to_indicators, sql.LOADED_INDICATORS),
    (queries.indicators_by_pull, sql.SHARES_BY_PULL),
    (queries.indicators_by_segment, sql.SHARES_BY_SEGMENT),
    (steps.population_count, sql.POPULATION),
    (steps.attach_total, sql.STATES_WITH_TOTAL),
    (steps.case_flag, sql.USER_FLAGS),
    (steps.label_concat, sql.USER_LABELS),
    (steps.share_over_age, sql.SHARE_OVER_40),
    (steps.share_card_type, sql.SHARE_MASTERCARD),
    (steps.share_foreign_currency, sql.SHARE_NOT_USD),
    (steps.share_university, sql.SHARE_HARVARD),
    (steps.share_by_state, sql.STATE_SHARES),
    (steps.share_by_university, sql.UNIVERSITY_SHARES),
    (steps.indicator_table, sql.ALL_SHARES),
    (steps.create_table_if_absent, sql.ALL_SHARES),
]


@pytest.mark.parametrize(
    "query, statement", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data_dirs, query, statement):
    assert_query_matches_sql(spark, query, data_dirs, statement)

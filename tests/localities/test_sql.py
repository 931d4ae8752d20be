"""Check each localities query against its reference SQL."""

import pytest

from loadwright.plans.localities import queries, sql, steps
from tests.compare import assert_matches_sql, assert_query_matches_sql

CASES = [
    (queries.localities_load, sql.LOADED_LOCALITIES),
    (queries.localities_refresh, sql.REFRESHED_LOCALITIES),
    (queries.localities_merge, sql.MERGED_LOCALITIES),
    (queries.locality_violations, sql.VIOLATIONS),
    (queries.city_lookup_outcomes, sql.LOOKUP_OUTCOMES),
    (queries.http_place_fetch, sql.PLACE_CALLS),
    (queries.city_state_consistency, sql.INCONSISTENT_USERS),
    (queries.ambiguous_cities, sql.AMBIGUOUS_CITY_NAMES),
    (queries.city_state_repair, sql.REPAIRED_STATES),
    (queries.city_spelling_match, sql.SPELLING_SUGGESTIONS),
    (queries.state_share_estimation, sql.STATE_SHARES),
    (steps.http_post_source, sql.LATEST_RESPONSE_STATES),
    (steps.drop_blank_keys, sql.NAMED_STATES),
    (steps.lookup_explode, sql.CITY_ROWS),
    (steps.not_null_check, sql.NULL_COUNTS),
    (steps.unique_check, sql.DUPLICATE_CITIES),
    (steps.surrogate_key, sql.NUMBERED_CITIES),
]


@pytest.mark.parametrize(
    "query, statement", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data_dirs, query, statement):
    assert_query_matches_sql(spark, query, data_dirs, statement)


SALTED_QUERIES = [
    queries.localities_load,
    queries.city_state_consistency,
    queries.city_state_repair,
    queries.city_spelling_match,
]


@pytest.mark.parametrize("query", SALTED_QUERIES)
def test_skewed_cities_and_countries_do_not_change_results(
    spark, odd_dir, touchy_skew, as_if_huge, query
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, dict(CASES)[query])

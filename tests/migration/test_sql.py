"""Check each migration query against its reference SQL."""

import pytest

from loadwright.plans.migration import queries, sql, steps
from tests.compare import assert_matches_sql, assert_query_matches_sql

CASES = [
    (queries.migration_import, sql.SOURCE_TARGET_UNION),
    (queries.reconciliation_report, sql.REPORT),
    (queries.recon_missing_rows, sql.MISSING_ROWS),
    (queries.recon_key_census, sql.IRREGULAR_KEYS),
    (queries.recon_missing_ranges, sql.MISSING_RANGES),
    (queries.recon_loss_rules, sql.LOSS_RULES),
    (queries.recon_relink_lost_ids, sql.RELINKED_IDS),
    (queries.recon_mismatch_rows, sql.MISMATCH_ROWS),
    (queries.recon_recode_match, sql.GENDER_MATCHES),
    (queries.recon_unexplained_cells, sql.UNEXPLAINED_CELLS),
    (queries.recon_column_summary, sql.COLUMN_SUMMARY),
    (queries.recon_scale_factors, sql.SCALE_FACTORS),
    (queries.recon_sign_flip, sql.SIGN_PATTERNS),
    (queries.recon_category_mapping, sql.CATEGORY_MAPPING),
    (queries.recon_repair_target, sql.REPAIRED_TARGET),
    (queries.recon_publish_gate, sql.PUBLISH_GATE),
    (queries.recon_control_totals, sql.CONTROL_TOTALS),
    (queries.recon_distribution_shift, sql.DISTRIBUTION_SHIFT),
    (steps.align_left, sql.ALIGNED_ROWS),
    (steps.missing_rows, sql.MISSING_ROWS),
    (steps.matched_rows, sql.MATCHED_ROWS),
    (steps.mismatch_filter, sql.BIRTH_MISMATCHES),
    (steps.distinct_rows, sql.TARGET_CATEGORIES),
    (steps.ratio_and_residual, sql.RATIOS_AND_RESIDUALS),
    (steps.recode_join, sql.GENDER_SPELLINGS),
    (steps.recon_missing_count, sql.MISSING_COUNT),
    (steps.recon_category_mismatch, sql.CATEGORY_MISMATCHES),
    (steps.recon_sign_residual, sql.SIGN_RESIDUAL),
    (steps.recon_null_count, sql.NULL_COUNT),
]


@pytest.mark.parametrize(
    "query, statement", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data_dirs, query, statement):
    assert_query_matches_sql(spark, query, data_dirs, statement)


KEYED_CASES = [
    case
    for case in CASES
    if case[0] not in (queries.migration_import, steps.distinct_rows)
]


@pytest.mark.parametrize(
    "query, statement", KEYED_CASES, ids=[query.__name__ for query, _ in KEYED_CASES]
)
def test_skewed_keys_do_not_change_results(
    spark, odd_dir, touchy_skew, query, statement
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, statement)

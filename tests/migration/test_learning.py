import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr

from loadwright.operators.pairing import Pairing
from loadwright.operators.validation import check_rules, learn_rules, violating_rows
from loadwright.plans.migration import queries
from loadwright.plans.migration.linkage import link_records
from loadwright.plans.migration.loss_risk import score_loss_risk
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows

LABELLED_SOURCE_ROWS = """
SELECT *, NOT EXISTS (FROM application_target t WHERE t.id = s.id) AS is_missing
FROM application_source s WHERE id IS NOT NULL
"""
SEGMENT_RATES = f"""
SELECT is_missing,
       coalesce(avg(is_missing::INT) OVER (
           PARTITION BY name_education_type, name_income_type, occupation_type
           ORDER BY (id % 5 + 5) % 5
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP), 0)
FROM ({LABELLED_SOURCE_ROWS})
"""


def area_under_curve(labels_and_scores) -> float:
    scored_pdf = pd.DataFrame(labels_and_scores, columns=["is_lost", "score"])
    n_pos = scored_pdf.is_lost.sum()
    n_neg = (~scored_pdf.is_lost).sum()
    return (
        scored_pdf.score.rank()[scored_pdf.is_lost].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


def test_fit_share_is_consistent_with_reported_coefficients(spark, data_dir):
    fits = queries.learn_column_transform(spark, data_dir).collect()
    assert len(fits) == 5
    for column, pair_count, slope, intercept, fit_share in fits:
        error_expr = f"abs(t.{column} - ('{slope or 0}'::DOUBLE * s.{column} + '{intercept or 0}'::DOUBLE))"
        statement = f"""SELECT count({error_expr}), avg(({error_expr} <= 0.01 + abs(t.{column}) / 1e6)::INT)
                        FROM application_source s JOIN application_target t USING (id)"""
        assert_same_rows([(pair_count, fit_share)], sql_rows(data_dir, statement))
        assert (slope is None) == (pair_count == 0)


def test_learns_income_scale_factor_and_sign_flip(spark, small_dir):
    coefficients = {
        row[0]: row[2:4]
        for row in queries.learn_column_transform(spark, small_dir).collect()
    }
    assert coefficients.pop("amt_income_total") == (100, 0)
    assert coefficients.pop("days_birth") == (-1, 0)
    assert set(coefficients.values()) == {(1, 0)}


def test_loss_risk_scores_all_keyed_rows_and_matches_segment_baseline_auc(
    spark, data_dir
):
    scored_df = queries.learn_row_loss(spark, data_dir)
    assert_matches_sql(scored_df.drop("risk"), data_dir, LABELLED_SOURCE_ROWS)
    risks = scored_df.select("is_missing", "risk").collect()
    assert all(0 <= risk <= 1 for _, risk in risks)
    if sum(is_missing for is_missing, _ in risks) >= 200:
        assert (
            area_under_curve(risks)
            >= area_under_curve(sql_rows(data_dir, SEGMENT_RATES)) - 0.02
        )
        assert abs(sum(risk - is_missing for is_missing, risk in risks)) <= 0.01 * len(
            risks
        )


def test_loss_risk_finds_numeric_predictor_without_label_leakage(
    spark, medium_dir, new_table
):
    source_df, _ = queries.applications(spark, medium_dir)
    low_income_df = source_df.where(
        "amt_income_total < 92681 OR amt_income_total IS NULL"
    )
    fold_risk_dfs = []
    for target_df in (low_income_df.where("id % 5 != 2"), low_income_df):
        scored_df = score_loss_risk(
            Pairing(source_df, target_df), new_table("models"), new_table("terms")
        )
        fold_risk_dfs.append(scored_df.where("id % 5 = 2").drop("is_missing"))
    assert_same_rows(*fold_risk_dfs)
    assert area_under_curve(scored_df.select("is_missing", "risk").collect()) > 0.98
    assert (
        new_table("terms").read().orderBy(desc("importance")).first().term
        == "amt_income_total"
    )


def test_record_linkage_recovers_rows_with_masked_ids(spark, medium_dir):
    source_df, target_df = queries.applications(spark, medium_dir)
    matched_df = target_df.join(source_df, "id", "left_semi")
    masked_df = matched_df.withColumn("id", expr("if(hash(id) % 8 = 0, -id, id)"))
    links = link_records(Pairing(source_df, masked_df)).collect()
    confident_links = [link for link in links if (link.probability or 0) > 0.5]
    correct_links = [
        link for link in confident_links if link.source_id == -link.target_id
    ]
    assert (
        len(correct_links) >= 0.99 * len(confident_links)
        and len(correct_links) >= 0.95 * len(links) > 500
    )


def test_record_linkage_rarely_links_rows_absent_from_source(spark, medium_dir):
    source_df, target_df = queries.applications(spark, medium_dir)
    matched_df = target_df.join(source_df, "id", "left_semi")
    links = link_records(
        Pairing(source_df.where("hash(id) % 8 != 0"), matched_df)
    ).collect()
    assert sum(link.source_id is not None for link in links) <= 0.02 * len(links)


@pytest.mark.parametrize("dataset", ["odd_dir", "empty_dir"])
def test_record_linkage_returns_one_row_per_distinct_orphan(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    links_df = queries.learn_record_linkage(spark, data_dir)
    orphans_sql = "SELECT DISTINCT t.* FROM application_target t ANTI JOIN application_source USING (id)"
    assert_same_rows(
        links_df.select(links_df.columns[:10]), sql_rows(data_dir, orphans_sql)
    )


def test_learned_rules_pass_on_holdout_and_catch_injected_errors(spark):
    df = spark.range(4_000).selectExpr(
        "id",
        "if(hash(id) % 3 = 0, 'retired', 'working') AS status",
        "if(status = 'retired', 0, 1 + pmod(hash(id, 1), 60)) AS hours",
        "-pmod(hash(id, 2), 9000) AS days",
    )
    train_df = df.where("id < 2000")
    holdout_df = df.where("id >= 2000")
    corrupted_df = holdout_df.selectExpr(
        "if(id = 2001, 2002, id) AS id",
        "if(id = 2003, 'Working', status) AS status",
        "if(id < 2010, 8, hours) AS hours",
        "-days AS days",
    )
    rules = learn_rules(train_df, ["id"])
    assert check_rules(rules, train_df, holdout_df, ["id"]).where("is_broken").isEmpty()
    assert_same_rows(
        check_rules(rules, train_df, corrupted_df, ["id"])
        .where("is_broken")
        .select("rule_kind", "column_name"),
        [
            *(("unique", "id"), ("value_set", "status"), ("dependency", "hours")),
            *(("range", "days"), ("usual_range", "days")),
        ],
    )
    (violation,) = violating_rows(
        [rule for rule in rules if rule.kind == "value_set"], corrupted_df
    ).collect()
    assert (violation.id, violation.violated_rules) == (
        2003,
        ["status is one of ['retired', 'working']"],
    )


def test_detects_unknown_value_in_high_cardinality_column(spark):
    train_df = spark.range(10_000).selectExpr("id", "'code ' || id % 500 AS code")
    candidate_df = train_df.selectExpr("id", "if(id = 77, 'stray', code) AS code")
    rules = learn_rules(train_df, ["id"])
    failed_rules_df = check_rules(rules, train_df, candidate_df, ["id"]).where(
        "is_broken"
    )
    assert_same_rows(
        failed_rules_df.select("rule", "target_violations"),
        [("code is one of 500 known values", 1)],
    )
    assert_same_rows(violating_rows(rules, candidate_df).select("id"), [(77,)])


def test_source_satisfies_strict_rules_learned_from_it(spark, data_dir):
    report_df = queries.learn_validation_rules(spark, data_dir)
    strict_rules_df = report_df.where(
        "rule_kind IN ('range', 'value_set', 'dependency')"
    )
    assert strict_rules_df.where("source_violations > 0").isEmpty()
    null_count_df = report_df.where("rule = 'id is not null'").select(
        "target_violations"
    )
    assert_same_rows(
        null_count_df,
        sql_rows(data_dir, "SELECT count(*) - count(id) FROM application_target"),
    )

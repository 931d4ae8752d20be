import pytest

from loadwright.operators import reconcile
from loadwright.operators.pairing import Pairing
from loadwright.operators.signs import summarize_sign_patterns, compute_sign_residual
from tests.compare import assert_same_rows


@pytest.mark.parametrize("skew", ["as_if_huge", "touchy_skew"])
def test_supports_composite_join_keys_with_mismatched_types(spark, request, skew):
    request.getfixturevalue(skew)
    column_exprs = ["nullif(id % 2, 1) AS b", "id % 7 AS value"]
    source_df = spark.range(60).selectExpr(
        "int(if(id < 40, 1, id)) AS a", *column_exprs
    )
    target_df = spark.range(50).selectExpr("if(id < 30, 1, id) AS a", *column_exprs)
    pairing = Pairing(source_df, target_df, ["a", "b"])
    expected_df = source_df.join(
        target_df.selectExpr("*", "true AS found"), ["a", "b"], "left"
    ).fillna(False)
    assert_same_rows(reconcile.left_join_pairs(pairing, ["value"]), expected_df)
    assert reconcile.column_summary(pairing, ["value"]).first().missing_rows == 35


def test_counts_ten_billion_pairs_of_one_hot_key_exactly(spark):
    num_rows = 100_000
    source_df = spark.range(1, num_rows + 1).selectExpr("1 AS id", "-id AS value")
    pairing = Pairing(source_df, source_df.selectExpr("id", "-value AS value"))
    assert sorted(summarize_sign_patterns(pairing, "value").collect()) == [
        ("flipped", num_rows, 0, 0),
        (
            "flipped_and_changed",
            num_rows * (num_rows - 1),
            0,
            (num_rows**3 - num_rows) // 3,
        ),
    ]
    assert compute_sign_residual(pairing, "value").first() == (0, num_rows**2)
    assert (
        reconcile.column_summary(pairing, ["value"]).first().different_count
        == num_rows**2
    )


def test_scale_factors_round_half_up(frame):
    cents = range(1_000_001, 1_000_801, 4)
    source_df = frame("id int, value double", *((cent, 40_000.0) for cent in cents))
    target_df = frame(
        "id int, value double", *((cent, (cent + 1) / 100) for cent in cents)
    )
    factors_df = reconcile.compute_scale_factors(
        Pairing(source_df, target_df), "value"
    ).select("min_id", "factor")
    assert_same_rows(factors_df, [(cent, (cent + 3) / 4e6) for cent in cents])


def test_scale_factor_just_below_half_rounds_down(frame):
    source_df, target_df = (
        frame("id int, value double", (1, value))
        for value in (2_000_001.0, 2_000_002.0)
    )
    assert (
        reconcile.compute_scale_factors(Pairing(source_df, target_df), "value")
        .first()
        .factor
        == 1.0
    )

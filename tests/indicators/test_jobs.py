import math

import pytest

from loadwright.plans.indicators import sql
from loadwright.plans.indicators.breakdowns import estimate_shares_from_sample
from loadwright.plans.indicators.build import (
    build_indicators,
    load_users_and_indicators,
)
from loadwright.plans.indicators.queries import approx_indicators_sample
from loadwright.sinks.tables import NamedTable
from loadwright.sources.tables import read_dataset_table
from loadwright.workspace import scratch_database
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.support import SimulatedCrash


def test_build_indicators_creates_catalog_table_only_once(spark, frame):
    database = scratch_database(spark)
    users = frame(
        "id int, age int, card_type string, currency string, state string, university string",
        (1, 41, "Mastercard", "USD", "Ohio", "Harvard University"),
        (2, 40, "mastercard", "EUR", "Ohio", "Other"),
        (3, None, None, None, None, None),
        (4, 65, "Visa", "usd", "Utah", "Other"),
    )
    for snapshot_df in (users, users.filter("id = 1")):
        NamedTable(spark, f"{database}.users").replace(snapshot_df)
        build_indicators(spark, f"{database}.users", f"{database}.indicators")
    assert_same_rows(
        spark.sql(f"SELECT kind, group_value, share FROM {database}.indicators"),
        [
            *(("over_40", None, 0.5), ("mastercard", None, 0.25)),
            *(("not_usd", None, 0.5), ("harvard", None, 0.25)),
            *(("state", "Ohio", 0.5), ("state", "Utah", 0.25), ("state", None, 0.25)),
            ("university", "Harvard University", 0.25),
            *(("university", "Other", 0.5), ("university", None, 0.25)),
        ],
    )


def test_restart_between_stages_produces_same_tables(
    spark, odd_dir, new_table, stop_at_publish
):
    responses = read_dataset_table(spark, odd_dir, "user_responses")
    users, rejects, indicators = map(new_table, ("users", "rejects", "indicators"))
    stop_at_publish(indicators)
    with pytest.raises(SimulatedCrash):
        load_users_and_indicators(responses, users, rejects, indicators)
    assert not indicators.exists()
    users_before_restart = users.read()

    indicators_df = load_users_and_indicators(responses, users, rejects, indicators)
    assert_matches_sql(indicators_df.drop("indicator"), odd_dir, sql.LOADED_INDICATORS)
    assert_same_rows(users.read(), users_before_restart)


def test_ten_percent_sample_is_deterministic_and_approximates_exact_shares(
    spark, data_dir
):
    users = read_dataset_table(spark, data_dir, "stored_users")
    user_count = users.count()
    exact_shares = {
        kind: share for kind, _, _, share in sql_rows(data_dir, sql.LABELLED_INDICATORS)
    }
    estimates = approx_indicators_sample(spark, data_dir).collect()
    assert len(estimates) == 4
    for kind, sample_size, share in estimates:
        assert abs(sample_size - user_count / 10) <= 1.5 * math.sqrt(user_count) + 1
        assert share == (
            pytest.approx(exact_shares[kind], abs=2.5 / math.sqrt(sample_size))
            if sample_size
            else None
        )
    assert_same_rows(
        estimate_shares_from_sample(users.repartition(5, "age")), estimates
    )

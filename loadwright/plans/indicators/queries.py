"""Indicator jobs that run on a dataset directory and write to scratch tables."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.plans.indicators import breakdowns, build
from loadwright.sinks.tables import Table
from loadwright.sources.tables import read_dataset_table


def indicators_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored users' indicator table: four conditional shares, plus state and university shares."""
    users = read_dataset_table(spark, data_dir, "stored_users")
    return build.store_indicators(users, Table.scratch(spark, "indicators")).drop(
        "user_count"
    )


def users_to_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users from the raw responses and return the resulting indicator table."""
    responses = read_dataset_table(spark, data_dir, "user_responses")
    tables = (Table.scratch(spark, name) for name in ("users", "rejects", "indicators"))
    return build.load_users_and_indicators(responses, *tables).drop("indicator")


def indicators_by_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each indicator's share across consecutive pulls."""
    return breakdowns.compute_shares_by_pull(
        read_dataset_table(spark, data_dir, "user_responses")
    )


def indicators_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four conditional shares by state, by university and by both."""
    return breakdowns.compute_shares_by_segment(
        read_dataset_table(spark, data_dir, "stored_users")
    )


def approx_indicators_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the four conditional shares from a deterministic 10% sample of users."""
    return breakdowns.estimate_shares_from_sample(
        read_dataset_table(spark, data_dir, "stored_users")
    )

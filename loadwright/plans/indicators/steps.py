"""Standalone queries for individual indicators and their underlying expressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from loadwright.functions.scalars import to_indicator, label
from loadwright.operators import shares
from loadwright.plans.indicators.build import (
    count_users,
    indicators_from,
    store_indicators,
)
from loadwright.plans.indicators.definitions import (
    GROUP_COLUMNS,
    INDICATOR_FIELDS,
    LABELS,
    indicator_predicates,
)
from loadwright.plans.users.records import user_records
from loadwright.sinks.tables import Table
from loadwright.sources.tables import read_dataset_table


def population_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total user count, the denominator of every share."""
    return shares.population_count(_read_users(spark, data_dir), "id")


def attach_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's user count alongside the total user count."""
    users = _read_users(spark, data_dir)
    state_counts = users.groupBy("state").agg(count("id").alias("user_count"))
    return shares.add_population_total(state_counts, users, "id")


def case_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 flag per user for each indicator predicate. Null attributes yield 0."""
    flags = (
        to_indicator(predicate).alias(kind)
        for kind, predicate in indicator_predicates().items()
    )
    return _read_users(spark, data_dir).select("id", *flags)


def label_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's state and university group labels."""
    labels = (
        label(LABELS[name], col(name)).alias(f"{name}_label") for name in GROUP_COLUMNS
    )
    return _read_users(spark, data_dir).select("id", *labels)


def share_over_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users older than 40."""
    return _compute_indicator_share(spark, data_dir, "over_40")


def share_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users with a Mastercard."""
    return _compute_indicator_share(spark, data_dir, "mastercard")


def share_foreign_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users with a non-null currency other than USD."""
    return _compute_indicator_share(spark, data_dir, "not_usd")


def share_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users who studied at Harvard."""
    return _compute_indicator_share(spark, data_dir, "harvard")


def share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users per state."""
    return shares.compute_group_shares(
        _read_users(spark, data_dir), "state", LABELS["state"], "id"
    )


def share_by_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users per university."""
    return shares.compute_group_shares(
        _read_users(spark, data_dir), "university", LABELS["university"], "id"
    )


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all (indicator, share) rows in a single scan without writing them to a table."""
    return indicators_from(count_users(_read_users(spark, data_dir))).select(
        "indicator", "share"
    )


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored users' indicators, then show that a second build from newer records is a no-op."""
    table = Table.scratch(spark, "indicators")
    store_indicators(_read_users(spark, data_dir), table)
    newer_users = user_records(
        read_dataset_table(spark, data_dir, "user_responses"), INDICATOR_FIELDS
    )
    return store_indicators(newer_users, table).select("indicator", "share")


def _read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset_table(spark, data_dir, "stored_users")


def _compute_indicator_share(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    return shares.compute_conditional_share(
        _read_users(spark, data_dir), LABELS[kind], indicator_predicates()[kind], "id"
    )

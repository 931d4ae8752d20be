"""Build the indicator table, including the end-to-end pipeline from raw responses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from loadwright.functions.scalars import label
from loadwright.operators.shaping import union_by_name
from loadwright.operators.shares import POPULATION, count_members, add_population_shares
from loadwright.plans.indicators.definitions import (
    CONDITIONS,
    GROUP_COLUMNS,
    LABELS,
    indicator_predicates,
)
from loadwright.plans.users.load import load_users
from loadwright.plans.users.records import USER_SCHEMA
from loadwright.sinks.tables import Table, open_table
from loadwright.sources.tables import scan_table


def count_users(users: DataFrame, weight: Column | None = None) -> DataFrame:
    """Compute the additive user counts from which all indicators are derived."""
    return count_members(users, indicator_predicates(), GROUP_COLUMNS, weight=weight)


def indicators_from(counts: DataFrame, labels: Mapping[str, str] = LABELS) -> DataFrame:
    """Return ``kind``, ``group_value``, ``indicator``, ``user_count`` and ``share`` for each indicator.

    Null values form their own group, whose ``indicator`` label is null.
    """
    kind = col("kind")
    group_value = col("group_value")
    label_exprs = {
        name: label(text, group_value) if name in GROUP_COLUMNS else text
        for name, text in labels.items()
    }
    return add_population_shares(counts, list(CONDITIONS)).select(
        kind,
        group_value,
        coalesce(
            *(when(kind == name, expr) for name, expr in label_exprs.items())
        ).alias("indicator"),
        col("members").alias("user_count"),
        "share",
    )


def apply_indicator_deltas(indicators: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply signed ``count_users`` deltas to existing indicators, dropping groups with no users left."""
    previous_counts = indicators.selectExpr(
        "kind", "group_value", "user_count AS members"
    )
    # Each user has exactly one group per grouping column, so one column's counts sum to the population.
    population = previous_counts.filter(col("kind") == GROUP_COLUMNS[0]).select(
        lit(POPULATION).alias("kind"), "members"
    )
    updated = indicators_from(union_by_name([previous_counts, population, deltas]))
    return updated.filter((col("user_count") > 0) | col("kind").isin(list(CONDITIONS)))


def store_indicators(users: DataFrame, table: Table) -> DataFrame:
    """Create the indicator table if it does not exist and return its contents."""
    table.create_if_absent(indicators_from(count_users(users)))
    return table.read()


def build_indicators(
    spark: SparkSession, users_table: str, indicator_table: str
) -> DataFrame:
    """Run ``store_indicators`` with source and target tables given by name or path."""
    return store_indicators(
        scan_table(spark, users_table), open_table(spark, indicator_table)
    )


def load_users_and_indicators(
    responses: DataFrame,
    users_table: Table,
    rejects_table: Table,
    indicator_table: Table,
) -> DataFrame:
    """Load the users table, then build the indicators from it.

    Both stages are idempotent, so the pipeline can be rerun after a failure at any point.
    """
    load_users(responses, users_table, rejects_table)
    return store_indicators(users_table.read_or_empty(USER_SCHEMA), indicator_table)

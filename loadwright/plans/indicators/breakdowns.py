"""Indicator breakdowns over time and by segment, and sample-based estimates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lag, struct

from loadwright.functions.fingerprints import uniform
from loadwright.functions.scalars import safe_divide
from loadwright.operators.shares import POPULATION, add_population_total, count_members
from loadwright.plans.indicators.definitions import (
    CONDITIONS,
    GROUP_COLUMNS,
    INDICATOR_FIELDS,
    indicator_predicates,
)
from loadwright.plans.users.records import get_latest_per_pull, user_records
from loadwright.workspace import materialize


def compute_shares_by_pull(responses_df: DataFrame) -> DataFrame:
    """Compute each indicator's share per non-empty pull, along with its share in the previous one."""
    users_df = get_latest_per_pull(user_records(responses_df, INDICATOR_FIELDS))
    counts_df = materialize(
        count_members(users_df, indicator_predicates(), GROUP_COLUMNS, by=["pull_id"])
    )
    is_population = col("kind") == POPULATION
    # In both windows, each partition has at most one row per pull.
    pulls_df = counts_df.filter(is_population).select(
        "pull_id",
        col("members").alias("users"),
        lag("pull_id").over(Window.orderBy("pull_id")).alias("previous_pull"),
    )
    indicator_window = Window.partitionBy("kind", "group_value").orderBy("pull_id")
    return (
        counts_df.filter(~is_population)
        .join(broadcast(pulls_df), "pull_id")
        .withColumn("share", expr("members / users"))
        .withColumn("last", lag(struct("pull_id", "share")).over(indicator_window))
        .selectExpr(
            "pull_id",
            "kind",
            "group_value",
            "share",
            """CASE WHEN last.pull_id = previous_pull THEN last.share
                    WHEN previous_pull IS NOT NULL THEN 0 END AS previous_share""",
        )
    )


def compute_shares_by_segment(users_df: DataFrame) -> DataFrame:
    """Compute the predicate shares overall, by state, by university and by both, labeled by ``grain``."""
    # Pre-aggregate at the finest grain so the cube does not expand every user row four times.
    preaggregated_df = users_df.groupBy(*GROUP_COLUMNS).agg(
        count("*").alias("users"),
        *(
            count_if(predicate).alias(kind)
            for kind, predicate in indicator_predicates().items()
        ),
    )
    grouping_cols_sql = ", ".join(
        f"if(grouping({name}) = 0, '{name}', NULL)" for name in GROUP_COLUMNS
    )
    segments_df = preaggregated_df.cube(*GROUP_COLUMNS).agg(
        expr(
            f"coalesce(nullif(concat_ws('_', {grouping_cols_sql}), ''), 'all') AS grain"
        ),
        F.sum("users").alias("user_count"),
        *(expr(f"sum({kind}) / sum(users) AS {kind}") for kind in CONDITIONS),
    )
    return add_population_total(segments_df, users_df, "id").selectExpr(
        "grain",
        *GROUP_COLUMNS,
        "user_count",
        "user_count / total AS population_share",
        *CONDITIONS,
    )


def estimate_shares_from_sample(
    users_df: DataFrame, fraction: float = 0.1
) -> DataFrame:
    """Estimate the predicate shares from a deterministic pseudorandom sample based only on user ID."""
    sample_size = count("*")
    sample_stats_df = users_df.filter(uniform("id") < fraction).agg(
        sample_size.alias("sample_size"),
        *(
            safe_divide(count_if(predicate), sample_size).alias(kind)
            for kind, predicate in indicator_predicates().items()
        ),
    )
    shares_df = sample_stats_df.unpivot(
        "sample_size", list(CONDITIONS), "kind", "share"
    )
    return shares_df.select("kind", "sample_size", "share")

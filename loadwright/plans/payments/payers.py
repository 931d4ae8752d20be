"""Payer aggregations: payments by the payer's home state, and distinct payers by period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loadwright.functions.scalars import safe_divide
from loadwright.functions.sketches import estimate_distinct_count, distinct_sketch


def aggregate_by_user_state(history: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate rows, payers, amount and row share by state. Unmatched payers form a separate group."""
    # Pre-aggregate by customer so that high-volume customers don't skew the join.
    customer_totals = history.groupBy("customer_id").agg(
        count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    return (
        customer_totals.join(users, col("customer_id") == col("id"), "left")
        .groupBy(col("id").isNotNull().alias("known_user"), "state")
        .agg(
            F.sum("rows").alias("row_count"),
            count("customer_id").alias("payer_count"),
            F.sum("amount").alias("amount_sum"),
        )
        .withColumn(
            "share", safe_divide(col("row_count"), history.agg(count("*")).scalar())
        )
    )


def build_daily_summaries(history: DataFrame) -> DataFrame:
    """Return the row count and distinct-count sketches of payers and payments for each received date."""
    return history.groupBy(col("received_at").cast("date").alias("day")).agg(
        count("*").alias("rows"),
        distinct_sketch(col("customer_id")).alias("payers"),
        distinct_sketch(col("payment_id")).alias("payments"),
    )


def aggregate_by_period(daily_summaries: DataFrame) -> DataFrame:
    """Roll up row counts and approximate distinct payers and payments by day, by week and overall."""
    periods_expr = "stack(3, 'day', day, 'week', trunc(day, 'WEEK'), 'all', date(NULL))"
    return (
        daily_summaries.selectExpr("*", f"{periods_expr} AS (grain, period_start)")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("rows").alias("row_count"),
            estimate_distinct_count(col("payers")).alias("payer_count"),
            estimate_distinct_count(col("payments")).alias("payment_count"),
        )
    )

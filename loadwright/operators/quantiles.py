"""Exact quantiles from value counts, so the scan is fully parallel and no task processes all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from loadwright.operators.numbering import running_totals
from loadwright.workspace import materialize_sized


def compute_quantiles(
    df: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the nearest-rank percentile of ``value`` for each group and ``pct``, ignoring nulls."""
    value_counts = materialize_sized(
        df.filter("value IS NOT NULL").groupBy(*group_cols, "value").count()
    )
    group_sizes = materialize_sized(
        value_counts.groupBy(*group_cols).agg(F.sum("count").alias("size"))
    )
    cumulative_counts = running_totals(
        value_counts, ["value"], {"so_far": col("count")}, within=group_cols
    )
    return (
        cumulative_counts.join(group_sizes, list(group_cols))
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter(
            "greatest((pct * size + 99) DIV 100, 1) BETWEEN so_far - count + 1 AND so_far"
        )
        .select(*group_cols, "pct", "value")
    )

"""Outlier-robust linear regression between the source and target values of a numeric column.

Identical pairs are aggregated into one weighted point, and ``line_search`` runs on all points. A
many-to-many hot key has too many pairs to materialize, so each side is split into equal-weight
buckets ("runs"), and every pair of buckets becomes a point. The best line is then scored exactly
against every pair.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log1p,
    sequence,
    signum,
    when,
)

from loadwright.functions.scalars import is_finite, safe_divide, total
from loadwright.operators.line_search import (
    ABSOLUTE_TOLERANCE,
    RELATIVE_TOLERANCE,
    fit_best_lines,
    is_inlier,
    predicted,
    tolerance,
)
from loadwright.operators.numbering import running_totals
from loadwright.operators.pairing import Pairing, source_and_target_values
from loadwright.operators.shaping import explode_cases, union_by_name
from loadwright.operators.skew import tiled_join
from loadwright.workspace import create_local_df, materialize, materialize_sized

# Buckets per side of a hot key. A line's estimated inlier share is off by at most a few buckets.
RUNS_PER_HOT_KEY = 256


def fit_lines(pairing: Pairing, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_count``, ``slope``, ``intercept`` and ``fit_share`` for each ``column_name``.

    Only pairs where both values are finite are used. A column with none gets a null slope and intercept.
    """
    regular_pairing, hot_pairing = pairing.split()
    cases = {
        name: {
            axis: value.cast("double")
            for axis, value in zip("xy", source_and_target_values(name))
        }
        for name in columns
    }
    points = materialize(
        regular_pairing.pairs_by_column(cases)
        .filter(is_finite(col("x")) & is_finite(col("y")))
        .groupBy("column_name", "x", "y")
        .agg(F.sum("pair_count").alias("weight"))
    )
    hot_values = _HotKeyValues(hot_pairing, columns) if hot_pairing else None
    all_points = (
        union_by_name([points, materialize_sized(hot_values.points())])
        if hot_values
        else points
    )
    lines_df = create_local_df(
        points.sparkSession,
        fit_best_lines(all_points),
        "column_name string, slope double, intercept double",
    )

    # Safe to broadcast: ``lines_df`` has one row per column.
    joined_df = points.join(broadcast(lines_df), "column_name")
    partial_counts = [
        joined_df.select(
            "column_name", "weight", when(is_inlier(), col("weight")).alias("fitting")
        ),
        create_local_df(points.sparkSession, zip(columns), "column_name string"),
        *(
            [hot_values.pair_counts(), hot_values.fitting_pairs(lines_df)]
            if hot_values
            else []
        ),
    ]
    return (
        union_by_name(partial_counts)
        .groupBy("column_name")
        .agg(
            total("weight").alias("pair_count"),
            safe_divide(total("fitting"), total("weight")).alias("fit_share"),
        )
        .join(broadcast(lines_df), "column_name", "left")
        .select("column_name", "pair_count", "slope", "intercept", "fit_share")
    )


class _HotKeyValues:
    """Value counts of many-to-many hot keys, used to weight and count pairs without a full join."""

    def __init__(self, pairing: Pairing, columns: Sequence[str]):
        self.group = [*pairing.keys, "column_name"]
        cases = {name: {"value": col(name).cast("double")} for name in columns}
        value_counts = materialize(
            pairing.stacked(columns)
            .select(*pairing.keys, "from_source", explode_cases("column_name", cases))
            .filter(is_finite(col("value")))
            .groupBy(*self.group, "from_source", "value")
            .agg(count("*").alias("weight"))
        )
        self.values, (self.xs, self.ys) = value_counts, self._sides(value_counts)

    def points(self) -> DataFrame:
        """Return a weighted point per pair of buckets, representing each bucket by its mode.

        There are few hot keys, so their total weights can be broadcast.
        """
        group_cols = [*self.group, "from_source"]
        group_sizes = self.values.groupBy(*group_cols).agg(
            F.sum("weight").alias("size")
        )
        buckets = materialize_sized(
            running_totals(
                self.values, ["value"], {"so_far": col("weight")}, within=group_cols
            )
            .join(broadcast(group_sizes), group_cols)
            .groupBy(
                *group_cols,
                expr(
                    f"floor((so_far - weight / 2) / size * {RUNS_PER_HOT_KEY}) AS run"
                ),
            )
            .agg(
                expr("max(struct(weight, value)).value AS value"),
                F.sum("weight").alias("weight"),
            )
        )
        return self._combine(*self._sides(buckets), self.group).select(
            "column_name", "x", "y", "weight"
        )

    def pair_counts(self) -> DataFrame:
        sides = (self.xs, self.ys)
        x_df, y_df = (
            df.groupBy(*self.group).agg(F.sum("weight").alias("weight")) for df in sides
        )
        return self._combine(x_df, y_df, self.group).select("column_name", "weight")

    def fitting_pairs(self, lines_df: DataFrame) -> DataFrame:
        """Count inlier pairs, joining each source value only to target values near its prediction."""
        y, margin = col("y"), 2 * tolerance(col("y"))
        x_df = (
            self.xs.join(broadcast(lines_df), "column_name")
            .filter(is_finite(predicted()))
            .withColumn("band", _tolerance_bucket(predicted()))
        )
        y_df = self.ys.withColumn(
            "band",
            explode(
                sequence(_tolerance_bucket(y - margin), _tolerance_bucket(y + margin))
            ),
        )
        candidate_pairs = self._combine(x_df, y_df, [*self.group, "band"])
        return candidate_pairs.filter(is_inlier()).selectExpr(
            "column_name", "weight AS fitting"
        )

    def _sides(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (
            df.filter("from_source").selectExpr(*self.group, "value AS x", "weight"),
            df.filter("NOT from_source").selectExpr(
                *self.group, "value AS y", "weight"
            ),
        )

    @staticmethod
    def _combine(
        x_df: DataFrame, y_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        joined_df = tiled_join(
            x_df, y_df.withColumnRenamed("weight", "partners"), join_keys
        )
        return joined_df.withColumn("weight", expr("weight * partners"))


def _tolerance_bucket(value: Column) -> Column:
    """Return the value's bucket index, where each bucket is eight times the local tolerance wide."""
    magnitude = least(F.abs(value), lit(sys.float_info.max))
    tolerance_units = (
        log1p(magnitude * (RELATIVE_TOLERANCE / ABSOLUTE_TOLERANCE))
        / RELATIVE_TOLERANCE
    )
    return floor(signum(value) * tolerance_units / 8)

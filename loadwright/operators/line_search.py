"""RANSAC-style search for the line with the highest inlier weight, using all points at every step.

1. Generate candidate lines from a small weighted sample of points (Fischler and Bolles, 1981).
2. Score each candidate on all points and refit it by least squares on the nearby points.
3. For slopes around the best line's, sweep for the intercept that maximizes the inlier weight.

Each step is one aggregation over all points against a few dozen lines per column. Only those lines
and their aggregates are broadcast or collected.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    log1p,
    row_number,
    struct,
    when,
)

from loadwright.functions.fingerprints import uniform
from loadwright.workspace import create_local_df

# A point is an inlier if its residual is within the sum of these two tolerances.
ABSOLUTE_TOLERANCE = 0.01
RELATIVE_TOLERANCE = 1e-6

SEED_POINTS = 16
MAX_CANDIDATE_LINES = 4
# Successive refits use the points within these multiples of the tolerance.
REFIT_TOLERANCE_MULTIPLIERS = (16, 4, 2)
# Number of slope steps a sweep tries in each direction. The step size shrinks with each pass.
SLOPE_STEPS = 6
SWEEP_PASSES = 3
INTERCEPT_BINS = 2_048


class Line(NamedTuple):
    column_name: str
    slope: float
    intercept: float


def tolerance(y: Column) -> Column:
    return ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(y)


def predicted() -> Column:
    return expr("slope * x + intercept")


def is_inlier(tolerance_multiplier: float = 1) -> Column:
    return F.abs(col("y") - predicted()) <= tolerance_multiplier * tolerance(col("y"))


def fit_best_lines(points: DataFrame) -> list[Line]:
    """Fit one line per ``column_name`` to finite ``x``, ``y`` points weighted by ``weight``."""
    lines = _generate_candidate_lines(points)
    for multiplier in REFIT_TOLERANCE_MULTIPLIERS:
        scores = _score_lines(points, lines, multiplier)
        top_scores = [
            *_top_scores_per_column(scores, lambda row: row.support),
            *_top_scores_per_column(scores, lambda row: row.near),
        ]
        lines = [*map(_line_from_score, top_scores), *map(_refit_line, top_scores)]
    base_scores = _top_scores_per_column(
        _score_lines(points, lines, REFIT_TOLERANCE_MULTIPLIERS[-1]),
        lambda row: (row.near, row.support),
        1,
    )

    # A sweep can only improve a line that has nearby points which are not yet inliers.
    improvable_scores = {
        row.column_name: row for row in base_scores if row.near > row.support
    }
    refined_lines = list(map(_refit_line, improvable_scores.values()))
    for pass_index in range(SWEEP_PASSES if refined_lines else 0):
        refined_lines = _sweep_intercepts(
            points, refined_lines, improvable_scores, (2 / SLOPE_STEPS) ** pass_index
        )
        lines += refined_lines

    best_lines = map(
        _line_from_score,
        _top_scores_per_column(
            _score_lines(points, lines, 1), lambda row: row.support, 1
        ),
    )
    # Break ties in favor of fewer decimal places, e.g. 100 over 99.99999999.
    rounded_lines = [
        Line(name, round(slope, digits) + 0.0, round(intercept, digits) + 0.0)
        for name, slope, intercept in best_lines
        for digits in (*range(10), 400)
    ]
    final_scores = _top_scores_per_column(
        _score_lines(points, rounded_lines, 1),
        lambda row: (row.support, -rounded_lines.index(_line_from_score(row))),
        1,
    )
    return list(map(_line_from_score, final_scores))


def _generate_candidate_lines(points: DataFrame) -> list[Line]:
    priority = log1p(-uniform("column_name", "x", "y")) / col("weight")
    rank = row_number().over(
        Window.partitionBy("column_name").orderBy(priority.desc(), "x", "y")
    )
    sample_df = points.select("column_name", rank.alias("place"), "x", "y").filter(
        col("place") <= SEED_POINTS
    )
    lines = []
    for name, column_points in groupby(
        sorted(sample_df.collect()), lambda point: point.column_name
    ):
        first, *rest = seeds = list(column_points)
        lines.append(Line(name, 0.0, first.y))
        for p1, p2 in [*zip(seeds, rest), *((first, point) for point in rest)]:
            slope = (p2.y - p1.y) / (p2.x - p1.x) if p1.x != p2.x else 0.0
            lines.append(Line(name, slope, p2.y - slope * p2.x))
    return lines


def _score_lines(
    points: DataFrame, lines: Iterable[Line], tolerance_multiplier: float
) -> list[Row]:
    """Score each finite line against all points.

    ``support`` is the inlier weight and ``near`` is the weight within the scaled tolerance. The
    remaining sums are the weighted least-squares moments of those nearby points.
    """
    finite_lines = sorted(
        {line for line in lines if math.isfinite(line.slope + line.intercept)}
    )
    lines_df = create_local_df(
        points.sparkSession,
        finite_lines,
        "column_name string, slope double, intercept double",
    )
    x = col("x")
    residual = col("y") - predicted()
    fit_weight = col("weight") / tolerance(col("y")) ** 2
    sum_terms = {
        "near": col("weight"),
        "pull": fit_weight,
        "x": fit_weight * x,
        "xx": fit_weight * x * x,
    }
    sum_terms |= {"error": fit_weight * residual, "x_error": fit_weight * x * residual}
    scores_df = (
        points.join(broadcast(lines_df), "column_name")
        .groupBy(*Line._fields)
        .agg(
            F.sum(when(is_inlier(), col("weight")).otherwise(0)).alias("support"),
            *(
                F.sum(when(is_inlier(tolerance_multiplier), term).otherwise(0)).alias(
                    name
                )
                for name, term in sum_terms.items()
            ),
        )
    )
    return sorted(scores_df.collect())


def _top_scores_per_column(
    scores: list[Row],
    sort_key: Callable[[Row], object],
    limit: int = MAX_CANDIDATE_LINES,
) -> list[Row]:
    scores_by_column = groupby(scores, lambda row: row.column_name)
    return [
        row
        for _, rows in scores_by_column
        for row in sorted(rows, key=sort_key, reverse=True)[:limit]
    ]


def _line_from_score(score: Row) -> Line:
    return Line(*score[:3])


def _x_mean_and_variance(score: Row) -> tuple[float, float]:
    """Return the weighted mean and variance of x over the points near the line."""
    mean = score.x / (score.pull or 1)
    variance = score.xx / (score.pull or 1) - mean * mean
    return mean, variance if variance > 1e-15 * mean * mean else 0.0


def _refit_line(score: Row) -> Line:
    (mean, variance), total_weight = _x_mean_and_variance(score), score.pull or 1
    slope_delta = (
        (score.x_error - mean * score.error) / total_weight / variance
        if variance
        else 0.0
    )
    return Line(
        score.column_name,
        score.slope + slope_delta,
        score.intercept + score.error / total_weight - slope_delta * mean,
    )


def _generate_slope_variants(line: Line, score: Row, scale: float) -> Iterator[tuple]:
    """Yield lines rotated about the nearby points' mean x, each with its intercept bin width."""
    (mean, variance), typical_tolerance = _x_mean_and_variance(score), math.sqrt(
        score.near / (score.pull or 1)
    )
    max_slope_delta = (
        scale * typical_tolerance / math.sqrt(variance) if variance else 0.0
    )
    for slope_delta in {
        max_slope_delta * step / SLOPE_STEPS
        for step in range(-SLOPE_STEPS, SLOPE_STEPS + 1)
    }:
        bin_width = 4 * scale * typical_tolerance / INTERCEPT_BINS
        yield line.column_name, line.slope + slope_delta, line.intercept - slope_delta * mean, bin_width


def _sweep_intercepts(
    points: DataFrame, lines: list[Line], scores: dict[str, Row], scale: float
) -> list[Line]:
    """Optimize the intercept of each slope variant and return the best line per column.

    Each point is an inlier over an interval of intercepts. The sweep adds the point's weight at
    the start of that interval and subtracts it at the end.
    """
    variants = [
        row
        for line in lines
        for row in _generate_slope_variants(line, scores[line.column_name], scale)
    ]
    variants_df = create_local_df(
        points.sparkSession,
        {row for row in variants if math.isfinite(sum(row[1:]))},
        "column_name string, slope double, intercept double, cell double",
    )
    residual = col("y") - predicted()
    margin = tolerance(col("y"))

    def build_event(offset: Column, sign: int) -> Column:
        bin_offset = least(
            greatest(offset / col("cell"), lit(-INTERCEPT_BINS)), lit(INTERCEPT_BINS)
        )
        return struct(
            ceil(bin_offset).alias("place"), (sign * col("weight")).alias("change")
        )

    sweep_window = Window.partitionBy(*variants_df.columns).orderBy("place")
    midpoint = (
        col("place") + coalesce(lead("place").over(sweep_window) - 1, col("place"))
    ) / 2
    support_df = (
        points.join(broadcast(variants_df), "column_name")
        .select(
            *variants_df.columns,
            inline(
                array(
                    build_event(residual - margin, 1),
                    build_event(residual + margin, -1),
                )
            ),
        )
        .groupBy(*variants_df.columns, "place")
        .agg(F.sum("change").alias("change"))
        .select(
            "column_name",
            F.sum("change").over(sweep_window).alias("support"),
            "slope",
            (col("intercept") + midpoint * col("cell")).alias("intercept"),
        )
    )
    best_df = support_df.groupBy("column_name").agg(
        expr("max(struct(support, slope, intercept))")
    )
    return [Line(name, line.slope, line.intercept) for name, line in best_df.collect()]

import math
import random

import pytest

from loadwright.operators.line_fit import fit_lines
from loadwright.operators.pairing import Pairing

SCHEMA = "id bigint, value double"


def fit(frame, source_rows, target_rows):
    """Fit a line, verify its pair count and fit share against a brute-force join, and return it."""
    (line,) = fit_lines(
        Pairing(frame(SCHEMA, *source_rows), frame(SCHEMA, *target_rows)), ["value"]
    ).collect()
    pairs = [
        (x, y)
        for source_key, x in source_rows
        for target_key, y in target_rows
        if source_key == target_key
        and None not in (source_key, x, y)
        and math.isfinite(x + y)
    ]
    inlier_mask = [
        abs(y - (line.slope * x + line.intercept)) <= 0.01 + abs(y) / 1e6
        for x, y in pairs
    ]
    assert (line.pair_count, line.fit_share) == (
        len(pairs),
        pytest.approx(sum(inlier_mask) / len(pairs)),
    )
    return line


def test_fits_rounded_linear_transform_despite_outliers(frame):
    rng = random.Random(0)
    source_rows = [(key, rng.uniform(-500, 5_000)) for key in range(1_500)]
    target_rows = [
        (key, round(1.37 * x - 32, 2) if key % 4 else x * 1e6) for key, x in source_rows
    ]
    invalid_rows = [(None, 1.0), (-1, None), (-2, math.nan), (-3, math.inf)]
    line = fit(frame, source_rows + invalid_rows, target_rows + invalid_rows)
    assert line.fit_share == pytest.approx(0.75)
    assert (line.slope, line.intercept) == pytest.approx((1.37, -32), abs=0.005)


def test_fits_line_when_most_points_are_identical(frame):
    source_rows = [(key, 0.0 if key % 25 else float(key)) for key in range(1_000)]
    assert fit(frame, source_rows, [(key, 5 - 2 * x) for key, x in source_rows])[
        2:
    ] == (-2, 5, 1)


def test_hot_key_pairs_contribute_to_fit_without_being_materialized(frame, touchy_skew):
    unique_key_rows = [(key, float(key)) for key in range(1, 200)]
    source_rows = unique_key_rows + [(0, float(x)) for x in range(500)]
    target_rows = unique_key_rows + [
        (0, 1e6 + y / 1_000 if y % 5 else float(y)) for y in range(500)
    ]
    assert fit(frame, source_rows, target_rows).fit_share == pytest.approx(
        0.8, abs=0.02
    )


@pytest.mark.parametrize("slope", [1, -2.5])
def test_fits_line_between_two_offset_groups(frame, slope):
    source_rows = [(key, float(key)) for key in range(1_000)]
    target_rows = [(key, slope * x + 0.019 * (key % 5 == 0)) for key, x in source_rows]
    assert fit(frame, source_rows, target_rows).fit_share >= 0.98

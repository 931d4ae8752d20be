"""Check whether sign flips explain the mismatches in an integer column."""

from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    signum,
    struct,
    when,
)

from loadwright.functions.scalars import (
    WIDE_INTEGER_TYPE,
    first_matching_label,
    sign_flip_residual,
    total,
)
from loadwright.operators.numbering import running_totals
from loadwright.operators.pairing import (
    Pairing,
    source_and_target_values,
    row_counts_per_side,
)
from loadwright.operators.shaping import union_by_name

_SIGNS = {"minus": -1, "zero": 0, "plus": 1}


def summarize_sign_patterns(pairing: Pairing, column: str) -> DataFrame:
    """Count the pairs for each ``pattern`` and sum their signed and absolute residuals.

    The patterns are 'unknown' (either value is null), 'equal', 'flipped', 'flipped_and_changed'
    (opposite signs, different magnitudes) and 'changed'. The first two have no residual.
    """
    regular_pairing, skewed_pairing = pairing.split()
    partial_dfs = [_sign_patterns_from_pairs(regular_pairing, column)]
    if skewed_pairing:
        partial_dfs.append(_sign_patterns_from_running_totals(skewed_pairing, column))
    residual = when(~col("pattern").isin("unknown", "equal"), col("residual"))
    return (
        union_by_name(partial_dfs)
        .filter("pair_count > 0")
        .groupBy("pattern")
        .agg(
            F.sum("pair_count").alias("pair_count"),
            F.sum(residual).cast("bigint").alias("residual_sum"),
            F.sum(F.abs(residual)).cast("bigint").alias("residual_abs_sum"),
        )
    )


def compute_sign_residual(pairing: Pairing, column: str) -> DataFrame:
    """Return a single row with the residual sum (null if no pairs differ) and count of mismatched pairs.

    Pairs are never materialized: each value is weighted by its number of matching rows on the
    other side, then the equal pairs are subtracted.
    """

    def aggregate_residuals(df: DataFrame) -> DataFrame:
        non_null_df = df.filter(pairing.has_key() & col(column).isNotNull())
        return (
            non_null_df.groupBy(
                *pairing.keys, col(column).cast(WIDE_INTEGER_TYPE).alias("value")
            )
            .agg(*row_counts_per_side())
            .groupBy(*pairing.keys)
            .agg(
                expr(
                    "sum(in_source) * sum(in_target) - sum(in_source * in_target) AS pairs"
                ),
                expr(
                    """sum(value * in_source) * sum(in_target) + sum(value * in_target) * sum(in_source)
                       - 2 * sum(value * in_source * in_target) AS residual"""
                ),
            )
        )

    mismatched_df = pairing.per_key([column], aggregate_residuals).filter("pairs > 0")
    return mismatched_df.agg(
        F.sum("residual").cast("bigint").alias("residual_sum"),
        total("pairs").alias("pair_count"),
    )


def _sign_patterns_from_pairs(pairing: Pairing, column: str) -> DataFrame:
    source, target = (
        value.cast(WIDE_INTEGER_TYPE) for value in source_and_target_values(column)
    )
    residual = sign_flip_residual(source, target)
    pattern = first_matching_label(
        {
            "unknown": residual.isNull(),
            "equal": source == target,
            "flipped": residual == 0,
            "flipped_and_changed": signum(source) * signum(target) < 0,
        },
        otherwise="changed",
    )
    return pairing.pairs([column]).select(
        pattern.alias("pattern"),
        "pair_count",
        (residual * col("pair_count")).alias("residual"),
    )


def _sign_patterns_from_running_totals(pairing: Pairing, column: str) -> DataFrame:
    """Compute pattern counts and residuals from running totals, without materializing pairs.

    Each key's values are ordered by magnitude. Pairing a value with all of the other side's
    smaller-magnitude values of a given sign yields one pattern and residuals of one sign, so a
    running count and a running sum summarize those pairs. Pairs of equal magnitude and pairs
    with a null are counted separately.
    """
    value = col(column).cast(WIDE_INTEGER_TYPE)
    side_filters = {"source": col("from_source"), "target": ~col("from_source")}
    sign_filters = {name: signum(value) == sign for name, sign in _SIGNS.items()}
    sign_filters["null"] = value.isNull()
    predicates = {
        f"{side}_{sign_name}": side_filters[side] & sign_filters[sign_name]
        for side in side_filters
        for sign_name in sign_filters
    }
    magnitude_counts_df = (
        pairing.stacked([column])
        .groupBy(*pairing.keys, F.abs(value).alias("size"))
        .agg(
            *(count_if(predicate).alias(name) for name, predicate in predicates.items())
        )
    )
    magnitude = coalesce("size", lit(0))
    measures = {f"{name}_count": col(name) for name in predicates}
    measures |= {f"{name}_sizes": col(name) * magnitude for name in predicates}
    # A null magnitude sorts first, so nulls count as smaller than every value.
    running_totals_df = running_totals(
        magnitude_counts_df, ["size"], measures, within=pairing.keys
    )

    def build_pattern_struct(
        pattern: str, pair_count: Column, residual: Column
    ) -> Column:
        return struct(
            lit(pattern).alias("pattern"),
            pair_count.alias("pair_count"),
            residual.cast(WIDE_INTEGER_TYPE).alias("residual"),
        )

    pattern_structs = []
    for sign_name, other_sign_name in product(sign_filters, repeat=2):
        sign, other_sign = _SIGNS.get(sign_name, 0), _SIGNS.get(other_sign_name, 0)
        if "null" in (sign_name, other_sign_name):
            same_abs_pattern = different_abs_pattern = "unknown"
        elif sign * other_sign < 0:
            same_abs_pattern = "flipped"
            different_abs_pattern = "flipped_and_changed"
        else:
            same_abs_pattern = "equal"
            different_abs_pattern = "changed"
        pattern_structs.append(
            build_pattern_struct(
                same_abs_pattern,
                expr(f"source_{sign_name} * target_{other_sign_name}"),
                lit(0),
            )
        )
        for side, other_side in permutations(side_filters):
            row_count = col(f"{side}_{sign_name}")
            other_col = f"{other_side}_{other_sign_name}"
            smaller_count = col(f"{other_col}_count") - col(other_col)
            smaller_abs_sum = col(f"{other_col}_sizes") - col(other_col) * magnitude
            residual = row_count * (
                magnitude * smaller_count * sign + smaller_abs_sum * other_sign
            )
            pattern_structs.append(
                build_pattern_struct(
                    different_abs_pattern, row_count * smaller_count, residual
                )
            )
    return running_totals_df.select(inline(array(*pattern_structs)))

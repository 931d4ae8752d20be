"""Source-to-target reconciliation checks that work for any join key and any columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, lower, struct, when

from loadwright.functions.scalars import (
    first_matching_label,
    differs_or_null,
    safe_divide,
    total,
)
from loadwright.operators.pairing import (
    Pairing,
    source_and_target_values,
    row_counts_per_side,
)
from loadwright.operators.shaping import explode_cases, union_by_name
from loadwright.operators.skew import salted_lookup_join, repeat_rows, tiled_join
from loadwright.workspace import create_local_df, materialize

COMPARISON_METRICS = (
    "missing_rows",
    "both_null",
    "source_null",
    "target_null",
    "equal_count",
    "different_count",
)


def factor(column: str, digits: int = 6) -> Column:
    """Return the target/source ratio, rounded half up so floating-point error adds no spurious factors."""
    source, target = source_and_target_values(column)
    # Division can leave an exact half a few ULPs too low. Above 1e8, a ULP is too large to add safely.
    quotient = safe_divide(target, source)
    return F.round(
        when(F.abs(quotient) < 1e8, quotient * (1 + 2**-51)).otherwise(quotient), digits
    )


def relation(column: str) -> Column:
    """Classify a matched pair or an unmatched source row as one of the ``COMPARISON_METRICS``."""
    source, target = source_and_target_values(column)
    return first_matching_label(
        {
            "missing_rows": ~col("is_paired"),
            "both_null": source.isNull() & target.isNull(),
            "source_null": source.isNull(),
            "target_null": target.isNull(),
            "equal_count": source == target,
        },
        otherwise="different_count",
    )


def explode_pairs(pairs_df: DataFrame) -> DataFrame:
    """Expand each aggregated pair into ``pair_count`` rows."""
    return repeat_rows(pairs_df, "pair_count").drop("copy_no")


def left_join_pairs(pairing: Pairing, columns: Sequence[str]) -> DataFrame:
    """Return the left join of source and target, with their values side by side."""
    return explode_pairs(pairing.pairs(columns, keep_missing=True))


def inner_join_pairs(pairing: Pairing, columns: Sequence[str]) -> DataFrame:
    """Return the inner join of source and target, with their values side by side."""
    left_df, right_df = (
        df.select(
            *pairing.keys, *(col(name).alias(f"{side}_{name}") for name in columns)
        )
        for side, df in (("source", pairing.source), ("target", pairing.target))
    )
    return tiled_join(left_df, right_df, pairing.keys, pairing.busy)


def recode_join(
    pairing: Pairing,
    column: str,
    code_map: Mapping[str, str],
    default: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the pairs whose source code equals the recoded target value.

    ``code_map`` maps lowercase target values to codes. Unmapped values and nulls map to ``default``.
    """
    lowercased = lower(column)
    recoded = coalesce(
        *(when(lowercased == key, code) for key, code in code_map.items()), lit(default)
    )
    left_df, right_df = (
        df.select(
            *pairing.keys,
            code.alias("_code"),
            *(col(name).alias(f"{side}_{name}") for name in (column, *carry)),
        )
        for side, df, code in (
            ("source", pairing.source, col(column)),
            ("target", pairing.target, recoded),
        )
    )
    return tiled_join(left_df, right_df, [*pairing.keys, "_code"], pairing.busy).drop(
        "_code"
    )


def filter_mismatches(pairs_df: DataFrame, column: str) -> DataFrame:
    """Keep the pairs whose values differ or where either value is null."""
    return pairs_df.filter(differs_or_null(*source_and_target_values(column)))


def missing_count(pairing: Pairing) -> DataFrame:
    """Return a single row with the number of source rows missing from the target."""
    return compute_key_stats(pairing, []).agg(
        total(when(col("pair_count") == 0, col("source_rows"))).alias("missing_rows")
    )


def find_category_mismatches(pairing: Pairing, column: str) -> DataFrame:
    """Return each source ``category`` with at least one missing, mismatched or null comparison.

    A row passes only if every target row for its key has the same value as it does, so the
    pairs never need to be materialized.
    """
    value = col(column)
    is_constant = (count(value) == count("*")) & (F.min(value) == F.max(value))
    lookup_df = pairing.target.groupBy(*pairing.keys).agg(
        when(is_constant, F.min(value)).alias("_sole")
    )
    joined_df = salted_lookup_join(
        pairing.source.select(*pairing.keys, column),
        lookup_df,
        pairing.keys,
        "left",
        pairing.busy[0],
    )
    return (
        joined_df.filter(differs_or_null(value, col("_sole")))
        .select(value.alias("category"))
        .distinct()
    )


def null_count(pairing: Pairing, column: str) -> DataFrame:
    """Return a single row counting missing rows and pairs with a null; null if the source is empty."""
    has_rows = sum(map(col, COMPARISON_METRICS), lit(0)) > 0
    summary_df = column_summary(pairing, [column])
    return summary_df.select(when(has_rows, col("reported_nulls")).alias("null_count"))


def compute_scale_factors(pairing: Pairing, column: str) -> DataFrame:
    """Return each distinct ``factor`` with its pair count, share of all pairs and key range."""
    key = pairing.keys[0]
    factors_df = materialize(
        pairing.pairs([column])
        .groupBy(factor(column).alias("factor"))
        .agg(
            F.sum("pair_count").alias("pair_count"),
            F.min(key).alias(f"min_{key}"),
            F.max(key).alias(f"max_{key}"),
        )
    )
    share = safe_divide(col("pair_count"), factors_df.agg(F.sum("pair_count")).scalar())
    return factors_df.select(
        "factor", "pair_count", share.alias("share"), f"min_{key}", f"max_{key}"
    )


def compute_key_stats(pairing: Pairing, columns: Sequence[str]) -> DataFrame:
    """Count the rows, versions, pairs and pairs equal in all ``columns`` for each key in either table.

    Pair counts are products of row counts, so the pairs are never materialized.
    """

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*pairing.keys, *columns)
            .agg(*row_counts_per_side())
            .groupBy(*pairing.keys)
            .agg(
                F.sum("in_source").alias("source_rows"),
                F.sum("in_target").alias("target_rows"),
                expr("count_if(in_source > 0) AS source_versions"),
                expr("count_if(in_target > 0) AS target_versions"),
                F.sum(zero_if_null_key(expr("in_source * in_target"))).alias(
                    "equal_pairs"
                ),
            )
        )

    def zero_if_null_key(pair_count: Column) -> Column:
        return when(pairing.has_key(), pair_count).otherwise(0)

    key_stats_df = pairing.per_key(columns, aggregate_counts)
    return key_stats_df.withColumn(
        "pair_count", zero_if_null_key(expr("source_rows * target_rows"))
    )


def column_summary(pairing: Pairing, columns: Sequence[str]) -> DataFrame:
    """Compute the ``COMPARISON_METRICS`` for each column."""
    regular_pairing, skewed_pairing = pairing.split()
    cases = {column: {"relation": relation(column)} for column in columns}
    partial_dfs = [
        regular_pairing.pairs_by_column(cases, keep_missing=True).drop(
            *pairing.keys, "is_paired"
        ),
        create_local_df(
            pairing.source.sparkSession, zip(columns), "column_name string"
        ),
    ]
    if skewed_pairing:
        partial_dfs += [
            _comparison_metrics_from_counts(skewed_pairing, column)
            for column in columns
        ]
    metric_aggs = (
        total(when(col("relation") == name, col("pair_count"))).alias(name)
        for name in COMPARISON_METRICS
    )
    return (
        union_by_name(partial_dfs)
        .groupBy("column_name")
        .agg(*metric_aggs)
        .selectExpr(
            "*",
            "missing_rows + both_null + source_null + target_null AS reported_nulls",
        )
    )


def compute_category_mapping(pairing: Pairing, columns: Sequence[str]) -> DataFrame:
    """Map source values to target values for the string ``columns``.

    ``in_target`` flags whether the source value appears anywhere in the target column.
    """
    cases = {
        name: dict(
            zip(("source_value", "target_value"), source_and_target_values(name))
        )
        for name in columns
    }
    mapping_df = materialize(
        pairing.pairs_by_column(cases, keep_missing=True)
        .groupBy("column_name", "source_value", "is_paired", "target_value")
        .agg(F.sum("pair_count").alias("row_count"))
    )
    target_values_df = pairing.target.select(
        explode_cases(
            "column_name", {name: {"source_value": col(name)} for name in columns}
        )
    )
    # Wrap the join key in a struct to make the join null-safe.
    category = struct("column_name", "source_value")
    category_totals_df = (
        union_by_name([mapping_df, target_values_df.filter("source_value IS NOT NULL")])
        .groupBy(category.alias("category"))
        .agg(
            F.sum("row_count").alias("rows"),
            expr("bool_or(row_count IS NULL) AS in_target"),
        )
    )
    joined_df = salted_lookup_join(
        mapping_df.withColumn("category", category),
        category_totals_df,
        ["category"],
        "inner",
    )
    return joined_df.selectExpr(
        *mapping_df.columns, "row_count / rows AS share", "in_target"
    )


def _comparison_metrics_from_counts(skewed_pairing: Pairing, column: str) -> DataFrame:
    """Compute one column's ``COMPARISON_METRICS`` from row counts alone, in linear time."""
    grouped_by_value = skewed_pairing.stacked([column]).groupBy(
        *skewed_pairing.keys, col(column).alias("value")
    )
    counts_df = (
        grouped_by_value.agg(*row_counts_per_side())
        .groupBy(*skewed_pairing.keys)
        .agg(
            expr("sum(if(value IS NULL, in_source, 0)) AS source_nulls"),
            expr("sum(if(value IS NULL, in_target, 0)) AS target_nulls"),
            expr("sum(if(value IS NULL, 0, in_source)) AS source_known"),
            expr("sum(if(value IS NULL, 0, in_target)) AS target_known"),
            expr("sum(if(value IS NULL, 0, in_source * in_target)) AS equal_count"),
        )
        .selectExpr(
            "if(target_nulls + target_known = 0, source_nulls + source_known, 0) AS missing_rows",
            "source_nulls * target_nulls AS both_null",
            "source_nulls * target_known AS source_null",
            "source_known * target_nulls AS target_null",
            "equal_count",
            "source_known * target_known - equal_count AS different_count",
        )
    )
    metrics_df = counts_df.unpivot(
        [], list(COMPARISON_METRICS), "relation", "pair_count"
    )
    return metrics_df.withColumn("column_name", lit(column))

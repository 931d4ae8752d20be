"""Table comparisons that need no reliable join key: totals, distributions and fingerprints."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import IntegralType

from loadwright.functions.fingerprints import digest, multiset_fingerprint
from loadwright.functions.scalars import WIDE_INTEGER_TYPE, quoted, safe_divide, total
from loadwright.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_group,
)
from loadwright.operators.numbering import running_totals
from loadwright.operators.quantiles import compute_quantiles
from loadwright.operators.shaping import explode_cases, union_by_name
from loadwright.workspace import create_local_df

SIDES = ("source", "target")


def compute_control_totals(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute exact counts, min, max and sum for each side and numeric column."""
    value, frequency = col("value"), col("copies")
    value_counts = (
        _unpivot_numeric_columns(source, target, columns)
        .groupBy("side", "column_name", "value", "remainder")
        .agg(count("*").alias("copies"))
    )
    all_groups_df = create_local_df(
        source.sparkSession, product(SIDES, columns), "side string, column_name string"
    )
    return (
        union_by_name([value_counts, all_groups_df])
        .groupBy("side", "column_name")
        .agg(
            total(frequency).alias("row_count"),
            total(when(value.isNull(), frequency)).alias("null_count"),
            total(when(value == 0, frequency)).alias("zero_count"),
            total(when(value < 0, frequency)).alias("negative_count"),
            count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(value * frequency).alias("sum_value"),
        )
    )


def compute_ks_distance(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each numeric column's exact Kolmogorov-Smirnov distance and the value where it occurs."""
    values_df = _unpivot_numeric_columns(source, target, columns).filter(
        "value IS NOT NULL"
    )
    count_exprs = [
        count_if(col("side") == side).alias(f"{side}_count") for side in SIDES
    ]
    cumulative_counts = running_totals(
        values_df.groupBy("column_name", "value", "remainder").agg(*count_exprs),
        order=["value", "remainder"],
        amounts={f"{side}_so_far": col(f"{side}_count") for side in SIDES},
        within=["column_name"],
    ).drop("source_count", "target_count")
    all_columns_df = create_local_df(
        source.sparkSession, zip(columns), "column_name string"
    )
    total_counts = (
        union_by_name([values_df, all_columns_df])
        .groupBy("column_name")
        .agg(*count_exprs)
    )

    # Compare the CDFs over a common denominator so that ties are exact.
    source_count, target_count = (
        col(f"{side}_count").cast(WIDE_INTEGER_TYPE) for side in SIDES
    )
    gap = F.abs(
        col("source_so_far") * target_count - col("target_so_far") * source_count
    )
    gap_sort_key = when(gap.isNotNull(), struct((-gap).alias("negative_gap"), "value"))
    max_gap = safe_divide(-col("widest.negative_gap"), source_count * target_count)
    return (
        union_by_name([cumulative_counts, all_columns_df])
        .join(
            broadcast(total_counts), "column_name"
        )  # Safe to broadcast: one row per column
        .groupBy("column_name", "source_count", "target_count")
        .agg(F.min(gap_sort_key).alias("widest"))
        .withColumn("max_gap", max_gap)
        .withColumn("gap_at", when(col("max_gap").isNotNull(), col("widest.value")))
        .drop("widest")
    )


def compare_quantiles(
    source: DataFrame,
    target: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute source and target percentiles of each numeric column, scanning each table once."""
    quantiles_df = compute_quantiles(
        _unpivot_numeric_columns(source, target, columns),
        ["side", "column_name"],
        percentiles,
    )
    all_groups_df = create_local_df(
        source.sparkSession,
        product(columns, percentiles),
        "column_name string, pct int",
    )
    pivot_exprs = (
        F.max(when(col("side") == side, col("value"))).alias(f"{side}_value")
        for side in SIDES
    )
    return (
        union_by_name([quantiles_df, all_groups_df])
        .groupBy("column_name", "pct")
        .agg(*pivot_exprs)
    )


def compare_distinct_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Estimate each column's distinct count in the source, the target and their union."""
    # Union first to coerce each column to a common type, so that 1 and 1.0 have the same hash.
    sides = zip(SIDES, (source, target))
    sketches = (
        union_by_name(df.withColumn("_side", lit(side)) for side, df in sides)
        .withColumn("_group", merge_group())
        .groupBy("_side", "_group")
        .agg(*(distinct_sketch(col(name)).alias(name) for name in source.columns))
        .unpivot("_side", source.columns, "column_name", "sketch")
    )
    all_columns_df = create_local_df(
        source.sparkSession, zip(source.columns), "column_name string"
    )
    sketch_exprs = {side: when(col("_side") == side, col("sketch")) for side in SIDES}
    sketch_exprs["union"] = col("sketch")
    return (
        union_by_name([sketches, all_columns_df])
        .groupBy("column_name")
        .agg(
            *(
                estimate_distinct_count(sketch_exprs[name]).alias(f"{name}_distinct")
                for name in sketch_exprs
            )
        )
    )


def compute_block_fingerprints(
    df: DataFrame, key: str, columns: Sequence[str], block_size: int
) -> DataFrame:
    """Compute ``row_count`` and ``fingerprint`` per block of integer keys; null keys share a block."""
    block_no = expr(
        f"{quoted(key)} DIV {block_size} - if({quoted(key)} % {block_size} < 0, 1, 0)"
    )
    hashed_df = df.select(
        block_no.alias("block_no"),
        digest(to_json(struct(key, *columns))).alias("digest"),
    )
    return hashed_df.groupBy("block_no").agg(
        count("*").alias("row_count"),
        multiset_fingerprint(col("digest")).alias("fingerprint"),
    )


def compare_fingerprints(
    source_blocks: DataFrame, target_blocks: DataFrame
) -> DataFrame:
    """Full outer join two ``compute_block_fingerprints`` results and flag the matching blocks."""
    left, right = (
        blocks.selectExpr(
            "struct(block_no) AS block",
            f"row_count AS {side}_rows",
            f"fingerprint AS {side}_fingerprint",
        )
        for side, blocks in zip(SIDES, (source_blocks, target_blocks))
    )
    return left.join(right, "block", "full").selectExpr(
        "block.block_no",
        "coalesce(source_rows, 0) AS source_rows",
        "coalesce(target_rows, 0) AS target_rows",
        "source_fingerprint <=> target_fingerprint AS is_same",
        "source_fingerprint",
        "target_fingerprint",
    )


def _unpivot_numeric_columns(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per side, input row and column.

    ``remainder`` is the rounding error from casting a large integer to double.
    """

    def build_value_fields(df: DataFrame, name: str) -> dict[str, Column]:
        exact_value = col(name)
        value = col(name).cast("double")
        remainder = lit(0)
        if isinstance(df.schema[name].dataType, IntegralType):
            remainder = exact_value - value.cast("bigint")
        return {"value": value, "remainder": remainder.cast("int")}

    return union_by_name(
        df.select(
            lit(side).alias("side"),
            explode_cases(
                "column_name", {name: build_value_fields(df, name) for name in columns}
            ),
        )
        for side, df in zip(SIDES, (source, target))
    )

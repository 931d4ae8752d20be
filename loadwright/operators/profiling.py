"""Column profiling: exact statistics, and approximate frequent values in bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length

from loadwright.functions.scalars import folded, quoted, total
from loadwright.functions.sketches import merge_group
from loadwright.operators.shaping import union_by_name
from loadwright.workspace import create_local_df

# A frequent-items sketch of this size overcounts by less than 0.1% of the rows.
_MAX_TRACKED_VALUES = 3_000
_SKETCH_ERROR = 0.001


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column as a string: null, blank and distinct counts, max length and mode.

    ``folded_count`` is the distinct count ignoring case and leading or trailing spaces, so
    ``distinct_count - folded_count`` is the number of spelling variants.
    """
    string_df = df.selectExpr(
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in df.columns)
    )
    normalized_value_stats = (
        string_df.unpivot([], list(map(quoted, df.columns)), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("copies"))
        .groupBy("column_name", folded("value").alias("folded"))
        .agg(
            F.sum("copies").alias("copies"),
            count("value").alias("variants"),
            F.max(length("value")).alias("longest"),
            expr("min(if(value IS NULL, NULL, struct(-copies AS rank, value))) AS top"),
        )
    )
    all_columns_df = create_local_df(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    return (
        union_by_name([normalized_value_stats, all_columns_df])
        .groupBy("column_name")
        .agg(
            total(expr("if(folded IS NULL, copies, 0)")).alias("null_count"),
            total(expr("if(folded = '', copies, 0)")).alias("blank_count"),
            total("variants").alias("distinct_count"),
            count("folded").alias("folded_count"),
            F.max("longest").alias("max_length"),
            expr("min(top).value AS top_value"),
            expr("coalesce(-min(top).rank, 0) AS top_count"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the non-null values of string ``columns`` that occur in at least ``min_share`` of the rows.

    Uses a single scan, with memory independent of cardinality. There are no false negatives, but
    ``row_count`` may be off by up to 0.1% of the total row count.
    """
    if min_share <= 2 * _SKETCH_ERROR:
        raise ValueError(f"min_share must be above {2 * _SKETCH_ERROR}")
    cutoff = min_share - _SKETCH_ERROR
    # Upper bound on the number of values that can pass the cutoff, plus one slot for null.
    top_k = int(1 / (cutoff - _SKETCH_ERROR)) + 1
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .withColumn("merge_group", merge_group())
        .groupBy("column_name", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES}) AS sketch"),
            count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES}) AS sketch"),
            F.sum("rows").alias("rows"),
        )
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {min(top_k, _MAX_TRACKED_VALUES)}))",
        )
        .selectExpr(
            "column_name",
            "item AS value",
            "count AS row_count",
            "count / rows AS share",
        )
        .filter(f"value IS NOT NULL AND share >= {cutoff}")
    )

"""Running totals and consecutive row numbers for windows too large for a single task.

Sorted rows are split into chunks of bounded size, so a large group spans many tasks. Each chunk is
processed independently and then offset by the totals of the preceding chunks (one row per chunk).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from loadwright.workspace import materialize, materialize_sized

ROWS_PER_PIECE = 65_536


def running_totals(
    rows: DataFrame,
    order: Sequence[str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each non-null amount.

    Totals restart for each ``within`` group. ``order`` must be unique within a group.
    """
    chunked_df = _split_into_chunks(rows, order, within).drop("_place")
    offsets_df = chunked_df.groupBy("_piece").agg(
        struct(
            *(
                _sum_preceding_chunks(amounts[name], within).alias(name)
                for name in amounts
            )
        ).alias("_before")
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col("_before")[name] + F.sum(amounts[name]).over(running_window)
        for name in amounts
    }
    return (
        chunked_df.join(offsets_df, "_piece")
        .withColumns(totals)
        .drop("_piece", "_before")
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[str], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows 1..N without gaps by ``order``, restarting for each ``within`` group.

    Row IDs within a chunk are already consecutive, so the rows are only shuffled for the sort.
    """
    chunked_df = _split_into_chunks(rows, order, within)
    offset = _sum_preceding_chunks(lit(1), within) + 1 - F.min("_place")
    offsets_df = materialize_sized(
        chunked_df.groupBy("_piece").agg(offset.alias("_shift"))
    )
    numbered_df = chunked_df.join(offsets_df, "_piece").withColumn(
        name, expr("_place + _shift")
    )
    return numbered_df.drop("_piece", "_place", "_shift")


def _split_into_chunks(
    rows: DataFrame, order: Sequence[str], within: Sequence[str]
) -> DataFrame:
    # A sort samples its partition boundaries, so materialize it to keep the row IDs stable.
    sorted_df = materialize(
        rows.orderBy(*within, *order).withColumn(
            "_place", monotonically_increasing_id()
        )
    )
    return sorted_df.withColumn(
        "_piece", struct(*within, expr(f"_place DIV {ROWS_PER_PIECE} AS _number"))
    )


def _sum_preceding_chunks(amount: Column, within: Sequence[str]) -> Column:
    """Sum ``amount`` over the preceding chunks of the same group. Use inside ``groupBy("_piece").agg``."""
    preceding_window = (
        Window.partitionBy(*(f"_piece.{name}" for name in within))
        .orderBy("_piece._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(F.sum(amount)).over(preceding_window), lit(0))

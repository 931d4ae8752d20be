"""Projections, filters and reshaping."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    inline,
    lit,
    posexplode_outer,
    struct,
)
from pyspark.sql.types import StructType

from loadwright.functions.dates import route
from loadwright.functions.scalars import quoted


def flatten(df: DataFrame, struct_col: str, paths: Mapping[str, str]) -> DataFrame:
    """Flatten a struct column into one column per dotted path. A null parent yields null fields."""
    passthrough_cols = [quoted(name) for name in df.columns if name != struct_col]
    field_exprs = (
        f"{'.'.join(map(quoted, [struct_col, *path.split('.')]))} AS {quoted(name)}"
        for name, path in paths.items()
    )
    return df.selectExpr(*passthrough_cols, *field_exprs)


def explode_with_position(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode an array column into one row per element, with its 1-based position."""
    # With a non-outer posexplode, Spark infers a filter on the array, which parses a parsed array twice.
    exploded_df = df.select(
        "*", posexplode_outer(array_col).alias(position_col, element_col)
    ).drop(array_col)
    return exploded_df.filter(col(position_col).isNotNull()).withColumn(
        position_col, col(position_col) + 1
    )


def with_column_no_pushdown(
    df: DataFrame, name: str, expensive_expr: Column
) -> DataFrame:
    """Add a column while preventing predicate pushdown from inlining its expression into filters."""
    return df.withColumn(name, explode_outer(array(expensive_expr)))


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lowercase the column names. Raise ``ValueError`` on empty or duplicate names."""
    names = [name.strip().lower() for name in df.columns]
    if "" in names or len(set(names)) < len(names):
        raise ValueError(f"cleaned column names are empty or collide: {names}")
    return df.toDF(*names)


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null or empty. Whitespace-only keys are kept."""
    return df.filter(col(key) != "")


def route_by_weekday(df: DataFrame, timestamp: Column | str) -> DataFrame:
    """Add a ``route`` column: the table on business days, the archive on weekends."""
    return df.withColumn("route", route(timestamp))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, treating nulls as equal."""
    return df.select(*columns).distinct()


def preview(df: DataFrame, limit: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by`` without a full sort."""
    return df.orderBy(*order_by).limit(limit)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Nulls sort lowest.

    ``aggregates`` are computed over all rows of a key and added as columns, replacing any with
    the same name. Uses an aggregation instead of a window, so each task shuffles one row per key.
    """
    payload_cols = [
        name for name in df.columns if name not in {*keys, *order_by, *aggregates}
    ]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *payload_cols)).alias("_row"), *extra_aggs
    )
    output_cols = dict.fromkeys([*df.columns, *aggregates])
    return latest_df.selectExpr(
        *(
            quoted(name) if name in {*keys, *aggregates} else f"_row.{quoted(name)}"
            for name in output_cols
        )
    )


def explode_cases(label_col: str, cases: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator that emits one row per case: its name in ``label_col``, then its columns."""
    return inline(
        array(
            *(
                struct(
                    lit(case).alias(label_col),
                    *(value.alias(name) for name, value in columns.items()),
                )
                for case, columns in cases.items()
            )
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

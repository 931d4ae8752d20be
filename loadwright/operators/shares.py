"""Population shares by predicate and by column value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    map_concat,
    map_from_arrays,
    when,
)

from loadwright.functions.scalars import label, safe_divide, total
from loadwright.operators.shaping import explode_cases
from loadwright.workspace import create_local_df

# The ``kind`` of the row holding the total count, which is the denominator of every share.
POPULATION = "population"


def population_count(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with the count of non-null keys in ``total``."""
    return df.agg(count(key).alias("total"))


def add_population_total(
    df: DataFrame, population_df: DataFrame, key: str
) -> DataFrame:
    """Add the population size as a ``total`` column, using a scalar subquery."""
    return df.withColumn("total", population_count(population_df, key).scalar())


def compute_conditional_share(
    df: DataFrame, name: str, predicate: Column, key: str
) -> DataFrame:
    """Return one (indicator, share) row. Rows with a null predicate still count in the denominator."""
    share = safe_divide(count_if(predicate), count(key))
    return df.agg(lit(name).alias("indicator"), share.alias("share"))


def compute_group_shares(
    df: DataFrame, column: str, prefix: str, key: str
) -> DataFrame:
    """Return an (indicator, share) row per value of ``column``. The null group has a null indicator."""
    group_counts_df = add_population_total(
        df.groupBy(column).agg(count(key).alias("members")), df, key
    )
    return group_counts_df.select(
        label(prefix, col(column)).alias("indicator"),
        safe_divide(col("members"), col("total")).alias("share"),
    )


def count_members(
    df: DataFrame,
    predicates: Mapping[str, Column],
    group_cols: Sequence[str],
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Count rows per predicate, per group and in total, in one scan and one shuffle.

    Returns the ``by`` columns, ``kind``, ``group_value`` and ``members``. Counts are additive
    across inputs, and a ``weight`` of -1 retracts a row.
    """
    weight = lit(1) if weight is None else weight
    null_string = lit(None).cast("string")
    groupings = {POPULATION: {"group_value": null_string}}
    groupings |= {
        name: {"group_value": col(name).cast("string")} for name in group_cols
    }
    predicate_counts = array(
        *(total(when(predicate, weight)) for predicate in predicates.values())
    )
    counts_df = (
        df.select("*", explode_cases("kind", groupings))
        .groupBy(*by, "kind", "group_value")
        .agg(F.sum(weight).alias("members"), predicate_counts.alias("passed"))
    )
    group_count_map = create_map("kind", "members")
    population_count_map = map_concat(
        group_count_map, map_from_arrays(lit(list(predicates)), "passed")
    )
    counts_by_kind = when(col("kind") == POPULATION, population_count_map).otherwise(
        group_count_map
    )
    exploded_df = counts_df.select(
        *by, "group_value", explode(counts_by_kind).alias("kind", "members")
    )
    return exploded_df.select(*by, "kind", "group_value", "members")


def add_population_shares(
    counts_df: DataFrame, predicate_names: Sequence[str]
) -> DataFrame:
    """Add ``share`` to the output of ``count_members``.

    If the population is empty, each predicate still gets a row, with a null share.
    """
    is_population = col("kind") == POPULATION
    population_size = counts_df.agg(total(when(is_population, col("members")))).scalar()
    zero_counts_df = create_local_df(
        counts_df.sparkSession,
        [(name, None, 0) for name in predicate_names],
        counts_df.schema,
    )
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy("kind", "group_value")
        .agg(F.sum("members").alias("members"))
        .filter(~is_population)
        .withColumn("share", safe_divide(col("members"), population_size))
    )

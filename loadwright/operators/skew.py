"""Joins and per-key aggregations that stay parallel under data skew.

Hot keys are detected from a sample of the key columns. The sample only affects partitioning;
every row contributes to the result regardless of what is sampled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import starmap
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from loadwright.functions.scalars import quoted
from loadwright.workspace import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
ROWS_PER_SLICE = 1_000
# Any key outside a table's 1,000 most frequent holds less than 0.1% of its rows.
MAX_HOT_KEYS = 1_000
ROWS_PER_CHUNK = 100_000

# xxhash64 skips nulls, so a null key hashes to the seed.
_HASH_OF_NULL = 42


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and their number of salt buckets (``slices``), by key hash. Null counts as a key.

    For single-column integer keys, ``values`` maps each hash to the key's value.
    """

    keys: Sequence[str]
    slices: Mapping[int, int]
    values: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, keys: Sequence[str], *dfs: DataFrame) -> list[Self]:
        """Detect the hot keys of each DataFrame in a single job."""

        def project_keys(table_no: int, df: DataFrame) -> DataFrame:
            is_integer = [dtype for _, dtype in df.select(*keys).dtypes] in (
                ["int"],
                ["bigint"],
            )
            value = (col(keys[0]) if is_integer else lit(None)).cast("bigint")
            return df.select(lit(table_no), xxhash64(*keys), value).toDF(
                "table_no", "key_hash", "value"
            )

        rank = row_number().over(Window.partitionBy("table_no").orderBy(desc("slices")))
        hot_key_rows = (
            reduce(DataFrame.union, starmap(project_keys, enumerate(dfs)))
            .sample(SAMPLE_FRACTION, seed=0)
            .groupBy("table_no", "key_hash", "value")
            .agg((F.count("*") / (SAMPLE_FRACTION * ROWS_PER_SLICE)).alias("slices"))
            .filter("slices > 1")
            .withColumn("place", rank)
            .filter(col("place") <= MAX_HOT_KEYS)
            .collect()
        )
        # Having more salt buckets than tasks only evens out the hashing; past this cap it just adds replication.
        max_slices = 4 * get_shuffle_partitions(dfs[0])
        values = {
            row.key_hash: row.value for row in hot_key_rows if row.value is not None
        }
        slices_per_table = [{} for _ in dfs]
        for row in hot_key_rows:
            slices_per_table[row.table_no][row.key_hash] = min(
                math.ceil(row.slices), max_slices
            )
        return [cls(keys, slices, values) for slices in slices_per_table]

    @classmethod
    def find_within(
        cls,
        keys: Sequence[str],
        batches_df: DataFrame,
        unpack: Callable[[DataFrame], DataFrame],
    ) -> Self:
        """Detect hot keys in batched records, such as pages. Only the sampled batches are unpacked."""
        hot_key_rows = (
            unpack(batches_df.sample(SAMPLE_FRACTION, seed=0))
            .groupBy(xxhash64(*keys).alias("key_hash"))
            .agg(
                ceil(F.count("*") / (SAMPLE_FRACTION * ROWS_PER_SLICE)).alias("slices")
            )
            .filter("slices > 1")
            .orderBy(desc("slices"))
            .take(MAX_HOT_KEYS)
        )
        max_slices = 4 * get_shuffle_partitions(batches_df)
        return cls(
            keys, {row.key_hash: min(row.slices, max_slices) for row in hot_key_rows}
        )

    def __bool__(self) -> bool:
        return bool(self.slices)

    def __or__(self, other: Self) -> Self:
        return type(self)(
            self.keys, {**self.slices, **other.slices}, {**self.values, **other.values}
        )

    def __sub__(self, other: Self) -> Self:
        remaining_slices = {
            key_hash: count
            for key_hash, count in self.slices.items()
            if key_hash not in other.slices
        }
        return replace(self, slices=remaining_slices)

    def meeting(self, other: Self) -> Self:
        """Return the keys that are hot on both sides, excluding null, which never matches in a join."""
        shared_hashes = (self.slices.keys() & other.slices.keys()) - {_HASH_OF_NULL}
        return replace(
            self, slices={key_hash: self.slices[key_hash] for key_hash in shared_hashes}
        )

    def is_busy(self) -> Column:
        """Return a predicate that matches hot keys and is never null.

        Integer keys are compared by value, which allows Parquet predicate pushdown.
        """
        hashes = self.slices.keys() - {_HASH_OF_NULL}
        if not hashes or not hashes <= self.values.keys():
            return xxhash64(*self.keys).isin(list(self.slices))
        key = col(self.keys[0])
        is_hot_value = key.isin([self.values[key_hash] for key_hash in hashes])
        return (
            key.isNull() | is_hot_value
            if _HASH_OF_NULL in self.slices
            else key.isNotNull() & is_hot_value
        )

    def own_slice(self, rows: DataFrame) -> Column:
        """Return the salt bucket for each row.

        Hashing in the input partition ID spreads out duplicate rows. Unlike a random salt, it
        stays the same when a failed task is retried.
        """
        row_hash = xxhash64(*map(quoted, rows.columns), spark_partition_id())
        return when(self.is_busy(), pmod(row_hash, self._slice_count())).otherwise(0)

    def every_slice(self) -> Column:
        """Return a generator that replicates a row to every salt bucket of its key."""
        return explode(sequence(lit(0), self._slice_count() - 1))

    def _slice_count(self) -> Column:
        hashes = lit(list(self.slices)).cast("array<bigint>")
        counts = lit(list(self.slices.values())).cast("array<bigint>")
        counts_by_hash = map_from_arrays(hashes, counts)
        return when(self.is_busy(), counts_by_hash[xxhash64(*self.keys)]).otherwise(1)


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has few rows per key (inner, left, semi or anti join).

    Rows with a hot key are salted across many tasks, and the key's lookup rows are replicated
    to each. Adaptive query execution cannot handle this skew when ``lookup_df`` comes directly
    from an aggregation.
    """
    if hot_keys is None:
        (hot_keys,) = HotKeys.find(keys, rows)
    if not hot_keys:
        return rows.join(lookup_df, list(keys), how)
    _require_same_key_types(rows, lookup_df, hot_keys.keys)
    salted_df = rows.withColumn("_slice", hot_keys.own_slice(rows))
    replicated_df = lookup_df.withColumn("_slice", hot_keys.every_slice())
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop("_slice")


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence[HotKeys] | None = None,
) -> DataFrame:
    """Run a skew-tolerant, many-to-many inner equi-join.

    Both sides are salted, splitting each hot key's cross product into tiles that run as separate
    tasks. Use this only when the joined rows themselves are the output.
    """
    left_hot_keys, right_hot_keys = hot_keys or HotKeys.find(keys, left_df, right_df)
    if not left_hot_keys and not right_hot_keys:
        return left_df.join(right_df, list(keys))
    _require_same_key_types(left_df, right_df, left_hot_keys.keys)
    left_df = left_df.withColumn("_across", left_hot_keys.own_slice(left_df))
    right_df = right_df.withColumn("_down", right_hot_keys.own_slice(right_df))
    salted_keys = [*keys, "_across", "_down"]
    # Pin the partition count: tiles are small before the join, so AQE would otherwise coalesce them.
    num_partitions = get_shuffle_partitions(left_df)
    left_df = left_df.withColumn("_down", right_hot_keys.every_slice()).repartition(
        num_partitions, *salted_keys
    )
    right_df = right_df.withColumn("_across", left_hot_keys.every_slice()).repartition(
        num_partitions, *salted_keys
    )
    return left_df.join(right_df, salted_keys).drop("_across", "_down")


def per_key(
    rows: DataFrame, hot_keys: HotKeys, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, a chain of group-bys that all include the key, with as few shuffles as is safe.

    Regular keys are repartitioned once and need no further shuffle. Hot keys go through the
    chain's own shuffles, so Spark partially aggregates their rows before each one.
    """
    if not hot_keys:
        return aggregate(rows.repartition(*hot_keys.keys))
    regular_df = rows.filter(~hot_keys.is_busy()).repartition(*hot_keys.keys)
    return aggregate(regular_df).unionByName(aggregate(rows.filter(hot_keys.is_busy())))


def repeat_rows(rows: DataFrame, count: str, index_col: str = "copy_no") -> DataFrame:
    """Repeat each row ``count`` times, replacing that column with a 0-based ``index_col``.

    Large counts are generated in chunks across tasks, never as a single array.
    """
    last_index = col(count).cast("bigint") - 1
    chunks_df = rows.filter(last_index >= 0).withColumn(
        "_start", explode(sequence(lit(0), last_index, lit(ROWS_PER_CHUNK)))
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(rows), *map(quoted, chunks_df.columns)
    )
    indices = sequence(
        "_start", least(col("_start") + (ROWS_PER_CHUNK - 1), last_index)
    )
    return repartitioned_df.withColumn(index_col, explode(indices)).drop(
        count, "_start"
    )


def _require_same_key_types(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if the join key types differ, since equal keys would hash differently and not match."""
    if left_df.select(*keys).dtypes != right_df.select(*keys).dtypes:
        raise TypeError(
            f"cast {', '.join(keys)} to the same types on both sides of the join"
        )

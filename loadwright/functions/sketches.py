"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

# 2**14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14
_MERGE_GROUPS = 64


def distinct_sketch(value: Column) -> Column:
    """Aggregate the distinct non-null values of a column of any type into a HyperLogLog sketch."""
    # Hash the values first, because hll_sketch_agg rejects doubles and ignores empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def estimate_distinct_count(sketch: Column) -> Column:
    """Merge a group's sketches and estimate the distinct count of their union."""
    return coalesce(hll_sketch_estimate(hll_union_agg(sketch, True)), lit(0))


def merge_group() -> Column:
    """Return a salt for the grouping key, so no single task has to merge the sketches of all partitions."""
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS))

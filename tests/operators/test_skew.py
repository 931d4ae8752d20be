import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from loadwright.operators import skew
from loadwright.operators.skew import (
    HotKeys,
    salted_lookup_join,
    repeat_rows,
    tiled_join,
)
from tests.compare import assert_same_rows


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: one third key 7, one third null keys and one third unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 30_000, numPartitions=16).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, how):
    lookup_df = spark.range(0, 20_000).selectExpr(
        "nullif(id, 2) AS key", "-id AS entry"
    )
    assert_same_rows(
        salted_lookup_join(lopsided, lookup_df, ["key"], how),
        lopsided.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_identical_rows_across_partitions(
    spark, lopsided, as_if_huge
):
    (hot_keys,) = HotKeys.find(["key"], lopsided)
    assert len(hot_keys.slices) == 2
    lookup_df = spark.range(8).groupBy(col("id").alias("key")).count()
    assert largest_task_share(lopsided.join(lookup_df, "key")) > 0.99
    assert (
        largest_task_share(salted_lookup_join(lopsided, lookup_df, ["key"], "inner"))
        < 0.5
    )


def test_tiled_join_emits_each_match_once_across_partitions(spark, as_if_huge):
    left = spark.range(4_000).selectExpr("7L AS key", "id AS a")
    right = spark.range(3_500).selectExpr("if(id < 3000, 7, id) AS key", "id AS b")
    joined_df = tiled_join(left, right, ["key"])
    aggregates = [count("*"), F.sum(expr("a * b"))]
    assert (
        joined_df.agg(*aggregates).first()
        == left.join(right, "key").agg(*aggregates).first()
    )
    assert largest_task_share(joined_df) < 0.5


def test_mismatched_join_key_types_raise(spark, lopsided):
    with pytest.raises(TypeError):
        salted_lookup_join(
            lopsided, spark.range(9).selectExpr("int(id) AS key"), ["key"]
        )


def test_repeat_rows_across_chunk_boundaries(frame, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_CHUNK", 4)
    counts = {"none": 0, "one": 1, "chunk": 4, "more": 9}
    repeated_df = repeat_rows(frame("name string, n bigint", *counts.items()), "n")
    assert_same_rows(
        repeated_df,
        [(name, copy_index) for name in counts for copy_index in range(counts[name])],
    )

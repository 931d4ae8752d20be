import random
from itertools import pairwise

from pyspark.sql.functions import col

from loadwright.operators.components import (
    cluster_by_shared_values,
    connected_components,
)
from loadwright.workspace import session_settings
from tests.compare import assert_same_rows


def test_long_chains_and_hubs_converge_with_small_batches(
    spark, frame, as_if_huge, touchy_skew
):
    nodes = random.Random(0).sample(range(-1_000, 1_000), 260)
    chain = nodes[:150]
    ring = nodes[150:200]
    hub = nodes[200:]
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *((max(hub), node) for node in hub),
    ]
    edges_df = frame(
        "node bigint, parent bigint",
        *((max(a, b), min(a, b)) for a, b in edges if a != b),
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        components_df = connected_components(edges_df, batches_per_collapse=2)
    expected = [
        (node, min(component))
        for component in (chain, ring, hub)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(components_df, expected)


def test_clusters_all_rows_sharing_a_high_frequency_value(spark):
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 1, 'shared', string(id)) AS a",
        "if(id IN (2, 4), 'shared', NULL) AS b",
    )
    clusters_df = cluster_by_shared_values(df, "id", {"a": col("a"), "b": col("b")})
    cluster_counts_df = (
        clusters_df.filter("cluster_size > 1")
        .groupBy("cluster_id", "cluster_size")
        .count()
    )
    assert cluster_counts_df.collect() == [(1, 10_001, 10_001)]

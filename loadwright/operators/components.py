"""Connected components over rows linked by shared values.

Alternating the large-star and small-star steps of Kiveris et al. (2014) turns each component into a
star rooted at its minimum id. The number of iterations grows logarithmically with the longest
path. Before each iteration, every task collapses the edges in its own partition, which eliminates
most of the iterations.
"""

from collections.abc import Iterator, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, lit, posexplode

from loadwright.operators.shaping import explode_cases
from loadwright.operators.skew import salted_lookup_join
from loadwright.workspace import materialize

# Number of Arrow batches a task collapses at once: two million edges at Spark's default batch size.
BATCHES_PER_COLLAPSE = 200


def cluster_by_shared_values(
    df: DataFrame, key: str, link_cols: Mapping[str, Column]
) -> DataFrame:
    """Return each unique integer key with ``cluster_id`` (the minimum connected key) and ``cluster_size``.

    Rows are linked if they share a non-null value in any of ``link_cols``. Each row is linked only to
    the minimum key with that value, so a high-frequency value produces no more edges than rows.
    """
    cases = {name: {"value": value} for name, value in link_cols.items()}
    node_values_df = df.select(
        col(key).alias("node"), explode_cases("link", cases)
    ).dropna()
    shared_values_df = (
        node_values_df.groupBy("link", "value")
        .agg(F.min("node").alias("parent"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges_df = salted_lookup_join(
        node_values_df, shared_values_df, ["link", "value"], "inner"
    ).filter("node != parent")
    components_df = connected_components(edges_df.select("node", "parent"))

    sizes_df = components_df.groupBy("parent").agg((count("*") + 1).alias("size"))
    members_df = salted_lookup_join(
        components_df, sizes_df, ["parent"], "inner"
    ).unionByName(sizes_df.withColumn("node", col("parent")))
    return df.join(members_df, col(key) == col("node"), "left").select(
        key,
        coalesce("parent", key).alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def connected_components(
    edges_df: DataFrame, batches_per_collapse: int = BATCHES_PER_COLLAPSE
) -> DataFrame:
    """Convert edges from ``node`` to a smaller ``parent`` into edges to each component's minimum node."""

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, batches_per_collapse):
            nodes, parents = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            yield pa.record_batch(
                list(collapse_to_stars(nodes, parents)), names=["node", "parent"]
            )

    while True:
        rebalanced_df = edges_df.hint("rebalance", "parent")
        edges_df = materialize(
            rebalanced_df.mapInArrow(collapse_partition, "node bigint, parent bigint")
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(materialize(_large_star(edges_df)))


def _find_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node to its parent's minimum parent, if there is one."""
    grandparents_df = _find_min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = salted_lookup_join(edges_df, grandparents_df, ["parent"])
    return joined_df.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    joined_df = salted_lookup_join(
        edges_df, _find_min_parents(edges_df), ["node"], "inner"
    )
    reparented_df = joined_df.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return reparented_df.distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    node_flags_df = endpoints_df.groupBy("id").agg(
        expr("max(is_child) = 1 AND count(*) > 1 AS is_tangled")
    )
    return node_flags_df.filter("is_tangled").isEmpty()


def collapse_to_stars(
    nodes: np.ndarray, parents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one per non-root node, pointing to the minimum node in its component."""
    ids, inverse = np.unique(np.concatenate([nodes, parents]), return_inverse=True)
    left, right = inverse.reshape(2, -1)
    root = np.arange(len(ids))
    while (is_unmerged := root[left] != root[right]).any():
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
    has_parent = root != np.arange(len(ids))
    return ids[has_parent], ids[root[has_parent]]

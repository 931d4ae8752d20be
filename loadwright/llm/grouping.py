"""Bucket tiling and connected-component helpers shared by the near-duplicate operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from loadwright.operators.components import connected_components
from loadwright.workspace import materialize_sized, get_shuffle_partitions


def assign_block(id_col: Column | str, num_blocks: Column) -> Column:
    """Hash ``id_col`` to a block id in ``[0, num_blocks)``, deterministically across task retries."""
    return pmod(xxhash64(id_col), num_blocks).cast("int")


def build_tiles(
    entries: DataFrame, bucket_cols: Sequence[str], id_col: str, block_size: int
) -> DataFrame:
    """Collect each bucket's ``member`` values into tiles of bounded size for pairwise comparison.

    Each bucket is split into blocks of about ``block_size`` by hashing ``id_col``, which must be
    unique within the bucket. A tile holds either one block (``left``, with an empty ``right`` and
    ``is_diagonal`` set) or two. Every pair of members in a bucket is compared in exactly one tile,
    and the tiles of a skewed bucket are spread across tasks. Tiles with no pairs are dropped.
    """
    block_counts = entries.groupBy(*bucket_cols).agg(
        ceil(count("*") / block_size).cast("int").alias("blocks")
    )
    oversized_buckets = materialize_sized(block_counts.filter("blocks > 1"))
    num_blocks = coalesce("blocks", lit(1))
    replicated = entries.join(oversized_buckets, list(bucket_cols), "left").select(
        *bucket_cols,
        "member",
        assign_block(id_col, num_blocks).alias("own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    )
    tile_members = replicated.select(
        *bucket_cols,
        "member",
        least("own", "other").alias("down"),
        greatest("own", "other").alias("across"),
        expr("own <= other AS is_left"),
    )
    tile_cols = [*bucket_cols, "down", "across"]
    # Use a fixed partition count, because a tile's compute cost is far higher than its byte size suggests.
    tiles = (
        tile_members.repartition(get_shuffle_partitions(entries), *tile_cols)
        .groupBy(*tile_cols)
        .agg(
            collect_list(when(col("is_left"), col("member"))).alias("left"),
            collect_list(when(~col("is_left"), col("member"))).alias("right"),
        )
    )
    is_diagonal = col("down") == col("across")
    has_pairs = when(is_diagonal, size("left") > 1).otherwise(
        least(size("left"), size("right")) > 0
    )
    return tiles.filter(has_pairs).select(
        *bucket_cols, is_diagonal.alias("is_diagonal"), "left", "right"
    )


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with ``component_id``, the minimum ``first_id`` in its component.

    ``nodes`` has one row per node. Each row of ``edges`` points from a ``node`` to a smaller ``parent``.
    """
    stars = connected_components(edges)
    roots = stars.select(col("parent").alias("node"), "parent").distinct()
    members = materialize_sized(
        stars.unionByName(roots).join(nodes.select("node", "first_id"), "node")
    )
    component_ids = materialize_sized(
        members.groupBy("parent").agg(F.min("first_id").alias("component_id"))
    )
    return members.join(component_ids, "parent").select("node", "component_id")

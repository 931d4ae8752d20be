"""Near-duplicate embedding detection using p-stable LSH and exact cosine verification.

1. Identical and very close vectors are clustered into *cliques* around a leader. All members of a
   clique are linked, so their links are counted without being enumerated, whatever the clique size.
2. Leaders are hashed into multiple LSH tables, a few per pass to bound shuffle disk usage. Cosine
   similarities within a bucket are computed with one matrix product, and oversized buckets are split
   into tiles. A pair is counted only in the first table in which it collides.
3. The angle between two leaders and their clique radii usually resolve all member pairs at once.
   Otherwise, the members are compared exactly, block by block.

Tasks emit link counts and spanning forests rather than the linked pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from loadwright.llm.batches import to_numpy
from loadwright.llm.grouping import assign_block, build_tiles, assign_component_ids
from loadwright.llm.stable_hashing import (
    WIDTH_RATIO,
    LSHTables,
    l2_normalize,
    cosine_to_euclidean,
)
from loadwright.operators.components import collapse_to_stars
from loadwright.workspace import materialize_sized, eager_shuffle_cleanup

MIN_COSINE = 0.93
TARGET_RECALL = 0.999
BUCKET_SIZE = 256
BLOCK_SIZE = 1_024
TABLES_PER_PASS = 10

# Clique members share one narrow LSH cell and lie within this fraction of the threshold angle from the leader.
CLIQUE_RADIUS = 0.25
CLIQUE_PROJECTIONS = 24

# Well above the floating-point error of an angle, so borderline pairs fall back to exact comparison.
_ANGLE_MARGIN = 1e-6
_COMPARISON_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("node", "links", "clique", "parent", "undecided_with")
    ]
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = TARGET_RECALL,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return the link count and component of each row in ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors with the same label are linked if their double-precision cosine similarity is at least
    ``min_cosine``; there are no false positives. A pair exactly at the threshold is found with
    probability ``recall``, and closer pairs with higher probability. The LSH tables scale with the
    data to maintain that recall. ``n_links`` is the number of other rows directly linked,
    ``component_id`` is the minimum ``vec_id`` in the connected component, and ``kept`` flags that id.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null
    or non-finite element. Vectors of different dimensions are never linked. Duplicate rows and rows
    sharing an id are treated as separate vectors. A row with a null id can be linked, but never
    supplies a ``component_id`` and is not kept. Other columns are ignored, and empty input produces
    empty output.
    """
    members = _assign_cliques(vectors, min_cosine, seed)
    cliques = materialize_sized(
        members.groupBy(col("clique").alias("node")).agg(
            first("scope").alias("scope"),
            first(when(expr("node = clique"), col("embedding")), True).alias(
                "embedding"
            ),
            count("*").alias("size"),
            F.max("angle").alias("radius"),
            F.min("vec_id").alias("first_id"),
        )
    )
    comparisons = _compare_leaders(
        cliques.where("scope IS NOT NULL"), min_cosine, recall, block_size, seed
    )
    undecided_pairs = comparisons.where("undecided_with IS NOT NULL")
    if not undecided_pairs.isEmpty():
        tiles = _build_member_tiles(undecided_pairs, members, cliques, block_size)
        member_comparisons = _compare_tiles(tiles, min_cosine).withColumn(
            "is_own", lit(True)
        )
        comparisons = comparisons.unionByName(member_comparisons)

    edges = comparisons.where("parent IS NOT NULL").select(
        col("clique").alias("node"), "parent"
    )
    links_by_node = comparisons.where("links > 0").groupBy("node")
    link_counts = materialize_sized(
        links_by_node.agg(
            expr("sum(if(is_own, 0, links)) AS shared"),
            expr("sum(if(is_own, links, 0)) AS own"),
        )
    )
    clique_summary = (
        cliques.join(assign_component_ids(cliques, edges), "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "node AS clique",
            "size - 1 + coalesce(shared, 0) AS shared",
            "coalesce(component_id, first_id) AS component_id",
        )
    )
    return (
        members.join(link_counts.select("node", "own"), "node", "left")
        .join(materialize_sized(clique_summary), "clique")
        .selectExpr(
            "vec_id",
            "shared + coalesce(own, 0) AS n_links",
            "component_id",
            "coalesce(vec_id = component_id, false) AS kept",
        )
    )


def _assign_cliques(vectors: DataFrame, min_cosine: float, seed: int) -> DataFrame:
    """Assign each row a unique ``node`` id, its ``clique`` and its ``angle`` to the clique leader.

    ``scope`` is the blocking key (label and dimension). It is null for rows that cannot be linked.
    """
    is_valid = (
        col("label").isNotNull()
        & forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
        & exists("embedding", lambda x: x != 0)
    )
    cell_lsh = LSHTables(
        1,
        CLIQUE_PROJECTIONS,
        WIDTH_RATIO * max(cosine_to_euclidean(min_cosine), 1e-3),
        seed,
    )
    scoped = vectors.select(
        "vec_id",
        when(is_valid, struct("label", F.size("embedding").alias("length"))).alias(
            "scope"
        ),
        when(is_valid, col("embedding")).alias("embedding"),
    )
    hashed = materialize_sized(
        scoped.withColumn("cell", _lsh_buckets(cell_lsh, range(1))[0]).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    # A leader sampled by hash most likely belongs to the largest cluster in its cell.
    leader = min_by(struct("node", "embedding"), struct(xxhash64("embedding"), "node"))
    leaders = (
        hashed.where("scope IS NOT NULL")
        .groupBy("scope", "cell")
        .agg(leader.alias("leader"), count("*").alias("size"))
    )
    with_leader = hashed.join(
        materialize_sized(leaders.where("size > 1")), ["scope", "cell"], "left"
    )
    with_leader = with_leader.withColumn(
        "angle", _angle_between("embedding", "leader.embedding")
    )
    is_close = col("angle") + _ANGLE_MARGIN <= CLIQUE_RADIUS * math.acos(min_cosine)
    is_member = is_close | expr("embedding = leader.embedding")
    return materialize_sized(
        with_leader.select(
            "node",
            "vec_id",
            "scope",
            "embedding",
            when(is_member, col("leader.node")).otherwise(col("node")).alias("clique"),
            when(is_close, col("angle")).otherwise(0.0).alias("angle"),
        )
    )


def _compare_leaders(
    cliques: DataFrame, min_cosine: float, recall: float, block_size: int, seed: int
) -> DataFrame:
    max_scope_size = (
        cliques.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    lsh = LSHTables.sized_for(max_scope_size, min_cosine, recall, BUCKET_SIZE, seed)
    member = struct(
        "node", col("node").alias("clique"), "size", "radius", "embedding"
    ).alias("member")

    def run_pass(tables: range) -> DataFrame:
        entries = cliques.select(
            "scope",
            posexplode(_lsh_buckets(lsh, tables)).alias("table", "bucket"),
            member,
        )
        tiles = build_tiles(
            entries, ["scope", "table", "bucket"], "member.node", block_size
        )
        return _compare_tiles(
            tiles.withColumn("table", col("table") + tables.start), min_cosine, lsh
        )

    num_passes = math.ceil(lsh.tables / TABLES_PER_PASS)
    bounds = [lsh.tables * i // num_passes for i in range(num_passes + 1)]
    with eager_shuffle_cleanup(cliques.sparkSession):
        comparisons = [run_pass(range(start, stop)) for start, stop in pairwise(bounds)]
    return reduce(DataFrame.union, comparisons).withColumn("is_own", lit(False))


def _build_member_tiles(
    undecided_pairs: DataFrame, members: DataFrame, cliques: DataFrame, block_size: int
) -> DataFrame:
    """Build the cross product of member blocks for each undecided pair of cliques."""
    clique_ids = undecided_pairs.select(
        explode(array("clique", "undecided_with")).alias("node")
    )
    block_counts = materialize_sized(
        cliques.join(clique_ids.distinct(), "node").select(
            col("node").alias("clique"),
            ceil(col("size") / block_size).cast("int").alias("blocks"),
        )
    )
    singleton = expr("struct(node, clique, 1L AS size, 0D AS radius, embedding)")
    blocks = materialize_sized(
        members.join(block_counts, "clique")
        .groupBy("clique", assign_block("node", col("blocks")).alias("block"))
        .agg(collect_list(singleton).alias("members"))
    )
    left_blocks = blocks.toDF("clique", "down", "left")
    right_blocks = blocks.toDF("undecided_with", "across", "right")
    # Enumerate the tiles by block id first, then join in the vectors.
    tile_keys = (
        undecided_pairs.select("clique", "undecided_with")
        .join(left_blocks.drop("left"), "clique")
        .join(right_blocks.drop("right"), "undecided_with")
    )
    tiles = (
        materialize_sized(tile_keys)
        .join(left_blocks, ["clique", "down"])
        .join(right_blocks, ["undecided_with", "across"])
    )
    return tiles.withColumns({"table": lit(0), "is_diagonal": lit(False)})


@dataclass(frozen=True)
class _VectorBlock:
    """The left or right block of a tile, as NumPy arrays."""

    node: np.ndarray
    clique: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> Self:
        numeric_fields = (
            to_numpy(members.field(name))
            for name in ("node", "clique", "size", "radius")
        )
        return cls(*numeric_fields, _to_unit_vectors(members.field("embedding")))


def _compare_tiles(
    tiles: DataFrame, min_cosine: float, lsh: LSHTables | None = None
) -> DataFrame:
    """Compare the vectors in each tile.

    Returns three kinds of rows: a node's link count (``links``), a clique's ``parent`` in a spanning
    forest of the links, and a clique pair that needs member-level comparison (``undecided_with``).
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for table, is_diagonal, left, right in zip(*batch.columns):
                left = _VectorBlock.of(left.values)
                right = left if is_diagonal.as_py() else _VectorBlock.of(right.values)
                left_idx, right_idx, cosines = _find_candidate_pairs(
                    left, right, min_cosine
                )
                if len(left_idx) and table.as_py():
                    new_pairs = _is_first_collision(
                        lsh, table.as_py(), (left, left_idx), (right, right_idx)
                    )
                    left_idx = left_idx[new_pairs]
                    right_idx = right_idx[new_pairs]
                    cosines = cosines[new_pairs]
                if len(left_idx):
                    results += _resolve_pairs(
                        left, right, left_idx, right_idx, cosines, min_cosine
                    )
            arrow_tables = [_COMPARISON_SCHEMA.empty_table(), *map(pa.table, results)]
            yield from pa.concat_tables(
                arrow_tables, promote_options="default"
            ).combine_chunks().to_batches()

    schema = ", ".join(f"{name} long" for name in _COMPARISON_SCHEMA.names)
    return materialize_sized(
        tiles.select("table", "is_diagonal", "left", "right").mapInArrow(
            compare, schema
        )
    )


def _find_candidate_pairs(
    left: _VectorBlock, right: _VectorBlock, min_cosine: float
) -> tuple[np.ndarray, ...]:
    """Return the indices and cosine similarities of the pairs whose members could be linked."""
    max_angle = (
        math.acos(min_cosine) + left.radius.max() + right.radius.max() + _ANGLE_MARGIN
    )
    cosines = left.units @ right.units.T
    left_idx, right_idx = np.nonzero(cosines >= math.cos(min(max_angle, math.pi)))
    if left is right:
        left_idx, right_idx = (
            left_idx[left_idx < right_idx],
            right_idx[left_idx < right_idx],
        )
    return left_idx, right_idx, cosines[left_idx, right_idx]


def _is_first_collision(
    lsh: LSHTables, table: int, *sides: tuple[_VectorBlock, np.ndarray]
) -> np.ndarray:
    """Return the indices of the pairs that do not collide in any earlier LSH table.

    Each side is a block and the indices of the pairs' vectors within it.
    """

    def hash_earlier_tables(
        block: _VectorBlock, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unique_idx, inverse_idx = np.unique(indices, return_inverse=True)
        return lsh.buckets(block.units[unique_idx], range(table)), inverse_idx

    (left_buckets, left_idx), (right_buckets, right_idx) = (
        hash_earlier_tables(*side) for side in sides
    )
    pairs = np.arange(len(left_idx))
    for earlier_table in range(table):
        pairs = pairs[
            left_buckets[left_idx[pairs], earlier_table]
            != right_buckets[right_idx[pairs], earlier_table]
        ]
    return pairs


def _resolve_pairs(
    left: _VectorBlock,
    right: _VectorBlock,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    cosines: np.ndarray,
    min_cosine: float,
) -> list[dict[str, np.ndarray]]:
    """Resolve clique pairs by the triangle inequality on angles, and singleton pairs by cosine similarity."""
    slack = left.radius[left_idx] + right.radius[right_idx] + _ANGLE_MARGIN
    excess_angle = np.arccos(np.clip(cosines, -1, 1)) - math.acos(min_cosine)
    is_singleton_pair = (left.size[left_idx] == 1) & (right.size[right_idx] == 1)
    is_undecided = ~is_singleton_pair & (np.abs(excess_angle) <= slack)
    results = [
        {
            "clique": left.clique[left_idx[is_undecided]],
            "undecided_with": right.clique[right_idx[is_undecided]],
        }
    ]

    is_linked = np.where(
        is_singleton_pair, cosines >= min_cosine, excess_angle < -slack
    )
    left_idx = left_idx[is_linked]
    right_idx = right_idx[is_linked]
    for block, indices, neighbor_sizes in (
        (left, left_idx, right.size[right_idx]),
        (right, right_idx, left.size[left_idx]),
    ):
        link_counts = np.bincount(indices, neighbor_sizes, len(block.node)).astype(
            np.int64
        )
        results.append(
            {"node": block.node[link_counts > 0], "links": link_counts[link_counts > 0]}
        )
    cliques, parents = collapse_to_stars(left.clique[left_idx], right.clique[right_idx])
    return [*results, {"clique": cliques, "parent": parents}]


def _lsh_buckets(lsh: LSHTables, tables: range) -> Column:
    """Return the bucket ids of ``embedding`` in the given LSH tables, or all zeros if it is null."""

    @arrow_udf("array<long>")
    def stable_hash(embeddings: pa.Array) -> pa.Array:
        buckets = np.zeros((len(embeddings), len(tables)), np.int64)
        for indices in _group_by_dimension(embeddings):
            buckets[indices] = lsh.buckets(
                _to_unit_vectors(embeddings.take(indices)), tables
            )
        offsets = np.arange(0, buckets.size + 1, len(tables), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, buckets.ravel())

    return stable_hash("embedding")


def _angle_between(vector_col: str, leader_col: str) -> Column:
    """Return the angle between two vectors of equal dimension, or null if ``leader_col`` is null."""

    @arrow_udf("double")
    def angle(vectors: pa.Array, leaders: pa.Array) -> pa.Array:
        cosines = np.full(len(vectors), np.nan)
        for indices in _group_by_dimension(leaders):
            cosines[indices] = (
                _to_unit_vectors(vectors.take(indices))
                * _to_unit_vectors(leaders.take(indices))
            ).sum(axis=1)
        return pa.array(np.arccos(np.clip(cosines, -1, 1)), from_pandas=True)

    return angle(vector_col, leader_col)


def _group_by_dimension(embeddings: pa.Array) -> Iterator[np.ndarray]:
    """Yield the indices of the non-null, non-empty vectors, grouped by dimension."""
    lengths = to_numpy(embeddings.value_lengths().fill_null(0))
    return (
        np.flatnonzero(lengths == length) for length in np.unique(lengths) if length
    )


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    return l2_normalize(to_numpy(embeddings.flatten()).reshape(len(embeddings), -1))
